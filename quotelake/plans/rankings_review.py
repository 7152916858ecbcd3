"""Looks back at the monthly rankings: what later corrections changed in them,
and what following them would have earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake import sinks
from quotelake.operators import reports as R
from quotelake.operators.ranking import measure_order, top_n_per_group
from quotelake.operators.screens import finite_only, screen_liquid
from quotelake.operators.stats import ticker_stats
from quotelake.plans.reports import grouped_prompts

SHARES = "010"


def restated_rankings(history: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` per month and market by the first version of each quote in
    ``history`` and by the newest, side by side."""
    sets = F.filter(F.array(F.when(F.col("version") == 1, "original"), F.when(F.col("valid_to").isNull(), "current")), lambda s: s.isNotNull())
    rows = history.select("ticker", "market_type", "trade_date", "close_price", "trades", "quantity",
                          F.date_format("trade_date", "yyyy-MM").alias("month"), F.explode(sets).alias("quotes"))
    group = ["quotes", "month", "market_type"]
    screened = finite_only(screen_liquid(ticker_stats(rows, keys=(*group, "ticker"))))
    ranked = top_n_per_group(screened, group, measure_order(), n)
    return ranked.groupBy("month", "market_type", "ticker").agg(*[
        F.max(F.when(F.col("quotes") == quotes, F.col(c))).alias(f"{quotes}_{c}") for quotes in ("original", "current") for c in ("rank", "return_pct")
    ])


def run_restated_rankings(history: DataFrame, out_dir: str) -> DataFrame:
    """The comparison, with a prompt for each top ten that changed."""
    found = restated_rankings(history).persist()
    same = F.col("original_rank").eqNullSafe(F.col("current_rank")) & F.col("original_return_pct").eqNullSafe(F.col("current_return_pct"))
    changed = found.where(~same).select("month", "market_type").distinct()
    current = found.where("current_rank IS NOT NULL").join(changed, ["month", "market_type"], "left_semi")
    ranking = current.select(F.concat_ws(" ", "month", "market_type").alias("report_id"), F.col("current_rank").alias("rank"), "ticker", F.col("current_return_pct").alias("return_pct"))
    sinks.write_csv_report(ranking, f"{out_dir}/ranking", "report_id", "rank", single_file=False)
    prompts = grouped_prompts(ranking, F.format_string(R.HEADER_RESTATED, F.lit("{n}"), F.col("report_id")))
    sinks.write_text_reports(R.summarize_reports(prompts, None), f"{out_dir}/report")
    return found


def ranking_backtest(curated: DataFrame, n: int = 10) -> DataFrame:
    """What each month's ``n`` best liquid shares earned in the next month,
    against all liquid shares.

    A share without a close in the next month counts as unchanged.  The windows
    at the end hold one row per month.
    """
    shares = curated.where((F.col("market_type") == SHARES) & (F.col("close_price") > 0)).withColumn("start", F.trunc("trade_date", "month"))
    monthly = ticker_stats(shares, keys=("start", "ticker")).persist()
    ranked = top_n_per_group(finite_only(screen_liquid(monthly)), ["start"], measure_order(), None)
    later = monthly.select("ticker", F.add_months("start", -1).alias("start"), F.col("last_price").cast("double").alias("sold"))
    bought = F.col("last_price").cast("double")
    held = ranked.join(later, ["start", "ticker"], "left").withColumn("held_pct", F.coalesce((F.col("sold") - bought) / bought * 100, F.lit(0.0)))
    picked = F.col("rank") <= n
    months = held.groupBy("start").agg(
        F.count_if(picked).alias("n_picks"), F.count("*").alias("n_liquid"),
        F.avg(F.when(picked, F.col("held_pct"))).alias("pick_return_pct"), F.avg("held_pct").alias("liquid_return_pct"),
    )
    last = monthly.agg(F.max("start").alias("last"))
    so_far = Window.orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = 100 * F.product(1 + F.col("pick_return_pct") / 100).over(so_far)
    return months.join(F.broadcast(last), F.col("start") < F.col("last")).select(
        F.date_format("start", "yyyy-MM").alias("month"), "n_picks", "n_liquid", "pick_return_pct", "liquid_return_pct", value.alias("pick_value")
    )
