"""Price risk and split-adjusted returns over one close per ticker, market and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions import columns as C

PAIR = ("ticker", "market_type")
OPTION_MARKETS = ("070", "080")


def daily_closes(curated: DataFrame) -> DataFrame:
    """Positive closes in cents.  A pair has one row per trading day, so the
    windows below hold no more rows than the calendar has days."""
    cents = (F.col("close_price") * 100).cast("long")
    return curated.where("close_price > 0").select(*PAIR, "trade_date", "close_price", cents.alias("cents"))


def _split_size(before: Column, p: Column, c: Column, after: Column) -> Column:
    """By how much a fall or rise from ``p`` to ``c`` divides or multiplies
    the price, if it is a lasting jump to about a whole multiple; else null."""
    large, small = F.greatest(p, c), F.least(p, c)
    k = F.floor((2 * large + small) / (2 * small)).cast("long")
    near = 10 * F.abs(large - k * small) <= k * small
    lasting = F.coalesce(F.abs(before - p) < F.abs(before - c), F.lit(True)) & F.coalesce(F.abs(after - c) < F.abs(after - p), F.lit(True))
    return F.when((k >= 2) & near & lasting, k)


def split_adjusted_returns(curated: DataFrame) -> DataFrame:
    """First to last return per ticker and market, raw and with the first
    price restated for splits and reverse splits.  Options have no splits."""
    days = Window.partitionBy(*PAIR).orderBy("trade_date")
    near = [F.lag("cents", 2).over(days), F.lag("cents").over(days), F.col("cents"), F.lead("cents").over(days)]
    jumps = daily_closes(curated).select("*", *(x.alias(n) for x, n in zip(near, ("b", "p", "c", "a"))))
    k = F.when(~F.col("market_type").isin(*OPTION_MARKETS), _split_size(F.col("b"), F.col("p"), F.col("c"), F.col("a")))
    stats = jumps.withColumn("k", k).groupBy(*PAIR).agg(
        F.min_by("close_price", "trade_date").alias("first_price"),
        F.max_by("close_price", "trade_date").alias("last_price"),
        F.count("k").alias("n_splits"),
        F.coalesce(F.product(F.when(F.col("c") < F.col("p"), 1 / F.col("k")).otherwise(F.col("k").cast("double"))), F.lit(1.0)).alias("split_factor"),
    )
    restated = F.col("first_price").cast("double") * F.col("split_factor")
    raw = C.return_pct("first_price", "last_price")
    adjusted = F.when(F.col("n_splits") == 0, raw).otherwise((F.col("last_price").cast("double") - restated) / restated * 100)
    return stats.select("*", raw.alias("raw_return_pct"), adjusted.alias("adjusted_return_pct"))


def risk_stats(curated: DataFrame) -> DataFrame:
    """Volatility of daily returns and the deepest fall from a peak, with the
    days of that peak and trough, per ticker and market."""
    days = Window.partitionBy(*PAIR).orderBy("trade_date")
    before = F.lag("cents").over(days)
    day = -F.unix_date("trade_date")  # negated: among equals, the first day is the largest
    peak = F.max(F.struct("cents", day.alias("day"))).over(days)
    falls = daily_closes(curated).select(
        *PAIR, ((F.col("cents") - before) / before * 100).alias("change"), "cents", day.alias("day"), peak.alias("peak"),
    )
    depth = (F.col("peak.cents") - F.col("cents")) / F.col("peak.cents")
    worst = F.max(F.struct(depth.alias("depth"), F.col("day"), F.col("peak.day").alias("peak_day")))
    stats = falls.groupBy(*PAIR).agg(F.count("*").alias("n_days"), F.stddev_samp("change").alias("volatility_pct"), worst.alias("w"))
    fell = F.col("w.depth") > 0
    return stats.select(
        *PAIR, "n_days", "volatility_pct", (F.col("w.depth") * 100).alias("max_drawdown_pct"),
        F.when(fell, F.date_from_unix_date((-F.col("w.peak_day")).cast("int"))).alias("peak_date"),
        F.when(fell, F.date_from_unix_date((-F.col("w.day")).cast("int"))).alias("trough_date"),
    )
