"""Comparisons between two periods.

``compare_periods`` computes the statistics per (period, ticker) in one pass
over the rows and then sets a ticker's two rows side by side, instead of two
aggregations and a full outer join.  Each side is
screened on its own before the sides meet, exactly as if each period had been
aggregated, screened and then outer-joined.  ``join_stats`` keeps the
two-table form for statistics that come from different sources.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions import columns as C
from quotelake.operators.ranking import top_n
from quotelake.operators.stats import STATS_COLUMNS, ticker_stats

ScreenFactory = Callable[[str], Column]


def check_labels(label_a: str, label_b: str) -> None:
    if str(label_a).casefold() == str(label_b).casefold():
        raise ValueError(f"period labels must differ ignoring case: {label_a!r}, {label_b!r}")


def _finish(sides: DataFrame, label_a: str, label_b: str, screen: ScreenFactory | None) -> DataFrame:
    """Null out absent or screened-out sides, then add flags and deltas."""
    cols = []
    keep = []
    for label in (label_a, label_b):
        sfx = f"_{label}"
        present = F.col("first_price" + sfx).isNotNull()
        if screen is not None:
            present = present & screen(sfx)
        keep.append(present)
        for name in STATS_COLUMNS:
            cols.append(F.when(present, F.col(name + sfx)).alias(name + sfx))
    out = sides.where(keep[0] | keep[1]).select("ticker", *cols)
    a, b = f"_{label_a}", f"_{label_b}"
    return out.select(
        "*",
        F.col("first_price" + a).isNotNull().alias(f"present_in_{label_a}"),
        F.col("first_price" + b).isNotNull().alias(f"present_in_{label_b}"),
        (F.col("return_pct" + b) - F.col("return_pct" + a)).alias("delta_return"),
        (F.coalesce(F.col("total_volume" + b), F.lit(0)) - F.coalesce(F.col("total_volume" + a), F.lit(0)))
        .cast("bigint").alias("delta_volume"),
        (F.coalesce(F.col("days_count" + b), F.lit(0)) - F.coalesce(F.col("days_count" + a), F.lit(0)))
        .cast("bigint").alias("delta_days"),
    )


def compare_periods(
    complete: DataFrame,
    period: Column,
    label_a,
    label_b,
    screen: ScreenFactory | None = None,
) -> DataFrame:
    """Per-ticker statistics of two periods side by side, with flags and deltas.

    ``period`` evaluates to a period label per row (for example the year of
    ``trade_date``).  ``screen(suffix)`` returns the screen condition over the
    suffixed statistics of one side; ``None`` compares unscreened.
    """
    check_labels(label_a, label_b)
    # rows outside both periods have a null period, whose groups match neither side
    labels = F.lit(label_a), F.lit(label_b)
    tagged = complete.withColumn("_period", F.when(period.isin(*labels), period))
    stats = ticker_stats(tagged, keys=("_period", "ticker")).where(F.col("_period").isNotNull())
    sides = stats.groupBy("ticker").agg(*[
        F.max(F.when(F.col("_period") == label, F.col(name))).alias(f"{name}_{label}")
        for label in (label_a, label_b) for name in STATS_COLUMNS
    ])
    return _finish(sides, str(label_a), str(label_b), screen)


def join_stats(
    stats_a: DataFrame,
    stats_b: DataFrame,
    label_a: str,
    label_b: str,
    screen: ScreenFactory | None = None,
) -> DataFrame:
    """The same comparison for two separately computed statistics tables.

    Each side is labelled, screened alone and then full-outer-joined on
    ticker; the join stays a sort-merge join on the ticker hash.
    """
    check_labels(label_a, label_b)

    def side(stats: DataFrame, label: str) -> DataFrame:
        return label_columns(stats.select("ticker", *STATS_COLUMNS), label)

    joined = side(stats_a, label_a).join(side(stats_b, label_b), "ticker", "full")
    return _finish(joined, label_a, label_b, screen)


def top_movers(comparison: DataFrame, label_a, label_b, n: int = 20) -> DataFrame:
    """The ``n`` tickers present in both periods whose return changed most."""
    movers = present_in_both(comparison, label_a, label_b).where(F.col("delta_return").isNotNull()).select(
        "ticker",
        f"return_pct_{label_a}",
        f"return_pct_{label_b}",
        "delta_return",
        F.abs("delta_return").alias("abs_delta"),
        f"total_volume_{label_a}",
        f"total_volume_{label_b}",
    )
    return top_n(movers, [F.col("abs_delta").desc(), F.col("ticker").asc()], n)


def label_columns(stats: DataFrame, label, key: str = "ticker") -> DataFrame:
    """Append ``_<label>`` to every column except the key."""
    return stats.select(key, *[F.col(c).alias(f"{c}_{label}") for c in stats.columns if c != key])


def present_in_both(comparison: DataFrame, label_a, label_b) -> DataFrame:
    """Tickers that passed the screen in both periods."""
    return comparison.where(F.col(f"present_in_{label_a}") & F.col(f"present_in_{label_b}"))
