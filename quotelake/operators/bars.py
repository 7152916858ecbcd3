"""Returns over daily bars.

Bars are ``(data, bdi, ticker, abertura, maxima, minima, preco_fechamento,
volume)``.  Start and end prices come from ``min_by``/``max_by`` over one number
made of date and close, so no task sorts its bars; the
cross-year return is one aggregation with year-conditional keys rather than
two aggregations and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions import columns as C
from quotelake.operators.ranking import measure_order, top_n

CLOSE = "preco_fechamento"


def usable_bars(bars: DataFrame) -> DataFrame:
    """Bars with a ticker, a date and a close."""
    return bars.where(F.col("ticker").isNotNull() & F.col("data").isNotNull() & F.col(CLOSE).isNotNull())


def rounded_returns(bars: DataFrame) -> DataFrame:
    """Per ticker: start close, end close and the return rounded to 2 places."""
    key = C.order_number("data", CLOSE)
    stats = usable_bars(bars).groupBy("ticker").agg(
        F.min_by(CLOSE, key).alias("preco_inicio"),
        F.max_by(CLOSE, key).alias("preco_fim"),
    )
    return stats.withColumn(
        "rendimento_percent", C.round_return(C.return_pct("preco_inicio", "preco_fim"))
    )


def top_returns(bars: DataFrame, n: int = 10) -> DataFrame:
    return top_n(rounded_returns(bars), measure_order("rendimento_percent", True), n)


def bottom_returns(bars: DataFrame, n: int = 10) -> DataFrame:
    return top_n(rounded_returns(bars), measure_order("rendimento_percent", False), n)


def _year_bars(bars: DataFrame, year: int) -> DataFrame:
    return bars.where(F.col("ticker").isNotNull() & (F.year("data") == year))


def period_maxima(bars: DataFrame, year: int = 2023) -> DataFrame:
    """Latest date and highest close of the year, each taken independently."""
    return _year_bars(bars, year).groupBy("ticker").agg(
        F.max("data").alias(f"data_{year}"), F.max(CLOSE).alias(f"preco_{year}")
    )


def period_minima(bars: DataFrame, year: int = 2024) -> DataFrame:
    """Earliest date and lowest close of the year, each taken independently."""
    return _year_bars(bars, year).groupBy("ticker").agg(
        F.min("data").alias(f"data_{year}"), F.min(CLOSE).alias(f"preco_{year}")
    )


def cross_period_return(bars: DataFrame, year_a: int = 2023, year_b: int = 2024, as_coded: bool = False) -> DataFrame:
    """Return from the end of ``year_a`` to the start of ``year_b``.

    Default: last close of ``year_a`` (bar largest by date, close) to first
    close of ``year_b``.  ``as_coded``: highest close of ``year_a`` to lowest
    close of ``year_b``, with the latest and earliest dates taken separately.
    Only tickers with bars in both years appear.
    """
    a, b = F.year("data") == year_a, F.year("data") == year_b
    if as_coded:
        src = bars.where(F.col("ticker").isNotNull() & (a | b))
        aggs = [
            F.max(F.when(a, F.col("data"))).alias(f"data_{year_a}"),
            F.max(F.when(a, F.col(CLOSE))).alias(f"preco_{year_a}"),
            F.min(F.when(b, F.col("data"))).alias(f"data_{year_b}"),
            F.min(F.when(b, F.col(CLOSE))).alias(f"preco_{year_b}"),
        ]
    else:
        src = usable_bars(bars).where(a | b)
        key = C.order_number("data", CLOSE)
        aggs = [
            F.max(F.when(a, F.col("data"))).alias(f"data_{year_a}"),
            F.max_by(CLOSE, F.when(a, key)).alias(f"preco_{year_a}"),
            F.min(F.when(b, F.col("data"))).alias(f"data_{year_b}"),
            F.min_by(CLOSE, F.when(b, key)).alias(f"preco_{year_b}"),
        ]
    joined = src.groupBy("ticker").agg(*aggs).where(
        F.col(f"data_{year_a}").isNotNull() & F.col(f"data_{year_b}").isNotNull()
    )
    return joined.withColumn(
        "rendimento_percent", C.return_pct(f"preco_{year_a}", f"preco_{year_b}")
    )


def rank_cross_period(cross: DataFrame, n: int = 10, direction: str = "desc") -> DataFrame:
    """Best (``'desc'``) or worst (any other direction) ``n`` cross-year returns."""
    return top_n(cross, measure_order("rendimento_percent", direction == "desc"), n)
