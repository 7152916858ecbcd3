"""Per-ticker statistics over complete quote rows.

Rows are combined in two steps, so that no map task sorts its rows and none
holds a set of dates.  First, each 64-day block of a ticker in a source file
becomes one row: its trading days are the bits of one number, and its first and
last rows are found by a number made of day and line.  All of this has fixed
width, so Spark keeps it in hash maps.  Then the few rows of each ticker meet.

First and last follow the order ``(trade_date, loaded_at, file_name, line_no,
close_price)``; rows without provenance follow ``(trade_date, close_price)``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions import columns as C

STATS_COLUMNS = (
    "first_price",
    "last_price",
    "days_count",
    "total_trades",
    "total_volume",
    "return_pct",
)

SOURCE_FILE = ("loaded_at", "file_name")
COMPLETE_FLAG = "is_complete"


def _only_complete(df: DataFrame, value: Column) -> Column:
    """``value``, or null on rows that are flagged as not complete."""
    return F.when(F.col(COMPLETE_FLAG), value) if COMPLETE_FLAG in df.columns else value


def _grouped(df: DataFrame, keys, aggs: list[Column]) -> DataFrame:
    """``groupBy(keys).agg(aggs)``; on flagged rows, groups without any
    complete row are dropped after the aggregation."""
    if COMPLETE_FLAG not in df.columns:
        return df.groupBy(*keys).agg(*aggs)
    out = df.groupBy(*keys).agg(*aggs, F.max(F.col(COMPLETE_FLAG)).alias("_any_complete"))
    return out.where(F.col("_any_complete")).drop("_any_complete")


def _file_blocks(rows: DataFrame, keys: tuple[str, ...], by_file: bool = True) -> DataFrame:
    """One row per ``keys``, 64-day ``block`` and, with ``by_file``, source file.

    ``days`` has a bit for each trading day.  ``first_place`` and ``last_place``
    order the block's rows in their file, by day (the upper 6 bits) and line.
    """
    day = F.unix_date("trade_date")
    line = F.col("line_no") if "line_no" in rows.columns else (F.col("close_price") * 100).cast("bigint")
    place = F.shiftleft((day.bitwiseAND(63)).cast("bigint"), 57) + line
    only = partial(_only_complete, rows)
    files = [c for c in SOURCE_FILE if by_file and c in rows.columns]
    blocks = rows.withColumn("block", F.shiftright(day, 6)).groupBy(*keys, "block", *files).agg(
        F.bit_or(only(F.expr("shiftleft(1L, unix_date(trade_date) & 63)"))).alias("days"),
        F.min(only(place)).alias("first_place"),
        F.min_by("close_price", only(place)).alias("first_price"),
        F.max(only(place)).alias("last_place"),
        F.max_by("close_price", only(place)).alias("last_price"),
        *[F.sum(only(F.col(c).cast("decimal(20,0)"))).alias(c) for c in ("trades", "quantity") if c in rows.columns],
    )
    return blocks.where(F.col("days").isNotNull())


def _edge(blocks: DataFrame, edge: str) -> Column:
    """Order key and price of a block's first or last row in one file."""
    place = F.col(f"{edge}_place")
    files = [c for c in SOURCE_FILE if c in blocks.columns]
    return F.struct("block", F.shiftright(place, 57).alias("day"), *files, place.alias("place"), F.col(f"{edge}_price").alias("price"))


def with_return(stats: DataFrame) -> DataFrame:
    return stats.withColumn("return_pct", C.return_pct("first_price", "last_price"))


def first_last_price(complete: DataFrame, keys: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """Each ticker's first and last close in (date, source, price) order."""
    blocks = _file_blocks(complete, keys)
    edges = blocks.groupBy(*keys).agg(F.min(_edge(blocks, "first")).alias("first"), F.max(_edge(blocks, "last")).alias("last"))
    return edges.select(*keys, F.col("first.price").alias("first_price"), F.col("last.price").alias("last_price"))


def trading_days(complete: DataFrame, keys: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """Exact number of distinct trade dates per ticker."""
    blocks = _file_blocks(complete, keys, by_file=False)
    return blocks.groupBy(*keys).agg(F.sum(F.bit_count("days")).alias("days_count"))


def approx_trading_days(complete: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct trade dates per ticker.

    At ``rsd=0.02`` the sketch has 4,096 registers, fixed in size per ticker
    whatever its row count: within 5% for at least 99% of tickers at any day
    count (3 standard errors), and for the few hundred dates a ticker trades
    in a year or two HLL++ is in its linear-counting range, nearly exact.
    """
    date = _only_complete(complete, F.col("trade_date"))
    return _grouped(complete, ["ticker"], [F.approx_count_distinct(date, rsd).cast("bigint").alias("approx_days")])


def liquidity_totals(complete: DataFrame, keys: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """Sums of trades and quantity (shares); an all-null group sums to 0 and
    a sum beyond bigint is null."""
    return _grouped(complete, keys, [
        C.total(_only_complete(complete, F.col(c))).alias(f"total_{name}") for c, name in (("trades", "trades"), ("quantity", "volume"))
    ])


def ticker_stats(complete: DataFrame, keys: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """First and last close, distinct days, trade and volume totals, return.

    One shuffle by ``keys`` serves both later steps: blocks of several files
    are merged, so that a day delivered twice counts once, then all blocks.
    """
    blocks = _file_blocks(complete, keys).repartition(*keys)
    merged = blocks.groupBy(*keys, "block").agg(
        F.min(_edge(blocks, "first")).alias("first"), F.max(_edge(blocks, "last")).alias("last"),
        F.bit_or("days").alias("days"), F.sum("trades").alias("trades"), F.sum("quantity").alias("quantity"),
    )
    stats = merged.groupBy(*keys).agg(
        F.min("first").getField("price").alias("first_price"),
        F.max("last").getField("price").alias("last_price"),
        F.sum(F.bit_count("days")).alias("days_count"),
        C.whole_total(F.sum("trades")).alias("total_trades"),
        C.whole_total(F.sum("quantity")).alias("total_volume"),
    )
    return with_return(stats)


def ticker_returns(complete: DataFrame) -> DataFrame:
    return ticker_stats(complete).select("ticker", "return_pct")


def yearly_ticker_stats(complete: DataFrame) -> DataFrame:
    """Ticker statistics per (calendar year, ticker) in one aggregation."""
    with_year = complete.withColumn("year", F.year("trade_date"))
    return ticker_stats(with_year, keys=("year", "ticker")).select(
        "year", "ticker", *STATS_COLUMNS
    )


def monthly_ticker_stats(complete: DataFrame) -> DataFrame:
    """Ticker statistics per (calendar month ``yyyy-MM``, ticker) in one
    aggregation: the table behind monthly rankings."""
    with_month = complete.withColumn("month", F.date_format("trade_date", "yyyy-MM"))
    stats = ticker_stats(with_month, keys=("month", "ticker"))
    return stats.where(F.col("month").isNotNull()).select("month", "ticker", *STATS_COLUMNS)


def yearly_market_stats(complete: DataFrame) -> DataFrame:
    """Ticker statistics per (calendar year, market type, ticker) in one
    aggregation; a blank market type is its own group."""
    with_year = complete.withColumn("year", F.year("trade_date"))
    return ticker_stats(with_year, keys=("year", "market_type", "ticker")).select("year", "market_type", "ticker", *STATS_COLUMNS)
