"""Incremental jobs over landed quote files.

State lives in Parquet tables under a caller-given folder on shared storage.
Each batch writes what it adds to its own folder, ``batch=<n>``, and readers
merge the batches; no earlier row is ever rewritten.  A stop can only leave
the last folder incomplete, and the restart writes that folder again.  The
curated quotes are one table with a row per key instead: a batch rewrites the
months that it touches.

A landed file is ``(file_name, loaded_at)``.  Which files a batch holds is
written down before its rows are, so a restart repeats exactly that batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake import sinks
from quotelake.operators.parse import INGEST_COLUMNS, complete_quotes, split_valid_quotes
from quotelake.operators.stats import STATS_COLUMNS, with_return

FILE_KEY = ("file_name", "loaded_at")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def write_batch(rows: DataFrame, table: str, batch: int) -> None:
    """The rows that ``batch`` adds to ``table``; a repeated batch replaces its own."""
    rows.write.mode("overwrite").parquet(f"{table}/batch={batch}")


def finished_batches(spark: SparkSession, table: str) -> int:
    """How many batches are complete.  They are numbered from 0 and finish in
    order, so this is also the number of the next one."""
    jvm = spark.sparkContext._jvm
    markers = jvm.org.apache.hadoop.fs.Path(f"{table}/batch=*/_SUCCESS")
    fs = markers.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return len(fs.globStatus(markers) or [])


def of_files(rows: DataFrame, files: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose landed file is in ``files`` (``left_anti``: is not)."""
    files = files.select(*[F.col(c).alias(f"_{c}") for c in FILE_KEY])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FILE_KEY]
    return rows.join(files, same[0] & same[1], how)


def run_batches(spark: SparkSession, lines: DataFrame, root: str, table: str, prepare: Callable[[DataFrame], DataFrame],
                max_files_per_batch: int | None = None, publish: Callable[[], None] = lambda: None) -> None:
    """Add ``prepare(lines)`` of every landed file not yet in ``table``.

    All new files form one batch, or batches of ``max_files_per_batch``, the
    first loaded first.  ``publish`` runs before each batch and after the last.
    """
    listed = f"{root}/batch_files"
    while True:
        publish()
        batch = finished_batches(spark, table)
        if finished_batches(spark, listed) == batch:  # otherwise a stop left this batch listed but not written
            new = lines.select(*FILE_KEY).distinct()
            if batch:
                new = of_files(new, spark.read.parquet(listed), "left_anti")
            if max_files_per_batch:
                new = new.orderBy("loaded_at", "file_name").limit(max_files_per_batch)
            new = new.persist()
            if not new.isEmpty():
                write_batch(new, listed, batch)
            new.unpersist()
            if finished_batches(spark, listed) == batch:
                return
        write_batch(prepare(of_files(lines, spark.read.parquet(f"{listed}/batch={batch}"))), table, batch)


# ------------------------------------------------------------ ingest quotes

def ingest_quote_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(typed, quarantine)``: valid quote rows with ``trade_year`` and the
    rejected rows with a reason."""
    typed, quarantine = split_valid_quotes(lines)
    return typed.select(*INGEST_COLUMNS), quarantine


def run_ingest_quote_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Typed table partitioned by ``trade_year`` plus the quarantine; a rerun
    replaces both, never appends."""
    typed, quarantine = ingest_quote_lines(lines)
    typed.write.mode("overwrite").partitionBy("trade_year").parquet(f"{out_dir}/quotes")
    sinks.write_parquet(quarantine, f"{out_dir}/quarantine")
    return lines.sparkSession.read.parquet(f"{out_dir}/quotes").select(*INGEST_COLUMNS)


# -------------------------------------------------------- curated upserts

CURATED_COLUMNS = (
    "ticker", "market_type", "trade_date", "bdi_code", "open_price", "high_price", "low_price",
    "close_price", "trades", "quantity", "turnover", "file_name", "line_no", "loaded_at",
)
CURATED_KEY = ("ticker", "market_type", "trade_date")


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per (ticker, market, day): the one largest by (loaded_at,
    file_name, line_no).  ``max_by`` aggregates partially, so a hot key
    sends one row per map task."""
    body = F.struct(*[F.col(c) for c in CURATED_COLUMNS if c not in CURATED_KEY])
    key = F.struct("loaded_at", "file_name", "line_no")
    extra = [c for c in rows.columns if c not in CURATED_COLUMNS]
    kept = rows.groupBy(*CURATED_KEY, *extra).agg(F.max_by(body, key).alias("r"))
    return kept.select(*CURATED_KEY, *extra, "r.*").select(*CURATED_COLUMNS, *extra)


def merge_quote_corrections(lines: DataFrame) -> DataFrame:
    """The curated table as a single rule over the whole input."""
    typed, _ = split_valid_quotes(lines)
    return latest_per_key(typed.select(*CURATED_COLUMNS))


def run_merge_quote_corrections(spark: SparkSession, lines: DataFrame, root: str,
                                max_files_per_batch: int | None = None) -> DataFrame:
    """Upsert the landed files not yet merged into ``<root>/curated``, a table
    by trade month with one row per (ticker, market, day).

    A batch first writes its months anew to ``<root>/upserts``, then replaces
    them in the table.  A stop between the two loses nothing: the restart
    replaces the months again from there.
    """
    curated, upserts, published = (f"{root}/{name}" for name in ("curated", "upserts", "published"))

    def upsert(rows: DataFrame) -> DataFrame:
        month = F.date_format("trade_date", "yyyyMM").cast("int")
        new = merge_quote_corrections(rows).withColumn("trade_month", month)
        if not finished_batches(spark, published):
            return new
        touched = [r.trade_month for r in new.select("trade_month").distinct().collect()]  # calendar months
        stored = spark.read.parquet(curated).where(F.col("trade_month").isin(touched))
        return latest_per_key(stored.unionByName(new))

    def publish() -> None:
        for batch in range(finished_batches(spark, published), finished_batches(spark, upserts)):
            months = spark.read.parquet(f"{upserts}/batch={batch}")
            writer = months.hint("rebalance", "trade_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("trade_month").parquet(curated)
            write_batch(months.groupBy("trade_month").count(), published, batch)

    run_batches(spark, lines, root, upserts, upsert, max_files_per_batch, publish)
    if not finished_batches(spark, published):
        return merge_quote_corrections(lines)
    return spark.read.parquet(curated).select(*CURATED_COLUMNS)


QUOTED_VALUES = ("open_price", "high_price", "low_price", "close_price", "trades", "quantity", "turnover")


def quote_history(lines: DataFrame) -> DataFrame:
    """Every version of each daily quote with the time it was valid.

    A load that changes a quoted value opens a version; a repeated delivery
    does not.  A key's window holds one row per load of that day.
    """
    typed, _ = split_valid_quotes(lines)
    values = F.struct(*QUOTED_VALUES)
    loads = typed.groupBy(*CURATED_KEY, "loaded_at").agg(F.max_by(values, F.struct("file_name", "line_no")).alias("v"))
    by_load = Window.partitionBy(*CURATED_KEY).orderBy("loaded_at")
    opened = loads.withColumn("before", F.lag("v").over(by_load)).where(~F.col("v").eqNullSafe(F.col("before")))
    return opened.select(
        *CURATED_KEY, F.row_number().over(by_load).cast("bigint").alias("version"), "v.*",
        F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(by_load).alias("valid_to"),
    )


# ------------------------------------------------- incremental ticker stats

def ticker_partials(complete: DataFrame) -> DataFrame:
    """Mergeable state per (trade month, ticker): first and last order keys,
    the trading days of the month as a 31-bit mask, and the two sums.

    Masks merge with a bitwise OR, so distinct days stay exact across
    batches.
    """
    key = F.struct("trade_date", "loaded_at", "file_name", "line_no", "close_price")
    day_bit = F.expr("shiftleft(1, dayofmonth(trade_date) - 1)")
    return complete.groupBy(F.date_format("trade_date", "yyyy-MM").alias("month"), "ticker").agg(
        F.min(key).alias("first_key"),
        F.max(key).alias("last_key"),
        F.bit_or(day_bit).alias("day_mask"),
        F.try_sum("trades").alias("sum_trades"),
        F.try_sum("quantity").alias("sum_quantity"),
        F.count("trades").alias("n_trades"),
        F.count("quantity").alias("n_quantity"),
    )


def _merged_total(sum_col: str, n_col: str) -> Column:
    """Sum of partial sums: 0 with no values, null if any part (or the whole)
    overflowed bigint."""
    overflowed = F.max(F.when((F.col(n_col) > 0) & F.col(sum_col).isNull(), F.lit(1)).otherwise(F.lit(0))) == 1
    return F.when(F.sum(n_col) == 0, F.lit(None).cast("bigint")).when(overflowed, F.lit(None).cast("bigint")).otherwise(
        F.try_sum(sum_col)
    )


def merge_partials(rows: DataFrame) -> DataFrame:
    """One state per (trade month, ticker) from those of several batches."""
    return rows.groupBy("month", "ticker").agg(
        F.min("first_key").alias("first_key"),
        F.max("last_key").alias("last_key"),
        F.bit_or("day_mask").alias("day_mask"),
        _merged_total("sum_trades", "n_trades").alias("sum_trades"),
        _merged_total("sum_quantity", "n_quantity").alias("sum_quantity"),
        F.sum("n_trades").alias("n_trades"),
        F.sum("n_quantity").alias("n_quantity"),
    )


def stats_from_partials(state: DataFrame) -> DataFrame:
    """Ticker statistics from the monthly state (one row per ticker-month)."""
    per_ticker = state.groupBy("ticker").agg(
        F.min("first_key").alias("first_key"),
        F.max("last_key").alias("last_key"),
        F.sum(F.bit_count("day_mask")).alias("days"),
        _merged_total("sum_trades", "n_trades").alias("sum_trades"),
        _merged_total("sum_quantity", "n_quantity").alias("sum_quantity"),
        F.sum("n_trades").alias("n_trades"),
        F.sum("n_quantity").alias("n_quantity"),
    )

    def total(sum_col: str, n_col: str) -> Column:
        return F.when(F.col(n_col) == 0, F.lit(0)).otherwise(F.col(sum_col)).cast("bigint")

    stats = per_ticker.select(
        "ticker",
        F.col("first_key.close_price").alias("first_price"),
        F.col("last_key.close_price").alias("last_price"),
        F.col("days").cast("bigint").alias("days_count"),
        total("sum_trades", "n_trades").alias("total_trades"),
        total("sum_quantity", "n_quantity").alias("total_volume"),
    )
    return with_return(stats).select("ticker", *STATS_COLUMNS)


def run_incremental_ticker_stats(spark: SparkSession, lines: DataFrame, root: str,
                                 max_files_per_batch: int | None = None) -> DataFrame:
    """Add the landed files not yet counted to ``<root>/ticker_state`` and
    return the maintained statistics, equal to ``ticker_stats`` over all files
    applied so far."""
    table = f"{root}/ticker_state"

    def partials(rows: DataFrame) -> DataFrame:
        return ticker_partials(complete_quotes(rows))

    run_batches(spark, lines, root, table, partials, max_files_per_batch)
    state = spark.read.parquet(table) if path_exists(spark, table) else partials(lines)
    return stats_from_partials(merge_partials(state))
