"""Structured Streaming versions of the ingest and maintenance jobs.

Sources are Parquet file streams over a landing path (a folder, or a glob
matching landed files); Spark's file source records in its checkpoint which
files each micro-batch read, so a restart neither repeats nor skips a file.

* ``stream_quote_ingest`` uses the file sink, which is exactly-once through
  its own commit log; valid rows and the quarantine are two queries on one
  source, each with its own checkpoint.
* ``stream_ticker_stats`` keeps state in Spark's state store per (trade
  month, ticker) - ``min``/``max`` order keys, a bit mask of trading days and
  sums - and writes each micro-batch's updated rows as absolute values.
* ``stream_file_reconciliation`` and ``stream_watchlist_updates`` write what
  each micro-batch adds: line facts that merge, and requests.  A late
  watchlist request takes its place by ``requested_at``, because the lists
  follow from the ordered request log.

Each micro-batch has its own folder, so a repeated one replaces only itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.operators.parse import complete_quotes, split_valid_quotes
from quotelake.operators.quality import file_line_facts, merge_line_facts, reconcile
from quotelake.operators.stats import ticker_stats
from quotelake.operators.watchlist import apply_requests
from quotelake.plans.incremental import path_exists, stats_from_partials, ticker_partials, write_batch

QUOTE_LINE_SCHEMA = T.StructType([
    T.StructField("line", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("list_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

STREAM_INGEST_COLUMNS = (
    "ticker", "trade_date", "trade_year", "market_type", "close_price", "trades", "quantity",
    "file_name", "line_no", "loaded_at",
)


def read_landed(spark: SparkSession, landing: str, schema: T.StructType = QUOTE_LINE_SCHEMA,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of landed Parquet files (folder or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_quote_ingest(spark: SparkSession, landing: str, root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid quote rows to ``<root>/quotes`` (partitioned by trade_year) and
    rejected rows to ``<root>/quarantine``; returns the typed table."""
    lines = read_landed(spark, landing, max_files_per_trigger=max_files_per_trigger)
    typed, quarantine = split_valid_quotes(lines)
    q1 = (
        typed.select(*STREAM_INGEST_COLUMNS).writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoints/quotes")
        .partitionBy("trade_year").trigger(availableNow=True).start(f"{root}/quotes")
    )
    q2 = (
        quarantine.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoints/quarantine")
        .trigger(availableNow=True).start(f"{root}/quarantine")
    )
    _run(q1)
    _run(q2)
    schema = typed.select(*STREAM_INGEST_COLUMNS).schema
    return spark.read.schema(schema).parquet(f"{root}/quotes").select(*STREAM_INGEST_COLUMNS)


def _latest_batch(rows: DataFrame) -> DataFrame:
    """Keep, per (month, ticker), the row written by the latest micro-batch."""
    others = [c for c in rows.columns if c not in ("month", "ticker")]
    return rows.groupBy("month", "ticker").agg(
        F.max_by(F.struct(*others), F.col("batch")).alias("r")
    ).select("month", "ticker", "r.*")


def stream_ticker_stats(spark: SparkSession, landing: str, root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-ticker statistics kept current as quote lines stream in.

    The state store holds one small row per (trade month, ticker): first and
    last order keys, the month's trading days as a bit mask and the sums.
    The latest micro-batch that updated a month and ticker holds its state.
    """
    lines = read_landed(spark, landing, max_files_per_trigger=max_files_per_trigger)
    state = ticker_partials(complete_quotes(lines))
    table = f"{root}/ticker_months"

    q = (
        state.writeStream.outputMode("update").foreachBatch(lambda rows, batch: write_batch(rows, table, batch))
        .option("checkpointLocation", f"{root}/_checkpoints/ticker_months")
        .trigger(availableNow=True).start()
    )
    _run(q)
    if not path_exists(spark, table):
        return ticker_stats(complete_quotes(spark.createDataFrame([], QUOTE_LINE_SCHEMA)))
    return stats_from_partials(_latest_batch(spark.read.parquet(table)))


def stream_file_reconciliation(spark: SparkSession, landing: str, root: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Trailer counts against stored records, kept current per landed file."""
    lines = read_landed(spark, landing, max_files_per_trigger=max_files_per_trigger)
    table = f"{root}/line_facts"

    q = (
        lines.writeStream.foreachBatch(lambda rows, batch: write_batch(file_line_facts(rows), table, batch))
        .option("checkpointLocation", f"{root}/_checkpoints/line_facts")
        .trigger(availableNow=True).start()
    )
    _run(q)
    if not path_exists(spark, table):
        empty = file_line_facts(spark.createDataFrame([], QUOTE_LINE_SCHEMA))
        return reconcile(empty)
    return reconcile(merge_line_facts(spark.read.parquet(table).drop("batch")))


def stream_watchlist_updates(spark: SparkSession, lists: DataFrame, landing: str, root: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Watchlists kept current as requests stream in; returns every list.

    Each micro-batch adds its requests to a log.  The lists follow from their
    stored version and the whole log in time order; a request sent again
    counts once.
    """
    requests = read_landed(spark, landing, REQUEST_SCHEMA, max_files_per_trigger)
    log = f"{root}/request_log"
    q = (
        requests.writeStream.foreachBatch(lambda rows, batch: write_batch(rows, log, batch))
        .option("checkpointLocation", f"{root}/_checkpoints/request_log")
        .trigger(availableNow=True).start()
    )
    _run(q)
    logged = spark.read.parquet(log).drop("batch") if path_exists(spark, log) else spark.createDataFrame([], REQUEST_SCHEMA)
    current, _ = apply_requests(lists, logged)
    return current


def file_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    The file source treats a plain path as a folder; streaming one landed
    Parquet file (or a folder of them) works through a glob.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
