"""Corrected quotes published for others: yearly record files, and the closes of
all price sources side by side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake import sinks
from quotelake.functions import columns as C
from quotelake.functions.layout import HEADER_RECORD, RECORD_WIDTH, TRAILER_RECORD
from quotelake.operators.parse import parse_quotes, valid_lines
from quotelake.operators.ranking import rank_all
from quotelake.sources.tables import scan_raw_parquet, scan_text

QUOTE_KEY = ("trade_date", "ticker", "market_type")
ORIGIN = "XCHGQUOT"
SOURCES = ("quotes", "bars", "snapshots", "archives")  # a tie goes to the first


def corrected_records(lines: DataFrame) -> DataFrame:
    """The last delivered record of each ticker, market and day, as text."""
    keyed = parse_quotes(valid_lines(lines).withColumn("file_name", F.struct("file_name", F.substring("line", 1, RECORD_WIDTH).alias("record"))))
    latest = F.max(F.struct("loaded_at", "file_name.file_name", "line_no", "file_name.record")).alias("latest")
    return keyed.groupBy(*QUOTE_KEY).agg(latest).select(*QUOTE_KEY, "latest.record", "latest.loaded_at")


def yearly_quote_files(lines: DataFrame) -> DataFrame:
    """``(year, line_no, line)``: one quote file per trade year, made of the
    corrected records between a header and a trailer that counts the lines."""
    ranked = rank_all(corrected_records(lines).withColumn("year", F.year("trade_date")), [F.col(c).asc() for c in QUOTE_KEY])
    years = ranked.groupBy("year").agg(F.min("rank").alias("first"), F.count("*").alias("n"), F.max("loaded_at").alias("loaded_at"))

    def edge(record_type: str, line_no: Column, more: Column) -> DataFrame:
        tag = F.rpad(F.concat(F.lit("A"), F.col("year").cast("string")), 13, " ")
        text = F.concat(F.lit(record_type), tag, F.lit(ORIGIN), F.date_format("loaded_at", C.DATE_PATTERN), more)
        return years.select("year", line_no.alias("line_no"), F.rpad(text, RECORD_WIDTH, " ").alias("line"))

    size = F.col("n") + 2
    records = ranked.join(F.broadcast(years.select("year", "first")), "year")  # one row per year
    records = records.select("year", (F.col("rank") - F.col("first") + 2).alias("line_no"), F.col("record").alias("line"))
    header = edge(HEADER_RECORD, F.lit(1).cast("bigint"), F.lit(""))
    return header.union(records).union(edge(TRAILER_RECORD, size, F.lpad(size.cast("string"), 11, "0")))


def run_yearly_quote_files(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write each file as Latin-1 text and as single-column Parquet, under
    ``text/year=<year>`` and ``parquet/year=<year>``, and check both.

    The parts of a folder hold the lines in order.  A file whose lines differ
    in number from its trailer fails the job.
    """
    spark = lines.sparkSession
    files = yearly_quote_files(lines).persist()
    ordered = files.repartitionByRange("year", "line_no").sortWithinPartitions("year", "line_no").select("line", "year")
    plain = {"encoding": "ISO-8859-1", "sep": "\x01", "quote": "", "escape": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    ordered.write.mode("overwrite").partitionBy("year").options(**plain).csv(f"{out_dir}/text")
    sinks.write_parquet(ordered, f"{out_dir}/parquet", ["year"])
    for stored in (scan_text(spark, f"{out_dir}/text"), scan_raw_parquet(spark, f"{out_dir}/parquet")):
        year = F.regexp_extract("file_name", r"year=(\d+)", 1)
        stated = F.max(F.when(F.col("line").startswith(TRAILER_RECORD), F.substring("line", 32, 11).cast("bigint")))
        wrong = stored.groupBy(year.alias("year")).agg(F.count("*").alias("n"), stated.alias("stated")).where("NOT n <=> stated").collect()
        if wrong:
            raise ValueError(f"stored quote files differ from their trailers: {wrong}")
    return files


def reconcile_closes(closes: DataFrame) -> DataFrame:
    """Lowest and highest close of every ticker and day over all sources.

    ``closes(source, ticker, trade_date, close)`` may repeat rows.  Tickers are
    compared in upper case without white space; rows without a ticker, a date
    or a finite positive close do not count.
    """
    place = F.array_position(F.array(*map(F.lit, SOURCES)), F.col("source")).cast("int")
    usable = closes.select(F.upper(C.remove_whitespace("ticker")).alias("ticker"), "trade_date", "close", place.alias("place")).where(
        "ticker != '' AND trade_date IS NOT NULL AND close > 0 AND close < double('infinity')"
    )
    found = usable.groupBy("ticker", "trade_date").agg(
        F.bit_count(F.bit_or(F.expr("shiftleft(1, place)"))).cast("bigint").alias("n_sources"),
        F.min(F.struct("close", "place")).alias("low"), F.max(F.struct("close", (-F.col("place")).alias("place"))).alias("high"),
    )
    name = F.array(*map(F.lit, SOURCES))
    low, high = F.col("low.close"), F.col("high.close")
    return found.select(
        "ticker", "trade_date", "n_sources", low.alias("low_close"), F.element_at(name, F.col("low.place")).alias("low_source"),
        high.alias("high_close"), F.element_at(name, -F.col("high.place")).alias("high_source"), ((high - low) / low * 100).alias("spread_pct"),
    )


def run_reconcile_closes(closes: DataFrame, out_dir: str) -> DataFrame:
    """The reconciled table with dates as text in ``closes``, and the days on
    which sources disagree in ``disagreements``, widest spread first."""
    found = reconcile_closes(closes).persist()
    sinks.write_parquet_text_dates(found, f"{out_dir}/closes")
    sinks.write_csv_report(found.where("spread_pct > 0").withColumn("order", -F.col("spread_pct")), f"{out_dir}/disagreements", "order", "ticker", "trade_date", single_file=False)
    return found
