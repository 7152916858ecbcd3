"""Readers for quote lines, bar files, price tables and stored watchlists.

Each reader returns a lazy DataFrame; filters and projections applied later
reach the Parquet scan (``PushedFilters`` / pruned ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def scan_raw_parquet(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw quote lines stored as the first Parquet column, whatever its name.

    Provenance comes from the scan metadata: the file path, the 1-based row
    position within the file and the file's modification time, so later
    steps can order rows as the file did.
    """
    df = spark.read.parquet(*([path] if isinstance(path, str) else path))
    first = df.columns[0]
    return df.select(
        F.col("`" + first.replace("`", "``") + "`").cast("string").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        (F.col("_metadata.row_index") + 1).alias("line_no"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
    )


def scan_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Latin-1 text files, one row per line.

    The text reader keeps the raw bytes, which are re-decoded as
    ISO-8859-1.  ``line_no`` is an increasing position within each file (not
    a dense line number), which is all ordering needs.
    """
    df = spark.read.text(path)
    return df.select(
        F.decode(F.col("value").cast("binary"), "ISO-8859-1").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
    )


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Delimited bars with a header, every column as text."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


WATCHLIST_DOCUMENT = T.StructType([T.StructField("tickers", T.ArrayType(T.StringType()))])


def read_watchlist_documents(spark: SparkSession, path: str) -> DataFrame:
    """Stored watchlist documents ``{"list_id": .., "tickers": [...]}``; no
    rows where none has been stored yet."""
    schema = T.StructType([
        T.StructField("list_id", T.LongType()),
        T.StructField("tickers", T.ArrayType(T.StringType())),
    ])
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
