"""Raw quote lines from every source form, in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.sources.archives import scan_zip_lines
from quotelake.sources.tables import scan_raw_parquet, scan_text

LINE_COLUMNS = ("source", "position", "loaded_at", "line")


def archived_lines(archives: DataFrame) -> DataFrame:
    """Lines of archived text members in the shape of landed quote lines: the
    archive is the file, its modification time the load time."""
    times = archives.groupBy(F.col("path").alias("archive")).agg(F.max("modificationTime").alias("loaded_at"))
    return scan_zip_lines(archives).join(times, "archive").select(
        "line", F.col("archive").alias("file_name"), "member", "line_no", "loaded_at"
    )


def scan_lines(quote_lines: DataFrame, archives: DataFrame) -> DataFrame:
    """Landed quote lines and the lines of archived text members.

    Stored lines keep their file name and line number (and any trailing
    CR); archived lines are named ``archive!member`` and take the archive's
    modification time as their load time.
    """
    stored = quote_lines.select(
        F.col("file_name").alias("source"),
        F.col("line_no").alias("position"),
        "loaded_at",
        "line",
    )
    zipped = archived_lines(archives).select(
        F.concat(F.col("file_name"), F.lit("!"), F.col("member")).alias("source"),
        F.col("line_no").alias("position"),
        "loaded_at",
        "line",
    )
    return stored.unionByName(zipped)


def read_archive_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Archive files as ``(path, modificationTime, length, content)``, the
    shape of a landed archive table (Spark's ``binaryFile`` source)."""
    return spark.read.format("binaryFile").load(paths).select("path", "modificationTime", "length", "content")


def read_quote_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Raw quote lines from files picked by suffix, case ignored: ``.parquet``
    (first column), ``.zip`` (first text member) and anything else as
    Latin-1 text.  Columns: ``line, file_name, line_no, loaded_at``.  A
    missing path fails the read."""
    groups: dict[str, list[str]] = {"parquet": [], "zip": [], "text": []}
    for p in paths:
        low = p.lower()
        groups["parquet" if low.endswith(".parquet") else "zip" if low.endswith(".zip") else "text"].append(p)
    parts = []
    if groups["parquet"]:
        parts.append(scan_raw_parquet(spark, groups["parquet"]))
    if groups["zip"]:
        archives = read_archive_files(spark, groups["zip"])
        times = archives.select(F.col("path").alias("archive"), F.col("modificationTime").alias("loaded_at"))
        parts.append(
            scan_zip_lines(archives).join(times, "archive").select(
                "line",
                F.concat(F.col("archive"), F.lit("!"), F.col("member")).alias("file_name"),
                "line_no",
                "loaded_at",
            )
        )
    if groups["text"]:
        parts.append(scan_text(spark, groups["text"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
