"""Writers for tables and reports.

Every writer replaces its target.  Results that are bounded by a top-N are
written as a single ordered file; whole tables are written in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions import columns as C


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Parquet, replacing the target; partitions overwrite dynamically when
    ``partition_by`` is given."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def dates_as_text(df: DataFrame) -> DataFrame:
    """Every date or timestamp column as ``yyyyMMdd`` text."""
    return df.select(*[
        C.format_date(f.name).alias(f.name)
        if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))
        else F.col(f.name)
        for f in df.schema.fields
    ])


def write_parquet_text_dates(df: DataFrame, path: str) -> None:
    write_parquet(dates_as_text(df), path)


def write_csv_report(df: DataFrame, path: str, *order_by: str, single_file: bool = True) -> None:
    """CSV with a header, in the order of ``order_by`` (default: rank).

    ``single_file`` is for bounded results (top-N); a table that grows with
    its input is written range-partitioned, so part files are in order.
    """
    out = df.orderBy(*(order_by or ("rank",)))
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_text_reports(reports: DataFrame, path: str) -> None:
    """Prompts, and summaries where present, as UTF-8 text in the order of
    ``report_id``, plus every column as JSON lines under ``json/``."""
    ordered = reports.orderBy("report_id")
    ordered.select("prompt").write.mode("overwrite").text(f"{path}/prompt")
    ordered.where("summary IS NOT NULL").select("summary").write.mode("overwrite").text(f"{path}/summary")
    reports.write.mode("overwrite").json(f"{path}/json")
