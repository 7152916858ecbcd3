"""Tables kept between the steps of a job, and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.session import work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the cluster's shared checkpoint folder and
    read back, so later steps neither recompute it nor depend on the
    executors that made it."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, always the same ones, or all of a
    smaller table.  Rows are taken by a hash of ``key``."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < int((1 << 30) * rows / total))


def excerpts(text: Column, pieces: int, chars: int) -> Column:
    """``text`` cut into parts of ``chars`` characters: all of them, or of a
    longer text ``pieces`` parts at even distances from start to end."""
    parts = F.ceil(F.length(text) / chars)
    taken = F.least(parts, F.lit(pieces))
    numbers = F.when(taken > 0, F.sequence(F.lit(0).cast("long"), taken - 1)).otherwise(F.array().cast("array<bigint>"))
    return F.transform(numbers, lambda i: F.substring(text, (F.floor(i * parts / taken) * chars + 1).cast("int"), F.lit(chars)))


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id's decimal text leaves ``fold`` modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
