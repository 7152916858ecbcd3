"""Deterministic rankings.

Every ranking is a total order: the measure (nulls last, in either
direction), then the ticker in binary string order.

* ``top_n`` plans as ``TakeOrderedAndProject``: each task keeps its best
  ``n`` rows, so only ``n x tasks`` rows reach the final merge.
* ``top_n_per_group`` is ``row_number() <= n`` over a window; Spark inserts a
  partial ``WindowGroupLimit`` before the shuffle, so a hot group sends at
  most ``n`` rows per map task.
* ``rank_all`` numbers every row without funnelling them through one task:
  a range-partitioned sort, a per-partition row index and a tiny table of
  partition offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import ensure_checkpoint_dir

LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def measure_order(measure: str = "return_pct", descending: bool = True, tie: str = "ticker") -> list[Column]:
    m = F.col(measure)
    first = m.desc_nulls_last() if descending else m.asc_nulls_last()
    return [first, F.col(tie).asc()]


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` 1..n."""
    limited = df.orderBy(*order).limit(n)
    return limited.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias(rank_col), "*"
    )


def top_n_per_group(
    df: DataFrame, group: list[str], order: list[Column], n: int | None, rank_col: str = "rank"
) -> DataFrame:
    """Rank rows within each group; keep ranks 1..n (all when ``n`` is None)."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
    if n is not None:
        ranked = ranked.where(F.col(rank_col) <= n)
    return ranked.select(*group, rank_col, *[c for c in df.columns if c not in group])


def rank_all(df: DataFrame, order: list[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number every row 1..n in ``order``, distributed.

    Rows are range-partitioned on the order and sorted within partitions;
    ``monotonically_increasing_id`` then carries (partition, index).  The
    sorted rows are checkpointed to the session's checkpoint directory so the
    numbering and the partition counts come from one materialisation, and the
    counts table (one row per partition, a proven bound) is broadcast.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    located = ordered.select(
        "*",
        F.shiftright("_rid", LOCAL_BITS).alias("_part"),
        (F.col("_rid") - F.shiftleft(F.shiftright("_rid", LOCAL_BITS), LOCAL_BITS)).alias("_local"),
    )
    counts = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    ranked = located.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_local") + 1).cast("bigint").alias(rank_col),
        *[F.col(c) for c in df.columns],
    )
    return ranked


def previous_value(df: DataFrame, group: list[str], order: list[str], value: str, out: str,
                   partitions: int | None = None) -> DataFrame:
    """``lag(value)`` within each group in ``order``, without a window that
    holds a whole group in one task.

    Rows are range-partitioned on ``group + order`` (so a hot group is split
    across partitions), numbered by partition and checkpointed once.  Within a
    partition the previous row comes from a window over (partition, group);
    the first row of a group in a partition takes the tail of the same group
    in the nearest earlier partition, from a carry table with at most one row
    per (partition, group).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group + order]
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    w = Window.partitionBy("_part", *group).orderBy(*order)
    local = ranged.withColumn(out, F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    tails = ranged.groupBy("_part", *group).agg(
        F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias("_tail")
    )
    carry = tails.select(
        "_part", *group,
        F.lag("_tail").over(Window.partitionBy(*group).orderBy("_part")).alias("_carry"),
    )
    joined = local.join(carry, ["_part", *group], "left")
    return joined.withColumn(
        out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(out))
    ).drop("_part", "_first", "_carry")
