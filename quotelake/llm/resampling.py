"""Draw documents that resemble a target text collection.

Words and word pairs are hashed into buckets.  A bucket's gain says how much
more frequent it is in the target than in the documents, and a document's
weight is the mean gain of its features.  Weights plus Gumbel noise, highest
first, are a draw without replacement in proportion to the weights.

The order comes from a distributed radix sort: one stable counting pass for
each digit of the key, from the least significant to the most.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.llm.infill import id_draw
from quotelake.llm.staging import staged

BUCKETS = 10_000
RUN_WORDS = 2
LEAST_WORDS = 20
DRAWN_PERCENT = 25
DIGIT_BITS = 12
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")  # in UTF-8: digits, lower-case ASCII letters and all beyond ASCII


def feature_buckets(text: str | None, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of each run of 1 to ``RUN_WORDS`` words."""
    words = WORD.findall((text or "").encode().translate(LOWER))
    runs = [list(map(crc32, words))]
    for k in range(1, RUN_WORDS):
        runs.append(list(map(crc32, words[k:], map(crc32, repeat(b" "), runs[-1]))))
    return len(words), np.fromiter(chain(*runs), np.int64) % buckets


def feature_counts(texts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``(bucket, n)``: features in each used bucket over all of ``texts(text)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(text.as_py(), buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(documents: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Thousandths of the log frequency ratio of each bucket, smoothed by one
    feature a bucket.  One number for each bucket comes to the driver."""
    both = feature_counts(documents, buckets).withColumn("target", F.lit(False)).union(feature_counts(target, buckets).withColumn("target", F.lit(True)))
    counts = np.zeros((2, buckets))
    for bucket, n, is_target in both.collect():
        counts[int(is_target), bucket] = n
    (s, t), (all_s, all_t) = counts, counts.sum(1)
    return np.floor(1000 * np.log((t + 1) * (all_s + buckets) / ((s + 1) * (all_t + buckets)))).astype(np.int64)


def radix_places(rows: DataFrame, keys: dict[str, int], parts: int) -> DataFrame:
    """``rows`` with ``place``, their position from 0 in the order of ``keys``.

    ``keys`` names columns of integers from 0 up to the given value, the most
    significant first.  In each pass, a partition numbers its rows within each
    digit; counts by digit and partition give every row its place in the next
    order, and rows move to the partition that holds this place.  ``parts`` is
    the number of partitions; each holds an equal share of the rows.
    """
    share = max(1, -(-rows.count() // parts))
    digits = [(name, low) for name, most in reversed(keys.items()) for low in range(0, max(1, most.bit_length()), DIGIT_BITS)]
    schema = T.StructType([*rows.schema, *(T.StructField(name, T.LongType()) for name in ("place", "part", "digit", "nth"))])
    placed = rows.withColumn("place", F.monotonically_increasing_id())
    by_part = Window.partitionBy("digit").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_digit = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)  # at most 2 ** DIGIT_BITS rows
    for name, low in digits:
        numbered = staged(placed.mapInArrow(_number_within_digits(name, low), schema), "radix-pass")
        counts = numbered.groupBy("digit", "part").agg(F.count("*").alias("n"))
        starts = counts.groupBy("digit").agg(F.sum("n").alias("n")).select("digit", F.coalesce(F.sum("n").over(by_digit), F.lit(0)).alias("start"))
        offsets = counts.select("digit", "part", F.coalesce(F.sum("n").over(by_part), F.lit(0)).alias("before")).join(starts, "digit")
        placed = numbered.join(offsets, ["digit", "part"]).select(*rows.columns, (F.col("start") + F.col("before") + F.col("nth")).alias("place"))
        placed = placed.repartitionById(parts, F.floor(F.col("place") / share).cast("int"))
    return placed


def _number_within_digits(key: str, low: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the partition, the digit of ``key`` from bit ``low`` on, and each
    row's number among the partition's rows of that digit, in their order."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(found) if (found := list(batches)) else None
        if not rows:
            return
        place = rows["place"].to_numpy()
        order = np.empty(len(place), np.int64)
        order[place - place.min()] = np.arange(len(place))  # a partition's places have no gap
        rows = rows.take(pa.array(order))
        digit = rows[key].to_numpy() >> low & (1 << DIGIT_BITS) - 1
        sizes = np.bincount(digit)
        sorted_rows = np.argsort(digit.astype(np.uint16), kind="stable")  # a counting sort for 16-bit numbers
        nth = np.empty(len(digit), np.int64)
        nth[sorted_rows] = np.arange(len(digit)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        part = np.full(len(digit), TaskContext.get().partitionId())
        for name, values in (("part", part), ("digit", digit), ("nth", nth)):
            rows = rows.append_column(name, pa.array(values, pa.int64()))
        yield from rows.combine_chunks().to_batches(max_chunksize=1 << 16)

    return number


def resample(documents: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, seed: int = 7, least_words: int = LEAST_WORDS) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every document.

    ``percent`` of the documents with ``least_words`` or more are drawn, those
    with the highest scores; ``rank`` counts them from 1 and is null for others.
    Equal scores go by ``doc_id``, null last; rows that repeat an id and a text
    have equal scores and take neighbouring ranks.  Null and empty texts have no
    features and weight 0.  Both tables need a column ``text``.
    """
    gains = bucket_gains(documents, target)

    @F.arrow_udf("words long, n_features long, weight long")
    def weigh(text: pa.Array) -> pa.Array:
        found = []
        for t in text:
            words, buckets = feature_buckets(t.as_py(), len(gains))
            found.append((words, len(buckets), int(gains[buckets].sum()) // max(1, len(buckets))))
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else ((), (), ()))], ["words", "n_features", "weight"])

    noise = F.floor(-1000 * F.log(-F.log((id_draw(F.col("doc_id"), seed, 1) + 0.5) / 4294967296.0)))
    scored = staged(documents.select("doc_id", weigh("text").alias("w")).select("doc_id", "w.*", (F.col("w.weight") + noise).alias("score")), "resample-scores")
    able = scored.where(F.col("words") >= least_words)
    n, least_id, most_id, low, high = able.agg(F.count("*"), F.min("doc_id"), F.max("doc_id"), F.min("score"), F.max("score")).first()
    others = scored.where(F.col("words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    if n:
        ids = (most_id or 0) - (least_id or 0) + 1
        keyed = able.withColumns({"score_key": high - F.col("score"), "id_key": F.coalesce(F.col("doc_id") - (least_id or 0), F.lit(ids)).cast("long")})
        placed = radix_places(keyed, {"score_key": high - low, "id_key": ids}, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        drawn = F.when(F.col("place") < n * percent // 100, F.col("place") + 1)
        others = others.union(placed.select(*scored.columns, drawn.alias("rank")))
    return others.drop("words")
