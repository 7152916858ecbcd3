"""Text quality from compression.

A text that compresses better with a dictionary built from good texts than
with one built from bad texts is probably good.  Texts are compressed in pieces,
since a long text soon compresses by its own earlier words.  The size
difference per byte, calibrated by isotonic regression, is the score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.staging import bounded_sample, excerpts, staged

LEVEL = 3
DICTIONARY_BYTES = 112 << 10
PIECE_BYTES = 4096
TAUGHT_PIECES = 5  # that one text gives to a dictionary, from all over it


class QualityModel(NamedTuple):
    """``calibration`` is None where the labels had one class only: every
    score is then ``prior``, the share of good texts (0.5 without labels)."""

    bad: bytes
    good: bytes
    prior: float
    calibration: IsotonicRegressionModel | None = None


def build_dictionary(texts: list[str], size: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary; the texts themselves where they are too few or
    too short to train one."""
    samples = [t.encode("utf-8", "replace") for t in texts]
    try:
        return zstandard.train_dictionary(size, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-size:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if not dictionary:
        return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
    prepared = zstandard.ZstdCompressionDict(dictionary)
    prepared.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=prepared, write_content_size=False, write_dict_id=False)


def size_difference(texts: list[str | None], bad: bytes, good: bytes) -> np.ndarray:
    """Bytes that the good dictionary saves over the bad one, per byte of text."""
    with_bad, with_good = _compressor(bad), _compressor(good)
    out = np.zeros(len(texts))
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        pieces = [data[k : k + PIECE_BYTES] for k in range(0, max(len(data), 1), PIECE_BYTES)]
        out[i] = sum(len(with_bad.compress(p)) - len(with_good.compress(p)) for p in pieces) / (len(data) + 1)
    return out


def _difference(text: Column, bad: bytes, good: bytes) -> Column:
    @F.arrow_udf("double")
    def difference(text: pa.Array) -> pa.Array:
        return pa.array(size_difference(text.to_pylist(), bad, good))

    return difference(text)


def fit_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = 9_000) -> QualityModel:
    """Learn from up to about ``sample_rows`` of ``labels(doc_id, quality)``.

    Two thirds of the sampled texts make the dictionaries, the others
    calibrate.  Labels other than 0 and 1 and null texts are left out.  A
    repeated text or label counts each time.
    """
    labels = labels.select("doc_id", F.col("quality").alias("label")).where("label IN (0, 1)")
    sample = F.broadcast(bounded_sample(labels, F.col("doc_id"), sample_rows))
    rows = staged(
        documents.select("doc_id", "text").where("text IS NOT NULL").join(sample, "doc_id")
        .select("text", F.col("label").cast("double").alias("label"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("calibrates")),
        "quality-sample",
    )
    # in hashed order: training picks poor material from texts sorted by their words
    pieces = rows.where("NOT calibrates").select("label", F.explode(excerpts(F.col("text"), TAUGHT_PIECES, PIECE_BYTES)).alias("text"))
    taught = pieces.orderBy(F.xxhash64("text"), "text").toArrow().to_pydict()
    texts = {y: [t for t, label in zip(taught["text"], taught["label"]) if label == y] for y in (0.0, 1.0)}
    bad, good = build_dictionary(texts[0.0]), build_dictionary(texts[1.0])
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    prior = counts.get(1.0, 0) / sum(counts.values()) if counts else 0.5
    if len(counts) < 2 or not texts[0.0] or not texts[1.0]:
        return QualityModel(bad, good, prior)
    measured = staged(rows.where("calibrates").select(_difference(F.col("text"), bad, good).alias("difference"), "label"), "quality-calibration")
    if measured.select("label").distinct().count() < 2:
        return QualityModel(bad, good, prior)
    return QualityModel(bad, good, prior, IsotonicRegression(featuresCol="difference").fit(measured))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``(row, score)``: every input row as a struct with its score, 0 to 1.

    The whole text is compressed; null counts as empty.
    """
    row = F.struct("*").alias("row")
    if model.calibration is None:
        return documents.select(row, F.lit(model.prior).alias("score"))
    measured = documents.select(row, _difference(documents["text"], model.bad, model.good).alias("difference"))
    return model.calibration.transform(measured).select("row", F.col("prediction").alias("score"))
