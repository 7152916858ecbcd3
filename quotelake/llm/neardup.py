"""Near-duplicate documents by weighted MinHash (BagMinHash).

A document is a bag of five-word shingles.  Each shingle draws points from
Poisson processes over dyadic weight ranges, and keeps those below its count;
a signature holds each register's earliest point.  Two signatures agree in a
register with a probability equal to the bags' weighted Jaccard similarity.
Bands of registers gather similar documents into families, and within a
family the exact similarity of all documents decides.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.llm.components import components
from quotelake.llm.staging import staged
from quotelake.llm.text import chunks, mix, span_hashes, word_ngrams, words_of, rolling_sums

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_REGISTERS = 25, 6  # a pair at 0.8 shares a band with probability 0.9995
REGISTERS = BANDS * BAND_REGISTERS
SKETCH = T.StructType([T.StructField("words", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("shingles", T.LongType())])
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1024, 2_000_000  # compared in one task, at most about
FILTER_MASKS = 1 << 18


def _bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of a chunk (text, 44-bit hash, count) and each text's
    hash of all its words."""
    w = words_of(texts)
    grams, owner = word_ngrams(w, SHINGLE_WORDS)
    keys = np.sort((owner.astype(np.uint64) << np.uint64(44)) | (grams >> np.uint64(20)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    count = np.diff(np.append(first, len(keys)))
    whole = span_hashes(rolling_sums(w.hash), w.offset[:-1], w.offset[1:])
    return (keys[first] >> np.uint64(44)).astype(np.int64), keys[first] & np.uint64((1 << 44) - 1), count, whole


def signatures(owner: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int) -> np.ndarray:
    """Earliest point of each register, texts x ``REGISTERS``.

    Weights are split at 1, 2, 4, 8 and so on.  The range from 2**k to
    2**(k+1) has its own process, whose points carry a weight; a shingle keeps
    points whose weight is below its count.  Points are drawn in time order up
    to a limit that fills nearly all registers; texts with an empty register
    get later limits until they are full.
    """
    total = np.maximum(np.bincount(owner, count, texts), 1)
    out = np.full(texts * REGISTERS, np.inf, np.float32)
    levels = [(owner, shingle, count, np.zeros(len(owner)), 1.0)]
    low = 1
    while (more := count > low).any():
        seed = mix(shingle[more] + np.uint64(low << 44))
        levels.append((owner[more], seed, count[more], np.full(more.sum(), float(low)), float(low)))
        low *= 2
    limit = (np.log(REGISTERS) + 3) / total
    open_texts = np.bincount(owner, minlength=texts) > 0
    while open_texts.any():
        for who, seed, most, start, width in levels:
            at = np.flatnonzero(open_texts[who])
            who, seed, most, start = who[at], mix(seed[at]), most[at], start[at]
            time, until = np.zeros(len(who)), limit[who]
            while len(who):
                seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
                time -= np.log(((seed >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / (width * REGISTERS)
                going = np.flatnonzero(time <= until)
                if len(going) < len(who):
                    who, seed, most, start, time, until = (x[going] for x in (who, seed, most, start, time, until))
                point = mix(seed ^ np.uint64(0x5851F42D4C957F2D))
                place = who * REGISTERS + ((point >> np.uint64(32)) % np.uint64(REGISTERS)).astype(np.int64)
                early = time.astype(np.float32)
                if width > 1 or start[:1].any():
                    below = start + (point & np.uint64(0xFFFFFFFF)) * (width * 2.0**-32) < most
                    place, early = place[below], early[below]
                np.minimum.at(out, place, early)
        open_texts &= np.isinf(out.reshape(texts, -1)).any(1)
        limit = limit * 2
    return out.reshape(texts, -1)


def _band_hashes(points: np.ndarray) -> np.ndarray:
    bits = points.view(np.uint32).astype(np.uint64).reshape(len(points), BANDS, BAND_REGISTERS)
    out = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bits.shape[:2])
    for k in range(BAND_REGISTERS):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + bits[:, :, k])
    return out.view(np.int64)


@F.arrow_udf(SKETCH)
def _sketch(text: pa.Array) -> pa.Array:
    """Hash of the words, band hashes and number of shingles (0: no words)."""
    words, bands, sizes = [], [], []
    for _, part in chunks(text.to_pylist()):
        owner, shingle, count, whole = _bags(part)
        size = np.bincount(owner, count, len(part)).astype(np.int64)
        found = _band_hashes(signatures(owner, shingle, count, len(part)))
        words.append(whole.view(np.int64))
        sizes.append(size)
        bands += [b if n else b[:0] for b, n in zip(found, size)]
    none = [np.zeros(0, np.int64)]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(words or none)), pa.array(bands, pa.list_(pa.int64())), pa.array(np.concatenate(sizes or none))],
        ["words", "bands", "shingles"],
    )


@F.arrow_udf(T.ArrayType(T.LongType()))
def _elements(text: pa.Array) -> pa.Array:
    """The bag as a set: the k-th copy of a shingle is an element of its own."""
    out = []
    for _, part in chunks(text.to_pylist()):
        owner, shingle, count, _ = _bags(part)
        copy = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        element = mix(np.repeat(shingle, count) + (copy.astype(np.uint64) << np.uint64(44))).view(np.int64)
        out += np.split(element, np.cumsum(np.bincount(owner, count, len(part)).astype(np.int64))[:-1])
    return pa.array(out, pa.list_(pa.int64()))


def shared_elements(element: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many elements each two of ``n`` sets share, n x n.

    Elements in few sets are counted pair by pair, the others as products of
    membership matrices.
    """
    order = np.argsort(element, kind="stable")
    element, owner = element[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], element[1:] != element[:-1]]))
    sets = np.diff(np.append(first, len(element)))
    shared = np.zeros((n, n), np.float32)
    for k in range(2, min(n, 8) + 1):
        members = owner[first[sets == k][:, None] + np.arange(k)]
        for a in range(k):
            for b in range(a + 1, k):
                shared += np.bincount(members[:, a] * n + members[:, b], minlength=n * n).reshape(n, n) if len(members) else 0
    shared += shared.T
    wide = np.flatnonzero(sets > 8)
    for some in np.array_split(wide, -(-len(wide) // 4096) or 1):
        held = np.zeros((n, len(some)), np.float32)
        column = np.repeat(np.arange(len(some)), sets[some])
        held[owner[np.repeat(first[some] - np.cumsum(sets[some]) + sets[some], sets[some]) + np.arange(len(column))], column] = 1
        shared += held @ held.T
    return shared


def linked_roots(sizes: np.ndarray, shared: np.ndarray, similarity: float) -> np.ndarray:
    """For each document the first one it is linked to, directly or through others."""
    linked = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-6
    np.fill_diagonal(linked, True)
    root = np.arange(len(sizes))
    while True:
        least = np.where(linked, root, len(root)).min(1)
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _compare(batch: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Edges (a, b) that connect the linked documents of each family in ``batch``."""
    out = []
    for _, family in batch.groupby("family", sort=False):
        ids, bags = family["id"].to_numpy(), family["elements"].tolist()
        sizes = np.fromiter(map(len, bags), np.int64, len(bags))
        shared = shared_elements(np.concatenate(bags), np.repeat(np.arange(len(bags)), sizes), len(bags))
        root = linked_roots(sizes, shared, similarity)
        moved = root != np.arange(len(root))
        out.append(pd.DataFrame({"a": ids[moved], "b": ids[root[moved]]}))
    return pd.concat(out)


def document_key() -> Column:
    """The same for rows that repeat both ``doc_id`` and ``text`` (either may
    be null), and different for all others."""
    return F.xxhash64("doc_id", "text", F.col("doc_id").isNull(), F.col("text").isNull())


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, key, class_id, kept)`` per row, with its ``document_key``.

    Documents whose bags have a weighted Jaccard similarity of at least
    ``similarity``, directly or through others, form a class.  Texts with the
    same words are equal; a text of fewer than five words is one shingle.
    Texts without any word are alike only when equal character by character,
    and null texts are alike only in rows that repeat an id.

    Exactly one row of each class is ``kept``, one with the smallest id, which
    is also the ``class_id``.  A class without any id has a key for it.  Ids may
    repeat or be null: every row is judged by its own text.
    """
    text = F.col("text")
    sketch = documents.select("doc_id", document_key().alias("key"), _sketch(text).alias("s"), F.xxhash64(text).alias("exact"), text.isNull().alias("missing"))
    copies = staged(
        sketch.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "key", "s.bands", "s.shingles",
            F.when(F.col("missing"), F.struct(F.lit(-1).alias("kind"), F.col("key").alias("hash")))
            .when(F.col("s.shingles") == 0, F.struct(F.lit(0).alias("kind"), F.col("exact").alias("hash")))
            .otherwise(F.struct(F.lit(1).alias("kind"), F.col("s.words").alias("hash"))).alias("content"),
        ),
        "sketches",
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "key", "shingles")).alias("first")
    leaders = staged(copies.groupBy("content").agg(first).select("content", "first.*"), "copies")
    texts = copies.where("shingles > 0").join(leaders.select("row"), "row", "left_semi")
    members = staged(texts.select("key", F.explode("bands").alias("band")), "bands")
    buckets = members.groupBy("band").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least < most").select("band", "least")
    shared = staged(members.join(buckets, "band").select(F.col("key").alias("a"), F.col("least").alias("b")).distinct(), "shared-bands")
    families = staged(components(shared), "families")
    links = _family_links(documents.select(document_key().alias("key"), "text"), families, leaders.select("key", "shingles"), similarity)
    links = staged(links, "family-links")
    roots = components(links).select(F.col("node").alias("key"), "component")
    grouped = staged(leaders.join(roots, "key", "left").withColumn("component", F.coalesce("component", "key")), "classes")
    firsts = grouped.groupBy("component").agg(first).select("component", F.coalesce("first.doc_id", "first.key").alias("class_id"), F.col("first.row").alias("first_row"))
    classes = grouped.select("content", "component").join(firsts, "component")
    return copies.join(classes, "content").select("doc_id", "key", "class_id", (F.col("row") == F.col("first_row")).alias("kept"))


def _maybe_in(documents: DataFrame, families: DataFrame) -> DataFrame:
    """``documents`` without most of those whose key is not in ``families``.

    Keys are marked in ``FILTER_MASKS`` 64-bit masks, whatever the number of
    documents, so the masks can be broadcast and the texts of other documents
    are not shuffled.
    """
    mask, bit = F.pmod(F.shiftright("key", 6), F.lit(FILTER_MASKS)), F.expr("shiftleft(1L, int(key & 63))")
    masks = families.groupBy(mask.alias("mask")).agg(F.bit_or(bit).alias("bits"))
    return documents.join(F.broadcast(masks), mask == F.col("mask")).where(F.col("bits").bitwiseAND(bit) != 0).drop("mask", "bits")


def _family_links(documents: DataFrame, families: DataFrame, sizes: DataFrame, similarity: float) -> DataFrame:
    """Edges between documents of one family that are similar enough.

    A large family is dealt to blocks, and every two blocks meet in a task of
    their own; small families share tasks.  Each task returns no more edges
    than it has documents.
    """
    families = families.withColumnRenamed("node", "key").withColumnRenamed("component", "family")
    stats = families.join(sizes, "key").groupBy("family").agg(F.count("*").alias("n"), F.sum("shingles").alias("s"))
    stats = staged(stats.withColumn("blocks", F.ceil(F.greatest(F.col("n") / BLOCK_DOCUMENTS, F.col("s") / BLOCK_SHINGLES))), "family-sizes")
    bundles = max(1, -(-(stats.where("blocks = 1").agg(F.sum("s")).first()[0] or 0) // BLOCK_SHINGLES)) * 4
    block = F.pmod(F.xxhash64("key"), F.col("blocks"))
    others = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: F.struct(F.least(k, block).alias("i"), F.greatest(k, block).alias("j")))
    placed = families.join(stats, "family").select(
        "key", "family", "blocks", F.explode(others).alias("pair"),
    ).select("key", "family", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(bundles))).otherwise(F.xxhash64("family", "pair")).alias("task"), (F.col("blocks") == 1).alias("small"))
    bags = _maybe_in(documents, families).join(families.select("key"), "key", "left_semi").dropDuplicates(["key"]).select("key", _elements("text").alias("elements"))
    met = placed.join(bags, "key").select("small", "task", "family", F.col("key").alias("id"), "elements")
    return met.groupBy("small", "task").applyInPandas(lambda batch: _compare(batch, similarity), "a long, b long")
