"""Find benchmark passages inside documents by greedy string tiling.

Runs of words that a document shares with a benchmark item are the seeds.
Then the longest shared run is marked as a tile, again and again, until no
unmarked run of ``SEED_WORDS`` words is left.  A document that covers enough
of an item with tiles contains it, whatever the order of its sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.phrases import PhraseIndex
from quotelake.llm.staging import staged
from quotelake.llm.text import chunks, rolling_sums, span_hashes, words_of

SEED_WORDS = 5
COVERAGE = 0.5
BLOCK_CHARS = 16_000_000  # benchmark text looked for in one pass over the documents
MATCHES = "array<struct<item_id: bigint, coverage: double, tiles: array<struct<word: int, words: int>>>>"


def tile(document: np.ndarray, item: np.ndarray, shortest: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two arrays of word hashes.

    Returns ``(start in document, start in item, words)`` of each tile.  For
    every length from the longest possible down, Karp-Rabin hashes find equal
    runs of unmarked words, which are marked at once, first come first served.
    """
    tiles, free = [], [np.ones(len(document), bool), np.ones(len(item), bool)]
    sums = [rolling_sums(document), rolling_sums(item)]
    length = min(len(document), len(item))
    while length >= shortest:
        starts = []
        for unmarked in free:
            marked = np.concatenate([[0], np.cumsum(~unmarked)])
            starts.append(np.flatnonzero(marked[length:] == marked[:-length]))
        found = [span_hashes(s, at, at + length) for s, at in zip(sums, starts)]
        places: dict[int, list[int]] = {}
        for at, value in zip(starts[1].tolist(), found[1].tolist()):
            places.setdefault(value, []).append(at)
        for at, value in zip(starts[0].tolist(), found[0].tolist()):
            for there in places.get(value, ()):
                if free[0][at : at + length].all() and free[1][there : there + length].all():
                    free[0][at : at + length] = free[1][there : there + length] = False
                    tiles.append((at, there, length))
                    break
        length -= 1
    return tiles


def find_items(texts: list[str | None], ids: list[int], items: PhraseIndex, coverage: float) -> Iterator[list[dict]]:
    """For each text the items it covers, best first, with their tiles."""
    for _, part in chunks(texts):
        w = words_of(part)
        text, word, item, _ = items.find(w)
        pairs: dict[tuple[int, int], list[int]] = {}
        for t, at, i in zip(text.tolist(), word.tolist(), item.tolist()):
            pairs.setdefault((t, i), []).append(at)
        out: list[list[dict]] = [[] for _ in part]
        for (t, i), at in pairs.items():
            # only words under a seed can be tiled; gaps are kept apart by a word of no item
            under = np.unique(np.add.outer(at, np.arange(min(SEED_WORDS, len(items.words[i])))))
            gap = np.flatnonzero(np.diff(under) > 1) + 1
            if len(under) < coverage * len(items.words[i]):
                continue  # a tile covers as many words of the item as of the text
            tiles = tile(np.insert(w.hash[under], gap, 0), items.words[i], min(SEED_WORDS, len(items.words[i])))
            share = sum(n for *_, n in tiles) / len(items.words[i])
            if share >= coverage:
                place = np.insert(under, gap, -1) - w.offset[t]
                out[t].append({"item_id": ids[i], "coverage": share, "tiles": [{"word": int(place[a]), "words": n} for a, _, n in sorted(tiles)]})
        yield from (sorted(found, key=lambda m: (-m["coverage"], m["item_id"])) for found in out)


def _matches(text: Column, ids: list[int], items: PhraseIndex, coverage: float) -> Column:
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.list_(pa.struct([("word", pa.int32()), ("words", pa.int32())])))]))

    @F.arrow_udf(MATCHES)
    def matches(text: pa.Array) -> pa.Array:
        return pa.array(list(find_items(text.to_pylist(), ids, items, coverage)), kind)

    return matches(text)


def match_benchmark(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``(row, matches)``: every document row with the benchmark items it contains.

    ``matches`` lists item, share of its words covered and the tiles as
    positions in the document's words.  An item of fewer than ``SEED_WORDS``
    words is a common phrase in longer texts, so it matches only documents of
    just these words.  Null and empty texts match nothing, repeated rows and
    items are all reported, and very long texts are searched to their end.

    ``benchmark(item_id, text)`` is read in blocks of about ``block_chars``
    characters, or of one longer item.  Each block is looked for in all
    documents, and its matches are stored before the next one is read, so
    memory does not grow with the benchmark.
    """
    row, text = F.struct("*").alias("row"), documents["text"]
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // block_chars))
    found = []
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select(F.col("item_id").cast("long"), "text").toArrow().to_pydict()
        matches = _matches(text, rows["item_id"], PhraseIndex(rows["text"], SEED_WORDS), coverage)
        if blocks == 1:
            return documents.select(row, matches.alias("matches"))
        hits = documents.select(F.sha2(text.cast("binary"), 256).alias("digest"), matches.alias("part")).where(F.size("part") > 0)
        found.append(staged(hits.dropDuplicates(["digest"]), "benchmark-matches"))
    by_text = reduce(DataFrame.unionAll, found).groupBy("digest").agg(F.flatten(F.collect_list("part")).alias("all"))
    best_first = F.expr("array_sort(all, (a, b) -> CASE WHEN a.coverage != b.coverage THEN CAST(sign(b.coverage - a.coverage) AS int) ELSE CAST(sign(a.item_id - b.item_id) AS int) END)")
    keyed = documents.select(row, F.sha2(text.cast("binary"), 256).alias("digest"))
    return keyed.join(by_text, "digest", "left").select("row", F.coalesce(best_first, F.array().cast(MATCHES)).alias("matches"))
