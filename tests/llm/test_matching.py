"""Near-duplicates, vector links, benchmark passages and license notices."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from quotelake.llm import vectors as vector_links
from quotelake.llm.components import components
from quotelake.llm.decontamination import match_benchmark, tile
from quotelake.llm.license_texts import FULL_TEXTS, common_notices
from quotelake.llm.licenses import find_notices, index_notices, scan_licenses
from quotelake.llm.neardup import REGISTERS, near_duplicates, signatures
from quotelake.llm.vectors import deal_blocks, find_links, near_vectors


def groups(pairs: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    """Smallest node reachable from each node."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(least[a], least[b])
            changed |= (least[a], least[b]) != (low, low)
            least[a] = least[b] = low
    return least


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (159, 300)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == groups(edges, [n for e in edges for n in e])
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def bag(text: str) -> Counter:
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def similarity(a: Counter, b: Counter) -> float:
    return sum((a & b).values()) / sum((a | b).values())


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(4)
    shingle, counts = rng.integers(0, 1 << 44, 400).astype(np.uint64), rng.integers(1, 40, (2, 400))
    counts[1, :200] = counts[0, :200]
    agreed = []
    for salt in range(12):
        found = signatures(np.repeat([0, 1], 400), np.tile(shingle ^ np.uint64(salt << 20), 2), counts.ravel(), 2)
        agreed.append((found[0] == found[1]).mean())
    expected = np.minimum(*counts).sum() / np.maximum(*counts).sum()
    assert abs(np.mean(agreed) - expected) < 4 * np.sqrt(expected * (1 - expected) / (12 * REGISTERS))


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(200)]
    texts = []
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([3, 8, 60, 300]))]
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 5, 12):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += ["same line here now ok " * 200, "same line here now ok " * 190]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    bags = dict(enumerate(map(bag, texts)))
    pairs = [(a, b) for a in bags for b in range(a) if similarity(bags[a], bags[b]) >= 0.8]
    expected = groups(pairs, list(bags))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == expected
    assert {r["doc_id"] for r in found if r["kept"]} == set(expected.values())


def test_near_duplicates_of_odd_rows(spark):
    long = "one two three four five six " * 20_000
    rows = [(1, None), (2, None), (3, ""), (4, ""), (5, "!!"), (6, "??"), (7, "A b"), (8, "a, B"), (9, long), (10, long + "seven"), (11, "a b"), (11, "a b")]
    odd = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, class_id int")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates(odd).collect()}
    assert found == {1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 9, 11: 7}
    assert near_duplicates(odd).count() == len(rows)
    assert near_duplicates(odd.where("false")).count() == 0


def test_one_row_of_each_class_stays_when_ids_repeat_or_lack(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(1, a), (2, a), (2, b), (2, b), (3, c), (3, c + " more"), (None, c), (None, d), (None, d + " more"), (None, d), (4, None), (4, None), (None, None)]
    table = spark.createDataFrame([(i, t, "web") for i, t in rows], "doc_id long, text string, source string")
    found = near_duplicates(table).collect()
    assert len(found) == len(rows) and len({r["key"] for r in found if r["kept"]}) == sum(r["kept"] for r in found) == 6
    left = [(r["doc_id"], (r["text"] or "-")[0]) for r in drop_near_duplicates(spark, table, "").collect()]
    assert sorted(left, key=str) == sorted([(1, "a"), (2, "b"), (3, "c"), (None, "d"), (4, "-"), (None, "-")], key=str)


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 16))
    vectors = [c + rng.normal(scale=0.08, size=16) for c in centres for _ in range(rng.integers(1, 30))]
    vectors += [vectors[0] * 3, vectors[5], vectors[5]]
    usable = len(vectors)
    rows = [[float(x) for x in v] for v in vectors] + [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, i) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, links long")
    found = {r["vec_id"]: r for r in near_vectors(table).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    assert sum(r["n_links"] for r in found.values()) >= 0.98 * linked.sum()
    assert all(found[i]["n_links"] <= linked[i].sum() for i in range(usable))
    least = groups([(int(a), int(b)) for a, b in np.argwhere(linked)], list(range(usable)))
    assert sum(found[i]["component_id"] == least[i] for i in range(usable)) >= 0.98 * usable
    assert all((found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True) for i in range(usable, len(rows)))
    assert near_vectors(table.where("false")).count() == 0


def test_links_of_dense_groups_count_at_both_ends(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(2, 32))
    close = np.concatenate([c + rng.normal(scale=0.2, size=(900, 32)) for c in centres])
    vectors = np.concatenate([close, rng.normal(size=(1500, 32))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in near_vectors(table).collect()}
    counts = np.array([found[i] for i in range(len(vectors))])
    assert linked.sum() > 100_000 and (counts <= linked.sum(1)).all()
    assert counts.sum() >= 0.999 * linked.sum() and (counts == linked.sum(1)).mean() > 0.99


def test_large_groups_of_vectors_are_compared_in_bounded_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK_NUMBERS", 200 * 16)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=16) + np.concatenate([rng.normal(scale=0.2, size=(1500, 16)), rng.normal(scale=3, size=(300, 16))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    dealt = deal_blocks(table.selectExpr("vec_id", "embedding", "1L AS copies", "array(5) AS cells"))
    sizes = [r["count"] for r in dealt.groupBy("length", "cell", "first", "second").count().collect()]
    assert len(sizes) == 45 and max(sizes) < 2.5 * 200
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    found = {r["vec_id"]: r["n_links"] for r in near_vectors(table).collect()}
    counts = np.array([found[i] for i in range(len(vectors))])
    assert linked.sum() > 500_000 and (counts <= linked.sum(1)).all() and counts.sum() >= 0.98 * linked.sum()


def test_links_of_a_dense_block_are_counted_in_little_memory():
    rng, n = np.random.default_rng(6), 5000
    vectors = 1 + rng.normal(scale=0.01, size=(n, 8))
    block = pd.DataFrame({"vec_id": np.arange(n) + 7, "copies": 1, "embedding": list(vectors), "cells": [[3]] * n, "cell": 3, "part": 0, "first": 0, "second": 0})
    tracemalloc.start()
    found = find_links(block)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found["links"] == n - 1).all() and len(found) == n and found["root"].nunique() == 1
    assert peak < 100 << 20  # a list of all 25 million links takes 400 MB


def test_tiles_cover_reordered_runs():
    item = np.arange(20, dtype=np.uint64)
    moved = np.concatenate([item[10:], [99, 98], item[:10]]).astype(np.uint64)
    assert sorted(tile(moved, item)) == [(0, 10, 10), (12, 0, 10)]
    assert tile(item[:4], item) == []


PASSAGE = "a quick brown fox jumps over the lazy dog while seven wizards quietly mix potions in old copper kettles"


def test_benchmark_passages(spark):
    words = PASSAGE.split()
    texts = {
        1: f"Before. {PASSAGE.upper()}! After",
        2: " ".join([*words[10:], "and then", *words[:10]]),
        3: " ".join(words[:6]) + " something else entirely",
        4: None, 5: "", 6: "no such passage " * 30_000 + PASSAGE, 7: "too short", 8: PASSAGE,
    }
    documents = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, matches string")
    benchmark = spark.createDataFrame([(10, PASSAGE), (11, "too short"), (12, None), (13, PASSAGE)], "item_id long, text string")
    found = {r["doc_id"]: [m["item_id"] for m in r["matches"]] for r in match_benchmark(documents, benchmark).select("row.doc_id", "matches").collect()}
    assert found == {1: [10, 13], 2: [10, 13], 3: [], 4: [], 5: [], 6: [10, 13], 7: [11], 8: [10, 13]}
    assert {r["doc_id"]: [m["item_id"] for m in r["matches"]] for r in match_benchmark(documents, benchmark, block_chars=60).select("row.doc_id", "matches").collect()} == found
    assert match_benchmark(documents, benchmark.where("false")).where(F.size("matches") > 0).count() == 0
    assert match_benchmark(documents.where("false"), benchmark).count() == 0


def plain_tiling(document: list[str], item: list[str]) -> int:
    """Words of ``item`` covered when the longest shared run is marked again and again."""
    free_a, free_b, covered = [True] * len(document), [True] * len(item), 0
    for n in range(min(len(document), len(item)), 4, -1):
        for a in range(len(document) - n + 1):
            for b in range(len(item) - n + 1):
                if document[a : a + n] == item[b : b + n] and all(free_a[a : a + n]) and all(free_b[b : b + n]):
                    free_a[a : a + n] = free_b[b : b + n] = [False] * n
                    covered += n
    return covered


def test_benchmark_matches_equal_plain_tiling(spark):
    rng = random.Random(11)
    items = [[rng.choice("abcdefghijkl") for _ in range(rng.randint(5, 30))] for _ in range(12)]
    texts = []
    for _ in range(60):
        item = rng.choice(items)
        cuts = sorted(rng.choices(range(len(item) + 1), k=2))
        parts = [item[: cuts[0]], item[cuts[0] : cuts[1]], item[cuts[1] :], rng.choices("abcdxyz", k=10), rng.choice(items)[:9]]
        texts.append([w for part in rng.sample(parts, rng.randint(2, 5)) for w in part])
    texts += texts[:3]
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    expected = {(d, i): plain_tiling(t, item) for d, t in enumerate(texts) for i, item in enumerate(items)}
    expected = {k: n for k, n in expected.items() if n >= 0.5 * len(items[k[1]])}
    for block_chars in (10**6, 100):
        rows = match_benchmark(documents, benchmark, block_chars=block_chars).select("row.doc_id", "matches").collect()
        assert len(rows) == len(texts)
        assert {(r["doc_id"], m["item_id"]): round(m["coverage"] * len(items[m["item_id"]])) for r in rows for m in r["matches"]} == expected
        assert all(r["matches"] == sorted(r["matches"], key=lambda m: (-m["coverage"], m["item_id"])) for r in rows)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("x\nReleased under the MIT License.\ny", ["Released under the MIT License"]),
        ("LICENSED UNDER THE APACHE LICENSE VERSION 2.0", ["LICENSED UNDER THE APACHE LICENSE VERSION 2.0"]),
        ("Licensed under the new Apache License, Version 2.0 and all rights reserved", ["Licensed under the new Apache License, Version 2.0", "all rights reserved"]),
        ("All rights reserved. All rights reserved.", ["All rights reserved"] * 2),
        ("the license under which we talk, all the rights", []),
        ("", []),
        (None, []),
        ("word " * 50_000 + "all rights reserved", ["all rights reserved"]),
    ],
)
def test_license_notices(spark, text, expected):
    table = spark.createDataFrame([(text, 1)], "text string, notices int")
    found = scan_licenses(table).first()["notices"]
    assert [text[n["start"] : n["stop"]] for n in found] == expected


def test_licenses_are_told_from_their_relatives(spark):
    texts = dict(FULL_TEXTS) | {
        "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
        "GPL-3.0": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
        "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1",
        "AGPL-3.0": "GNU Affero General Public License v3",
        "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "CC-BY-3.0": "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "CC-BY-NC-4.0": "licensed under CC BY-NC 4.0",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    }
    table = spark.createDataFrame([(name, f"before\n{text}\nafter") for name, text in texts.items()], "name string, text string")
    found = {r["name"]: r["notices"] for r in scan_licenses(table).select("row.name", "notices").collect()}
    assert {name: [n["license"] for n in notices] for name, notices in found.items()} == {name: [name] for name in texts}
    assert all(n["coverage"] == 1 for notices in found.values() for n in notices)
    versions = ["This work is licensed under the GNU General Public License, version 9", "Licensed under the Apache License, Version 1.1"]
    assert [len(found) for found in find_notices(versions, index_notices(common_notices()))] == [0, 0]
    assert scan_licenses(table.where("false")).count() == 0


def longest_common(a: list[str], b: list[str]) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        before, row = row, [0]
        for j, y in enumerate(b):
            row.append(before[j] + 1 if x == y else max(row[j], before[j + 1]))
    return row[-1]


def test_notices_with_changed_words_equal_a_full_alignment():
    """Every wording, with as many random changes as it may have, is found;
    its coverage is that of the longest common subsequence."""
    rng, known = random.Random(2), index_notices(common_notices())
    assert len(known.index.hashes) < 0.75 * sum(n.length for n in known.notices)  # winnowed
    for notice, (name, wording) in zip(known.notices, common_notices()):
        original = re.findall(r"[^\W_]+", wording.lower())
        texts = []
        for _ in range(6):
            words = [[w] for w in original]
            for k in rng.sample([k for k in range(len(words)) if k not in notice.needed], min(notice.changes, len(words) - len(notice.needed))):
                words[k] = rng.choice([[], ["changed"], ["changed", *words[k]]])
            texts.append("beforehand " + " ".join(w for group in words for w in group) + " afterwards")
        for text, found in zip(texts, find_notices(texts, index_notices([(name, wording)]))):
            assert len(found) == 1, (text, wording)
            assert round(found[0]["coverage"] * len(original)) == longest_common(text.split(), original)
