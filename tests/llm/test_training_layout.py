"""Fill-in-the-middle examples, packed sequences and target resampling."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotelake.llm.infill import LineIndex, fill_in_middle, original_text
from quotelake.llm.packing import ATTENTION_SPAN, arrange, pack_documents, token_ids
from quotelake.llm.resampling import radix_places, resample

LONG = "\n".join(f"línea {i} 😀" for i in range(5000))
# made-up texts with odd cases: markers, line ends, characters beyond 16 bits, repeats
TEXTS = ["", None, "one line", "a\nb\nc", "a\n\n\nb\n", "\n", "has <P> a marker\nin it", "ünï\ncödé 😀\r\nx", LONG, "a\nb\nc", "tail<\n<P\n>x\n"]


def draws(seed, doc_id):
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]


@given(st.text(st.sampled_from("ab\n\r😀"), max_size=300))
@settings(deadline=None)
def test_every_line_rank_is_reached(text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    index = LineIndex(text)
    assert index.lines == len(lines)
    assert [index.reach(k) for k in range(len(lines) + 1)] == [len("".join(lines[:k])) for k in range(len(lines) + 1)]


def test_infill_equals_slices_and_restores(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 3)] + [(None, "a\nb", "x"), (3, "a\nb\nc", "x")]
    made = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, output string"))
    seen = Counter()
    for r in made.withColumn("restored", original_text(F.col("output"), F.col("form"))).collect():
        text = r["row"]["text"] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        a, b, _, order = draws(7, r["row"]["doc_id"])
        low, high = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
        prefix, middle, suffix = ("".join(x) for x in (lines[:low], lines[low:high], lines[high:]))
        if text == "" or "<P>" in text:
            expected = ("plain", None, None, text)
        elif order % 100 < 50:
            expected = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == expected
        assert r["restored"] == text and r["lines"] == len(lines)
        seen[r["form"]] += 1
    assert len(seen) == 3 and sum(seen.values()) == len(rows)
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert {r["form"] for r in fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, output string"), infill_percent=0).collect()} == {"plain"}


@pytest.fixture(scope="module")
def tokenizer_json():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def tokenizer(tokenizer_json):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json)


PARTS = st.sampled_from([*"aBé'sz1.,;:!?)\"(|<>-_ \n\t\r\x0b\x0c\x1c\x01İß中😀", "\u0301", "<|endoftext|>", "don't", "e.g.", "'ll"])


@given(st.lists(st.lists(PARTS, max_size=40).map("".join), max_size=6))
@settings(deadline=None, max_examples=300)
def test_word_wise_tokens_equal_whole_texts(tokenizer, texts):
    assert [x.tolist() for x in token_ids(tokenizer, pa.array(texts, pa.string()))] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_pieces_go_to_the_cheapest_sequence_with_room():
    rng = random.Random(3)
    lengths = [rng.choice([1, 5, 60, 400, 900]) for _ in range(300)]
    room = [1000] * (sum(lengths) // 1000)
    placed = list(arrange(lengths, room))
    assert sum(n for _, _, n, s in placed if s < 0) == sum(lengths) % 1000
    cost, free = defaultdict(float), dict(enumerate(room))
    for piece, _, n, s in placed:
        if s < 0:
            continue
        fitting = [k for k in free if free[k] >= n]
        if n == lengths[piece]:
            assert cost[s] == min(cost[k] for k in fitting)
        free[s] -= n
        cost[s] += n + n * n / ATTENTION_SPAN
    assert set(free.values()) == {0}
    assert max(cost.values()) < 1.05 * min(cost.values())


def test_packed_pieces_rebuild_every_document(spark, tokenizer, tokenizer_json):
    rng = random.Random(5)
    texts = [*TEXTS, *(" ".join(rng.choice(["alpha", "beta,", "gamma's", "x1"]) for _ in range(rng.randrange(900))) for _ in range(150))]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(2, "one line", 1), (None, "no id", 1)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length int").coalesce(2), tokenizer_json, length=1024).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed:
        assert len(r["ids"]) == 4 * r["length"] > 0
        by_document[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist(), r["doc_tokens"]))
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted(by_document[doc_id])
        if doc_id == 2:  # stored twice
            assert Counter(t for _, part, _ in pieces for t in part) == Counter(ids * 2)
            continue
        assert [t for _, part, _ in pieces for t in part] == ids
        assert [start for start, _, _ in pieces] == np.cumsum([0, *(len(part) for _, part, _ in pieces[:-1])]).tolist()
        assert {n for *_, n in pieces} == {len(ids)}
    for pieces in by_sequence.values():
        pieces.sort()
        size = sum(n for _, n in pieces)
        assert [at for at, _ in pieces] == np.cumsum([0, *(n for _, n in pieces[:-1])]).tolist()
        assert size <= 1024 and size & (size - 1) == 0
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_json).count() == 0


def test_radix_places_equal_a_sort(spark):
    rng = random.Random(11)
    rows = [(rng.choice([0, 1, 5, 70_000, 1 << 40]), i) for i in range(3000)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "a long, b long").repartition(5)
    found = radix_places(frame, {"a": 1 << 40, "b": 3000}, 7).collect()
    assert [(r["a"], r["b"]) for r in sorted(found, key=lambda r: r["place"])] == sorted(rows)
    assert sorted(r["place"] for r in found) == list(range(3000))


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_resampling_equals_plain_python(spark):
    rng = random.Random(2)
    vocabulary = ["Stone", "river", "ÉTÉ", "x1", "naïve", "hill", "moon", "a"]
    texts = [" ".join(rng.choices(vocabulary, range(1, 9), k=rng.randrange(60))) for _ in range(400)] + [None, "", "--", LONG, LONG]
    rows = [(i * 7 - 50, t, "x") for i, t in enumerate(texts)] + [(None, LONG, "x"), (-50, texts[0], "x")]
    target = ["stone river stone river x1 " * 9, None, "moon"]
    found = resample(spark.createDataFrame(rows, "doc_id long, text string, rank string").repartition(3), spark.createDataFrame([(t,) for t in target], "text string")).collect()

    s, t = (Counter(b for x in part for b in plain_features(x)[1]) for part in ([r[1] for r in rows], target))
    all_s, all_t = sum(s.values()), sum(t.values())
    expected, able = [], []
    for doc_id, text, _ in rows:
        words, features = plain_features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000)))) for b in features]
        weight = sum(gains) // len(gains) if gains else 0
        score = weight + math.floor(-1000 * math.log(-math.log((draws(7, doc_id)[0] + 0.5) / 4294967296)))
        expected.append((doc_id, len(features), weight, score))
        if words >= 20:
            able.append((-score, doc_id is None, doc_id or 0))
    order = {(doc_id if not none else None): k + 1 for k, (_, none, doc_id) in enumerate(sorted(able)[: len(able) * 25 // 100])}
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(((r["doc_id"], r["n_features"], r["weight"], r["score"]) for r in found), key=key) == sorted(expected, key=key)
    assert {r["doc_id"]: r["rank"] for r in found if r["rank"]} == order
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert resample(nothing, nothing).count() == 0
