"""Language, quality and toxicity scores: held-out accuracy and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.llm.language import fit_languages, forward_backward, label_languages, train, training_texts
from quotelake.llm.quality import build_dictionary, fit_quality, score_quality, size_difference
from quotelake.llm.staging import excerpts
from quotelake.llm.text import word_ngrams, words_of
from quotelake.llm.toxicity import fit_toxicity, score_toxicity

# invented words, so that each made-up text has a language and a tone
WORDS = {"aa": "tamo rilu sena pavo niru".split(), "bb": "xkrot vrzul kchtan zzorp wrugh".split()}
ODD = [(900, None), (901, ""), (902, " \t\n"), (903, "12 34 ..."), (904, "tamo " * 30_000), (905, "İstanbul ßtraße 漢字 \U0001d518")]


def made_up(rng: random.Random, words: list[str], n: int = 40) -> str:
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Texts in two invented languages; every fourth insults, every fifth is noise."""
    rng, rows = random.Random(1), []
    for i in range(240):
        lang = ("aa", "bb")[i % 2]
        text = made_up(rng, WORDS[lang])
        if i % 4 == 0:
            text += " you grubbler " + made_up(rng, WORDS[lang], 5) + " grubbling you"
        if i % 5 == 0:
            text = text.upper().replace(" ", "!! ")
        rows.append((i, text, lang, int(i % 4 == 0), int(i % 5 != 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, quality int")


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with extra columns whose names clash with those of the jobs."""
    rows = [(i, t, "x", 1.0, [2.0]) for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, score double, features array<double>")


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(0)
    emissions, transitions = rng.normal(size=(7, 2)).astype(np.float32), rng.normal(size=(2, 2)).astype(np.float32)
    offset = np.array([0, 3, 3, 7])
    found = forward_backward(emissions, offset, transitions)
    for a, b in ((0, 3), (3, 7)):
        n, expected = b - a, np.zeros((b - a, 2))
        for code in range(2**n):
            path = [code >> k & 1 for k in range(n)]
            weight = np.exp(sum(emissions[a + k, y] for k, y in enumerate(path)) + sum(transitions[x, y] for x, y in zip(path, path[1:])))
            expected[range(n), path] += weight
        np.testing.assert_allclose(found[a:b], expected / expected.sum(1, keepdims=True), rtol=1e-4)


def test_shingles_of_short_and_long_texts():
    words = words_of(["A b c d e f", "a B", "", "b c d e f"])
    grams, owner = word_ngrams(words, 5)
    assert owner.tolist() == [0, 0, 1, 3]
    assert grams[1] == grams[3] and len(set(grams.tolist())) == 3


def test_languages_of_unseen_texts(corpus):
    model = fit_languages(corpus.where("doc_id % 3 != 0"))
    found = label_languages(corpus.where("doc_id % 3 = 0"), model).select("row.lang", "language.*").collect()
    assert all(r["lang"] == r["lang_pred"] and 0.5 < r["score"] <= 1 for r in found)


def test_rare_languages_are_learned_and_repeated_texts_count_once(spark):
    rare = [(f"rare words of {i}", f"r{i}") for i in range(6)]
    rows = [(f"text number {i}", "aa") for i in range(3000)] + [("the same text", "bb")] * 1500 + rare
    found = training_texts(spark.createDataFrame(rows, "text string, lang string"), 400).collect()
    assert {r["lang"] for r in found} == {"aa", "bb"} | {lang for _, lang in rare}
    assert len(found) == len(set(found)) < 120


def test_excerpts_reach_the_end_of_a_text(spark):
    texts = ["", "abc", "abcd", "abcdefghi", "".join(map(chr, range(200, 1200))), None]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [r[0] for r in table.select(excerpts(F.col("text"), 3, 4)).collect()]
    assert found[:4] == [[], ["abc"], ["abcd"], ["abcd", "efgh", "i"]]
    assert found[4] == [texts[4][k : k + 4] for k in (0, 83 * 4, 166 * 4)]


def test_long_texts_teach_and_are_judged_like_short_ones(spark):
    """Every text begins with 24,000 characters that say nothing."""
    rng, rows = random.Random(5), []
    for i in range(60):
        lang = ("aa", "bb")[i % 2]
        rows.append((i, "12345678 " * 2_700 + made_up(rng, WORDS[lang], 8_000), lang, i % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    taught, new = table.where("doc_id < 40"), table.where("doc_id >= 40")
    languages = label_languages(new, fit_languages(taught)).select("row.lang", "language.lang_pred").collect()
    assert all(r["lang"] == r["lang_pred"] for r in languages)
    scores = score_quality(new, fit_quality(taught, taught.select("doc_id", "quality"))).select("row.quality", "score").collect()
    assert all((r["score"] >= 0.5) == bool(r["quality"]) for r in scores)


def test_size_difference_does_not_fade_with_length():
    rng = random.Random(6)
    good, bad = (build_dictionary([made_up(rng, WORDS[lang]) for _ in range(200)]) for lang in ("aa", "bb"))
    text = made_up(rng, WORDS["aa"], 700)
    once, often = size_difference([text, " ".join(made_up(rng, WORDS["aa"], 700) for _ in range(100))], bad, good)
    assert 0 < 0.7 * once < often


def test_words_of_a_mixed_text_get_their_own_language():
    rng = random.Random(2)
    texts = [made_up(rng, WORDS[lang]) for lang in ("aa", "bb") * 20]
    model = train(texts, ["aa", "bb"] * 20)
    from quotelake.llm.language import _emissions

    w = words_of(["tamo rilu sena pavo niru tamo sena xkrot vrzul kchtan zzorp wrugh xkrot"], str.isalpha)
    found = forward_backward(_emissions(w, model), w.offset, model.transitions)
    assert found.argmax(1).tolist() == [0] * 7 + [1] * 6


def test_language_of_odd_texts(corpus, odd):
    found = {r["doc_id"]: r for r in label_languages(odd, fit_languages(corpus)).select("row.doc_id", "row.score", "language.lang_pred", F.col("language.score").alias("sure")).collect()}
    assert [found[i]["lang_pred"] for i in (900, 901, 902, 903)] == ["und"] * 4
    assert found[904]["lang_pred"] == "aa" and found[904]["score"] == 1.0
    empty = fit_languages(corpus.where("false"))
    assert {r["lang_pred"] for r in label_languages(corpus, empty).select("language.lang_pred").collect()} == {"und"}


@pytest.mark.parametrize("fit, score, label", [(fit_quality, score_quality, "quality"), (fit_toxicity, score_toxicity, "toxic")])
def test_scores_separate_unseen_texts(corpus, odd, fit, score, label):
    labels = corpus.select("doc_id", label).where("doc_id % 3 != 0")
    model = fit(corpus.select("doc_id", "text"), labels)
    found = score(corpus.where("doc_id % 3 = 0"), model).select(f"row.{label}", "score").collect()
    right = sum((r["score"] >= 0.5) == bool(r[label]) for r in found)
    assert right >= 0.9 * len(found)
    strange = score(odd, model).select("row.doc_id", "score").collect()
    assert len(strange) == len(ODD) and all(0 <= r["score"] <= 1 for r in strange)


@pytest.mark.parametrize("fit, score, label", [(fit_quality, score_quality, "quality"), (fit_toxicity, score_toxicity, "toxic")])
def test_scores_without_both_labels(corpus, fit, score, label):
    texts = corpus.select("doc_id", "text")
    for condition, expected in (("false", 0.5), (f"{label} = 1", 1.0)):
        model = fit(texts, corpus.select("doc_id", label).where(condition))
        assert {r["score"] for r in score(texts, model).select("score").collect()} == {expected}
        assert score(texts.where("false"), model).count() == 0
