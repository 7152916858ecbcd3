"""Language of every word in mixed-language text, by a linear-chain
conditional random field.

A word's features are its first and last letters, its letter pairs and
triples, and whether it stands in a language's lexicon; learned transitions
say how languages follow each other.  Forward-backward gives each word's
language probabilities, and a text's language is the one with most distinct
words, so that a repeated line does not outweigh the text around it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.staging import excerpts
from quotelake.llm.text import Words, chunks, mix, span_hashes, words_of

BUCKETS = 1 << 16  # hashed features share this many weight rows
AFFIXES = (2, 3)
SEGMENT, SEQUENCE = 16, 64  # words: one language's run, and a training sequence
TAUGHT_PARTS, PART_CHARS = 5, 4_000  # what a long text teaches, from all over it
LEAST_TEXTS = 50  # of each language, however many there are
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # BUCKETS x languages
    lexicon: tuple[np.ndarray, np.ndarray]  # sorted word hashes; for each the languages that use it
    lexicon_weights: np.ndarray  # languages x languages
    transitions: np.ndarray


def _features(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of affixes (words x 4), of inner letter pairs and triples (one
    per letter), and the number of letters before each word."""
    spans = [(w.start, np.minimum(w.start + k, w.stop)) for k in AFFIXES] + [(np.maximum(w.stop - k, w.start), w.stop) for k in AFFIXES]
    affixes = [(span_hashes(w.rolling, *s) + np.uint64(i)) % np.uint64(BUCKETS) for i, s in enumerate(spans)]
    code = w.lower.astype(np.uint64) * w.inside
    pair = np.concatenate([code[:1], (code[:-1] << np.uint64(21)) | code[1:]])
    triple = np.concatenate([pair[:1], (pair[:-1] << np.uint64(21)) ^ code[1:]])
    grams = np.stack([mix(x)[w.inside] % np.uint64(BUCKETS) for x in (pair, triple)], 1)
    before = np.concatenate([[0], np.cumsum(w.stop - w.start)])
    return np.stack(affixes, 1).astype(np.int64), grams.astype(np.int64), before


def _known(hashes: np.ndarray, lexicon: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each word, 1 under every language whose lexicon holds it."""
    words, used = lexicon
    if not len(words):
        return np.zeros((len(hashes), used.shape[1]), np.float32)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return used[at] * (words[at] == hashes)[:, None]


def _emissions(w: Words, model: LanguageModel) -> np.ndarray:
    affixes, grams, before = _features(w)
    scores = model.weights[affixes].sum(1) + _known(w.hash, model.lexicon) @ model.lexicon_weights
    sums = np.zeros((len(grams) + 1, scores.shape[1]))
    np.cumsum(model.weights[grams].sum(1), 0, out=sums[1:])
    return (scores + np.diff(sums[before], axis=0) / (w.stop - w.start)[:, None]).astype(np.float32)


def forward_backward(emissions: np.ndarray, offset: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Label probabilities of every word of all texts.

    Texts advance together, one word a step, longest first, so that those
    still running are always the leading rows.
    """
    length = np.diff(offset)
    order = np.argsort(-length, kind="stable")
    start, length = offset[:-1][order], length[order]
    likely = np.exp(emissions - emissions.max(1, keepdims=True))
    step = np.exp(transitions - transitions.max()).astype(np.float32)
    forward, backward = np.empty_like(likely), np.ones_like(likely)
    running = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left")
    state = np.ones((len(start), likely.shape[1]), np.float32)
    for t, n in enumerate(running.tolist()):
        at = start[:n] + t
        state = (state[:n] @ step if t else state[:n]) * likely[at]
        state /= state.sum(1, keepdims=True)
        forward[at] = state
    for t in range(len(running) - 2, -1, -1):
        at = start[: running[t + 1]] + t
        state = (backward[at + 1] * likely[at + 1]) @ step.T
        backward[at] = state / state.sum(1, keepdims=True)
    both = forward * backward
    return both / both.sum(1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 6, rate: float = 0.15) -> LanguageModel:
    """Fit by stochastic gradient on code-switched sequences.

    Runs of ``SEGMENT`` words from texts of all languages are shuffled into
    sequences, each word labelled with its text's language.
    """
    languages = sorted(set(labels))
    n, rng = len(languages), np.random.default_rng(5)
    if not texts:
        nothing = np.zeros((0, 0), np.float32)
        return LanguageModel([], nothing, (np.zeros(0, np.uint64), nothing), nothing, nothing)
    w = words_of(texts, str.isalpha)
    affixes, grams, before = _features(w)
    label = np.repeat(np.searchsorted(languages, labels), np.diff(w.offset))
    hashes, word = np.unique(w.hash, return_inverse=True)
    counts = np.bincount(word * n + label, minlength=len(hashes) * n).reshape(-1, n)
    common = counts.sum(1) >= 5
    lexicon = hashes[common], (counts[common] >= 0.2 * counts[common].sum(1, keepdims=True)).astype(np.float32)
    known = _known(w.hash, lexicon)
    weights, lexicon_weights, transitions = np.zeros((BUCKETS, n), np.float32), np.zeros((n, n), np.float32), np.zeros((n, n), np.float32)
    squares = [np.full_like(x, 1e-6) for x in (weights, lexicon_weights, transitions)]
    spare = len(label) // SEGMENT * SEGMENT
    runs, batch = np.arange(spare).reshape(-1, SEGMENT), 64 * SEQUENCE
    for _ in range(epochs):
        order = rng.permutation(runs).ravel()
        for first in range(0, len(order), batch):
            at = order[first : first + batch]
            letters = w.stop[at] - w.start[at]
            owner = np.repeat(np.arange(len(at)), letters)
            inner = grams[np.repeat(before[at] - np.concatenate([[0], np.cumsum(letters)[:-1]]), letters) + np.arange(len(owner))]
            share = (1 / letters)[owner]
            scores = weights[affixes[at]].sum(1) + known[at] @ lexicon_weights
            scores += np.stack([np.bincount(owner, share * weights[inner, k].sum(1), len(at)) for k in range(n)], 1)
            offset = np.append(np.arange(0, len(at), SEQUENCE), len(at))
            found = forward_backward(scores.astype(np.float32), offset, transitions)
            error = np.eye(n, dtype=np.float32)[label[at]] - found
            rows = np.concatenate([affixes[at].ravel(), inner.ravel()])
            parts = np.concatenate([np.repeat(error, affixes.shape[1], 0), np.repeat(error[owner] * share[:, None], 2, 0)])
            inside = np.ones(len(at), bool)
            inside[offset[:-1]] = False
            now = np.flatnonzero(inside)
            expected = found[now - 1].T @ found[now]
            actual = np.bincount(label[at][now - 1] * n + label[at][now], minlength=n * n).reshape(n, n)
            slopes = (
                np.stack([np.bincount(rows, parts[:, k], BUCKETS) for k in range(n)], 1),
                known[at].T @ error,
                actual - expected,
            )
            for value, square, slope in zip((weights, lexicon_weights, transitions), squares, slopes):
                square += slope**2
                value += rate * slope / np.sqrt(square)
    return LanguageModel(languages, weights, lexicon, lexicon_weights, transitions)


def training_texts(documents: DataFrame, sample_rows: int) -> DataFrame:
    """Distinct ``(text, lang)`` to learn from, about ``sample_rows`` in all.

    Languages share them evenly, and each has about ``LEAST_TEXTS`` at least or
    all its texts, so that a rare language is learned too.  Texts are taken by
    hash, always the same ones.
    """
    rows = documents.where("lang IS NOT NULL AND text IS NOT NULL").select(F.array_join(excerpts(F.col("text"), TAUGHT_PARTS, PART_CHARS), "").alias("text"), "lang")
    found = rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts")).collect()
    each = max(sample_rows // max(len(found), 1), LEAST_TEXTS)
    limits = documents.sparkSession.createDataFrame([(r["lang"], int((1 << 30) * min(1.0, each / r["texts"]))) for r in found], "lang string, below long")
    place = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 30))
    return rows.join(F.broadcast(limits), "lang").where(place < F.col("below")).select("text", "lang").distinct()


def fit_languages(documents: DataFrame, sample_rows: int = 1_000) -> LanguageModel:
    """Learn every language of ``documents`` from its ``training_texts``.

    Only ``text`` and ``lang`` are read.  Texts of more than ``TAUGHT_PARTS *
    PART_CHARS`` characters teach by that many parts, spread over the text.
    """
    sample = training_texts(documents, sample_rows).orderBy("text", "lang").toArrow().to_pydict()
    return train(sample["text"], sample["lang"])


def label_texts(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Language and its share of the distinct words for each text, ``und`` and 0 for
    texts without a letter (or without a learned language)."""
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    scores, counts, weights = [], [], []
    for _, part in chunks(texts):
        w = words_of(part, str.isalpha)
        scores.append(_emissions(w, model))
        counts.append(np.diff(w.offset))
        owner = np.repeat(np.arange(len(part), dtype=np.uint64), counts[-1])
        _, word, repeats = np.unique(mix(w.hash + owner), return_inverse=True, return_counts=True)
        weights.append(1 / repeats[word])
    counts = np.concatenate(counts) if counts else np.zeros(0, np.int64)
    offset = np.concatenate([[0], np.cumsum(counts)])
    found = forward_backward(np.concatenate(scores), offset, model.transitions) if counts.any() else np.zeros((0, len(model.languages)))
    sums = np.zeros((len(found) + 1, len(model.languages)))
    np.cumsum(found * np.concatenate(weights)[:, None] if counts.any() else found, 0, out=sums[1:])
    share = np.diff(sums[offset], axis=0)
    share /= np.maximum(share.sum(1, keepdims=True), 1e-9)
    best = share.argmax(1)
    return [model.languages[k] if c else UNKNOWN for k, c in zip(best, counts)], np.minimum(share[np.arange(len(best)), best], 1.0)


def _labels(text: Column, model: LanguageModel) -> Column:
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang_pred string, score double")
    def labels(text: pa.Array) -> pa.Array:
        found, score = label_texts(text.to_pylist(), model)
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(score, pa.float64())], fields=list(kind))

    return labels(text)


def label_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``(row, language)``: every input row as a struct with a struct of
    ``lang_pred`` and ``score``, that language's share of the distinct words.

    Whole texts are labelled.  Null and empty texts and texts without a letter
    are ``und`` with score 0; of tied languages the first by name wins."""
    return documents.select(F.struct("*").alias("row"), _labels(documents["text"], model).alias("language"))
