"""Toxicity scores from dense text features.

Boosted trees see how densely a text uses words that toxic texts favour, how
near those stand to second-person pronouns, and its rates of capitals,
punctuation and obfuscated spelling.  Isotonic regression turns the trees'
output into a probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.llm.staging import bounded_sample
from quotelake.llm.text import Words, chunks, span_hashes, totals, words_of
from quotelake.llm.trees import CalibratedTrees, fit_calibrated_trees, score_rows

# Pronouns that address the reader, in English, French, German and Spanish.
SECOND_PERSON = (
    "you your yours yourself u ur tu te toi ton ta tes vous votre vos "
    "du dich dir dein deine ihr euch ti tú usted ustedes vosotros"
).split()
STEMS = (4, 5)  # leading letters that stand for inflected or suffixed forms
NEAR = 5  # words between an insult and the pronoun it may aim at


class ToxicityModel(NamedTuple):
    lexicon: np.ndarray
    trees: CalibratedTrees


def _units(words: Words) -> list[np.ndarray]:
    """Hashes of each word and of its leading letters."""
    return [words.hash, *(span_hashes(words.rolling, words.start, np.minimum(words.start + k, words.stop)) for k in STEMS)]


@F.arrow_udf(T.ArrayType(T.LongType()))
def _distinct_units(text: pa.Array) -> pa.Array:
    out = []
    for _, part in chunks(text.to_pylist()):
        words = words_of(part)
        units = np.stack(_units(words), 1).view(np.int64)
        out += [np.unique(units[a:b]) for a, b in zip(words.offset, words.offset[1:])]
    return pa.array(out, pa.list_(pa.int64()))


def text_features(texts: list[str | None], lexicon: np.ndarray) -> np.ndarray:
    """One row of features per text; null and empty texts give zeros."""
    pronouns = words_of([" ".join(SECOND_PERSON)]).hash
    rows = []
    for _, part in chunks(texts):
        w = words_of(part)
        n_words = np.maximum(np.diff(w.offset), 1)
        spans = np.concatenate([[0], w.text_stop])
        n_chars = np.maximum(np.diff(spans) - 1, 1)
        whole, *stems = (np.isin(u, lexicon) for u in _units(w))
        stem = np.logical_or.reduce(stems)
        listed = whole | stem
        addressed = np.isin(w.hash, pronouns)
        reach = np.concatenate([[0], np.cumsum(addressed)])
        i, owner = np.arange(len(listed)), np.repeat(w.offset[:-1], np.diff(w.offset))
        last = np.repeat(w.offset[1:], np.diff(w.offset))
        near = listed & (reach[np.minimum(i + NEAR + 1, last)] > reach[np.maximum(i - NEAR, owner)])
        upper, mark = w.codes != w.lower, ~w.inside & (w.codes > 32)
        inner = np.zeros(len(mark), bool)
        inner[1:-1] = mark[1:-1] & w.inside[:-2] & w.inside[2:]
        digits = np.concatenate([[0], np.cumsum((w.codes >= 48) & (w.codes <= 57))])
        digits, length = digits[w.stop] - digits[w.start], w.stop - w.start
        capitals = np.concatenate([[0], np.cumsum(upper)])
        shouted = (capitals[w.stop] - capitals[w.start] == length) & (length > 1)
        shares = [totals(x, w.offset) / n_words for x in (whole, stem, near, addressed, shouted, (digits > 0) & (digits < length))]
        rates = [totals(x, spans) / n_chars for x in (upper, mark, (w.codes == 33) | (w.codes == 63), inner)]
        rows.append(np.stack([*shares, *rates, np.log1p(totals(whole, w.offset)), np.log1p(totals(stem, w.offset)), np.log1p(totals(near, w.offset))], 1))
    return np.concatenate(rows) if rows else np.zeros((0, 13))


def _features(text: Column, lexicon: np.ndarray) -> Column:
    @F.arrow_udf("array<double>")
    def features(text: pa.Array) -> pa.Array:
        return pa.array(list(text_features(text.to_pylist(), lexicon)), pa.list_(pa.float64()))

    return features(text)


def _lexicon(units: np.ndarray, toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int, odds: float) -> np.ndarray:
    """Units found in at least three toxic texts and ``odds`` times likelier there."""
    ratio = (toxic + 0.5) / (n_toxic + 1) / ((clean + 0.5) / (n_clean + 1))
    return np.sort(units[(toxic >= 3) & (ratio >= odds)].view(np.uint64))


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = 12_000, lexicon_size: int = 20_000, odds: float = 8.0) -> ToxicityModel:
    """Learn from up to about ``sample_rows`` of ``labels(doc_id, toxic)``.

    The lexicon holds up to ``lexicon_size`` words and word beginnings.  For
    the rows that train the trees it comes from the other half of the rows,
    so no row is judged by words counted in itself.  Rows whose label is null
    are left out; without both classes every score is the share of label 1.
    """
    labels = labels.select("doc_id", F.col("toxic").alias("label")).where("label IN (0, 1)")
    sample = bounded_sample(labels, F.col("doc_id"), sample_rows)
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label", F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half"))
    sizes = {(r["half"], r["label"]): r["count"] for r in rows.groupBy("half", "label").count().collect()}
    groups = [(half, label) for half in (0, 1) for label in (1, 0)]
    counted = (
        rows.select("label", "half", F.explode(_distinct_units("text")).alias("unit")).groupBy("unit")
        .agg(*(F.count(F.when((F.col("half") == h) & (F.col("label") == y), 1)).alias(f"n{h}{y}") for h, y in groups))
        .where("n01 + n11 >= 3").orderBy(F.desc(F.expr("(n01 + n11) / (n00 + n10 + 1)")), "unit").limit(lexicon_size).toArrow()
    )
    units = counted["unit"].to_numpy()
    seen = {g: counted[f"n{g[0]}{g[1]}"].to_numpy() for g in groups}
    half = [_lexicon(units, seen[h, 1], seen[h, 0], sizes.get((h, 1), 0), sizes.get((h, 0), 0), odds) for h in (0, 1)]
    whole = _lexicon(units, seen[0, 1] + seen[1, 1], seen[0, 0] + seen[1, 0], *(sizes.get((0, y), 0) + sizes.get((1, y), 0) for y in (1, 0)), odds)
    trained = [rows.where(F.col("half") == 1 - h).select(_features(F.col("text"), half[h]).alias("features"), "label") for h in (0, 1)]
    return ToxicityModel(whole, fit_calibrated_trees(trained[0].union(trained[1])))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(row, score)``: every input row as a struct with its score, 0 to 1.

    The whole text counts.  Null and empty texts are scored like a text
    without words; extra columns stay inside ``row`` whatever their names.
    """
    return score_rows(model.trees, documents.select(F.struct("*").alias("row"), _features(documents["text"], model.lexicon).alias("features")))
