"""Allow or block URLs: listed hosts and folders first, boosted trees for the rest.

The trees learn from URLs that the lists already judge.  They see lexical
features: lengths, depth, digit share, character entropy, parameters, and how
often URLs with the same host endings were blocked.  An ending that was only
ever blocked, or only ever allowed, says nothing about its other URLs, so it
counts as unknown.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.staging import bounded_sample, staged
from quotelake.llm.trees import CalibratedTrees, fit_calibrated_trees, score_rows

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``place`` is a host and a path beginning, like ``example.com/en/``; it
    covers the host and its subdomains."""

    verdict: str
    place: str


class UrlModel(NamedTuple):
    """``blocked`` has the share of blocked URLs by host ending, and ``usual``
    serves for other endings."""

    usual: float
    blocked: dict[str, float]
    trees: CalibratedTrees


def host_of(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?`` or ``#``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as a struct of ``place`` and ``verdict``, else null."""
    found = F.lit(None).cast("struct<place: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.place), r.place)):
        domain, slash, folder = rule.place.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + folder)
        found = F.when(fits, F.struct(F.lit(rule.place).alias("place"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _endings(host: str) -> tuple[str, str]:
    """The last label and the last two labels of a host."""
    labels = host.rsplit(".", 2)
    return labels[-1], ".".join(labels[-2:])


def url_features(url: str, host: str, path: str, shares: list[float]) -> list[float]:
    n = max(len(url), 1)
    counts = Counter(url)
    entropy = -sum(c / n * math.log2(c / n) for c in counts.values())
    query = url.partition("#")[0].partition("?")[2]
    digits = sum(c.isdigit() for c in url)
    return [
        len(url), len(host), len(path), host.count("."), host.count("-"),
        sum(map(bool, path.split("/"))), digits / n, entropy,
        sum(map(bool, re.split("[&;]", query))), *shares,
    ]


def _features(url: Column, host: Column, path: Column, informed: Column, blocked: dict[str, float], usual: float) -> Column:
    @F.arrow_udf("array<double>")
    def features(url: pa.Array, host: pa.Array, path: pa.Array, informed: pa.Array) -> pa.Array:
        rows = zip(url.to_pylist(), host.to_pylist(), path.to_pylist(), informed.to_pylist())
        return pa.array([[float(x) for x in url_features(u or "", h, p, [blocked.get(e, usual) if i else usual for e in _endings(h)])] for u, h, p, i in rows], pa.list_(pa.float64()))

    return features(url, host, path, informed)


def fit_urls(judged: DataFrame, sample_rows: int = 20_000) -> UrlModel:
    """Learn from up to about ``sample_rows`` of ``judged(url, host, path, verdict)``.

    One half of the rows teaches the shares of all its host endings; the other
    half grows the trees, so no row meets its own verdict.  Half of the latter
    rows see no shares.  Rows that know the same endings weigh as much blocked
    as allowed: not knowing an ending speaks for neither verdict.
    """
    sample = bounded_sample(judged, F.col("url"), sample_rows)
    part = F.pmod(F.xxhash64("url", F.monotonically_increasing_id()), F.lit(4))  # equal URLs are spread too
    rows = staged(sample.select("url", "host", "path", part.alias("part"), (F.col("verdict") == "block").cast("double").alias("label")), "judged-urls")
    usual = rows.agg(F.avg("label")).first()[0]
    usual = 0.5 if usual is None else usual
    last = F.substring_index("host", ".", -1), F.substring_index("host", ".", -2)
    endings = rows.where("part < 2").select("label", F.explode(F.array_distinct(F.array(*last))).alias("ending"))
    mixed = endings.groupBy("ending").agg(F.sum("label").alias("ones"), F.count("*").alias("n")).where("ones > 0 AND ones < n")
    blocked = {r["ending"]: (r["ones"] + 5 * usual) / (r["n"] + 5) for r in mixed.collect()}
    learned = rows.where("part >= 2").select(_features(F.col("url"), F.col("host"), F.col("path"), F.col("part") == 2, blocked, usual).alias("features"), "label")
    known = F.concat(*[(F.element_at("features", -k) != usual).cast("string") for k in (1, 2)])
    return UrlModel(usual, blocked, fit_calibrated_trees(learned.withColumn("group", known), balanced=True))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``(row, host, path, rule, verdict, score)`` for every row of ``pages``.

    ``row`` is the input row.  A fitting rule decides; else the verdict is
    ``block`` where the trees' score, the probability of a block, is 0.5 or
    more.  Null URLs and URLs without ``://`` have an empty host and path, fit
    no rule and are scored like the rest.  Very long URLs are scored whole and
    equal URLs get equal verdicts; no rule fitting at all scores 0.5.
    """
    url = pages["url"]
    parts = pages.select(F.struct("*").alias("page"), url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"))
    parts = parts.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    model = fit_urls(parts.where("rule IS NOT NULL").select("url", "host", "path", "rule.verdict"))
    whole = F.struct("page", "host", "path", "rule").alias("row")
    scored = score_rows(model.trees, parts.select(whole, _features(F.col("url"), F.col("host"), F.col("path"), F.lit(True), model.blocked, model.usual).alias("features")))
    verdict = F.coalesce("row.rule.verdict", F.when(F.col("score") >= 0.5, "block").otherwise("allow"))
    return scored.select(F.col("row.page").alias("row"), "row.host", "row.path", F.col("row.rule.place").alias("rule"), verdict.alias("verdict"), "score")
