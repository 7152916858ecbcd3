"""Gradient-boosted trees with isotonic calibration, learned from a bounded
table of feature rows."""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.staging import staged


class CalibratedTrees(NamedTuple):
    """``trees`` is None where the labels had one class only: every score is
    then ``prior``, the share of label 1 (0.5 without any label)."""

    prior: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_calibrated_trees(rows: DataFrame, iterations: int = 12, depth: int = 4, balanced: bool = False) -> CalibratedTrees:
    """Learn from ``rows(features array<double>, label)`` and, optionally, ``group``.

    Three quarters of the rows grow the trees; the rest calibrate them.  Where
    either part lacks a class, all rows serve both purposes.  ``balanced``
    gives both classes the same weight in every group, for labels whose
    proportions say nothing about the rows to be scored.
    """
    group = F.col("group") if "group" in rows.columns else F.lit("")
    rows = staged(
        rows.select(
            array_to_vector("features").alias("features"),
            F.col("label").cast("double").alias("label"),
            group.alias("group"),
            (F.pmod(F.xxhash64("features"), F.lit(4)) == 0).alias("calibrates"),
        ),
        "labelled-features",
    ).coalesce(4)
    counts, sizes = Counter(), Counter()
    for r in rows.groupBy("calibrates", "label", "group").count().collect():
        counts[r["calibrates"], r["label"]] += r["count"]
        sizes[r["group"], r["label"]] += r["count"]
    ones, total = sum(n for (_, label), n in counts.items() if label == 1), sum(counts.values())
    if ones in (0, total):
        return CalibratedTrees(ones / total if total else 0.5)
    weight = F.lit(1.0)
    for (name, label), n in sizes.items() if balanced else ():
        both = n + sizes[name, 1.0 - label]
        weight = F.when((F.col("group") == name) & (F.col("label") == label), both / (2 * n)).otherwise(weight)
    rows = rows.withColumn("weight", weight)
    split = min(counts.get((part, label), 0) for part in (False, True) for label in (0.0, 1.0)) >= 5
    trees = GBTClassifier(maxIter=iterations, maxDepth=depth, stepSize=0.3, minInstancesPerNode=3, weightCol="weight", seed=11).fit(rows.where("NOT calibrates") if split else rows)
    scored = _margins(trees, rows.where("calibrates") if split else rows)
    return CalibratedTrees(0.5 if balanced else ones / total, trees, IsotonicRegression(featuresCol="margin", weightCol="weight").fit(scored.select("margin", "label", "weight")))


def _margins(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("margin", vector_to_array("probability")[1])


def score_rows(model: CalibratedTrees, rows: DataFrame) -> DataFrame:
    """``rows(row, features array<double>)`` as ``(row, score)``, 0 to 1."""
    if model.trees is None:
        return rows.select("row", F.lit(model.prior).alias("score"))
    scored = _margins(model.trees, rows.select("row", array_to_vector("features").alias("features"))).select("row", "margin")
    return model.calibration.transform(scored).select("row", F.least(F.lit(1.0), F.greatest(F.lit(0.0), "prediction")).alias("score"))
