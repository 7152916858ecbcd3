"""Clean, deduplicate, decontaminate, mix and shard a text corpus.

Each stage takes (session, documents, tables folder) and works on whatever
its predecessor kept.  ``run`` writes each stage's result to the cluster's
shared checkpoint folder and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.decontamination import match_benchmark
from quotelake.llm.mixing import mix_sources
from quotelake.llm.neardup import document_key, near_duplicates
from quotelake.llm.queries import SHARDS, TOXIC
from quotelake.llm.sharding import assign_shards
from quotelake.llm.staging import staged
from quotelake.llm.toxicity import fit_toxicity, score_toxicity
from quotelake.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the limit."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return score_toxicity(docs, fit_toxicity(docs, labels)).where(F.col("score") < TOXIC).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each class of near-duplicates, with the class's smallest id.

    Repeated rows are merged before the join, so that none of them is hot.
    """
    kept = near_duplicates(docs).where("kept").select("key")
    distinct = docs.select(F.struct("*").alias("row"), document_key().alias("key")).dropDuplicates(["key"])
    return distinct.join(kept, "key", "left_semi").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    matched = match_benchmark(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return matched.where(F.size("matches") == 0).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them; some repeat, some go."""
    mixed = mix_sources(docs).where("copies > 0").select(F.col("doc_id").alias("id"), F.col("source").alias("origin"), "copies").distinct()
    taken = docs.join(mixed, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("origin")))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select([docs[c] for c in docs.columns])


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shard and position of each document of the final corpus."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result over the folder's ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
