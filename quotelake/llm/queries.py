"""Each text job applied to a whole folder of tables.

Every function takes the session and the folder that holds ``documents``,
``labels``, ``pages``, ``benchmark`` and ``embeddings`` as Parquet.  Tokenizer
files lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.decontamination import match_benchmark
from quotelake.llm.infill import fill_in_middle, original_text
from quotelake.llm.language import fit_languages, label_languages
from quotelake.llm.licenses import scan_licenses
from quotelake.llm.mixing import mix_sources
from quotelake.llm.neardup import near_duplicates
from quotelake.llm.packing import pack_documents
from quotelake.llm.quality import fit_quality, score_quality
from quotelake.llm.resampling import resample
from quotelake.llm.sharding import assign_shards
from quotelake.llm.staging import held_out
from quotelake.llm.toxicity import fit_toxicity, score_toxicity
from quotelake.llm.urls import Rule, judge_urls
from quotelake.llm.vectors import near_vectors
from quotelake.sources.tables import table_path

SHARDS = 24
GOOD, TOXIC = 0.3, 0.7  # scores from which a text counts as good, and as toxic
URL_RULES = [
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    documents, kept_back = _table(spark, folder, "documents"), held_out(F.col("doc_id"), 5, 0)
    model = fit_languages(documents.where(~kept_back).select("text", "lang"))
    labelled = label_languages(documents.select("doc_id", "text"), model)
    return labelled.select("row.doc_id", held_out(F.col("row.doc_id"), 5, 0).alias("held_out"), "language.lang_pred", "language.score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl or keep each page, by its URL."""
    judged = judge_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("row.page_id", "host", "path", "rule", "verdict", "score")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in a document, with its character span."""
    scanned = scan_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    return scanned.select("row.doc_id", F.explode("notices").alias("notice")).select("doc_id", "notice.*")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and position of every document; shards hold near-equal bytes."""
    placed = assign_shards(_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labels of four fifths."""
    documents, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    scored = score_quality(documents, fit_quality(documents, labels.where(~held_out(F.col("doc_id"), 5, 0))))
    return scored.select("row.doc_id", held_out(F.col("row.doc_id"), 5, 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document, and the one to keep."""
    return near_duplicates(_table(spark, folder, "documents")).drop("key")


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and component of every embedding."""
    return near_vectors(_table(spark, folder, "embeddings"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from labels of two thirds."""
    documents, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    scored = score_toxicity(documents, fit_toxicity(documents, labels.where(~held_out(F.col("doc_id"), 3, 1))))
    return scored.select("row.doc_id", held_out(F.col("row.doc_id"), 3, 1).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the words it covers."""
    matched = match_benchmark(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return matched.select("row.doc_id", F.explode("matches").alias("match")).select("doc_id", "match.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the source mix takes."""
    mixed = mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def infill_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle example, and of the text
    rebuilt from it."""
    made = fill_in_middle(_table(spark, folder, "documents").select("doc_id", "text"))
    output, restored = F.col("output"), original_text(F.col("output"), F.col("form"))
    return made.select(
        "row.doc_id", F.col("lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2(output.cast("binary"), 256).alias("output_sha256"), F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    packed = pack_documents(_table(spark, folder, "documents"), tokenizer)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quarter of all documents drawn to resemble the benchmark."""
    return resample(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
