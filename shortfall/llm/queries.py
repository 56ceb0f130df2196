"""Corpus jobs over a folder of tables, with their usual settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.llm import (
    bpe, decontamination, embedding_duplicates, language_model, merkle, near_duplicates, quality,
    repeated_passages, repeated_strings, secret_scan, sharding, token_alignment, toxicity,
)

TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 40


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.near_duplicate_groups(_table(spark, base_dir, "documents"), shingle_words=2, percent=80)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents with digests of their ids and decoded texts."""
    return bpe.encoding_digests(_table(spark, base_dir, "documents"), tokenizer_path())


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 40 uniformly shuffled shards of equal size."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return sharding.uniform_shards(_table(spark, base_dir, "documents"), SHARDS).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items they hold."""
    return decontamination.benchmark_passages(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def toxicity_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents; every fifth is kept out of training."""
    docs = _table(spark, base_dir, "documents")
    terms = toxicity.learn_toxicity(docs, _table(spark, base_dir, "labels"))
    return toxicity.toxicity_scores(docs, terms).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", "predicted", "passages")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without passages of 35 words that occur more than once."""
    return repeated_passages.without_repeats(_table(spark, base_dir, "documents"), 35).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def linked_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return embedding_duplicates.linked_vectors(_table(spark, base_dir, "embeddings"), 0.93)


def secrets_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of credentials in all documents."""
    docs = _table(spark, base_dir, "documents")
    return secret_scan.find_secrets(docs, secret_scan.learn_secrets(secret_scan.assigned_findings(docs)))


def quality_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grades of all documents: 0 poor, 1 good but toxic, 2 good; kept from grade 1 on."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    grades = labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1)
                           .when(F.col("quality") == 1, 2).alias("grade"))
    return quality.graded_documents(docs, quality.learn_grades(docs, grades, 3), least=1)


def text_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probabilities of all documents; every tenth is kept out of training."""
    return language_model.score_texts(_table(spark, base_dir, "documents"), tokenizer_path())


def manifest_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merkle proofs of all documents, tried on a copy in which about every seventh row is changed."""
    docs = _table(spark, base_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0

    def digest(n_chars: Column) -> Column:
        return merkle.row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")])

    rows = docs.select(F.col("lang").alias("part"), F.col("doc_id").cast("long"), digest(F.col("n_chars")).alias("leaf"),
                       F.when(changed, digest(F.col("n_chars") + 1)).alias("claim"))
    proofs = merkle.prove_rows(rows.withColumn("claim", F.coalesce("claim", "leaf")))
    siblings = F.array_join(F.transform("proof", lambda step: F.substring(step, 2, 64)), "")
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def documents_without_repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without strings of 400 bytes that occur more than once."""
    return repeated_strings.without_repeated_strings(_table(spark, base_dir, "documents"), 400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of all documents under two tokenizers, aligned by the bytes that they cover."""
    return token_alignment.align_tokens(_table(spark, base_dir, "documents"), tokenizer_path(),
                                        tokenizer_path(PIECE_MODEL), digests=True).withColumnRenamed("groups", "groups_sha256")
