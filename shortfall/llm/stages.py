"""Stages of the corpus pipeline: each applies one operator's decisions to the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.llm import bpe, decontamination, near_duplicates, secret_scan, toxicity
from shortfall.llm.queries import tokenizer_path


def without_toxic_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    terms = toxicity.learn_toxicity(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return toxicity.without_toxic(docs, terms)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    groups = near_duplicates.near_duplicate_groups(docs, shingle_words=5, percent=80)
    return docs.join(groups.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.benchmark_passages(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents with credentials replaced; ``n_chars`` follows the changed text."""
    forest = secret_scan.learn_secrets(secret_scan.assigned_findings(docs))
    clean = secret_scan.without_secrets(docs, forest)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def encoded(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of the documents."""
    return bpe.encode_texts(docs, tokenizer_path())
