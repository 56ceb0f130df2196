"""Prepares documents for training: filters, removes copies and leaks, and encodes.

Each stage takes the session, the documents its predecessor kept and the folder of
the other tables. All but the last return the columns of the documents they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shortfall.llm import stages
from shortfall.llm.staging import staged

STAGES = [
    ("toxicity", stages.without_toxic_documents),
    ("near duplicates", stages.without_near_duplicates),
    ("benchmark decontamination", stages.without_benchmark_passages),
    ("secret scan", stages.without_secrets),
    ("byte-pair encoding", stages.encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
