"""Intermediate tables in the folder that all executors share.

A written table cuts the lineage: when an executor is lost, later steps read
the files again instead of repeating the steps before.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shortfall.session import work_folder


def staged(df: DataFrame, label: str, *partition_by: str, codec: str | None = None) -> DataFrame:
    """Write ``df`` to a new shared folder, by its last columns if they are named, and return the written table.

    ``codec`` compresses the files; by default it is the session's.
    """
    folder = work_folder(df.sparkSession, label)
    df.write.partitionBy(*partition_by).parquet(folder, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def rows_in_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within this block, jobs send at most ``rows`` rows of text at a time to Python."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)
