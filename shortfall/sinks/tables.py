"""Writing result tables to folders and reporting what was written."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


#: Blanks at the ends of a text are part of it, and quotes within are doubled.
CSV_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


@dataclass(frozen=True)
class Output:
    """One table to write: its DataFrame, format, partition columns and the order of its rows over all files."""

    df: DataFrame
    fmt: str = "parquet"
    partition_by: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()


def write_output(out: Output, path: str) -> int:
    """Write one table, replacing what a previous run left at ``path``; returns its number of rows."""
    rows = out.df.orderBy(*out.order_by) if out.order_by else out.df
    seen = Observation()
    writer = rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if out.fmt == "csv":
        writer = writer.options(**CSV_TEXT)
    if out.partition_by:
        writer = writer.partitionBy(*out.partition_by)
    writer.format(out.fmt).save(path)
    return seen.get.get("rows", 0)


def read_output(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if fmt == "csv":
        # Quoted fields may hold line breaks; read them as one record each.
        reader = reader.options(**CSV_TEXT).option("multiLine", True)
    return reader.load(path)


def write_bundle(spark: SparkSession, outputs: dict[str, Output], folder: str,
                 concurrency: int = 8) -> DataFrame:
    """Write each table to ``folder/<name>`` and return (table, rows), counted while
    they were written.

    The tables are independent, so their write jobs are submitted from a few
    threads at once and share the cluster instead of running one after the
    other; each write is still a normal, distributed Spark job.
    """
    paths = {name: f"{folder.rstrip('/')}/{name}" for name in outputs}
    workers = max(1, min(concurrency, len(outputs)))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        jobs = {name: pool.submit(write_output, out, paths[name]) for name, out in outputs.items()}
        counts = [(name, job.result()) for name, job in jobs.items()]
    return spark.createDataFrame(counts, "table string, rows bigint")
