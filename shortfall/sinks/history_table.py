"""The typed history table: full ingest and the idempotent daily upsert.

The table is Parquet partitioned by ``fecha`` so every latest-day query
prunes to one folder. A day is replaced with dynamic partition overwrite:
only the ``fecha=D`` folder is rewritten, as one job commit, and a rerun for
D rewrites the same folder instead of adding to it. A small ledger records
finished days so an interrupted run over many days resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.functions.parsing import iso_date
from shortfall.session import task_count
from shortfall.sources.history import HISTORY_COLUMNS, HISTORY_SCHEMA, quarantined_history, type_history


def ingest_history(raw: DataFrame, table_path: str, quarantine_path: str,
                   partitions: int | None = None) -> None:
    """Type and validate the whole raw history and (re)write the table.

    Rows are range-partitioned by (fecha, id): each task writes few,
    date-aligned files, and the de-duplication on (fecha, id) reuses that
    partitioning, so the whole ingest is a single shuffle. Rows sharing an
    id are identical, so they share their date and collapse to one row.
    """
    n = partitions or task_count(raw)
    typed = type_history(raw).repartitionByRange(n, "fecha", "id").dropDuplicates(["fecha", "id"])
    typed.write.mode("overwrite").partitionBy("fecha").parquet(table_path)
    quarantined_history(raw).write.mode("overwrite").parquet(quarantine_path)


def read_history_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed history table, columns in their canonical order."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(table_path).select(*HISTORY_COLUMNS)


def _day_rows(raw: DataFrame, day: dt.date) -> DataFrame:
    # The text comparison is pushed into the Parquet scan of the raw table.
    same_day = raw.where(F.col("fecha").cast("string") == F.lit(day.isoformat()))
    return type_history(same_day).dropDuplicates(["id"])


def live_runs(spark: SparkSession, ledger_path: str) -> DataFrame | None:
    """The run that holds each finished date, from the ledger; None without a ledger."""
    try:
        ledger = spark.read.parquet(ledger_path)
    except AnalysisException:
        return None
    return ledger.groupBy("fecha").agg(F.max(F.struct("finished_at", "run"))["run"].alias("run"))


def read_live_history(spark: SparkSession, table_path: str, ledger_path: str) -> DataFrame:
    """The typed rows of the live run of each date; earlier and unfinished runs are left out.

    The ledger has one live run for each calendar date, so it is broadcast. Before the
    first run the history is empty.
    """
    runs = live_runs(spark, ledger_path)
    if runs is None:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    table = spark.read.schema(HISTORY_SCHEMA + ", run string").parquet(table_path)
    return table.join(F.broadcast(runs), ["fecha", "run"], "left_semi").select(*HISTORY_COLUMNS)


def load_days(raw: DataFrame) -> list[dt.date]:
    """Distinct valid load dates of a raw table, ascending (bounded by the calendar)."""
    dates = raw.select(iso_date(F.col("fecha").cast("string")).alias("d")).where("d is not null").distinct()
    return sorted(r[0] for r in dates.collect())


def stage_by_day(raw: DataFrame, staging_path: str) -> DataFrame:
    """Type the raw rows once into a table partitioned by fecha, so that each
    day's upsert reads one partition instead of scanning all raw rows again."""
    type_history(raw).repartitionByRange(task_count(raw), "fecha", "id").write.mode("overwrite") \
        .partitionBy("fecha").parquet(staging_path)
    return read_history_table(raw.sparkSession, staging_path)


def append_history_days(raw: DataFrame, table_path: str, ledger_path: str, quarantine_path: str,
                        days: list[dt.date] | None = None, staging_path: str | None = None) -> list[dt.date]:
    """Load dates one by one in ascending order, each replacing what it held before.

    The rows of a date go to a folder of their own run, and one ledger row then makes
    that run the live one: a job stopped before it leaves the date as it was. By
    default every load date of ``raw`` that the ledger doesn't know yet is loaded;
    dates given as ``days`` are always loaded again, also when ``raw`` has no rows for
    them any more. Rows whose fecha is not a date go to quarantine. With
    ``staging_path`` the raw rows are typed once into a table partitioned by date, so
    that each date reads only its own. Returns the dates loaded.
    """
    spark = raw.sparkSession
    quarantined_history(raw).write.mode("overwrite").parquet(quarantine_path)
    source = stage_by_day(raw, staging_path) if staging_path else None
    if days is None:
        runs = live_runs(spark, ledger_path)
        known = set() if runs is None else {r["fecha"] for r in runs.select("fecha").collect()}
        days = [d for d in load_days(raw) if d not in known]
    for day in sorted(days):
        run = f"run-{uuid.uuid4().hex}"
        rows = _day_rows(raw, day) if source is None else source.where(F.col("fecha") == F.lit(day)).dropDuplicates(["id"])
        rows.withColumn("run", F.lit(run)).write.mode("append").partitionBy("fecha", "run").parquet(table_path)
        spark.range(1).select(F.lit(day).alias("fecha"), F.lit(run).alias("run"),
                              F.current_timestamp().alias("finished_at")).write.mode("append").parquet(ledger_path)
    return sorted(days)
