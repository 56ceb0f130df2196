"""Latest-date lookups and ranked top-n lists."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortfall.session import shared_root


def latest_value(df: DataFrame, column: str = "fecha") -> dt.date | None:
    """The maximum of ``column`` as one scalar (None on an empty input).

    Only one value reaches the driver. Filters written with it are literals,
    so they are pushed into the Parquet scan and prune ``fecha`` partitions.
    """
    row = df.agg(F.max(column).alias("m")).first()
    return None if row is None else row["m"]


def on_value(column: str, value) -> Column:
    """``column = value``; an absent value (empty input) matches nothing."""
    if value is None:
        return F.lit(False)
    return F.col(column) == F.lit(value)


def ranked_top(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` numbered 1..n.

    ``orderBy().limit(n)`` runs as a distributed top-n (each task keeps n rows),
    so only n rows are ever ranked together.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def numbered(df: DataFrame, order: Sequence[Column], col: str = "position") -> DataFrame:
    """Number every row 1..N in ``order`` without gathering rows in one task.

    The rows are range-partitioned by the sort and written once as a reliable
    checkpoint with their place within their partition, so the numbering is stable
    when an executor is lost. One count for each partition reaches the driver and
    comes back as what the partitions before it hold.
    """
    shared_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("_id", 33)
    counts = sorted(map(tuple, ordered.groupBy(part.alias("part")).count().collect()))
    starts, before = [], 0
    for number, count in counts:
        starts.append((number, before + 1 - (number << 33)))
        before += count
    shifts = df.sparkSession.createDataFrame(starts, "_part bigint, _shift bigint")
    return ordered.withColumn("_part", part).join(F.broadcast(shifts), "_part").withColumn(
        col, F.col("_id") + F.col("_shift")).drop("_part", "_id", "_shift")
