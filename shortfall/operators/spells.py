"""Spells of shortage: unbroken runs of load dates on which a stock line is negative.

A stock line is a product on a pallet in a warehouse. A run follows the calendar of
loads, so days on which nothing was loaded don't break it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shortfall.operators.history_pivot import fill_label

LINE = ["ProductId", "LabelId", "InventLocationId"]


def load_calendar(history: DataFrame) -> DataFrame:
    """Each load date with its ``place`` among them, from 1, and whether it is the latest.

    One row a date, so ranking them together and sending them to all tasks is bounded
    by the calendar.
    """
    dates = history.select("fecha").distinct()
    return dates.select("fecha", F.row_number().over(Window.orderBy("fecha")).alias("place"),
                        (F.row_number().over(Window.orderBy(F.desc("fecha"))) == 1).alias("is_latest"))


def shortage_spells(history: DataFrame) -> DataFrame:
    """Every spell of every line: its dates, length, lowest stock and whether it is still open.

    Rows are first reduced to one a line and date. Within a line, dates of one spell
    have places in the calendar that grow as fast as their own number does.
    """
    negative = history.where((F.col("Stock") < 0) & F.col("InventLocationId").isNotNull())
    days = negative.withColumn("LabelId", fill_label(F.col("LabelId"))).groupBy(*LINE, "fecha").agg(
        F.min("Stock").alias("lowest"))
    line = Window.partitionBy(*LINE)
    placed = days.join(F.broadcast(load_calendar(history)), "fecha").withColumn(
        "run", F.col("place") - F.row_number().over(line.orderBy("fecha")))
    spells = placed.groupBy(*LINE, "run").agg(
        F.min("fecha").alias("start_date"), F.max("fecha").alias("end_date"), F.count("*").alias("dates"),
        F.min("lowest").cast("bigint").alias("worst_stock"), F.bool_or("is_latest").alias("is_open"))
    return spells.select(
        *LINE, F.row_number().over(line.orderBy("start_date")).alias("spell"), "start_date", "end_date", "dates",
        (F.datediff("end_date", "start_date") + 1).alias("days"), "worst_stock", "is_open")
