"""Alerts on critical stock lines as inventory arrives.

Each batch first stores the lowest stock of its lines by date, under its own number.
Then the alerts of its dates, and of the load dates after them, are made anew from all
that is stored, so late rows revise alerts given before. A batch that is replayed after
a stop writes its own folders again, and the newest revision of a date counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shortfall.operators.history_pivot import CRITICAL_BELOW, fill_label
from shortfall.session import dealt_by
from shortfall.sources.history import type_history

_LINE = ["InventLocationId", "ProductId", "LabelId"]
_ALERT = ("InventLocationId string, fecha date, critical_lines bigint, new_lines bigint, resolved_lines bigint, "
          "worst_stock bigint")


def line_minima(history: DataFrame) -> DataFrame:
    """The lowest stock of each line and date; rows without a warehouse only tell that the date was loaded."""
    place = F.trim("InventLocationId").alias("InventLocationId")
    lines = history.select(place, "ProductId", fill_label(F.col("LabelId")).alias("LabelId"), "fecha", "Stock")
    return dealt_by(lines, *_LINE, "fecha").groupBy(*_LINE, "fecha").agg(F.min("Stock").alias("lowest"))


def critical_alerts(minima: DataFrame, limit: int = CRITICAL_BELOW) -> DataFrame:
    """For each warehouse and load date, the lines that are critical, turned critical or recovered.

    Each critical line speaks for its own date and for the next load date, so no date is
    joined with another. The calendar of loads has one row a date. A line may have several
    minima of one date, as batches store them; only critical ones are shuffled.
    """
    dates = minima.select("fecha").distinct().withColumn("following", F.lead("fecha").over(Window.orderBy("fecha")))
    critical = minima.where(F.col("InventLocationId").isNotNull() & (F.col("lowest") < limit)).join(F.broadcast(dates), "fecha")
    told = critical.select(*_LINE, F.inline(F.array(
        F.struct("fecha", F.col("lowest").alias("now"), F.lit(False).alias("before")),
        F.struct(F.col("following").alias("fecha"), F.lit(None).cast("bigint").alias("now"), F.lit(True).alias("before")))))
    lines = told.where("fecha is not null").groupBy(*_LINE, "fecha").agg(F.min("now").alias("now"), F.bool_or("before").alias("before"))
    on = F.col("now").isNotNull()
    return lines.groupBy("InventLocationId", "fecha").agg(
        F.count_if(on).alias("critical_lines"), F.count_if(on & ~F.col("before")).alias("new_lines"),
        F.count_if(~on).alias("resolved_lines"), F.min("now").alias("worst_stock"))


def _write_batch(df: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by, "batch_id").parquet(path)


def start_alert_stream(spark: SparkSession, source_dir: str, state_path: str, alerts_path: str, checkpoint_path: str,
                       schema: StructType | str, limit: int = CRITICAL_BELOW, max_files_per_trigger: int = 1,
                       available_now: bool = True) -> StreamingQuery:
    """Start the alerts on history files landing in ``source_dir``; a restart goes on from the checkpoint.

    With ``available_now`` the stream stops after the files that are there at its start.
    """
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)

    def revise(batch: DataFrame, batch_id: int) -> None:
        _write_batch(line_minima(type_history(batch)), state_path, batch_id, "fecha")
        stored = spark.read.schema(
            "InventLocationId string, ProductId string, LabelId string, lowest bigint, fecha date, batch_id int").parquet(state_path)
        # Load dates and those that this batch touched: bounded by the calendar.
        days = sorted(map(tuple, stored.groupBy("fecha").agg(F.bool_or(F.col("batch_id") == batch_id)).collect()))
        changed = [day for k, (day, own) in enumerate(days) if own or k and days[k - 1][1]]
        read = {day for k, (day, _) in enumerate(days) if day in changed or k + 1 < len(days) and days[k + 1][0] in changed}
        alerts = critical_alerts(stored.where(F.col("fecha").isin(list(read))), limit).where(F.col("fecha").isin(changed))
        revised = spark.createDataFrame([(None, day, None, None, None, None) for day in changed], _ALERT)
        _write_batch(alerts.unionByName(revised), alerts_path, batch_id)

    writer = source.writeStream.foreachBatch(revise).option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts as last revised; each revision marks its dates, also those left without alerts."""
    told = spark.read.schema(_ALERT + ", batch_id int").parquet(alerts_path)
    newest = told.where("InventLocationId is null").groupBy("fecha").agg(F.max("batch_id").alias("batch_id"))
    return told.where("InventLocationId is not null").join(F.broadcast(newest), ["fecha", "batch_id"], "left_semi").select(
        "InventLocationId", "fecha", "critical_lines", "new_lines", "resolved_lines", "worst_stock")
