"""Streaming ingest of inventory rows into the typed history table.

Raw history files landing in a folder are read with the file stream source;
each micro-batch is typed and written with ``foreachBatch``. Exactly-once
comes from two pieces: the source's offset log in the checkpoint assigns
every file to one batch id for good, and each batch writes only the
partitions ``fecha=D/batch_id=N`` with dynamic overwrite, so a batch that is
replayed after a crash rewrites its own folders instead of adding rows.
A late row goes to the partition of its own date, however late it is. Rows are dealt
out by date before, as each task sorts its rows by date to write them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shortfall.session import task_count
from shortfall.sources.history import HISTORY_COLUMNS, quarantined_history, type_history


def _overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def start_history_stream(spark: SparkSession, source_dir: str, table_path: str, quarantine_path: str,
                         checkpoint_path: str, max_files_per_trigger: int = 1,
                         available_now: bool = True, schema: StructType | str | None = None) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once the files
    present at start are processed (a restart picks up from the checkpoint)."""
    # A stream needs the raw schema up front; without one it is read from the
    # files already landed (so the folder must not be empty then).
    schema = schema if schema is not None else spark.read.parquet(source_dir).schema
    source = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        typed = type_history(batch).repartitionByRange(task_count(batch), "fecha", "id").withColumn("batch_id", F.lit(batch_id))
        _overwrite_partitions(typed, table_path, "fecha", "batch_id")
        bad = quarantined_history(batch).withColumn("batch_id", F.lit(batch_id))
        _overwrite_partitions(bad, quarantine_path, "batch_id")

    writer = (source.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_streamed_history(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed table the stream wrote (the batch sub-partition dropped)."""
    return (spark.read.parquet(table_path).withColumn("fecha", F.col("fecha").cast("date"))
            .select(*HISTORY_COLUMNS))
