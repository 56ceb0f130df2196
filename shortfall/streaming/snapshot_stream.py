"""Incremental loading of landed snapshot report files into the snapshot table.

Report files land in a folder in any order, and a file may land again.
Each micro-batch is cleaned, dated and filtered like the batch ingest, then
anti-joined against lines already in the table — only the date partitions
of the batch's files are read, so the lookup stays small — and written to
``Fecha_Reporte=D/batch_id=N`` with dynamic overwrite. A replayed batch
rewrites its own folders and skips only lines of other batches, so stops
and restarts never lose or double a line.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shortfall.sources.reports import SNAPSHOT_COLUMNS, quarantined_reports, snapshot_lines


def _existing(spark: SparkSession, table_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table_path)
    except AnalysisException:
        return None


def start_snapshot_stream(spark: SparkSession, source_dir: str, table_path: str, quarantine_path: str,
                          checkpoint_path: str, max_files_per_trigger: int = 1,
                          available_now: bool = True, schema: StructType | str | None = None) -> StreamingQuery:
    """Start the incremental load of report files from ``source_dir``."""
    # A stream needs the raw schema up front; without one it is read from the
    # files already landed (so the folder must not be empty then).
    schema = schema if schema is not None else spark.read.parquet(source_dir).schema
    source = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            lines = snapshot_lines(batch)
            existing = _existing(spark, table_path)
            if existing is not None:
                days = [r[0] for r in lines.select("Fecha_Reporte").distinct().collect()]
                seen = (existing.where(F.col("Fecha_Reporte").cast("date").isin(days)
                                       & (F.col("batch_id") != F.lit(batch_id)))
                        .select("Archivo_Origen", "row_no"))
                lines = lines.join(seen, ["Archivo_Origen", "row_no"], "left_anti")
            (lines.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy("Fecha_Reporte", "batch_id").parquet(table_path))
            (quarantined_reports(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine_path))
        finally:
            batch.unpersist()

    writer = (source.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_snapshot_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The snapshot table, columns in canonical order."""
    return (spark.read.parquet(table_path).withColumn("Fecha_Reporte", F.col("Fecha_Reporte").cast("date"))
            .select(*SNAPSHOT_COLUMNS))
