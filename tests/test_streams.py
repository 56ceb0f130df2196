"""Stream ingest is exactly-once: a batch replayed after a crash adds nothing."""

import os

from pyspark.sql import functions as F

from shortfall import session
from shortfall.sinks.history_table import ingest_history, read_history_table
from shortfall.sources.reports import snapshot_lines
from shortfall.streaming.history_stream import read_streamed_history, start_history_stream
from shortfall.streaming.snapshot_stream import read_snapshot_table, start_snapshot_stream


def _forget_last_commit(checkpoint: str) -> None:
    """Drop the newest commit-log entry, as if the query died after its sink
    wrote but before the commit was recorded; the restart replays that batch."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def test_history_stream_replay_is_idempotent(spark, data_dir, tmp_path):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/inventario.parquet")
    landing = str(tmp_path / "landing")
    raw.repartitionByRange(3, "id").write.parquet(landing)
    args = dict(source_dir=landing, table_path=str(tmp_path / "table"), quarantine_path=str(tmp_path / "q"),
                checkpoint_path=str(tmp_path / "ck"), max_files_per_trigger=1)
    start_history_stream(spark, **args).awaitTermination()
    _forget_last_commit(str(tmp_path / "ck"))
    start_history_stream(spark, **args).awaitTermination()
    streamed = read_streamed_history(spark, str(tmp_path / "table"))
    ingest_history(raw, str(tmp_path / "batch"), str(tmp_path / "q2"))
    batch = read_history_table(spark, str(tmp_path / "batch"))
    assert streamed.count() == batch.count() == raw.select("id").distinct().count()
    assert streamed.exceptAll(batch).count() == 0


def test_snapshot_stream_skips_relanded_file_and_replays(spark, data_dir, tmp_path):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/report_rows.parquet")
    landing = str(tmp_path / "landing")
    raw.repartition(3, "source_file").write.parquet(landing)
    args = dict(source_dir=landing, table_path=str(tmp_path / "table"), quarantine_path=str(tmp_path / "q"),
                checkpoint_path=str(tmp_path / "ck"), max_files_per_trigger=1)
    start_snapshot_stream(spark, **args).awaitTermination()
    first = raw.agg(F.min("source_file")).first()[0]
    raw.where(F.col("source_file") == first).coalesce(1).write.mode("append").parquet(landing)
    start_snapshot_stream(spark, **args).awaitTermination()
    _forget_last_commit(str(tmp_path / "ck"))
    start_snapshot_stream(spark, **args).awaitTermination()
    streamed = read_snapshot_table(spark, str(tmp_path / "table"))
    expected = snapshot_lines(raw)
    assert streamed.count() == expected.count()
    assert streamed.exceptAll(expected).count() == 0


def test_stream_starts_on_an_empty_folder_with_a_schema(spark, data_dir, tmp_path):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/inventario.parquet")
    landing = tmp_path / "landing"
    landing.mkdir()
    args = dict(source_dir=str(landing), table_path=str(tmp_path / "table"), quarantine_path=str(tmp_path / "q"),
                checkpoint_path=str(tmp_path / "ck"), schema=raw.schema)
    start_history_stream(spark, **args).awaitTermination()
    raw.write.mode("append").parquet(str(landing))
    start_history_stream(spark, **args).awaitTermination()
    assert read_streamed_history(spark, str(tmp_path / "table")).count() == raw.count()


def test_history_stream_writes_with_more_tasks_for_more_rows(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 200)
    raw = spark.read.parquet(f"{data_dir}/sf0.001/inventario.parquet")
    raw.coalesce(1).write.parquet(str(tmp_path / "landing"))
    start_history_stream(spark, str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "q"),
                         str(tmp_path / "ck")).awaitTermination()
    files = spark.read.parquet(str(tmp_path / "table")).groupBy(F.input_file_name()).count()
    assert files.agg(F.max("count")).first()[0] < 600 and raw.count() > 2000
