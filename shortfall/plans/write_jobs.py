"""Jobs that write tables: ingests, the daily upsert and the report bundles.

Each job writes under a new folder below the shared checkpoint folder
(``spark.checkpoint.dir``) and returns what it wrote, read back from disk,
so the returned DataFrame starts from the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.operators import corrections, erp, pallets, slip_metrics, slips
from shortfall.operators import history_pivot as hp
from shortfall.operators import history_summary as hs
from shortfall.operators import snapshot_pivot as sp
from shortfall.operators.history_filters import HistoryFilter, apply_history_filter
from shortfall.functions.ordering import latest_value
from shortfall.session import computed_once, work_folder
from shortfall.sinks.history_table import append_history_days, ingest_history, read_history_table, read_live_history
from shortfall.sinks.tables import Output, read_output, write_bundle, write_output
from shortfall.sources import reports
from shortfall.sources.history import type_history
from shortfall.sources.landed_files import REPORT_LAYOUT, read_landed, rejected_files
from shortfall.sources.slip_exports import read_slip_exports
from shortfall.sources.tables import read_table


def history_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type and validate the raw history; write it partitioned by fecha."""
    root = work_folder(spark, "history-ingest")
    ingest_history(read_table(spark, base_dir, "inventario"), f"{root}/inventario", f"{root}/quarantine")
    return read_history_table(spark, f"{root}/inventario")


def history_daily_append(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Upsert every load date of the raw history, one date at a time in order.

    With a fixed ``target`` folder, a job that was stopped resumes after the last
    finished date when it runs again; by default the folder is a new one.
    """
    root = target or work_folder(spark, "history-daily")
    raw = read_table(spark, base_dir, "inventario")
    append_history_days(raw, f"{root}/inventario", f"{root}/ledger", f"{root}/quarantine",
                        staging_path=f"{root}/staging")
    return read_live_history(spark, f"{root}/inventario", f"{root}/ledger")


def history_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the history with later loads in place of earlier ones, and the replaced rows beside it."""
    root = work_folder(spark, "history-corrected")
    history = type_history(read_table(spark, base_dir, "inventario")).dropDuplicates(["id"])
    ranked = computed_once(corrections.ranked_loads(history))
    kept = corrections.kept_loads(ranked)
    write_output(Output(kept.hint("rebalance", "fecha"), partition_by=("fecha",)), f"{root}/inventario")
    write_output(Output(corrections.replaced_loads(ranked)), f"{root}/correcciones")
    return spark.read.schema(kept.schema).parquet(f"{root}/inventario").select(kept.columns)


def snapshot_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean and date the landed report lines; write the snapshot table
    partitioned by report date and quarantine undated files."""
    root = work_folder(spark, "snapshot-ingest")
    raw = read_table(spark, base_dir, "report_rows")
    _write_snapshot(reports.snapshot_lines(raw), f"{root}/snapshot")
    write_output(Output(reports.quarantined_reports(raw)), f"{root}/quarantine")
    return _read_snapshot(spark, f"{root}/snapshot")


def _write_snapshot(lines: DataFrame, path: str) -> None:
    """Write snapshot lines by report date; lines of one date go to few tasks, so it has few files."""
    write_output(Output(lines.hint("rebalance", "Fecha_Reporte"), partition_by=("Fecha_Reporte",)), path)


def _read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(reports.SNAPSHOT_SCHEMA).parquet(path).select(*reports.SNAPSHOT_COLUMNS)


def mixed_report_ingest(spark: SparkSession, paths: list[str], fmt: str = "parquet", name_from: str = "folder",
                        target: str | None = None) -> DataFrame:
    """Load landed report files with all kinds of headers into a snapshot table.

    Files that are unreadable, have no quantity or carry no date in their name are
    listed with the reason in the table ``quarantine`` beside it; all others load.
    """
    root = target or work_folder(spark, "mixed-reports")
    landed = read_landed(spark, paths, REPORT_LAYOUT, fmt, name_from=name_from)
    rows = landed.where(F.col("problem").isNull())
    undated = reports.quarantined_reports(rows).select("source_file", "reason").distinct()
    write_output(Output(rejected_files(landed).union(undated)), f"{root}/quarantine")
    _write_snapshot(reports.snapshot_lines(rows), f"{root}/snapshot")
    return _read_snapshot(spark, f"{root}/snapshot")


def erp_preprocess_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean every ERP export, write its lines in a folder named by the
    export's YYYYMMDD_HHMMSS stamp, and the statistics table next to them."""
    root = work_folder(spark, "erp-preprocess")
    raw = read_table(spark, base_dir, "erp_rows")
    cleaned = erp.erp_preprocess(raw)
    stamped = cleaned.withColumn("export", F.regexp_extract("source_file", r"([0-9]{8}_[0-9]{6})", 1))
    write_output(Output(stamped, partition_by=("export",)), f"{root}/lines")
    write_output(Output(erp.erp_stats(raw)), f"{root}/stats")
    return spark.read.schema(stamped.schema).parquet(f"{root}/lines").select(*erp.ERP_COLUMNS)


def slip_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the extracted slip cells and write the clean slips table, with
    the fields failing their pattern flagged."""
    root = work_folder(spark, "slip-cleanup")
    clean = slips.clean_slips(read_table(spark, base_dir, "slip_cells"))
    write_output(Output(clean.withColumn("bad_fields", slips.bad_fields(clean))), f"{root}/slips")
    table = read_output(spark, f"{root}/slips")
    return table.select("source_file", "page", "row_idx", "method",
                        F.col("fecha_archivo").cast("date").alias("fecha_archivo"), *slips.SLIP_FIELDS)


def history_dashboard_export(spark: SparkSession, base_dir: str,
                             spec: HistoryFilter | None = None) -> DataFrame:
    """Write every history view for one filter setting, with the full wide
    pivot as CSV with a header (never limited to a page)."""
    root = work_folder(spark, "history-dashboard")
    history = type_history(read_table(spark, base_dir, "inventario"))
    filtered = apply_history_filter(history, spec)
    last_all, last_filtered = latest_value(history), latest_value(filtered)
    cells = hp.pivot_cells(filtered)
    counts = write_bundle(spark, {
        "kpis": Output(hs.history_kpis(history, last=last_all)),
        "zonas": Output(hs.zone_cost_summary(history, last=last_all)),
        "almacenes": Output(hs.warehouse_comparison(filtered, last=last_filtered)),
        "evolucion": Output(hs.history_evolution(filtered)),
        "distribucion": Output(hs.zone_distribution(filtered, last=last_filtered)),
        "celdas": Output(cells.select(*hp.PIVOT_KEYS, "fecha", "stock_first", "stock_sum", "rows", "clave")),
    }, root)
    # The wide pivot is built from the cells just written, not recomputed.
    written = read_output(spark, f"{root}/celdas")
    wide = Output(hp.history_pivot_wide(written, with_total=False), fmt="csv")
    return counts.unionByName(write_bundle(spark, {"pivot_csv": wide}, root))


def analysis_report_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the snapshot analysis report: active, resolved, recurrences,
    wide pivot, raw lines and top pallets, plus the analysis as CSV."""
    root = work_folder(spark, "analysis-report")
    lines = computed_once(reports.snapshot_lines(read_table(spark, base_dir, "report_rows")))
    analysis = pallets.pallet_analysis(lines)
    cells = sp.snapshot_cells(lines)
    wide = sp.snapshot_pivot_wide(cells)
    by_pallet = ("ID_Unico_Pallet",)
    write_output(Output(analysis, fmt="csv", order_by=by_pallet), f"{root}/analisis_csv")
    outputs = {
        "activos": Output(analysis.where(F.col("Estado") == pallets.ACTIVE), order_by=by_pallet),
        "resueltos": Output(analysis.where(F.col("Estado") == pallets.RESOLVED), order_by=by_pallet),
        "reincidencias": Output(pallets.recurrences(lines), order_by=by_pallet),
        "pivot": Output(wide, order_by=tuple(sp.SNAPSHOT_KEYS)),
        "datos": Output(lines, order_by=("Archivo_Origen", "row_no")),
        "top": Output(pallets.top_critical(analysis, n=10).drop("ID_Pallet"), order_by=("rank",)),
    }
    return write_bundle(spark, outputs, root)


def slip_report_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the slip report: chosen extraction per file, clean slips,
    per-file summary, warehouses, top customers and discrepancies."""
    root = work_folder(spark, "slip-report")
    cells = read_table(spark, base_dir, "slip_cells")
    holidays = read_table(spark, base_dir, "holidays")
    clean = computed_once(slips.clean_slips(cells))
    outputs = {
        "metadata": Output(slips.candidate_scores(cells).where("chosen")
                           .select("source_file", "method", "score", "quality")),
        "principal": Output(clean.select(*slips.SLIP_FIELDS)),
        "resumen": Output(slip_metrics.slip_kpis(clean)),
        "por_warehouse": Output(slip_metrics.warehouse_performance(spark, clean, holidays)),
        "top_clientes": Output(slip_metrics.tablets_by_customer(clean, n=10)),
        "discrepancias": Output(slip_metrics.tablet_integrity(clean)),
    }
    return write_bundle(spark, outputs, root)


def slip_history_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consolidate the slips of every report date and write them with the
    daily tablet evolution and the latest date by warehouse."""
    root = work_folder(spark, "slip-history")
    clean = computed_once(slips.clean_slips(read_table(spark, base_dir, "slip_cells")))
    outputs = {
        "consolidados": Output(clean),
        "evolucion_tablillas": Output(slip_metrics.tablet_evolution(clean)),
        "ultimo_por_warehouse": Output(slip_metrics.latest_by_warehouse(clean)),
    }
    return write_bundle(spark, outputs, root)


def slip_exports_consolidate(spark: SparkSession, exports: str, target: str | None = None) -> DataFrame:
    """One history of the slips of all reports exported earlier, dated by their names.

    Writes the slips, the tablet totals of each file date and those of each warehouse
    on the latest one, and returns the slips.
    """
    root = target or work_folder(spark, "slip-exports")
    write_output(Output(read_slip_exports(spark, exports)), f"{root}/consolidados")
    history = read_output(spark, f"{root}/consolidados")
    write_bundle(spark, {
        "evolucion_tablillas": Output(slip_metrics.tablet_evolution(history)),
        "ultimo_por_warehouse": Output(slip_metrics.latest_by_warehouse(history)),
    }, root)
    return history
