"""Jobs over landed snapshot report files and ERP exports, each a function
of (spark, base_dir) reading ``report_rows.parquet`` / ``erp_rows.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.operators import erp, forecast, pallets
from shortfall.operators import snapshot_pivot as sp
from shortfall.sources import reports
from shortfall.sources.tables import read_table


def load_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot lines (negative, dated, de-duplicated) of the landed reports."""
    return reports.snapshot_lines(read_table(spark, base_dir, "report_rows"))


def load_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-pallet analysis of the snapshot lines."""
    return pallets.pallet_analysis(load_lines(spark, base_dir))


def load_snapshot_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long snapshot pivot cells."""
    return sp.snapshot_cells(load_lines(spark, base_dir))


def load_erp_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned ERP lines of every export."""
    return erp.erp_preprocess(read_table(spark, base_dir, "erp_rows"))


def report_file_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed report file: lines and the dates its name carries."""
    return reports.report_file_dates(read_table(spark, base_dir, "report_rows"))


def snapshot_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The snapshot table built in memory (the ingest job also writes it)."""
    return load_lines(spark, base_dir)


def pallet_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-pallet analysis: first values, dates, statistics, severity, state, score."""
    return load_analysis(spark, base_dir)


def snapshot_pivot_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long evolution pivot of the snapshot lines."""
    return load_snapshot_cells(spark, base_dir)


def recurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pallets that came back after a gap of more than one day."""
    return pallets.recurrences(load_lines(spark, base_dir))


def analysis_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures of the pallet analysis."""
    return pallets.analysis_kpis(load_analysis(spark, base_dir))


def severity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pallets per severity grade."""
    return pallets.severity_counts(load_analysis(spark, base_dir))


def top_critical_pallets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most critical pallets, ranked."""
    return pallets.top_critical(load_analysis(spark, base_dir), n=10).drop("ID_Pallet")


def top_n_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most critical pallets with their pivot rows."""
    top = pallets.top_critical(load_analysis(spark, base_dir), n=10)
    return sp.top_n_report(top, load_snapshot_cells(spark, base_dir))


def severity_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Severity with approximate quartiles (bounded memory for many pallets)."""
    return pallets.severity_approx(load_lines(spark, base_dir))


def pivot_view_filtered(spark: SparkSession, base_dir: str) -> DataFrame:
    """The snapshot pivot under the default view (no filter)."""
    return sp.pivot_view(load_snapshot_cells(spark, base_dir), sp.PivotView())


def evolution_from_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total negative quantity per report date, one count per cell."""
    return sp.evolution_from_pivot(load_snapshot_cells(spark, base_dir))


def evolution_filtered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-date totals of the filtered pivot, zero totals left out."""
    return sp.evolution_filtered(sp.pivot_view(load_snapshot_cells(spark, base_dir)))


def warehouse_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total negative quantity per real warehouse."""
    return sp.warehouse_distribution(load_snapshot_cells(spark, base_dir))


def warehouse_distribution_filtered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total negative quantity per warehouse of the filtered pivot."""
    return sp.warehouse_distribution_filtered(sp.pivot_view(load_snapshot_cells(spark, base_dir)))


def analysis_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analysis rows under the default facets (all warehouses, grades, states)."""
    return pallets.analysis_view(load_analysis(spark, base_dir))


def view_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total, pallets in view and mean per cell of the default pivot view."""
    return sp.view_stats(sp.pivot_view(load_snapshot_cells(spark, base_dir)), only_active=False)


def snapshot_heatmap_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """First 20 snapshot keys by report date, empty cells as zero."""
    return sp.snapshot_heatmap_matrix(load_snapshot_cells(spark, base_dir), n=20)


def snapshot_pallet_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line-chart series of the first 10 snapshot keys."""
    return sp.snapshot_pallet_series(load_snapshot_cells(spark, base_dir), n=10)


def erp_preprocess(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned negative ERP lines with valid pallets."""
    return load_erp_clean(spark, base_dir)


def erp_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics per ERP export."""
    return erp.erp_stats(read_table(spark, base_dir, "erp_rows"))


def warehouse_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned ERP lines per warehouse."""
    return erp.warehouse_row_counts(load_erp_clean(spark, base_dir))


def erp_snapshot_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-pallet analysis with each ERP export acting as one dated snapshot."""
    lines = erp.erp_as_snapshot(load_erp_clean(spark, base_dir)).where(F.col("Fecha_Reporte").isNotNull())
    return pallets.pallet_analysis(lines)


def analysis_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Choices offered by the analysis facets: warehouses, grades and states."""
    return sp.analysis_options(load_analysis(spark, base_dir))


def snapshot_pivot_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide evolution pivot: one row per key, one column per report date."""
    return sp.snapshot_pivot_wide(load_snapshot_cells(spark, base_dir))


def pallet_analysis_filtered(spark: SparkSession, base_dir: str, view: sp.PivotView = sp.PivotView()) -> DataFrame:
    """The pallet analysis of the pallets that the pivot view shows; all of them by default."""
    return sp.pallets_in_view(load_analysis(spark, base_dir), load_lines(spark, base_dir), view)


def recurrence_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chances that resolved pallets come back within a week, now and a week ago."""
    return forecast.recurrence_forecast(load_lines(spark, base_dir))
