"""Smaller helpers: display names, ERP preview, facet options, zero-filled pivot."""

from pyspark.sql import functions as F

from shortfall import session
from shortfall.operators import erp
from shortfall.operators import history_pivot as hp
from shortfall.operators import snapshot_pivot as sp
from shortfall.plans import history_jobs, snapshot_jobs


def test_history_projection_renames_keys(spark, data_dir):
    cells = history_jobs.load_cells(spark, f"{data_dir}/sf0.001")
    renamed = hp.history_projection(cells)
    assert renamed.columns[:5] == ["Zona", "Codigo", "Nombre", "ID_Pallet", "Almacen"]
    assert renamed.count() == cells.count()


def test_erp_preview_is_the_first_lines_in_order(spark, data_dir):
    cleaned = snapshot_jobs.load_erp_clean(spark, f"{data_dir}/sf0.001")
    preview = [(r["source_file"], r["row_no"]) for r in erp.erp_preview(cleaned, n=7).collect()]
    everything = sorted((r["source_file"], r["row_no"]) for r in cleaned.collect())
    assert preview == everything[:7]


def test_analysis_options_cover_the_analysis(spark, data_dir):
    base = f"{data_dir}/odd"
    analysis = snapshot_jobs.pallet_analysis(spark, base)
    options = {(r["kind"], r["value"]) for r in snapshot_jobs.analysis_options(spark, base).collect()}
    want = {("warehouse", r["Almacen"]) for r in analysis.select("Almacen").distinct().collect()}
    want |= {("severity", r[0]) for r in analysis.select("Severidad").distinct().collect()}
    want |= {("state", r[0]) for r in analysis.select("Estado").distinct().collect()}
    assert options == want


def test_zero_filled_wide_pivot_keeps_totals(spark, data_dir):
    cells = snapshot_jobs.load_snapshot_cells(spark, f"{data_dir}/odd")
    wide = sp.snapshot_pivot_wide(cells, fill_zero=True)
    dates = [c for c in wide.columns if c not in sp.SNAPSHOT_KEYS]
    assert wide.count() == cells.select(*sp.SNAPSHOT_KEYS).distinct().count()
    assert wide.where(" OR ".join(f"`{d}` IS NULL" for d in dates)).count() == 0
    total = wide.select(sum(F.col(f"`{d}`") for d in dates).alias("t")).agg(F.sum("t")).first()[0]
    assert round(total, 6) == round(cells.agg(F.sum("Cantidad")).first()[0], 6)


def test_pivot_cells_are_dealt_to_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    keys = [f"cast(id % 50 as string) as {k}" for k in hp.PIVOT_KEYS]
    rows = spark.range(100).selectExpr("id", "date_add(date'2026-01-01', cast(id % 2 as int)) as fecha", "-id as Stock", *keys)
    cells = hp.pivot_cells(rows)
    assert cells.rdd.getNumPartitions() == 10 and cells.count() == 50
