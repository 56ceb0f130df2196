"""Written tables equal the jobs they are built from."""

from compare import diff, duck_connection
from pyspark.sql import functions as F

from shortfall.operators import corrections
from shortfall.operators import history_pivot as hp
from shortfall.plans import history_jobs, snapshot_jobs, write_jobs
from shortfall.plans.history_sql import HISTORY_CORRECTED
from shortfall.plans.snapshot_sql import SNAPSHOT_LINES
from shortfall.sinks.tables import Output, read_output, write_output


def _counts(df):
    return {r["table"]: r["rows"] for r in df.collect()}


def test_snapshot_ingest_round_trip(spark, data_dir):
    base = f"{data_dir}/odd"
    df = write_jobs.snapshot_ingest(spark, base)
    expected = duck_connection(base).sql("with " + SNAPSHOT_LINES + "select Archivo_Origen, row_no, Codigo, Nombre, "
                                         "ID_Pallet, Almacen, Cantidad_Negativa, Fecha_Reporte, ID_Unico_Pallet "
                                         "from lines").fetchall()
    assert diff([tuple(r) for r in df.collect()], expected, df.columns) is None


def test_csv_keeps_blanks_quotes_and_row_order(spark, tmp_path):
    rows = [(k, text) for k, text in enumerate(["ALM ", " ", " A", 'say "x", y', "two\nlines", None] * 5)]
    df = spark.createDataFrame(rows, "k int, t string").repartition(6)
    write_output(Output(df, fmt="csv", order_by=("k",)), str(tmp_path / "out"))
    back = read_output(spark, str(tmp_path / "out"), "csv")
    assert sorted((int(r["k"]), r["t"]) for r in back.collect()) == rows
    parts = sorted((tmp_path / "out").glob("part-*.csv"))
    firsts = [int(r["k"]) for p in parts for r in read_output(spark, str(p), "csv").collect()]
    assert firsts == sorted(firsts)


def test_dashboard_csv_holds_every_pivot_key(spark, data_dir, tmp_path):
    cells = history_jobs.load_cells(spark, f"{data_dir}/odd")
    write_output(Output(hp.history_pivot_wide(cells, with_total=False), fmt="csv"), str(tmp_path / "pivot"))
    back = read_output(spark, str(tmp_path / "pivot"), "csv").select(*hp.PIVOT_KEYS)
    keys = cells.select(*hp.PIVOT_KEYS).distinct()
    # A CSV file has one spelling for an empty text and a missing one.
    blank = [F.when(F.col(k) != "", F.col(k)).alias(k) for k in hp.PIVOT_KEYS]
    assert keys.select(*blank).exceptAll(back).count() == 0 and back.count() == keys.count()


def test_history_dashboard_counts(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    got = _counts(write_jobs.history_dashboard_export(spark, base))
    keys = history_jobs.load_cells(spark, base).select("CompanyId", "ProductId", "ProductName_es", "LabelId",
                                                       "InventLocationId").distinct().count()
    assert got == {
        "kpis": 1,
        "zonas": history_jobs.zone_cost_summary(spark, base).count(),
        "almacenes": history_jobs.warehouse_comparison(spark, base).count(),
        "evolucion": history_jobs.history_evolution(spark, base).count(),
        "distribucion": history_jobs.zone_distribution(spark, base).count(),
        "celdas": history_jobs.history_pivot_long(spark, base).count(),
        "pivot_csv": keys,
    }


def test_analysis_report_counts(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    got = _counts(write_jobs.analysis_report_export(spark, base))
    analysis = snapshot_jobs.pallet_analysis(spark, base)
    assert got == {
        "activos": analysis.where("Estado = 'Activo'").count(),
        "resueltos": analysis.where("Estado = 'Resuelto'").count(),
        "reincidencias": snapshot_jobs.recurrences(spark, base).count(),
        "pivot": snapshot_jobs.snapshot_pivot_long(spark, base).select("Codigo", "Nombre", "ID_Pallet",
                                                                        "Almacen").distinct().count(),
        "datos": snapshot_jobs.load_lines(spark, base).count(),
        "top": snapshot_jobs.top_critical_pallets(spark, base).count(),
    }


def test_every_job_takes_empty_tables(spark, data_dir, tmp_path):
    for name in ("inventario", "report_rows", "erp_rows", "slip_cells", "holidays"):
        spark.read.parquet(f"{data_dir}/odd/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (write_jobs.history_ingest, write_jobs.history_daily_append, write_jobs.snapshot_ingest,
                write_jobs.erp_preprocess_export, write_jobs.slip_cleanup):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__
    for job in (write_jobs.history_dashboard_export, write_jobs.analysis_report_export, write_jobs.slip_report_export,
                write_jobs.slip_history_export):
        counts = _counts(job(spark, str(tmp_path)))
        assert counts and not any(counts[t] for t in counts if t not in ("kpis", "resumen")), job.__name__


def test_quarantine_names_each_file_with_its_reason(spark, tmp_path):
    def land(name, columns, row):
        spark.createDataFrame([row], columns).coalesce(1).write.parquet(str(tmp_path / "in" / name))

    land("r_20260105_1", "`Código` string, Cantidad string, Stock string", ("7", "-4", "-9"))
    land("r_20260105_2", "`Código` string, Nombre string", ("7", "x"))
    land("r_20269905_3", "Codigo string, Qty double", ("8", -1.5))
    land("r_4", "Codigo string, Qty double", ("8", -1.5))
    (tmp_path / "in" / "r_20260105_5").mkdir()
    (tmp_path / "in" / "r_20260105_5" / "part-0.parquet").write_text("this is no table")
    table = write_jobs.mixed_report_ingest(spark, [str(tmp_path / "in")], target=str(tmp_path / "out"))
    assert [(r["Archivo_Origen"], r["row_no"], r["Codigo"], r["Nombre"], r["ID_Pallet"], r["Cantidad_Negativa"])
            for r in table.collect()] == [("r_20260105_1", 1, "7", "", "N/A", -4.0)]
    reasons = {r["source_file"]: r["reason"] for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()}
    assert reasons.pop("r_20260105_5").startswith("unreadable")
    assert reasons == {"r_20260105_2": "missing columns: inventario_fisico", "r_4": "no 8-digit date in file name",
                       "r_20269905_3": "file name date is not a calendar date"}


def test_corrected_history_equals_sql_and_keeps_replaced_rows(spark, data_dir):
    base = f"{data_dir}/odd"
    df = write_jobs.history_corrected(spark, base)
    expected = duck_connection(base).sql(HISTORY_CORRECTED).fetchall()
    assert diff([tuple(r) for r in df.collect()], expected, df.columns) is None
    assert df.agg(F.sum("loads")).first()[0] == write_jobs.history_ingest(spark, base).count()
    again = corrections.ranked_loads(df.drop("loads", "previous_stock"))
    assert corrections.replaced_loads(again).count() == 0 and corrections.kept_loads(again).count() == df.count()
