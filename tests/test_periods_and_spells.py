"""Spells of shortage, periods compared, table orders and the filtered analysis, on small made-up rows."""

import datetime as dt

from shortfall.operators.periods import compare_periods, last_two_weeks
from shortfall.operators.snapshot_pivot import PivotView
from shortfall.operators.spells import shortage_spells
from shortfall.plans import history_jobs, snapshot_jobs

SCHEMA = "fecha date, ProductId string, LabelId string, InventLocationId string, Stock bigint, CostStock double"


def day(n):
    return dt.date(2026, 1, n)


def test_days_without_any_load_keep_a_spell_together(spark):
    rows = [(1, "P", None, "W", -5), (2, "P", "", "W", -9), (2, "P", "SIN_PALLET", "W", -1), (5, "P", None, "W", -2),
            (6, "P", None, "W", 4), (7, "P", None, "W", -3), (7, "P", " ", "W", -3), (7, "Q", "L", None, -3)]
    history = spark.createDataFrame([(day(n), p, label, w, s, None) for n, p, label, w, s in rows], SCHEMA)
    assert sorted(map(tuple, shortage_spells(history).collect())) == [
        ("P", " ", "W", 1, day(7), day(7), 1, 1, -3, True),
        ("P", "SIN_PALLET", "W", 1, day(1), day(5), 3, 5, -9, False),
        ("P", "SIN_PALLET", "W", 2, day(7), day(7), 1, 1, -3, True),
    ]


def test_periods_by_hand(spark):
    assert last_two_weeks(day(20)) == ((day(7), day(13)), (day(14), day(20)))
    rows = [(1, "new", -1, None), (5, "worse", -3, -1.5), (5, "gone", 7, 1.0), (1, "worse", -1, -0.5), (2, "worse", -3, None),
            (2, "gone", -8, -4.0), (1, "equal", -2, None), (5, "equal", -1, -1.0)]
    history = spark.createDataFrame([(day(n + 4 * (p == "new")), p, None, "W", s, c) for n, p, s, c in rows], SCHEMA)
    before, after = (day(1), day(3)), (day(5), day(6))
    got = {r["ProductId"]: tuple(r)[2:] for r in compare_periods(history, [day(1), day(2), day(5)], before, after).collect()}
    assert got == {
        "new": (0.0, -1.0, 0.0, 0.0, 1.0, "Nuevo"), "worse": (-2.0, -3.0, -0.25, -1.5, 1.0, "Empeora"),
        "gone": (-4.0, 0.0, -2.0, 0.0, -4.0, "Resuelto"), "equal": (-1.0, -1.0, 0.0, -1.0, 0.0, "Igual"),
    }


def test_swapped_periods_mirror_each_other(spark, data_dir):
    before, after = (dt.date(2026, 10, 5), dt.date(2026, 10, 12)), (dt.date(2026, 10, 10), dt.date(2026, 10, 30))
    turned = {"Nuevo": "Resuelto", "Resuelto": "Nuevo", "Empeora": "Mejora", "Mejora": "Empeora", "Igual": "Igual"}
    rows = lambda *periods: {tuple(r)[:2]: (r["change"], r["estado"]) for r in history_jobs.period_comparison(
        spark, f"{data_dir}/odd", *periods).collect()}
    there, back = rows(before, after), rows(after, before)
    assert there and {k: (-c, turned[s]) for k, (c, s) in there.items()} == back


def test_every_order_numbers_all_rows(spark, data_dir):
    rows = history_jobs.history_table_orders(spark, f"{data_dir}/odd").collect()
    for name in ("pos_latest", "pos_code", "pos_name", "pos_warehouse"):
        assert sorted(r[name] for r in rows) == list(range(1, len(rows) + 1))


def test_view_chooses_pallets_by_any_of_their_lines(spark, data_dir):
    base = f"{data_dir}/odd"
    analysis = {r["ID_Unico_Pallet"]: r for r in snapshot_jobs.pallet_analysis(spark, base).collect()}
    lines = snapshot_jobs.load_lines(spark, base).collect()
    warehouse = max({r["Almacen"] for r in lines}, key=lambda w: sum(r["Almacen"] == w for r in lines))
    code = next(r["Codigo"] for r in lines if r["Almacen"] == warehouse)
    view = PivotView(search=r"\d", warehouse=warehouse, exclude=f" {code} ,,")
    got = snapshot_jobs.pallet_analysis_filtered(spark, base, view).collect()
    want = {r["ID_Unico_Pallet"] for r in lines if r["Almacen"] == warehouse and r["Codigo"] != code and any(
        c.isdigit() for c in r["Codigo"])}
    assert {r["ID_Unico_Pallet"] for r in got} == want and all(r == analysis[r["ID_Unico_Pallet"]] for r in got)
    assert snapshot_jobs.pallet_analysis_filtered(spark, base, PivotView(include=code, exclude=code)).count() == 0


def test_transfers_by_hand(spark):
    from shortfall.operators.transfers import transfer_plan

    rows = [("P", "A", -5), ("P", "A ", -2), ("P", "B", -4), ("P", "C", 6), ("P", "D", 3), ("P", "E", -1), ("P", None, 50),
            ("Q", "A", -2), ("R", "A", 9), ("S", "A", -3), ("S", "B", 3)]
    stock = spark.createDataFrame(rows, "ProductId string, InventLocationId string, Stock bigint")
    assert {tuple(r) for r in transfer_plan(stock).collect()} == {
        ("P", "C", "A", 6), ("P", "D", "A", 1), ("P", "D", "B", 2), ("P", None, "B", 2), ("P", None, "E", 1),
        ("Q", None, "A", 2), ("S", "B", "A", 3)}


def test_views_of_an_empty_history(spark, data_dir, tmp_path):
    for name in ("inventario", "erp_rows", "report_rows"):
        spark.read.parquet(f"{data_dir}/odd/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (history_jobs.shortage_spells, history_jobs.history_table_orders, history_jobs.period_comparison,
                history_jobs.cost_completion, history_jobs.monthly_executive_report, history_jobs.shortage_transfer_plan,
                history_jobs.erp_history_reconcile, snapshot_jobs.pallet_analysis_filtered, snapshot_jobs.recurrence_forecast):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__
