"""Rules checked on small rows built here, and brute-force checks on the given tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shortfall.functions.parsing import clean_code, decimal_or_zero, name_date, strict_name_date
from shortfall.operators import pallets
from shortfall.sources.reports import SNAPSHOT_SCHEMA


def _lines(spark, rows):
    """Snapshot lines: (pallet code, quantity, date) with one file per date."""
    data = []
    for i, (code, qty, day) in enumerate(rows):
        data.append((f"r_{day:%Y%m%d}.xlsx", i, code, "N", "P", "W", float(qty), day, f"{code}_P"))
    return spark.createDataFrame(data, SNAPSHOT_SCHEMA)


def _grades(spark, xs):
    day = dt.date(2025, 1, 1)
    df = pallets.pallet_analysis(_lines(spark, [(f"c{i}", -x, day) for i, x in enumerate(xs)]))
    got = {r["Codigo"]: r["Severidad"] for r in df.collect()}
    return [got[f"c{i}"] for i in range(len(xs))]


def test_severity_all_equal_is_medium(spark):
    assert _grades(spark, [4, 4, 4, 4, 4]) == ["Medio"] * 5


def test_severity_few_pallets_split_at_median(spark):
    assert _grades(spark, [1, 2, 3]) == ["Bajo", "Bajo", "Crítico"]


def test_severity_quartile_bins(spark):
    assert _grades(spark, [1, 2, 3, 4, 5]) == ["Bajo", "Bajo", "Medio", "Alto", "Crítico"]


def test_severity_coinciding_edges_use_median_rule(spark):
    assert _grades(spark, [1, 1, 1, 1, 2, 3]) == ["Bajo", "Bajo", "Bajo", "Bajo", "Alto", "Alto"]


def test_score_is_days_times_mean(spark):
    d0 = dt.date(2025, 1, 1)
    rows = [("a", -20, d0), ("a", -20, d0 + dt.timedelta(days=14)),
            ("b", -50, d0 + dt.timedelta(days=20)), ("b", -50, d0 + dt.timedelta(days=22))]
    got = {r["Codigo"]: (r["Dias_Acumulados"], r["Score_Criticidad"], r["Estado"])
           for r in pallets.pallet_analysis(_lines(spark, rows)).collect()}
    assert got == {"a": (15, 300.0, "Resuelto"), "b": (3, 150.0, "Activo")}


def test_recurrence_dates_text(spark):
    days = [dt.date(2025, 1, 15), dt.date(2025, 1, 20), dt.date(2025, 1, 25)]
    rows = [("gap", -1, d) for d in days]
    rows += [("run", -1, dt.date(2025, 1, 1)), ("run", -1, dt.date(2025, 1, 2)), ("one", -1, dt.date(2025, 1, 3))]
    got = {r["Codigo"]: r["Fechas"] for r in pallets.recurrences(_lines(spark, rows)).collect()}
    assert got == {"gap": "15-01-2025, 20-01-2025, 25-01-2025"}


def test_recurrences_match_brute_force(spark, data_dir):
    from shortfall.plans import snapshot_jobs

    lines = snapshot_jobs.load_lines(spark, f"{data_dir}/odd").collect()
    by_pallet = {}
    for r in lines:
        by_pallet.setdefault(r["ID_Unico_Pallet"], set()).add(r["Fecha_Reporte"])
    expected = set()
    for pallet, days in by_pallet.items():
        ordered = sorted(days)
        if len(ordered) >= 2 and any((b - a).days > 1 for a, b in zip(ordered, ordered[1:])):
            expected.add((pallet, ", ".join(d.strftime("%d-%m-%Y") for d in ordered)))
    got = {(r["ID_Unico_Pallet"], r["Fechas"])
           for r in snapshot_jobs.recurrences(spark, f"{data_dir}/odd").collect()}
    assert got == expected


def test_code_and_quantity_cleaning(spark):
    df = spark.createDataFrame([("12,345.0", " -15 "), (None, "-15,5"), (" 22000746658 ", "N/D"),
                                ("PAL-7.0", "-3.25")], "c string, q string")
    got = df.select(clean_code(F.col("c")).alias("c"), decimal_or_zero(F.col("q")).alias("q")).collect()
    assert [tuple(r) for r in got] == [("12345", -15.0), ("nan", 0.0), ("22000746658", 0.0), ("PAL-7", -3.25)]


def test_file_name_dates(spark):
    names = ["reporte_all_20250115_101500.xlsx", "reporte_all_20250115.xlsx", "reporte_99999999_1.xlsx",
             "reporte_all_20261004-s00.xlsx", "sin_fecha.xlsx"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [tuple(r) for r in df.select(name_date(F.col("n")), strict_name_date(F.col("n"))).collect()]
    day = dt.date(2025, 1, 15)
    assert got == [(day, day), (day, None), (None, None), (dt.date(2026, 10, 4), None), (None, None)]


def test_exact_quartiles_equal_percentile(spark):
    import random

    rng = random.Random(7)
    xs = [float(rng.randint(0, 50)) / 4 for _ in range(997)] + [0.5, 0.5, 99.0]
    df = spark.createDataFrame([(x, f"p{i}") for i, x in enumerate(xs)], "x double, ID_Unico_Pallet string")
    df = df.repartition(5)
    exact = df.agg(F.percentile("x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))).first()[0]
    ranked = pallets._exact_quartiles(df, len(xs), min(xs), max(xs))
    assert [round(v, 9) for v in ranked] == [round(v, 9) for v in exact]


def test_severity_approx_within_stated_bound(spark, data_dir):
    from shortfall.plans import snapshot_jobs

    base = f"{data_dir}/sf0.01"
    exact = {r["ID_Unico_Pallet"]: r["Severidad"] for r in snapshot_jobs.pallet_analysis(spark, base).collect()}
    approx = snapshot_jobs.severity_approx(spark, base).collect()
    assert {r["ID_Unico_Pallet"] for r in approx} == set(exact)
    xs = sorted(r["x"] for r in approx)
    n = len(xs)
    lines = snapshot_jobs.load_lines(spark, base)
    stats = pallets.severity_stats(pallets.pallet_summary(lines))
    approx_stats = pallets.severity_stats(pallets.pallet_summary(lines), approximate=True)
    for q, value in zip((0.25, 0.5, 0.75), (approx_stats.q1, approx_stats.q2, approx_stats.q3)):
        rank = xs.index(value)
        assert abs(rank - q * (n - 1)) <= 0.01 * n + 1
    edges = [(min(a, b), max(a, b)) for a, b in ((stats.q1, approx_stats.q1), (stats.q2, approx_stats.q2),
                                                  (stats.q3, approx_stats.q3),
                                                  (1.5 * stats.q2, 1.5 * approx_stats.q2))]
    for r in approx:
        if r["Severidad"] != exact[r["ID_Unico_Pallet"]]:
            assert any(lo <= r["x"] <= hi for lo, hi in edges)


def test_top_lists_refuse_sizes_out_of_range(spark):
    for n in (4, 51):
        with pytest.raises(ValueError, match="from 5 to 50"):
            pallets.top_critical(None, n)


def test_quartiles_by_counting_equal_sorted_ones(spark):
    import numpy as np

    from shortfall.operators.pallets import severity_stats

    rng = np.random.default_rng(5)
    for values in (rng.lognormal(3, 2, 997), np.round(rng.random(400), 1), [1e-9, 1e-9, 7.0, 1e12], [2.5], [0.1, np.nextafter(0.1, 1)] * 5):
        stats = severity_stats(spark.createDataFrame([(float(v),) for v in values], "x double"))
        assert np.allclose([stats.q1, stats.q2, stats.q3], np.quantile(values, [0.25, 0.5, 0.75]), rtol=1e-14, atol=0)


def test_equal_quantities_in_any_order_get_equal_grades(spark):
    import datetime as dt
    import itertools

    from shortfall.operators.pallets import pallet_analysis

    rows = [(f"P{p}", "n", "1", "A", q, dt.date(2026, 1, k + 1), "f", k, f"P{p}_1")
            for p, order in enumerate(itertools.permutations([-0.1, -0.2, -0.3])) for k, q in enumerate(order)]
    lines = spark.createDataFrame(rows, "Codigo string, Nombre string, ID_Pallet string, Almacen string, Cantidad_Negativa double, "
                                        "Fecha_Reporte date, Archivo_Origen string, row_no bigint, ID_Unico_Pallet string")
    assert {r["Severidad"] for r in pallet_analysis(lines).collect()} == {"Medio"}
