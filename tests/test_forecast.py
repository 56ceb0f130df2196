"""Forecast of returning pallets: what it may read, and how well it ranks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shortfall.operators.forecast import recurrence_forecast, return_chances, return_forecast
from shortfall.plans.snapshot_jobs import load_lines


def lines(spark, rows):
    return spark.createDataFrame([(p, dt.date(2026, 1, d)) for p, days in rows.items() for d in days],
                                 "ID_Unico_Pallet string, Fecha_Reporte date")


def test_returns_and_cutoffs(spark):
    reports = lines(spark, {"a": [1, 3, 20], "b": [5, 13], "c": [12, 14], "d": [20], "e": [13, 20]})
    got = {(str(r["cutoff"]), r["ID_Unico_Pallet"]): tuple(r)[2:5] for r in recurrence_forecast(reports).collect()}
    day = lambda n: dt.date(2026, 1, n)
    assert got == {
        ("2026-01-13", "a"): (day(3), 10, True), ("2026-01-13", "c"): (day(12), 1, True),
        ("2026-01-20", "b"): (day(13), 7, None), ("2026-01-20", "c"): (day(14), 6, None),
    }


def test_later_lines_change_no_chance(spark, data_dir):
    reports = load_lines(spark, f"{data_dir}/sf0.001")
    cutoff = dt.date(2026, 10, 20)
    cut = reports.where(F.col("Fecha_Reporte") <= F.lit(cutoff))
    assert sorted(return_forecast(reports, cutoff).collect()) == sorted(return_forecast(cut, cutoff).collect())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_returned_pallets_rank_higher(spark, data_dir, folder):
    rows = [r for r in recurrence_forecast(load_lines(spark, f"{data_dir}/{folder}")).collect() if r["volvio"] is not None]
    back, away = ([r["probabilidad"] for r in rows if r["volvio"] is x] for x in (True, False))
    assert len(back) >= 30 and len(away) >= 30 and all(0 <= p <= 1 for p in back + away)
    assert sum((a > b) + (a == b) / 2 for a in back for b in away) / len(back) / len(away) >= 0.65


def test_chances_follow_the_gaps():
    # Of 100 pallets, 50 came back after two days; the others stayed away for 30 days.
    chances = return_chances({(1, 2, True): 50, (1, 30, False): 50})
    assert 0.45 < chances[1, 1] < 0.55 and chances[1, 5] < 0.05


def test_no_reports(spark):
    assert recurrence_forecast(lines(spark, {})).count() == 0
    assert recurrence_forecast(lines(spark, {"a": [1]})).count() == 0
