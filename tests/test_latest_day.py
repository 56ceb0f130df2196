"""Jobs on the latest date read only its rows, and add up costs with four decimals."""

import pytest
from pyspark.sql import functions as F

from shortfall.plans import history_jobs
from shortfall.sources.history import type_history

LATEST_DAY_JOBS = ["zone_cost_summary", "zone_detail", "warehouse_detail", "top_zones_by_cost",
                   "warehouse_comparison", "filtered_kpis", "zone_distribution", "top_warehouses_by_stock"]
RAW = ("id long, fecha string, CompanyId string, InventLocationId string, ProductId string, "
       "ProductName_es string, LabelId string, Stock long, CostStock double, created_at timestamp")


def _row(number, fecha, cost):
    return number, fecha, "Z", "W", "P", "name", "L", -1, cost, None


@pytest.mark.parametrize("name", LATEST_DAY_JOBS)
def test_the_date_reaches_the_scan(spark, data_dir, name):
    plan = getattr(history_jobs, name)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(fecha," in pushed and "LessThanOrEqual(fecha," in pushed


def test_bounds_keep_the_same_rows_as_a_filter_on_the_date(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        raw = spark.read.parquet(f"{data_dir}/{folder}/inventario.parquet")
        first, last = type_history(raw).agg(F.min("fecha"), F.max("fecha")).first()
        for a, b in ((last, last), (first, first), (None, first), (last, None)):
            tests = [F.col("fecha") >= a] * (a is not None) + [F.col("fecha") <= b] * (b is not None)
            wanted = type_history(raw)
            for test in tests:
                wanted = wanted.where(test)
            found = type_history(raw, a, b)
            assert found.count() == wanted.count() > 0
            assert found.exceptAll(wanted).isEmpty()


def test_text_that_is_no_date_is_left_out_within_bounds(spark):
    raw = spark.createDataFrame([_row(1, "2026-01-02", -1.0), _row(2, "2026-01-02 ", -1.0), _row(3, "2026-01-021", -1.0),
                                 _row(4, None, -1.0), _row(5, "2026-01-01", -1.0)], RAW)
    day = F.to_date(F.lit("2026-01-02"))
    last = raw.select(day).first()[0]
    assert [r.id for r in type_history(raw, last, last).collect()] == [1]


def test_costs_are_added_with_four_decimals(spark, tmp_path):
    rows = [_row(1, "2026-01-02", -0.0004), _row(2, "2026-01-02", -1.0021), _row(3, "2026-01-01", -9.0)]
    spark.createDataFrame(rows, RAW).write.parquet(f"{tmp_path}/inventario.parquet")
    assert [r.cost_abs for r in history_jobs.zone_detail(spark, str(tmp_path)).collect()] == [1.0025]
    assert history_jobs.history_kpis(spark, str(tmp_path)).first().cost_abs_last_day == 1.0025


def test_jobs_on_the_latest_date_run_without_rows(spark, tmp_path):
    spark.createDataFrame([], RAW).write.parquet(f"{tmp_path}/inventario.parquet")
    for name in LATEST_DAY_JOBS:
        assert getattr(history_jobs, name)(spark, str(tmp_path)).count() == (name == "filtered_kpis")
