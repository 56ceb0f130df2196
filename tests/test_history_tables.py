"""Ingest, daily upsert and ordering helpers of the history family."""

import datetime as dt

from pyspark.sql import functions as F

from shortfall.functions.ordering import numbered
from shortfall.operators import history_pivot as hp
from shortfall.plans import history_jobs
from shortfall.sinks.history_table import append_history_days, ingest_history, read_history_table, read_live_history
from shortfall.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_upsert_equals_ingest_resumes_and_replaces(spark, data_dir, tmp_path):
    raw = read_table(spark, f"{data_dir}/odd", "inventario")
    table, ledger, quarantine = (str(tmp_path / n) for n in ("daily", "ledger", "quarantine"))
    ingest_history(raw, str(tmp_path / "full"), str(tmp_path / "q1"))
    full = read_history_table(spark, str(tmp_path / "full"))
    days = append_history_days(raw, table, ledger, quarantine, staging_path=str(tmp_path / "staging"))
    assert _same(full, read_live_history(spark, table, ledger))
    assert append_history_days(raw, table, ledger, quarantine) == []

    corrected = raw.withColumn("Stock", F.coalesce("Stock", F.lit(0)) - 1).where(F.col("fecha") != str(days[0]))
    append_history_days(corrected, table, ledger, quarantine, days=[days[0], days[-1]])
    live = read_live_history(spark, table, ledger)
    changed = full.where(F.col("fecha") == days[-1]).withColumn("Stock", F.col("Stock") - 1)
    others = full.where(~F.col("fecha").isin(days[0], days[-1]))
    assert _same(live, others.union(changed.select(others.columns)))

    # A run without its ledger row was stopped halfway: it doesn't count.
    others.limit(5).withColumn("run", F.lit("run-stopped")).write.mode("append").partitionBy("fecha", "run").parquet(table)
    assert _same(live, read_live_history(spark, table, ledger))


def test_distributed_numbering_matches_sort(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("k", (F.col("id") * 7919) % 1000)
    got = [(r["k"], r["position"]) for r in numbered(df, [F.col("k")]).collect()]
    assert sorted(got, key=lambda t: t[1]) == [(i, i + 1) for i in range(1000)]


def test_full_page_is_the_whole_pivot_in_page_order(spark, data_dir):
    cells = history_jobs.load_cells(spark, f"{data_dir}/sf0.001")
    full = hp.pivot_page(cells, max_rows=None).orderBy("position").collect()
    page = hp.pivot_page(cells, max_rows=10**6).orderBy("position").collect()
    assert [tuple(r) for r in full] == [tuple(r) for r in page]
    assert [r["position"] for r in full] == list(range(1, len(full) + 1))


def test_row_totals_add_up_to_cells(spark, data_dir):
    cells = history_jobs.load_cells(spark, f"{data_dir}/odd")
    totals = hp.pivot_row_totals(cells).agg(F.sum("Total_Historico")).first()[0]
    assert totals == cells.agg(F.sum("stock_first")).first()[0]


def test_filter_chain_parameters(spark, data_dir):
    from shortfall.operators.history_filters import HistoryFilter

    base = f"{data_dir}/sf0.001"
    assert history_jobs.load_filtered(spark, base, HistoryFilter(zones=[])).count() == 0
    spec = HistoryFilter(search="^10000", exclude="1000001, ,1000002", date_from=dt.date(2026, 10, 2),
                         date_to="2026-10-05", only_negative=False)
    rows = history_jobs.load_filtered(spark, base, spec).collect()
    assert rows and all(r["ProductId"].startswith("10000") and r["ProductId"] not in ("1000001", "1000002") for r in rows)
    assert all(dt.date(2026, 10, 2) <= r["fecha"] <= dt.date(2026, 10, 5) for r in rows)


def test_wide_pivot_cells_match_long_form(spark, data_dir):
    cells = history_jobs.load_cells(spark, f"{data_dir}/odd")
    for cell, column in (("first", "stock_first"), ("sum", "stock_sum")):
        wide = hp.history_pivot_wide(cells, cell=cell, with_total=False)
        dates = [c for c in wide.columns if c not in hp.PIVOT_KEYS]
        assert dates == sorted(dates)
        long_total = cells.agg(F.sum(column)).first()[0]
        wide_total = wide.select(sum(F.coalesce(F.col(f"`{d}`"), F.lit(0)) for d in dates).alias("t")) \
            .agg(F.sum("t")).first()[0]
        assert wide_total == long_total


def test_true_top_page_holds_the_most_negative_keys(spark, data_dir):
    cells = history_jobs.load_cells(spark, f"{data_dir}/odd")
    page = hp.pivot_page(cells, max_rows=20, true_top=True).orderBy("position").collect()
    everything = hp.pivot_page(cells, max_rows=None).orderBy("position").limit(20).collect()
    assert [tuple(r) for r in page] == [tuple(r) for r in everything]


def test_filter_lists_and_options(spark, data_dir):
    from shortfall.operators import history_summary as hs
    from shortfall.operators.history_filters import HistoryFilter

    base = f"{data_dir}/odd"
    history = history_jobs.load_history(spark, base)
    rows = history.select("CompanyId", "InventLocationId", "ProductId").distinct().collect()
    zone = sorted({r["CompanyId"] for r in rows if r["CompanyId"]})[0]
    warehouses = sorted({r["InventLocationId"] for r in rows if r["CompanyId"] == zone and r["InventLocationId"]})
    options = hs.filter_options(history, zones=[zone]).where("kind = 'warehouse'").collect()
    assert sorted(r["value"] for r in options) == warehouses
    products = sorted({r["ProductId"] for r in rows})[:2]
    spec = HistoryFilter(only_negative=False, zones=[zone], warehouses=warehouses[:1],
                         include=" , ".join(products))
    kept = history_jobs.load_filtered(spark, base, spec).collect()
    assert all(r["CompanyId"] == zone and r["InventLocationId"] == warehouses[0] and r["ProductId"] in products
               for r in kept)
    expected = history.where((F.col("CompanyId") == zone) & (F.col("InventLocationId") == warehouses[0])
                             & F.col("ProductId").isin(products)).count()
    assert len(kept) == expected
