"""Jobs over the daily inventory history, each a function of (spark, base_dir).

``base_dir`` holds the landed tables (``inventario.parquet``). Every job reads
the history, types it, and returns a lazy DataFrame; only the latest date (one
scalar) is computed eagerly, so that jobs on that date scan its rows alone.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shortfall.functions.ordering import latest_value
from shortfall.operators import history_pivot as hp
from shortfall.operators import history_summary as hs
from shortfall.operators import corrections, executive, periods, spells, transfers
from shortfall.operators.history_filters import HistoryFilter, apply_history_filter, as_date
from shortfall.sinks.history_table import load_days
from shortfall.sources.history import type_history
from shortfall.sources.tables import read_table


def load_history(spark: SparkSession, base_dir: str, date_from: dt.date | None = None,
                 date_to: dt.date | None = None) -> DataFrame:
    """The typed history of ``base_dir``, of the given dates only if bounded."""
    return type_history(read_table(spark, base_dir, "inventario"), date_from, date_to)


def load_filtered(spark: SparkSession, base_dir: str, spec: HistoryFilter | None = None) -> DataFrame:
    """The typed history after the filter chain (defaults: negative rows only)."""
    spec = spec or HistoryFilter()
    history = load_history(spark, base_dir, as_date(spec.date_from), as_date(spec.date_to))
    return apply_history_filter(history, spec)


def latest_history(spark: SparkSession, base_dir: str) -> tuple[DataFrame, dt.date | None]:
    """The typed history of its latest date, and that date (None without rows)."""
    last = latest_value(load_history(spark, base_dir))
    return load_history(spark, base_dir, last, last), last


def latest_filtered(spark: SparkSession, base_dir: str,
                    spec: HistoryFilter | None = None) -> tuple[DataFrame, dt.date | None]:
    """The filtered history of its latest date, and that date (None without rows)."""
    last = latest_value(load_filtered(spark, base_dir, spec))
    if last is None:
        return load_filtered(spark, base_dir, spec), None
    return load_filtered(spark, base_dir, replace(spec or HistoryFilter(), date_from=last, date_to=last)), last


def load_cells(spark: SparkSession, base_dir: str, spec: HistoryFilter | None = None) -> DataFrame:
    """Long pivot cells of the filtered history."""
    return hp.pivot_cells(load_filtered(spark, base_dir, spec))


def load_cells_to_date(spark: SparkSession, base_dir: str) -> tuple[DataFrame, dt.date | None]:
    """Long pivot cells of the filtered history, and their latest date."""
    filtered = load_filtered(spark, base_dir)
    return hp.pivot_cells(filtered), hp.latest_cell_date(filtered)


def history_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures of the whole, unfiltered history."""
    return hs.history_kpis(load_history(spark, base_dir))


def zone_cost_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zones ranked by negative cost on the latest load date."""
    return hs.zone_cost_summary(*latest_history(spark, base_dir))


def zone_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone on the latest date: cost, products, warehouses and real pallets."""
    return hs.zone_detail(*latest_history(spark, base_dir))


def warehouse_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per warehouse on the latest date: zone, cost, stock, products, pallets."""
    return hs.warehouse_detail(*latest_history(spark, base_dir))


def history_filtered(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history rows kept by the default filter chain."""
    return load_filtered(spark, base_dir)


def top_zones_by_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten zones with the largest negative cost on the latest filtered date."""
    rows, last = latest_filtered(spark, base_dir)
    return hs.top_zones_by_cost(rows, n=10, last=last)


def warehouse_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filtered warehouses compared on the latest filtered date."""
    return hs.warehouse_comparison(*latest_filtered(spark, base_dir))


def filtered_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures of the filtered history on its latest date."""
    return hs.filtered_kpis(*latest_filtered(spark, base_dir))


def history_evolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Absolute negative stock per date over the filtered rows."""
    return hs.history_evolution(load_filtered(spark, base_dir))


def zone_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative stock by zone on the latest filtered date."""
    return hs.zone_distribution(*latest_filtered(spark, base_dir))


def top_warehouses_by_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten warehouses with the largest negative stock on the latest filtered date."""
    rows, last = latest_filtered(spark, base_dir)
    return hs.top_warehouses_by_stock(rows, n=10, last=last)


def products_active_semi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filtered rows of products still present on the latest filtered date."""
    return hs.products_active_semi(load_filtered(spark, base_dir))


def filter_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zones, warehouses and dates offered by the history filter."""
    return hs.filter_options(load_history(spark, base_dir))


def history_pivot_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long pivot cells with the first-row and the sum rule."""
    return load_cells(spark, base_dir).select(
        *hp.PIVOT_KEYS, "fecha", "stock_first", "stock_sum", "rows", "clave")


def history_pivot_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide pivot: one row per key, one column per load date, plus the row total."""
    return hp.history_pivot_wide(load_cells(spark, base_dir))


def active_pivot_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pivot keys still non-zero on the latest pivot date."""
    return hp.active_pivot_rows(*load_cells_to_date(spark, base_dir))


def pivot_row_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Historical total per pivot key."""
    return hp.pivot_row_totals(load_cells(spark, base_dir))


def cell_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Band and colour intensity of each pivot cell."""
    return hp.cell_bands(load_cells(spark, base_dir))


def critical_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pivot keys flagged when their latest-date stock is below -100."""
    return hp.critical_rows(*load_cells_to_date(spark, base_dir))


def pivot_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pivot rows, rows without pallet and critical rows."""
    return hp.pivot_counts(*load_cells_to_date(spark, base_dir))


def pivot_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """The default 500-row page of the pivot as the user sees it."""
    cells, last = load_cells_to_date(spark, base_dir)
    return hp.pivot_page(cells, max_rows=500, last=last)


def heatmap_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """First 30 pivot keys by every date, empty cells as zero."""
    return hp.heatmap_matrix(load_cells(spark, base_dir), n=30)


def pallet_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line-chart series of the first 10 pivot keys."""
    return hp.pallet_series(load_cells(spark, base_dir), n=10)


def filtered_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overview of the filtered view: latest-day stock and cost, pivot figures."""
    return hs.filtered_overview(load_filtered(spark, base_dir))


def zone_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone and date: negative cost and products with negative stock."""
    return hs.zone_trend(load_filtered(spark, base_dir))


def pivot_page_true_top(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 500 pivot keys most negative on the latest date, sorted first."""
    cells, last = load_cells_to_date(spark, base_dir)
    return hp.pivot_page(cells, max_rows=500, true_top=True, last=last)


def history_view_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total, keys in view and mean per cell of the default history pivot page."""
    return hp.history_view_stats(load_cells(spark, base_dir))


def shortage_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unbroken spells of negative stock of every product, pallet and warehouse."""
    return spells.shortage_spells(load_history(spark, base_dir))


def history_table_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pivot keys with their place by latest stock, code, name and warehouse."""
    return hp.table_orders(*load_cells_to_date(spark, base_dir))


def period_comparison(spark: SparkSession, base_dir: str, before: periods.Period | None = None,
                      after: periods.Period | None = None) -> DataFrame:
    """Negative stock of two periods by warehouse and product; by default the last two weeks."""
    dates = load_days(read_table(spark, base_dir, "inventario"))
    usual = periods.last_two_weeks(dates[-1] if dates else dt.date(1970, 1, 14))
    before, after = before or usual[0], after or usual[1]
    spec = HistoryFilter(date_from=min(before[0], after[0]), date_to=max(before[1], after[1]))
    return periods.compare_periods(load_filtered(spark, base_dir, spec), dates, before, after)


def load_unique_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed history with each id once, as the ingest writes it."""
    return load_history(spark, base_dir).dropDuplicates(["id"])


def cost_completion(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history's costs, completed from each product's unit cost."""
    return corrections.completed_costs(load_unique_history(spark, base_dir))


def monthly_executive_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trend of negative stock cost over 30 days, with the five worst zones and products."""
    last = latest_value(load_history(spark, base_dir))
    first = last - executive.SPAN if last else None
    return executive.monthly_report(load_history(spark, base_dir, first, last).dropDuplicates(["id"]))


def corrected_history(history: DataFrame) -> DataFrame:
    """Typed history with later loads in place of earlier ones."""
    return corrections.kept_loads(corrections.ranked_loads(history.dropDuplicates(["id"])))


def shortage_transfer_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """How surplus stock of the latest date can fill shortages in other warehouses."""
    return transfers.transfer_plan(corrected_history(latest_history(spark, base_dir)[0]))


def erp_history_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product and warehouse totals of the history and of the ERP exports of the same dates."""
    return transfers.erp_reconciliation(read_table(spark, base_dir, "erp_rows"),
                                        corrected_history(load_history(spark, base_dir)))
