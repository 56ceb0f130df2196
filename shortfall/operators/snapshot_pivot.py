"""The snapshot evolution pivot: (Codigo, Nombre, ID_Pallet, Almacen) by report date.

Kept long: one cell per key and date holding the quantity of the first line
in line order, plus the number of lines that fell on the cell. Filters of
the pivot view are key-level tests; the only-active test is a semi-join
against the keys with a non-zero cell on the latest date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortfall.functions.ordering import latest_value
from shortfall.functions.parsing import comma_items
from shortfall.operators import grid
from shortfall.sources.reports import line_order

SNAPSHOT_KEYS = ["Codigo", "Nombre", "ID_Pallet", "Almacen"]
# Warehouse names that stand for "no warehouse" in landed sheets (compared lower-case).
PLACEHOLDER_WAREHOUSES = ["nan", "n/a", "none", ""]


def snapshot_cells(lines: DataFrame) -> DataFrame:
    """Long pivot: first line's quantity per key and date, and the line count."""
    return lines.groupBy(*SNAPSHOT_KEYS, "Fecha_Reporte").agg(
        F.min_by("Cantidad_Negativa", line_order()).alias("Cantidad"),
        F.count(F.lit(1)).alias("lines"),
    )


@dataclass(frozen=True)
class PivotView:
    """What the user picked on the snapshot pivot.

    ``search`` is a case-insensitive regex found in Codigo; ``warehouse`` one
    Almacen or 'all'; ``exclude``/``include`` comma lists of codes;
    ``only_active`` keeps keys with a non-zero cell on the latest date;
    ``date_from``/``date_to`` (both needed) narrow the date columns.
    """

    search: str = ""
    warehouse: str = "all"
    exclude: str = ""
    include: str = ""
    only_active: bool = False
    date_from: dt.date | str | None = None
    date_to: dt.date | str | None = None


def _as_date(v) -> dt.date:
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))


def view_condition(view: PivotView) -> Column:
    """The view's tests of code and warehouse."""
    cond = F.lit(True)
    if view.search:
        cond = cond & F.col("Codigo").rlike("(?i)" + view.search)
    if view.warehouse != "all":
        cond = cond & (F.col("Almacen") == view.warehouse)
    if comma_items(view.exclude):
        cond = cond & ~F.col("Codigo").isin(comma_items(view.exclude))
    if comma_items(view.include):
        cond = cond & F.col("Codigo").isin(comma_items(view.include))
    return cond


def pallets_in_view(analysis: DataFrame, lines: DataFrame, view: PivotView) -> DataFrame:
    """Rows of the pallet analysis with at least one line that passes the view's tests of code and warehouse.

    The view chooses pallets, not lines: grades and states stay those among all
    pallets, and a pallet seen in two warehouses is found under each.
    """
    return analysis.join(lines.where(view_condition(view)).select("ID_Unico_Pallet"), "ID_Unico_Pallet", "left_semi")


def pivot_view(cells: DataFrame, view: PivotView | None = None) -> DataFrame:
    """Cells of the keys the view keeps; with a date range, a kept key left
    without cells in the range gives one row with null date and quantity."""
    view = view or PivotView()
    kept = cells.where(view_condition(view))
    if view.only_active:
        last = latest_value(cells, "Fecha_Reporte")
        active = cells.where((F.col("Fecha_Reporte") == F.lit(last)) & (F.col("Cantidad") != 0)) \
            if last is not None else cells.where(F.lit(False))
        kept = kept.join(active.select(*SNAPSHOT_KEYS), SNAPSHOT_KEYS, "left_semi")
    out = kept.select(*SNAPSHOT_KEYS, "Fecha_Reporte", "Cantidad")
    if view.date_from is not None and view.date_to is not None:
        lo, hi = _as_date(view.date_from), _as_date(view.date_to)
        in_range = out.where(F.col("Fecha_Reporte").between(F.lit(lo), F.lit(hi)))
        keys = out.select(*SNAPSHOT_KEYS).distinct()
        out = keys.join(in_range, SNAPSHOT_KEYS, "left")
    return out


def evolution_from_pivot(cells: DataFrame) -> DataFrame:
    """|Sum of first-line quantities| per report date (zero totals kept)."""
    return (cells.groupBy("Fecha_Reporte").agg(F.abs(F.sum("Cantidad")).alias("Total_Negativo"))
            .orderBy("Fecha_Reporte"))


def evolution_filtered(view_cells: DataFrame) -> DataFrame:
    """Per date of the filtered view; zero totals and undated rows left out."""
    return (view_cells.where(F.col("Fecha_Reporte").isNotNull())
            .groupBy("Fecha_Reporte").agg(F.abs(F.sum("Cantidad")).alias("Total_Negativo"))
            .where(F.col("Total_Negativo") != 0).orderBy("Fecha_Reporte"))


def warehouse_distribution(cells: DataFrame) -> DataFrame:
    """|Sum of quantities| per warehouse, skipping placeholder names and zeros."""
    real = ~F.lower(F.col("Almacen")).isin(PLACEHOLDER_WAREHOUSES)
    return (cells.where(real).groupBy("Almacen").agg(F.abs(F.sum("Cantidad")).alias("total"))
            .where(F.col("total") != 0).orderBy(F.desc("total"), "Almacen"))


def warehouse_distribution_filtered(view_cells: DataFrame) -> DataFrame:
    """|Sum of quantities| per warehouse of the filtered view; zeros skipped."""
    return (view_cells.groupBy("Almacen").agg(F.abs(F.sum("Cantidad")).alias("total"))
            .where(F.col("total") != 0).orderBy(F.desc("total"), "Almacen"))


def view_stats(view_cells: DataFrame, only_active: bool = False) -> DataFrame:
    """Statistics of the filtered pivot page, one row: total of the view's
    cells, pallets in view (all kept keys when only active rows are shown,
    else keys with a cell on the last date of the view), the mean over dates
    of each date's mean cell, and the number of date columns."""
    stats = grid.page_stats(view_cells, SNAPSHOT_KEYS, "Fecha_Reporte", "Cantidad", only_active)
    return stats.withColumnRenamed("keys_in_view", "pallets")


def snapshot_heatmap_matrix(cells: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` keys x every report date present, empty cells as 0."""
    return grid.key_date_matrix(cells, SNAPSHOT_KEYS, "Fecha_Reporte", "Cantidad", n, "double")


def snapshot_pallet_series(cells: DataFrame, n: int = 10) -> DataFrame:
    """Series of the first ``n`` (1..15) keys where the quantity is not 0."""
    if not 1 <= n <= 15:
        raise ValueError(f"n must be from 1 to 15, not {n}")
    chosen = grid.first_keys(cells, SNAPSHOT_KEYS, n)
    series = cells.join(chosen, SNAPSHOT_KEYS, "left_semi").where(
        F.col("Cantidad").isNotNull() & (F.col("Cantidad") != 0))
    return series.select(F.concat_ws("_", "Codigo", "ID_Pallet").alias("pallet"), "Nombre", "Almacen",
                         "Fecha_Reporte", F.col("Cantidad").alias("value"))


def top_n_report(top: DataFrame, cells: DataFrame) -> DataFrame:
    """Top pallets with their date-by-date pivot row.

    The pivot key of a pallet is the first key (ascending Nombre, Almacen) among keys
    with the pallet's Codigo and ID_Pallet. ``top`` holds at most 50 rows (the rank
    parameter's bound): they are fetched, so that only their products' lines are read.
    """
    found = top.select("rank", "ID_Unico_Pallet", "Score_Criticidad", "Codigo", "ID_Pallet").collect()
    own = cells.where(F.col("Codigo").isin([r["Codigo"] for r in found]))
    pallets = cells.sparkSession.createDataFrame(
        found, "rank int, ID_Unico_Pallet string, Score_Criticidad double, Codigo string, ID_Pallet string")
    key = F.struct("Nombre", "Almacen")
    rows = own.join(F.broadcast(pallets), ["Codigo", "ID_Pallet"]).withColumn(
        "first_key", F.min(key).over(Window.partitionBy("rank"))).where(key == F.col("first_key"))
    return rows.select("rank", "ID_Unico_Pallet", "Score_Criticidad", "Nombre", "Almacen",
                       "Fecha_Reporte", "Cantidad").orderBy("rank", "Fecha_Reporte")


def snapshot_pivot_wide(cells: DataFrame, fill_zero: bool = False) -> DataFrame:
    """Wide evolution pivot: one row per key, one column per report date in
    ascending order with the key's first quantity (or 0 with ``fill_zero``)."""
    dates = grid.distinct_dates(cells, "Fecha_Reporte")
    labels = [d.strftime("%Y-%m-%d") for d in dates]
    wide = (cells.withColumn("_d", F.date_format("Fecha_Reporte", "yyyy-MM-dd"))
            .groupBy(*SNAPSHOT_KEYS).pivot("_d", labels).agg(F.max("Cantidad")))
    if fill_zero and labels:
        wide = wide.fillna(0.0, subset=labels)
    return wide


def analysis_options(analysis: DataFrame) -> DataFrame:
    """Choices offered by the analysis facets: warehouses, grades, states."""
    offers = F.array(
        F.struct(F.lit("warehouse").alias("kind"), F.col("Almacen").alias("value")),
        F.struct(F.lit("severity").alias("kind"), F.col("Severidad").alias("value")),
        F.struct(F.lit("state").alias("kind"), F.col("Estado").alias("value")),
    )
    return analysis.select(F.inline(offers)).where(F.col("value").isNotNull()).distinct().orderBy("kind", "value")

