"""The history pivot: zone x product x name x pallet x warehouse by load date.

The canonical form is long: one cell per key and date. A cell keeps the
Stock of its first row (smallest id) — a cell loaded twice counts once —
and also the sum and the number of rows. The wide table (one column per
date) is produced only at the edge, for export. Everything per key is a
single grouped aggregate over the cells; nothing is gathered per key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortfall.functions.ordering import latest_value, numbered, on_value
from shortfall.operators import grid
from shortfall.session import dealt_by

PIVOT_KEYS = ["CompanyId", "ProductId", "ProductName_es", "LabelId", "InventLocationId"]
NO_PALLET = "SIN_PALLET"
CRITICAL_BELOW = -100


def fill_label(c: Column) -> Column:
    """A null or empty pallet id becomes 'SIN_PALLET'; a single blank stays."""
    return F.when(c.isNull() | (c == ""), F.lit(NO_PALLET)).otherwise(c)


def _pivotable(filtered: DataFrame) -> DataFrame:
    """Filtered rows with all key columns, after the pallet fill."""
    rows = filtered.withColumn("LabelId", fill_label(F.col("LabelId")))
    return rows.where(reduce(and_, [F.col(k).isNotNull() for k in PIVOT_KEYS]))


def latest_cell_date(filtered: DataFrame) -> dt.date | None:
    """The latest date of the pivot over filtered rows, found without making its cells."""
    return latest_value(_pivotable(filtered))


def pivot_cells(filtered: DataFrame, keep_sum: bool = True) -> DataFrame:
    """Long form of the pivot over filtered history rows.

    Rows with a null in any key column are left out (after the pallet fill).
    ``stock_first`` is the Stock of the row with the smallest id, computed
    with ``min_by`` so the answer does not depend on row order. Rows are dealt out by
    pivot key, which also serves what is later grouped by key; they are counted first,
    so that a task's groups stay few on large histories.
    """
    rows = dealt_by(_pivotable(filtered), *PIVOT_KEYS)
    aggs = [F.min_by("Stock", "id").cast("bigint").alias("stock_first")]
    if keep_sum:
        aggs += [F.sum("Stock").cast("bigint").alias("stock_sum"), F.count(F.lit(1)).alias("rows")]
    cells = rows.groupBy(*PIVOT_KEYS, "fecha").agg(*aggs)
    return cells.withColumn("clave", F.concat_ws("_", "ProductId", "LabelId"))


def pivot_rows(cells: DataFrame, last: dt.date | None = None) -> DataFrame:
    """One row per pivot key with its latest-date cell (null if none) and totals.

    ``last`` is the latest date of the pivot; without it, it is looked up first. Cells
    already lie by key, so this adds no shuffle.
    """
    last = last or latest_value(cells)
    return cells.groupBy(*PIVOT_KEYS).agg(
        F.max(F.when(on_value("fecha", last), F.col("stock_first"))).cast("bigint").alias("last_day_stock"),
        F.sum("stock_first").cast("bigint").alias("Total_Historico"),
        F.count(F.lit(1)).alias("dates"),
    )


def active_pivot_rows(cells: DataFrame, last: dt.date | None = None) -> DataFrame:
    """Keys whose cell on the latest cell date exists and is not 0."""
    rows = pivot_rows(cells, last)
    return rows.where(F.col("last_day_stock").isNotNull() & (F.col("last_day_stock") != 0)).select(
        *PIVOT_KEYS, "last_day_stock")


def pivot_row_totals(cells: DataFrame) -> DataFrame:
    """Total_Historico (sum of the key's first-row cells) and its number of cells."""
    return cells.groupBy(*PIVOT_KEYS).agg(
        F.sum("stock_first").cast("bigint").alias("Total_Historico"),
        F.count(F.lit(1)).alias("dates"),
    )


def cell_bands(cells: DataFrame) -> DataFrame:
    """Severity band and colour intensity of each cell, by |stock_first|."""
    v = F.col("stock_first")
    size = F.abs(v)
    band = (
        F.when(v.isNull(), F.lit(None))
        .when(v >= 0, F.lit("none"))
        .when(size <= 10, F.lit("low"))
        .when(size <= 50, F.lit("moderate"))
        .when(size <= 100, F.lit("grave"))
        .otherwise(F.lit("critical"))
    )
    intensity = F.when(v < 0, F.least(size / F.lit(100.0), F.lit(1.0))).otherwise(F.lit(0.0))
    alpha = F.when(v < 0, F.lit(0.3) + F.lit(0.5) * intensity)
    return cells.select(*PIVOT_KEYS, "fecha", band.alias("band"),
                        intensity.cast("double").alias("intensity"), alpha.cast("double").alias("alpha"))


def critical_rows(cells: DataFrame, last: dt.date | None = None) -> DataFrame:
    """Every key with its latest-date stock and whether it is below -100."""
    rows = pivot_rows(cells, last)
    flag = F.coalesce(F.col("last_day_stock") < CRITICAL_BELOW, F.lit(False))
    return rows.select(*PIVOT_KEYS, "last_day_stock", flag.alias("is_critical"))


def pivot_counts(cells: DataFrame, last: dt.date | None = None) -> DataFrame:
    """Keys, keys without pallet, critical keys — one row."""
    rows = pivot_rows(cells, last)
    return rows.agg(
        F.count(F.lit(1)).alias("pivot_rows"),
        F.count_if(F.col("LabelId") == NO_PALLET).alias("without_pallet"),
        F.count_if(F.coalesce(F.col("last_day_stock") < CRITICAL_BELOW, F.lit(False))).alias("critical"),
    )


def _key_order() -> list[Column]:
    return [F.asc(k) for k in PIVOT_KEYS]


def _order_by(first: Column | None = None) -> list[Column]:
    ties = [F.asc(k) for k in ("ProductId", "ProductName_es", "InventLocationId", "LabelId", "CompanyId")]
    return ties if first is None else [first, *ties]


def _page_order() -> list[Column]:
    return _order_by(F.asc_nulls_last("last_day_stock"))


def table_orders(cells: DataFrame, last: dt.date | None = None) -> DataFrame:
    """Every key with its place in each order that a table of the pivot is browsed in.

    ``pos_latest`` follows the latest stock (most negative first, nulls last),
    ``pos_code``, ``pos_name`` and ``pos_warehouse`` the text of these columns. Each
    order is a sort by ranges over all tasks.
    """
    flag = F.coalesce(F.col("last_day_stock") < CRITICAL_BELOW, F.lit(False))
    rows = pivot_rows(cells, last).select(*PIVOT_KEYS, "last_day_stock", flag.alias("is_critical"), "Total_Historico")
    orders = {"pos_latest": _page_order(), "pos_code": _order_by(), "pos_name": _order_by(F.asc("ProductName_es")),
              "pos_warehouse": _order_by(F.asc("InventLocationId"))}
    for name, order in orders.items():
        rows = numbered(rows, order, name)
    return rows.select(*PIVOT_KEYS, "last_day_stock", "is_critical", "Total_Historico", *orders)


def pivot_page(cells: DataFrame, max_rows: int | None = 500, true_top: bool = False,
               last: dt.date | None = None) -> DataFrame:
    """The page a user sees: the first ``max_rows`` keys in key order, then
    sorted by latest-date stock (most negative first, nulls last). With
    ``true_top`` the sort comes first, so the page holds the most negative
    keys of the whole pivot.

    A bounded page is a distributed top-n; ``max_rows=None`` (all rows) is
    numbered by a range-partitioned sort, never in one task.
    """
    rows = pivot_rows(cells, last).select(*PIVOT_KEYS, "last_day_stock")
    if max_rows is None:
        return numbered(rows, _page_order()).select("position", *PIVOT_KEYS, "last_day_stock")
    page = rows.orderBy(*(_page_order() if true_top else _key_order())).limit(int(max_rows))
    position = F.row_number().over(Window.orderBy(*_page_order())).cast("int")
    return page.select(position.alias("position"), *PIVOT_KEYS, "last_day_stock")


def first_keys(cells: DataFrame, n: int) -> DataFrame:
    """The first ``n`` distinct pivot keys in ascending key order."""
    return grid.first_keys(cells, PIVOT_KEYS, n)


def cell_dates(cells: DataFrame, column: str = "fecha") -> list[dt.date]:
    """Distinct dates present among the cells, ascending. Bounded by the calendar."""
    return grid.distinct_dates(cells, column)


def heatmap_matrix(cells: DataFrame, n: int = 30) -> DataFrame:
    """First ``n`` keys x every date present, empty cells as 0."""
    return grid.key_date_matrix(cells, PIVOT_KEYS, "fecha", "stock_first", n, "bigint")


def pallet_series(cells: DataFrame, n: int = 10) -> DataFrame:
    """Date series of the first ``n`` (1..15) keys where the cell is not 0."""
    if not 1 <= n <= 15:
        raise ValueError(f"n must be from 1 to 15, not {n}")
    keys = first_keys(cells, n)
    series = cells.join(keys, PIVOT_KEYS, "left_semi").where(
        F.col("stock_first").isNotNull() & (F.col("stock_first") != 0))
    return series.select("clave", "CompanyId", "ProductName_es", "InventLocationId", "fecha",
                         F.col("stock_first").alias("value"))


def date_label(d: dt.date) -> str:
    """Column name of a date in the wide pivot."""
    return d.strftime("%Y-%m-%d")


def history_pivot_wide(cells: DataFrame, dates: Sequence[dt.date] | None = None,
                       with_total: bool = True, cell: str = "first") -> DataFrame:
    """Wide pivot: key columns, then one column per date in ascending order
    holding the first-row Stock (``cell="first"``) or the sum of the cell's
    rows (``cell="sum"``), null where the key has no cell.

    The date list is passed to ``pivot`` explicitly, which avoids the extra
    distinct job Spark would otherwise run and keeps columns in date order.
    """
    if cell not in ("first", "sum"):
        raise ValueError("cell must be 'first' or 'sum'")
    value = "stock_first" if cell == "first" else "stock_sum"
    dates = list(dates) if dates is not None else cell_dates(cells)
    labels = [date_label(d) for d in dates]
    wide = (
        cells.withColumn("_date", F.date_format("fecha", "yyyy-MM-dd"))
        .groupBy(*PIVOT_KEYS)
        .pivot("_date", labels)
        .agg(F.max(value))
    )
    if with_total:
        total = F.lit(0).cast("bigint")
        for label in labels:
            total = total + F.coalesce(F.col(f"`{label}`"), F.lit(0))
        wide = wide.withColumn("Total_Historico", total.cast("bigint"))
    return wide.select(*PIVOT_KEYS, *[F.col(f"`{lb}`") for lb in labels],
                       *(["Total_Historico"] if with_total else []))


# Display names of the pivot key columns in exported views.
DISPLAY_NAMES = {"CompanyId": "Zona", "ProductId": "Codigo", "ProductName_es": "Nombre",
                 "LabelId": "ID_Pallet", "InventLocationId": "Almacen"}


def history_projection(df: DataFrame) -> DataFrame:
    """Rename the pivot key columns to their display names."""
    return df.withColumnsRenamed(DISPLAY_NAMES)


def history_view_stats(cells: DataFrame, only_active: bool = False) -> DataFrame:
    """Page statistics of the history pivot: total of first-row cells, keys
    in view, mean per cell over dates, and date columns."""
    return grid.page_stats(cells, PIVOT_KEYS, "fecha", "stock_first", only_active)
