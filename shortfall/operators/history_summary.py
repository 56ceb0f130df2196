"""Latest-day cost and stock summaries of the history, by zone and warehouse.

Each latest-day summary first finds the latest date L as one scalar (a
one-column aggregate), then filters ``fecha = L`` as a literal, which the
Parquet scan uses to skip row groups and, on the date-partitioned table,
whole folders. Callers that already know L pass it as ``last`` so jobs
writing several views compute it once.
The grouped aggregates are partial on the map side, so a skewed zone or
product only sends one partial row per task through the shuffle.
Money is summed in decimal so totals do not depend on the partitioning.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.functions.ordering import latest_value, on_value, ranked_top
from shortfall.operators.history_pivot import fill_label

_UNSET = object()


def _latest(df: DataFrame, last):
    """The given latest date, or the one computed from ``df``."""
    return latest_value(df) if last is _UNSET else last
from shortfall.functions.parsing import exact_sum

def _neg_cost() -> Column:
    """CostStock below 0; a null cost never counts."""
    return F.coalesce(F.col("CostStock") < 0, F.lit(False))


def _real_pallet() -> Column:
    """A pallet id that is not null, not empty and not the no-pallet marker."""
    return F.col("LabelId").isNotNull() & (F.col("LabelId") != "") & (F.col("LabelId") != "SIN_PALLET")


def history_kpis(history: DataFrame, last=_UNSET) -> DataFrame:
    """Headline figures of the whole history in one row, from a single scan.

    Rows are pre-aggregated per (date, product), then per date — partial
    aggregates, so a hot product or date costs one row per task — and the
    final one-row aggregate reads the latest date's figures with ``max_by``
    over at most one row per date. ``last`` is accepted for symmetry with the
    other latest-day summaries and is not needed here.
    """
    neg_cost = _neg_cost()
    per_product = history.groupBy("fecha", "ProductId").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(neg_cost, F.col("CostStock").cast("decimal(38,4)"))).alias("cost"),
        F.count_if((F.col("Stock") == 0) & neg_cost).alias("zero_neg"),
        F.count_if((F.col("Stock") < 0) & neg_cost).alias("neg_neg"),
        F.bool_or(F.col("Stock") < 0).alias("negative"),
    )
    has_product = F.col("ProductId").isNotNull()
    per_day = per_product.groupBy("fecha").agg(
        F.sum("n").alias("n"),
        F.sum("cost").alias("cost"),
        F.sum("zero_neg").alias("zero_neg"),
        F.sum("neg_neg").alias("neg_neg"),
        F.count_if(has_product).alias("products"),
        F.count_if(has_product & F.col("negative")).alias("products_negative"),
    )
    day = F.max_by(F.struct("n", "cost", "zero_neg", "neg_neg", "products", "products_negative"), "fecha")
    agg = per_day.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        day.alias("_last"),
        F.count(F.lit(1)).alias("dates"),
        F.min("fecha").alias("first_date"),
        F.max("fecha").alias("last_date"),
    )
    return agg.select(
        "total_rows",
        F.coalesce(F.col("_last.n"), F.lit(0)).cast("bigint").alias("rows_last_day"),
        "dates", "first_date", "last_date",
        F.abs(F.coalesce(F.col("_last.cost").cast("double"), F.lit(0.0))).alias("cost_abs_last_day"),
        F.coalesce(F.col("_last.zero_neg"), F.lit(0)).cast("bigint").alias("zero_stock_neg_cost_rows"),
        F.coalesce(F.col("_last.neg_neg"), F.lit(0)).cast("bigint").alias("neg_stock_neg_cost_rows"),
        F.coalesce(F.col("_last.products"), F.lit(0)).cast("bigint").alias("products_last_day"),
        F.coalesce(F.col("_last.products_negative"), F.lit(0)).cast("bigint").alias("products_negative_last_day"),
    )


def _last_day_neg_cost(history: DataFrame, last=_UNSET) -> DataFrame:
    last = _latest(history, last)
    return history.where(on_value("fecha", last) & _neg_cost())


def zone_cost_summary(history: DataFrame, last=_UNSET) -> DataFrame:
    """Per zone on the latest date: negative cost, products, warehouses, stock."""
    rows = _last_day_neg_cost(history, last).where(F.col("CompanyId").isNotNull())
    agg = rows.groupBy("CompanyId").agg(
        exact_sum(F.col("CostStock")).alias("cost_sum"),
        F.count_distinct("ProductId").alias("products"),
        F.count_distinct("InventLocationId").alias("warehouses"),
        F.sum("Stock").cast("bigint").alias("stock_sum"),
    )
    return (
        agg.withColumn("cost_abs", F.abs("cost_sum"))
        .withColumn("stock_abs", F.abs("stock_sum"))
        .orderBy(F.desc("cost_abs"), F.asc("CompanyId"))
    )


def zone_detail(history: DataFrame, last=_UNSET) -> DataFrame:
    """Per zone on the latest date: |negative cost|, products, warehouses, real pallets."""
    rows = _last_day_neg_cost(history, last).where(F.col("CompanyId").isNotNull())
    return rows.groupBy("CompanyId").agg(
        F.abs(exact_sum(F.col("CostStock"))).alias("cost_abs"),
        F.count_distinct("ProductId").alias("products"),
        F.count_distinct("InventLocationId").alias("warehouses"),
        F.count_distinct(F.when(_real_pallet(), F.col("LabelId"))).alias("pallets"),
    )


def warehouse_detail(history: DataFrame, last=_UNSET) -> DataFrame:
    """Per warehouse on the latest date: its zone, |cost|, |stock|, products, pallets."""
    rows = _last_day_neg_cost(history, last).where(F.col("InventLocationId").isNotNull())
    return rows.groupBy("InventLocationId").agg(
        F.min("CompanyId").alias("CompanyId"),
        F.abs(exact_sum(F.col("CostStock"))).alias("cost_abs"),
        F.abs(F.sum("Stock")).cast("bigint").alias("stock_abs"),
        F.count_distinct("ProductId").alias("products"),
        F.count_distinct(F.when(_real_pallet(), F.col("LabelId"))).alias("pallets"),
    )


def top_zones_by_cost(filtered: DataFrame, n: int = 10, last=_UNSET) -> DataFrame:
    """The ``n`` zones with the largest |negative cost| on the latest filtered date."""
    rows = _last_day_neg_cost(filtered, last).where(F.col("CompanyId").isNotNull())
    agg = rows.groupBy("CompanyId").agg(F.abs(exact_sum(F.col("CostStock"))).alias("cost_abs"))
    top = ranked_top(agg, n, [F.desc("cost_abs"), F.asc("CompanyId")])
    return top.select("rank", "CompanyId", "cost_abs")


def warehouse_comparison(filtered: DataFrame, last=_UNSET) -> DataFrame:
    """Filtered warehouses on the latest filtered date: stock, cost, products."""
    last = _latest(filtered, last)
    rows = filtered.where(on_value("fecha", last) & F.col("InventLocationId").isNotNull())
    agg = rows.groupBy("InventLocationId").agg(
        F.sum("Stock").cast("bigint").alias("stock_sum"),
        F.coalesce(exact_sum(F.col("CostStock")), F.lit(0.0)).alias("cost_sum"),
        F.count_distinct("ProductId").alias("products"),
    )
    return (
        agg.withColumn("stock_abs", F.abs("stock_sum"))
        .withColumn("cost_abs", F.abs("cost_sum"))
        .orderBy(F.desc("cost_abs"), F.asc("InventLocationId"))
    )


def filtered_kpis(filtered: DataFrame, last=_UNSET) -> DataFrame:
    """One row of headline figures of the filtered history on its latest date.

    A global aggregate always yields one row, so an empty filter result gives
    a null date and zeros.
    """
    last = _latest(filtered, last)
    rows = filtered.where(on_value("fecha", last))
    agg = rows.agg(
        F.abs(F.coalesce(exact_sum(F.when(_neg_cost(), F.col("CostStock"))), F.lit(0.0))).alias("cost_abs"),
        F.count_distinct("ProductId").alias("products"),
        F.count_distinct("InventLocationId").alias("warehouses"),
        F.count_distinct("CompanyId").alias("zones"),
    )
    return agg.select(
        F.lit(last).cast("date").alias("last_date"),
        "cost_abs",
        "products",
        F.coalesce(F.try_divide("cost_abs", "products"), F.lit(0.0)).alias("cost_per_product"),
        "warehouses",
        "zones",
    )


def history_evolution(filtered: DataFrame) -> DataFrame:
    """Per date: sum of Stock over the filtered rows and its absolute value."""
    return (
        filtered.groupBy("fecha")
        .agg(F.sum("Stock").cast("bigint").alias("stock_sum"))
        .withColumn("stock_abs", F.abs("stock_sum"))
        .orderBy("fecha")
    )


def zone_distribution(filtered: DataFrame, last=_UNSET) -> DataFrame:
    """|Sum of Stock| per zone on the latest filtered date, positive totals only."""
    last = _latest(filtered, last)
    rows = filtered.where(on_value("fecha", last) & F.col("CompanyId").isNotNull())
    return (
        rows.groupBy("CompanyId")
        .agg(F.abs(F.sum("Stock")).cast("bigint").alias("stock_abs"))
        .where(F.col("stock_abs") > 0)
        .orderBy(F.desc("stock_abs"), "CompanyId")
    )


def top_warehouses_by_stock(filtered: DataFrame, n: int = 10, last=_UNSET) -> DataFrame:
    """The ``n`` warehouses with the largest |sum of Stock| on the latest filtered date."""
    last = _latest(filtered, last)
    rows = filtered.where(on_value("fecha", last) & F.col("InventLocationId").isNotNull())
    agg = rows.groupBy("InventLocationId").agg(F.abs(F.sum("Stock")).cast("bigint").alias("stock_abs"))
    top = ranked_top(agg, n, [F.desc("stock_abs"), F.asc("InventLocationId")])
    return top.select("rank", "InventLocationId", "stock_abs")


def products_active_semi(filtered: DataFrame, last=_UNSET) -> DataFrame:
    """Filtered rows of products that also occur on the latest filtered date.

    A left-semi join against the distinct products of that date; AQE picks a
    broadcast when that product list is measured small, else a shuffle join
    whose skewed partitions (one hot product) it splits.
    """
    last = _latest(filtered, last)
    active = filtered.where(on_value("fecha", last)).select("ProductId").distinct()
    return filtered.join(active, "ProductId", "left_semi").select(
        "id", "fecha", "ProductId", "LabelId", "InventLocationId", "Stock")


def filter_options(history: DataFrame, zones=None) -> DataFrame:
    """Choices for the history filter: zones, warehouses of chosen zones, dates.

    One scan: each row offers up to three (kind, value) options, exploded and
    made distinct with a map-side partial aggregate.
    """
    in_zones = F.col("CompanyId").isNotNull() if zones is None else (
        F.col("CompanyId").isin(list(zones)) if zones else F.lit(False))
    offers = F.array(
        F.struct(F.lit("zone").alias("kind"), F.col("CompanyId").alias("value")),
        F.struct(F.lit("warehouse").alias("kind"),
                 F.when(in_zones, F.col("InventLocationId")).alias("value")),
        F.struct(F.lit("date").alias("kind"), F.date_format("fecha", "yyyy-MM-dd").alias("value")),
    )
    return (
        history.select(F.inline(offers))
        .where(F.col("value").isNotNull())
        .distinct()
        .orderBy("kind", "value")
    )


def filtered_overview(filtered: DataFrame) -> DataFrame:
    """One row: latest-day stock and |negative cost| of the filtered rows, and
    pivot keys, products, warehouses, zones and date span of its cells.

    The dates come from one small lookup. Rows are then grouped once, by pivot key, and
    all counts are taken from the keys; zones and warehouses are few enough to be listed.
    """
    keys = ["CompanyId", "ProductId", "ProductName_es", "InventLocationId"]
    complete = reduce(and_, [F.col(k).isNotNull() for k in keys])
    days = filtered.agg(F.max("fecha").alias("last"), F.collect_set(F.when(complete, F.col("fecha"))).alias("dates")).first()
    dates = sorted(days["dates"])
    on_last = on_value("fecha", days["last"])
    by_key = filtered.groupBy(*keys, fill_label(F.col("LabelId")).alias("LabelId")).agg(
        F.sum(F.when(on_last, F.col("Stock"))).alias("stock"),
        F.sum(F.when(on_last & _neg_cost(), F.col("CostStock")).cast("decimal(38,4)")).alias("cost"))

    def of_cells(column: str) -> Column:
        return F.when(complete, F.col(column))

    return by_key.agg(
        F.coalesce(F.sum("stock"), F.lit(0)).cast("bigint").alias("stock_last_day"),
        F.abs(F.coalesce(exact_sum(F.col("cost")), F.lit(0.0))).alias("cost_abs_last_day"),
        F.count_if(complete).alias("pivot_rows"),
        F.count_distinct(of_cells("ProductId")).alias("products"),
        F.size(F.collect_set(of_cells("InventLocationId"))).cast("bigint").alias("warehouses"),
        F.size(F.collect_set(of_cells("CompanyId"))).cast("bigint").alias("zones"),
        F.lit(dates[0] if dates else None).cast("date").alias("first_date"),
        F.lit(dates[-1] if dates else None).cast("date").alias("last_date"),
        F.lit(len(dates)).cast("bigint").alias("dates"))


def zone_trend(filtered: DataFrame) -> DataFrame:
    """Per zone and date over the filtered rows: |negative cost| and the
    distinct products with negative stock, to follow each zone over time."""
    rows = filtered.where(F.col("CompanyId").isNotNull())
    return (
        rows.groupBy("CompanyId", "fecha").agg(
            F.abs(F.coalesce(exact_sum(F.when(_neg_cost(), F.col("CostStock"))), F.lit(0.0))).alias("cost_abs"),
            F.count_distinct(F.when(F.col("Stock") < 0, F.col("ProductId"))).alias("negative_products"),
        )
        .orderBy("CompanyId", "fecha")
    )
