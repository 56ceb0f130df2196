"""The monthly report for management on the cost of negative stock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortfall.functions.ordering import ranked_top
from shortfall.functions.parsing import exact_sum

SPAN = dt.timedelta(days=30)
#: Zones and products that are listed.
LISTED = 5
_COLUMNS = ["seccion", "posicion", "clave", "cost_abs", "stock_abs", "products", "change_pct"]


def _change(cost: Column, base: Column) -> Column:
    return (F.try_divide(cost, base) - 1) * 100


def _worst(rows: DataFrame, column: str, section: str, first: dt.date, last: dt.date) -> DataFrame:
    """The listed keys of one column with the largest cost on the last date, compared with the first date."""
    on_last, on_first = F.col("fecha") == F.lit(last), F.col("fecha") == F.lit(first)
    sums = rows.where((on_last | on_first) & F.col(column).isNotNull()).groupBy(F.col(column).alias("clave")).agg(
        F.abs(exact_sum(F.when(on_last, F.col("CostStock")))).alias("cost_abs"),
        F.abs(exact_sum(F.when(on_first, F.col("CostStock")))).alias("base"),
        F.abs(F.sum(F.when(on_last, F.col("Stock")))).alias("stock_abs"),
        F.count_distinct(F.when(on_last, F.col("ProductId"))).alias("products"))
    top = ranked_top(sums.where("cost_abs is not null"), LISTED, [F.desc("cost_abs"), F.asc("clave")], "posicion")
    return top.select(F.lit(section).alias("seccion"), "posicion", "clave", "cost_abs", "stock_abs", "products",
                      _change(F.col("cost_abs"), F.col("base")).alias("change_pct"))


def monthly_report(history: DataFrame) -> DataFrame:
    """Three sections over the given month of typed history: each load date, and the worst zones and products of the last.

    Only rows with a negative cost count; a date without any has zeros. ``change_pct``
    compares with the first date. An empty history gives an empty report.
    """
    dates = history.agg(F.min("fecha").alias("first"), F.max("fecha").alias("last")).first()
    first, last = dates["first"], dates["last"]
    cost = F.when((F.col("CostStock") < 0) & ~F.isnan("CostStock"), F.col("CostStock"))
    rows = history.withColumn("CostStock", cost)
    by_date = rows.groupBy("fecha").agg(
        F.abs(F.coalesce(exact_sum(F.col("CostStock")), F.lit(0.0))).alias("cost_abs"),
        F.abs(F.coalesce(F.sum(F.when(cost.isNotNull(), F.col("Stock"))), F.lit(0))).alias("stock_abs"),
        F.count_distinct(F.when(cost.isNotNull(), F.col("ProductId"))).alias("products"))
    # One row a date: ranking them together is bounded by the month.
    month = Window.orderBy("fecha")
    base = F.first("cost_abs").over(month)
    trend = by_date.select(
        F.lit("tendencia").alias("seccion"), F.row_number().over(month).alias("posicion"),
        F.date_format("fecha", "yyyy-MM-dd").alias("clave"), "cost_abs", "stock_abs", "products",
        _change(F.col("cost_abs"), F.when(base > 0, base)).alias("change_pct"))
    counted = rows.where(F.col("CostStock").isNotNull())
    return trend.select(_COLUMNS).union(_worst(counted, "CompanyId", "zona", first, last)).union(
        _worst(counted, "ProductId", "producto", first, last))
