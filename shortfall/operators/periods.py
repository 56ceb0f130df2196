"""Comparison of negative stock between two periods, by warehouse and product."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.functions.parsing import exact_sum

Period = tuple[dt.date, dt.date]
WEEK = dt.timedelta(days=7)


def last_two_weeks(latest: dt.date) -> tuple[Period, Period]:
    """The week before the last one, and the week that ends on ``latest``."""
    end = latest - WEEK
    return (end - WEEK + dt.timedelta(days=1), end), (end + dt.timedelta(days=1), latest)


def compare_periods(filtered: DataFrame, load_dates: Sequence[dt.date], before: Period, after: Period) -> DataFrame:
    """Mean stock and cost a load date of each warehouse and product in both periods, and what became of them.

    ``before`` and ``after`` are inclusive and may overlap; ``load_dates`` are all dates
    of the history. Both periods are summed in one pass. States are decided on whole
    numbers, so no rounding makes equal means differ.
    """
    rows = filtered.where(F.col("Stock") < 0)
    inside = [F.col("fecha").between(*map(F.lit, period)) for period in (before, after)]
    loads = [sum(first <= day <= last for day in load_dates) for first, last in (before, after)]

    def total(column: str, test: Column) -> Column:
        return F.when(test, F.col(column))

    sums = rows.where(inside[0] | inside[1]).groupBy("InventLocationId", "ProductId").agg(
        *[F.count_if(test).alias(f"rows_{k}") for k, test in zip("ab", inside)],
        *[F.coalesce(F.sum(total("Stock", test).cast("decimal(38,0)")), F.lit(0)).alias(f"sum_{k}") for k, test in zip("ab", inside)],
        *[F.coalesce(exact_sum(total("CostStock", test)), F.lit(0.0)).alias(f"money_{k}") for k, test in zip("ab", inside)])
    a, b = (max(n, 1) for n in loads)
    grown = F.abs("sum_b") * a - F.abs("sum_a") * b
    state = (F.when(F.col("rows_a") == 0, "Nuevo").when(F.col("rows_b") == 0, "Resuelto")
             .when(grown > 0, "Empeora").when(grown < 0, "Mejora").otherwise("Igual"))
    means = sums.select("InventLocationId", "ProductId", *[
        (F.col(f"{source}_{k}").cast("double") / n).alias(f"{name}_{k}")
        for source, name in (("sum", "stock"), ("money", "cost")) for k, n in (("a", a), ("b", b))], state.alias("estado"))
    return means.select("InventLocationId", "ProductId", "stock_a", "stock_b", "cost_a", "cost_b",
                        (F.abs("stock_b") - F.abs("stock_a")).alias("change"), "estado")
