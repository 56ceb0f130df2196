"""Later loads as corrections of the history, and costs completed from unit costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortfall.operators.history_pivot import NO_PALLET

#: Columns that make the cell of a row; rows without a pallet can't be told apart.
CELL = ["fecha", "ProductId", "LabelId", "_place", "_alone"]


def ranked_loads(history: DataFrame) -> DataFrame:
    """Typed rows with their ``age`` in their cell (1: newest), its ``loads`` and its second newest stock.

    A cell is a product on a pallet in a warehouse on one date; blanks at the ends of the
    warehouse don't count. A row without a pallet is a cell by its id, so rows that share
    "no pallet" are spread over all tasks.
    """
    label = F.coalesce(F.trim("LabelId"), F.lit(""))
    nameless = (label == "") | (F.col("LabelId") == NO_PALLET)
    rows = history.withColumn("_place", F.trim("InventLocationId")).withColumn("_alone", F.when(nameless, F.col("id")))
    cell = Window.partitionBy(*CELL)
    newest = cell.orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc())
    return rows.select(
        *history.columns, F.row_number().over(newest).alias("age"), F.count("*").over(cell).alias("loads"),
        F.lead("Stock").over(newest).alias("previous_stock"))


def kept_loads(ranked: DataFrame) -> DataFrame:
    """The newest row of each cell."""
    return ranked.where("age = 1").drop("age")


def replaced_loads(ranked: DataFrame) -> DataFrame:
    """All rows that a newer one replaces, as they were loaded."""
    return ranked.where("age > 1").drop("age", "loads", "previous_stock")


def _value(column: str) -> Column:
    """A cost, null where it is no number."""
    return F.when(~F.isnan(column), F.col(column))


def unit_costs(history: DataFrame) -> DataFrame:
    """The median cost of one unit of each product, from rows whose cost and stock have the same sign.

    Quotients are counted before they are ranked, so rows of a frequent product are
    reduced in the tasks that read them.
    """
    quotient = F.when(F.col("Stock") != 0, _value("CostStock") / F.col("Stock"))
    counts = history.select("ProductId", quotient.alias("unit")).where("unit > 0").groupBy("ProductId", "unit").agg(
        F.count("*").alias("n"))
    product = Window.partitionBy("ProductId")
    placed = counts.withColumn("upto", F.sum("n").over(product.orderBy("unit"))).withColumn("total", F.sum("n").over(product))

    def at(rank: str) -> Column:
        return F.max(F.when(F.expr(f"{rank} > upto - n and {rank} <= upto"), F.col("unit")))

    return placed.groupBy("ProductId").agg(
        ((at("(total + 1) div 2") + at("total div 2 + 1")) / 2).alias("unit_cost"))


def completed_costs(history: DataFrame) -> DataFrame:
    """Every row with its cost, filled in from the product's unit cost where it is missing.

    ``estado`` tells which costs were filled in, which are still missing and which have
    a sign that contradicts the stock. Stored costs never change.
    """
    cost = _value("CostStock")
    rows = history.withColumn("CostStock", cost).join(unit_costs(history), "ProductId", "left")
    filled = F.coalesce("CostStock", F.col("Stock") * F.col("unit_cost"))
    state = (F.when(F.col("CostStock").isNull(), F.when(F.col("unit_cost").isNull(), "Sin costo").otherwise("Completado"))
             .when(F.signum("CostStock") * F.signum("Stock") < 0, "Signo").otherwise("Original"))
    return rows.select("id", "fecha", "ProductId", "Stock", "CostStock", "unit_cost", filled.alias("cost"), state.alias("estado"))
