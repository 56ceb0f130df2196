"""Planning transfers between warehouses, and checking the history against ERP exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortfall.functions.parsing import clean_code, decimal_or_null, name_date, text_or_missing


def transfer_plan(stock: DataFrame) -> DataFrame:
    """How surplus stock of each product fills needs in other warehouses, and which units no warehouse can fill.

    ``stock`` holds the rows of one date. Needed units are lined up, largest need first,
    and so are surplus units; units at the same place belong together. Both lines are cut
    at all ends of needs and surpluses, and each piece looks ahead for the warehouse that
    it ends in. So no pairs of warehouses are formed, and a product has at most one row
    for each warehouse in its window.
    """
    place = F.trim("InventLocationId").alias("place")
    balance = stock.where(F.col("InventLocationId").isNotNull()).groupBy("ProductId", place).agg(
        F.sum("Stock").alias("units")).where("units != 0")
    side = Window.partitionBy("ProductId", F.col("units") > 0).orderBy(F.abs("units").desc(), "place")
    ends = balance.withColumn("upto", F.sum(F.abs("units")).over(side)).groupBy("ProductId", "upto").agg(
        F.max(F.when(F.col("units") < 0, F.col("place"))).alias("need"),
        F.max(F.when(F.col("units") > 0, F.col("place"))).alias("surplus"))
    line = Window.partitionBy("ProductId").orderBy("upto")
    ahead = line.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    pieces = ends.select(
        "ProductId", F.first("surplus", ignorenulls=True).over(ahead).alias("origin"),
        F.first("need", ignorenulls=True).over(ahead).alias("destination"),
        (F.col("upto") - F.coalesce(F.lag("upto").over(line), F.lit(0))).alias("units"))
    return pieces.where("destination is not null").groupBy("ProductId", "origin", "destination").agg(
        F.sum("units").cast("bigint").alias("units"))


def _total(quantity: Column) -> Column:
    return F.sum(quantity.cast("decimal(38,10)"))


def erp_reconciliation(erp_rows: DataFrame, corrected: DataFrame) -> DataFrame:
    """Product and warehouse totals of ERP exports against the corrected history of the same dates.

    Both sides are summed before they are joined. Lines without a readable quantity and
    exports without a real date are left out.
    """
    keys = ["fecha", "Codigo", "Almacen"]
    lines = erp_rows.select(
        name_date(F.col("source_file")).alias("fecha"), clean_code(F.col("codigo_articulo")).alias("Codigo"),
        F.trim(text_or_missing(F.col("almacen"))).alias("Almacen"), decimal_or_null(F.col("inventario_fisico")).alias("q"))
    exported = lines.where("fecha is not null")
    rows = corrected.select("fecha", clean_code(F.col("ProductId")).alias("Codigo"),
                            F.trim(text_or_missing(F.col("InventLocationId"))).alias("Almacen"), "Stock")
    erp = exported.where("q is not null").groupBy(*keys).agg(_total(F.col("q")).alias("e"))
    # One row for each export date, so it is sent to all tasks.
    same_days = rows.join(F.broadcast(exported.select("fecha").distinct()), "fecha", "left_semi")
    history = same_days.groupBy(*keys).agg(_total(F.col("Stock")).alias("h"))
    state = (F.when(F.col("h").isNull(), "Solo ERP").when(F.col("e").isNull(), "Solo histórico")
             .when(F.col("h") == F.col("e"), "Igual").otherwise("Difiere"))
    difference = F.coalesce("h", F.lit(0)) - F.coalesce("e", F.lit(0))
    return erp.join(history, keys, "full").select(
        *keys, F.col("e").cast("double").alias("erp"), F.col("h").cast("bigint").alias("historico"),
        difference.cast("double").alias("diferencia"), state.alias("estado"))
