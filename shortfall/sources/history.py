"""The daily inventory history: typing, validation and quarantine.

Raw rows carry ``fecha`` as text. A typed row has ``fecha`` as a date, a null
``Stock`` read as 0 and every text column copied exactly (no trimming, no
case change): a trailing blank in a warehouse code is a different warehouse.
``CostStock`` keeps its nulls, and a null cost never counts as negative.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.functions.parsing import iso_date

HISTORY_COLUMNS = [
    "id", "fecha", "CompanyId", "InventLocationId", "ProductId",
    "ProductName_es", "LabelId", "Stock", "CostStock", "created_at",
]

HISTORY_SCHEMA = (
    "id bigint, fecha date, CompanyId string, InventLocationId string, "
    "ProductId string, ProductName_es string, LabelId string, Stock bigint, "
    "CostStock double, created_at timestamp"
)


def _typed_columns(raw_fecha: Column) -> list[Column]:
    return [
        F.col("id").cast("bigint").alias("id"),
        iso_date(raw_fecha).alias("fecha"),
        F.col("CompanyId").cast("string").alias("CompanyId"),
        F.col("InventLocationId").cast("string").alias("InventLocationId"),
        F.col("ProductId").cast("string").alias("ProductId"),
        F.col("ProductName_es").cast("string").alias("ProductName_es"),
        F.col("LabelId").cast("string").alias("LabelId"),
        F.coalesce(F.col("Stock").cast("bigint"), F.lit(0).cast("bigint")).alias("Stock"),
        F.col("CostStock").cast("double").alias("CostStock"),
        F.col("created_at").cast("timestamp").alias("created_at"),
    ]


def type_history(raw: DataFrame, date_from: dt.date | None = None, date_to: dt.date | None = None) -> DataFrame:
    """Typed history rows; rows whose ``fecha`` is not a real date are left out.

    When ``fecha`` is already a date (a table written by the ingest job) the
    typing is a plain projection and filters on ``fecha`` reach the scan. On
    landed text they do not, so inclusive bounds given here are compared with
    the text itself: real dates are ``YYYY-MM-DD``, whose text sorts by date.
    """
    typed_date = dict(raw.dtypes).get("fecha") == "date"
    for bound, test in ((date_from, Column.__ge__), (date_to, Column.__le__)):
        if bound is not None:
            raw = raw.where(test(F.col("fecha"), F.lit(bound if typed_date else bound.isoformat())))
    if typed_date:
        return raw.select(*[F.col(c) for c in HISTORY_COLUMNS]).withColumn(
            "Stock", F.coalesce(F.col("Stock").cast("bigint"), F.lit(0).cast("bigint")))
    typed = raw.select(*_typed_columns(F.col("fecha").cast("string")))
    return typed.where(F.col("fecha").isNotNull())


def quarantined_history(raw: DataFrame) -> DataFrame:
    """Raw rows whose ``fecha`` is not a real ``YYYY-MM-DD`` date, with a reason."""
    fecha = F.col("fecha").cast("string")
    return (
        raw.where(iso_date(fecha).isNull())
        .withColumn(
            "reason",
            F.when(fecha.isNull(), F.lit("fecha is null"))
            .when(~fecha.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.lit("fecha is not YYYY-MM-DD"))
            .otherwise(F.lit("fecha is not a calendar date")),
        )
    )
