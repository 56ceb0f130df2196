"""Landed snapshot report files: dating, cleaning and the snapshot lines.

A report file is a daily sheet of stock lines; its report date is the first
run of 8 digits in its name (``reporte_all_YYYYMMDD_HHMMSS.xlsx``). Lines of
a file whose name gives no real date are quarantined, never loaded. A file
landed twice repeats the same (file, line number) pairs and loads once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.functions.parsing import (
    clean_code,
    decimal_or_zero,
    name_date,
    name_digits,
    strict_name_date,
    text_or_missing,
)

SNAPSHOT_COLUMNS = [
    "Archivo_Origen", "row_no", "Codigo", "Nombre", "ID_Pallet", "Almacen",
    "Cantidad_Negativa", "Fecha_Reporte", "ID_Unico_Pallet",
]

SNAPSHOT_SCHEMA = (
    "Archivo_Origen string, row_no bigint, Codigo string, Nombre string, ID_Pallet string, "
    "Almacen string, Cantidad_Negativa double, Fecha_Reporte date, ID_Unico_Pallet string"
)

def line_order() -> Column:
    """Row order of snapshot lines; "first" always means first in this order."""
    return F.struct("Fecha_Reporte", "Archivo_Origen", "row_no")


def clean_report_lines(raw: DataFrame) -> DataFrame:
    """Every report line cleaned and dated (dated or not, negative or not)."""
    return raw.select(
        F.col("source_file").alias("Archivo_Origen"),
        F.col("row_no").cast("bigint").alias("row_no"),
        clean_code(F.col("codigo")).alias("Codigo"),
        text_or_missing(F.col("nombre")).alias("Nombre"),
        clean_code(F.col("id_pallet")).alias("ID_Pallet"),
        text_or_missing(F.col("almacen")).alias("Almacen"),
        decimal_or_zero(F.col("inventario_fisico")).alias("Cantidad_Negativa"),
        name_date(F.col("source_file")).alias("Fecha_Reporte"),
    ).withColumn("ID_Unico_Pallet", F.concat_ws("_", "Codigo", "ID_Pallet"))


def snapshot_lines(raw: DataFrame) -> DataFrame:
    """The snapshot table: negative, dated lines, each (file, line) once.

    The negative filter runs before the de-duplication so only kept lines
    are shuffled; copies are identical, so any survivor is the line.
    """
    lines = clean_report_lines(raw)
    kept = lines.where(F.col("Fecha_Reporte").isNotNull() & (F.col("Cantidad_Negativa") < 0))
    return kept.dropDuplicates(["Archivo_Origen", "row_no"]).select(*SNAPSHOT_COLUMNS)


def quarantined_reports(raw: DataFrame) -> DataFrame:
    """Lines of files whose name carries no real date, with the reason."""
    digits = name_digits(F.col("source_file"))
    return (
        raw.where(name_date(F.col("source_file")).isNull())
        .withColumn("reason", F.when(digits.isNull(), F.lit("no 8-digit date in file name"))
                    .otherwise(F.lit("file name date is not a calendar date")))
    )


def report_file_dates(raw: DataFrame) -> DataFrame:
    """Per landed file: lines, the date its name carries and the strict reading."""
    files = raw.groupBy("source_file").agg(F.count_distinct("row_no").alias("lines"))
    name = F.col("source_file")
    return files.select(
        "source_file", "lines",
        name_digits(name).alias("digits"),
        name_date(name).alias("report_date"),
        strict_name_date(name).alias("strict_date"),
        name_date(name).isNotNull().alias("loaded"),
    )
