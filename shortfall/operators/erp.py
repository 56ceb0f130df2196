"""Raw ERP stock exports: cleaning into negative-stock lines, and statistics.

An export line is kept when its physical quantity reads as a negative number
and its pallet id is not blank. Codes and pallet ids become integers (text
that is not a whole number gives 0, so 'PAL-…' pallets share id 0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.functions.parsing import (
    blank,
    code_as_integer,
    decimal_or_null,
    name_date,
    name_timestamp,
    text_or_missing,
)

ERP_COLUMNS = ["source_file", "row_no", "Codigo", "Nombre", "Almacen", "ID_Pallet",
               "Inventario_Fisico", "Disponible"]


def _parsed(raw: DataFrame) -> DataFrame:
    qty = decimal_or_null(F.col("inventario_fisico"))
    return raw.select(
        "source_file", F.col("row_no").cast("bigint").alias("row_no"),
        "codigo_articulo", "nombre_producto", "almacen", "id_pallet", "fisica_disponible",
        qty.alias("_qty"),
        (qty < 0).alias("_negative"),
        ((qty < 0) & ~blank(F.col("id_pallet"))).alias("_kept"),
    )


def erp_preprocess(raw: DataFrame) -> DataFrame:
    """Cleaned negative-stock lines with a pallet, in the snapshot report format."""
    rows = _parsed(raw).where(F.col("_kept"))
    return rows.select(
        "source_file", "row_no",
        code_as_integer(F.col("codigo_articulo")).alias("Codigo"),
        text_or_missing(F.col("nombre_producto")).alias("Nombre"),
        text_or_missing(F.col("almacen")).alias("Almacen"),
        code_as_integer(F.col("id_pallet")).alias("ID_Pallet"),
        F.col("_qty").alias("Inventario_Fisico"),
        decimal_or_null(F.col("fisica_disponible")).alias("Disponible"),
    )


def erp_stats(raw: DataFrame) -> DataFrame:
    """Per export file: lines, negative lines, kept lines, total quantity, pallets."""
    rows = _parsed(raw)
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.coalesce(F.col("_negative"), F.lit(False))).alias("negative_lines"),
        F.count_if(F.coalesce(F.col("_kept"), F.lit(False))).alias("kept_rows"),
        F.coalesce(F.sum("_qty"), F.lit(0.0)).alias("total_quantity"),
        F.count_distinct(F.when(F.col("_kept"), code_as_integer(F.col("id_pallet")))).alias("unique_pallets"),
    ).select("source_file", name_timestamp(F.col("source_file")).alias("export_ts"), "total_rows",
             "negative_lines", "kept_rows", "total_quantity", "unique_pallets")


def warehouse_row_counts(cleaned: DataFrame) -> DataFrame:
    """Cleaned lines per warehouse ('nan' for a missing one), most first."""
    return (cleaned.groupBy("Almacen").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.desc("rows"), F.asc("Almacen")))


def erp_as_snapshot(cleaned: DataFrame) -> DataFrame:
    """Cleaned ERP lines as snapshot lines: each export is one dated snapshot."""
    codigo = F.col("Codigo").cast("string")
    pallet = F.col("ID_Pallet").cast("string")
    return cleaned.select(
        F.col("source_file").alias("Archivo_Origen"), "row_no",
        codigo.alias("Codigo"), "Nombre", pallet.alias("ID_Pallet"), "Almacen",
        F.col("Inventario_Fisico").alias("Cantidad_Negativa"),
        name_date(F.col("source_file")).alias("Fecha_Reporte"),
        F.concat_ws("_", codigo, pallet).alias("ID_Unico_Pallet"),
    )


def erp_preview(cleaned: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` cleaned lines in (file, line) order, for a quick look."""
    return cleaned.orderBy("source_file", "row_no").limit(int(n))
