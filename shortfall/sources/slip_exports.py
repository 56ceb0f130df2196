"""Reading slip reports that were exported earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.functions.parsing import name_date
from shortfall.operators.slips import SLIP_FIELDS


def read_slip_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The principal table of every export under ``folder``, in one scan.

    An export is a folder of tables, named as its report. Its slips are in the one named
    ``principal``; the other tables are not read. Both names may be written as
    ``key=name``. Returns ``archivo`` (the export's name), ``fecha_archivo`` (the date in
    it, null if it is none) and the 18 slip fields as they were exported; equal rows are
    all kept.
    """
    fields = ", ".join(f"`{c}` string" for c in SLIP_FIELDS)
    slips = spark.read.schema(fields).parquet(f"{folder.rstrip('/')}/*/*principal")
    export = F.element_at(F.split("_metadata.file_path", "/"), -3)
    name = F.url_decode(F.replace(F.regexp_replace(export, "^[^=]*=", ""), F.lit("+"), F.lit("%2B")))
    return slips.select(name.alias("archivo"), *SLIP_FIELDS).select("archivo", name_date(F.col("archivo")).alias("fecha_archivo"), *SLIP_FIELDS)
