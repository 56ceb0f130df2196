"""Landed files with varying headers read into the raw table shapes."""

import pytest

from shortfall.sources.landed_files import MissingColumnsError, read_erp_files, read_report_files
from shortfall.sources.reports import snapshot_lines


def test_report_files_with_two_header_variants(spark, tmp_path):
    first = spark.createDataFrame([("1,000,7.0", "Placa", "P1", "ALM", "-5"), ("2", "Viga", "", "ALM", "3")],
                                  "`Código` string, Nombre string, `ID de Pallet` string, `Almacén` string, "
                                  "`Inventario Físico` string")
    second = spark.createDataFrame([("9", "Tubo", "P9", "-2.5")],
                                   "`Código Producto` string, `Descripción` string, `ID de Pallet` string, Qty string")
    first.coalesce(1).write.parquet(str(tmp_path / "reporte_all_20250115_101500.parquet"))
    second.coalesce(1).write.parquet(str(tmp_path / "reporte_all_20250116_101500.parquet"))
    paths = [str(tmp_path / "reporte_all_20250115_101500.parquet"), str(tmp_path / "reporte_all_20250116_101500.parquet")]
    with pytest.raises(Exception):
        read_report_files(spark, paths, fmt="xlsx")
    rows = read_report_files(spark, paths[:1], name_from="folder").orderBy("row_no").collect()
    assert [(r["row_no"], r["codigo"], r["inventario_fisico"]) for r in rows] == [(1, "1,000,7.0", "-5"), (2, "2", "3")]
    fallback = read_report_files(spark, paths[1:], name_from="folder").collect()[0]
    assert (fallback["codigo"], fallback["nombre"], fallback["almacen"], fallback["inventario_fisico"]) == \
        ("9", "Tubo", "N/A", "-2.5")
    both = read_report_files(spark, paths, name_from="folder").collect()
    assert sorted(r["inventario_fisico"] for r in both) == ["-2.5", "-5", "3"]
    lines = snapshot_lines(read_report_files(spark, paths[:1], name_from="folder")).collect()
    assert [(r["Codigo"], r["ID_Pallet"], r["Cantidad_Negativa"], str(r["Fecha_Reporte"])) for r in lines] == \
        [("10007", "P1", -5.0, "2025-01-15")]


def test_erp_files_require_columns_and_default_available(spark, tmp_path):
    good = spark.createDataFrame([("12", "Placa", "ALM", "66.0", "-4")],
                                 "`Código de artículo` string, `Nombre del producto` string, `Almacén` string, "
                                 "`Id de pallet` string, `Inventario físico` string")
    good.coalesce(1).write.parquet(str(tmp_path / "erp_export_20250101_120000.parquet"))
    row = read_erp_files(spark, [str(tmp_path / "erp_export_20250101_120000.parquet")]).collect()[0]
    assert (row["codigo_articulo"], row["id_pallet"], row["fisica_disponible"], row["row_no"]) == ("12", "66.0", "-4", 1)
    bad = good.drop("Almacén")
    bad.coalesce(1).write.parquet(str(tmp_path / "bad"))
    with pytest.raises(MissingColumnsError) as err:
        read_erp_files(spark, [str(tmp_path / "bad")])
    assert err.value.missing == ["almacen"]
