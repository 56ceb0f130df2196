"""Reading landed report and ERP files whose headers vary.

Report sheets and ERP exports arrive with differently spelled headers. Spark reads the
files, and each one is decoded in a task by its own headers, which are mapped to the
canonical raw columns of ``report_rows`` / ``erp_rows``. So a file's rows don't depend
on the files read with it, and a file that can't be used is told by name while the
others load. Every row is stamped with its file name and its line number.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv
import pyarrow.parquet
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.session import work_folder

# Code sent to executors carries this module, so they need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Header spellings accepted in landed snapshot report sheets, by canonical column.
REPORT_HEADERS = {
    "codigo": ["Código", "Código Producto", "Codigo", "codigo"],
    "nombre": ["Nombre", "Descripción", "nombre"],
    "id_pallet": ["ID de Pallet", "ID_Pallet", "id_pallet"],
    "almacen": ["Almacén", "Almacen", "Warehouse", "Ubicación", "Ubicacion"],
    "inventario_fisico": ["Inventario Físico", "Cantidad_Negativa", "inventario_fisico"],
}
# Quantity headers tried in this order when no main quantity header is present.
REPORT_QUANTITY_FALLBACK = ["Cantidad", "Qty", "Inventario", "Stock"]
# Values given to report columns a file does not have at all.
REPORT_ABSENT = {"codigo": "N/A", "id_pallet": "N/A", "nombre": "", "almacen": "N/A"}

# Header spellings accepted in raw ERP exports, by canonical column.
ERP_HEADERS = {
    "codigo_articulo": ["Código de artículo", "Código", "Codigo de artículo"],
    "nombre_producto": ["Nombre del producto", "Nombre"],
    "almacen": ["Almacén", "Almacen"],
    "id_pallet": ["Id de pallet", "ID de Pallet", "Id Pallet"],
    "inventario_fisico": ["Inventario físico", "Inventario Físico", "Inventario fisico"],
    "fisica_disponible": ["Física disponible", "Fisica disponible", "Disponible"],
}
ERP_REQUIRED = ["codigo_articulo", "nombre_producto", "almacen", "id_pallet", "inventario_fisico"]


class MissingColumnsError(ValueError):
    """Raised when required columns are absent; lists them by name."""

    def __init__(self, missing: Sequence[str], file: str | None = None):
        self.missing = list(missing)
        super().__init__("missing required columns: " + ", ".join(self.missing) + (f" in {file}" if file else ""))


@dataclass(frozen=True)
class Layout:
    """How files of one kind name their columns.

    Of several headers for one column that a file has, the first with a value counts.
    ``fallback`` names a column and the headers tried one by one when the file has none
    of its own. ``absent`` has the values of columns that a file lacks, ``copied`` the
    columns they are copied from instead. A file without one of the ``required`` columns
    can't be used.
    """

    headers: dict[str, list[str]]
    absent: dict[str, str]
    required: tuple[str, ...]
    fallback: tuple[str, tuple[str, ...]] = ("", ())
    copied: tuple[tuple[str, str], ...] = ()

    def resolved(self, table: pa.Table) -> tuple[dict[str, pa.ChunkedArray], list[str]]:
        """The canonical columns found in a table, as text, and the required ones that are missing."""
        found = {}
        for name, headers in self.headers.items():
            present = [h for h in headers if h in table.column_names]
            if not present and name == self.fallback[0]:
                present = [h for h in self.fallback[1] if h in table.column_names][:1]
            if present:
                found[name] = pc.coalesce(*[table[h].cast(pa.string()) for h in present])
        missing = [name for name in self.required if name not in found]
        return {to: found[of] for to, of in self.copied if of in found} | found, missing


REPORT_LAYOUT = Layout(REPORT_HEADERS, REPORT_ABSENT, ("inventario_fisico",),
                       ("inventario_fisico", tuple(REPORT_QUANTITY_FALLBACK)))
ERP_LAYOUT = Layout(ERP_HEADERS, {}, tuple(ERP_REQUIRED), copied=(("fisica_disponible", "inventario_fisico"),))


def _decoded(content: bytes, fmt: str) -> pa.Table:
    if fmt == "parquet":
        return pyarrow.parquet.read_table(io.BytesIO(content))
    parse = pyarrow.csv.ParseOptions(newlines_in_values=True)
    with pyarrow.csv.open_csv(io.BytesIO(content), parse_options=parse) as file:
        names = file.schema.names
    text = pyarrow.csv.ConvertOptions(column_types=dict.fromkeys(names, pa.string()), strings_can_be_null=True,
                                      null_values=[""], quoted_strings_can_be_null=False)
    return pyarrow.csv.read_csv(io.BytesIO(content), parse_options=parse, convert_options=text)


def _file_rows(content: bytes, fmt: str, layout: Layout, line_column: str) -> tuple[pa.Table | None, str, list[str]]:
    """Canonical rows of one file, or why it can't be used and which columns it lacks."""
    try:
        table = _decoded(content, fmt)
        found, missing = layout.resolved(table)
        if missing:
            return None, "missing columns: " + ", ".join(missing), missing
        if line_column in table.column_names:
            line = table[line_column].cast(pa.int64())
        elif fmt == "parquet":
            line = pa.array(range(1, len(table) + 1), pa.int64())
        else:
            return None, f"missing columns: {line_column}", [line_column]
    except (pa.ArrowException, OSError, ValueError) as error:
        return None, "unreadable: " + str(error).split("\n")[0][:200], []
    columns = {name: found.get(name, pa.array([layout.absent.get(name)] * len(table), pa.string())) for name in layout.headers}
    return pa.table({"row_no": line, **columns}), "", []


def read_landed(spark: SparkSession, paths: Sequence[str], layout: Layout, fmt: str = "parquet",
                line_column: str = "row_no", name_from: str = "file") -> DataFrame:
    """Rows of all files under ``paths``, with a ``problem`` row for each file that can't be used.

    Returns ``source_file``, ``row_no``, the canonical columns as text, ``problem`` and
    ``missing`` (names of missing columns); rows of usable files have no problem. Lines
    are numbered by ``line_column``, or in Parquet files without it by their place. A
    CSV file must have that column. Names are those of files, or with
    ``name_from="folder"`` of the folders that hold them (what follows ``=`` in
    ``key=name``), for reports landed as folders of part files. A file is decoded whole
    by one task, as a report is one sheet. The rows are written to the shared folder, so
    that files are read once.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported format {fmt!r}")
    if name_from not in ("file", "folder"):
        raise ValueError("name_from must be 'file' or 'folder'")
    names = list(layout.headers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                parts = path.as_py().split("/")
                name = parts[-1] if name_from == "file" else parts[-2]
                name = unquote(name.split("=", 1)[1]) if "=" in name and name_from == "folder" else name
                rows, problem, missing = _file_rows(content.as_py(), fmt, layout, line_column)
                if rows is None:
                    rows = pa.table({"row_no": pa.array([None], pa.int64()), **{c: pa.array([None], pa.string()) for c in names}})
                n = len(rows)
                rows = rows.add_column(0, "source_file", pa.array([name] * n, pa.string()))
                rows = rows.append_column("problem", pa.array([problem or None] * n, pa.string()))
                rows = rows.append_column("missing", pa.array([missing] * n, pa.list_(pa.string())))
                yield from rows.combine_chunks().to_batches(max_chunksize=10_000)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    schema = ", ".join(["source_file string", "row_no long", *(f"{c} string" for c in names), "problem string",
                        "missing array<string>"])
    folder = work_folder(spark, "landed")
    files.select("path", "content").mapInArrow(run, schema).write.parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def read_report_files(spark: SparkSession, paths: Sequence[str], fmt: str = "parquet",
                      line_column: str = "row_no", name_from: str = "file") -> DataFrame:
    """Landed report sheets as ``report_rows``: source_file, row_no, codigo,
    nombre, id_pallet, almacen, inventario_fisico (all text as read).

    Files that can't be used are left out; ``read_landed`` tells them. See there for the
    other arguments.
    """
    rows = read_landed(spark, paths, REPORT_LAYOUT, fmt, line_column, name_from)
    return rows.where(F.col("problem").isNull()).drop("problem", "missing")


def read_erp_files(spark: SparkSession, paths: Sequence[str], fmt: str = "parquet",
                   line_column: str = "row_no", name_from: str = "file") -> DataFrame:
    """Raw ERP exports as ``erp_rows``, each file read by its own headers.

    The five required columns must be present in every file, else
    ``MissingColumnsError`` names the columns and the file; an unreadable file is an
    error too. In a file without an available quantity, it is the physical quantity.
    """
    rows = read_landed(spark, paths, ERP_LAYOUT, fmt, line_column, name_from)
    bad = rows.where(F.col("problem").isNotNull()).first()
    if bad is not None:
        if bad["missing"]:
            raise MissingColumnsError(bad["missing"], bad["source_file"])
        raise ValueError(f"{bad['source_file']}: {bad['problem']}")
    return rows.drop("problem", "missing")


def rejected_files(landed: DataFrame) -> DataFrame:
    """Files that can't be used, with the reason: ``source_file`` and ``reason``."""
    return landed.where(F.col("problem").isNotNull()).select("source_file", F.col("problem").alias("reason")).distinct()
