"""Negative-stock analytics on Spark.

The library follows products and pallets with negative stock through daily
inventory snapshots. Three input families are handled:

* the typed daily history table (``inventario``): filters, latest-day cost and
  stock summaries by zone and warehouse, the product x pallet x date pivot;
* landed snapshot report files and raw ERP exports: cleaning, per-pallet
  analysis (severity, state, criticality), recurrences and the evolution pivot;
* return-slip tables extracted from PDF reports: choice of the extraction
  candidate, cell repairs, closure and tablet metrics.

Every operator takes and returns DataFrames and is expressed with built-in
Spark SQL functions, so Catalyst can prune columns, push filters into the
Parquet scan and plan partial aggregation before each shuffle.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
