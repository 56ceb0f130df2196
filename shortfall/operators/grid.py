"""Key x date grids shared by the history and the snapshot pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_keys(cells: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` distinct keys in ascending key order (a distributed top-n)."""
    return cells.select(*keys).distinct().orderBy(*[F.asc(k) for k in keys]).limit(int(n))


def distinct_dates(cells: DataFrame, date_col: str) -> list:
    """Distinct dates present among the cells, ascending (bounded by the calendar)."""
    return [r[0] for r in cells.select(date_col).distinct().orderBy(date_col).collect() if r[0] is not None]


def key_date_matrix(cells: DataFrame, keys: Sequence[str], date_col: str, value_col: str,
                    n: int, value_type: str) -> DataFrame:
    """The first ``n`` keys by every date present, the cell value or 0.

    The grid is at most n x dates rows; the cells are joined to it by key and
    date, so a key without a cell on a date gets 0.
    """
    chosen = first_keys(cells, keys, n)
    dates = distinct_dates(cells, date_col)
    grid_dates = F.array(*[F.lit(d) for d in dates]) if dates else F.array().cast("array<date>")
    grid = chosen.withColumn(date_col, F.explode(grid_dates))
    values = cells.join(chosen, list(keys), "left_semi").select(*keys, date_col, value_col)
    return grid.join(values, list(keys) + [date_col], "left").select(
        *keys, date_col, F.coalesce(F.col(value_col), F.lit(0)).cast(value_type).alias("value"))


def page_stats(cells: DataFrame, keys: Sequence[str], date_col: str, value_col: str,
               only_active: bool = False) -> DataFrame:
    """Statistics of a pivot page, one row.

    total: sum of the cells. keys_in_view: every key when only active rows
    are shown, else the keys with a cell on the page's last date.
    mean_per_cell: the mean over dates of each date's mean cell. dates: date
    columns in view. Two one-row aggregates joined on a constant key.
    """
    dated = cells.where(F.col(date_col).isNotNull())
    last = dated.agg(F.max(date_col)).first()[0]
    key = F.struct(*keys)
    on_last = (F.col(date_col) == F.lit(last)) if last is not None else F.lit(False)
    in_view = F.count_distinct(key) if only_active else F.count_distinct(
        F.when(on_last & F.col(value_col).isNotNull(), key))
    head = cells.agg(F.coalesce(F.sum(value_col).cast("double"), F.lit(0.0)).alias("total"),
                     in_view.alias("keys_in_view")).withColumn("_one", F.lit(1))
    means = (dated.groupBy(date_col).agg(F.avg(value_col).alias("_m"))
             .agg(F.avg("_m").alias("mean_per_cell"), F.count(F.lit(1)).alias("dates"))
             .withColumn("_one", F.lit(1)))
    return head.join(means, "_one").drop("_one")
