"""The history filter chain.

One ``HistoryFilter`` describes what a user picked: negative rows only, zones,
warehouses, a code search, excluded and included codes and a date range. The
chain is a single conjunction, so Catalyst merges it into one filter and
pushes the comparable parts (dates, zones, warehouses) into the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.functions.parsing import comma_items


@dataclass(frozen=True)
class HistoryFilter:
    """What to keep of the typed history.

    ``zones``/``warehouses``: None keeps every non-null value; an empty list
    keeps nothing. ``search`` is a case-insensitive regular expression found
    anywhere in ProductId. ``exclude``/``include`` are comma lists of
    ProductIds (trimmed, blanks ignored; an empty include keeps all).
    ``date_from``/``date_to`` bound ``fecha`` inclusively when given.
    """

    only_negative: bool = True
    zones: Sequence[str] | None = None
    warehouses: Sequence[str] | None = None
    search: str = ""
    exclude: str = ""
    include: str = ""
    date_from: dt.date | str | None = None
    date_to: dt.date | str | None = None


def negative_row() -> Column:
    """Stock below 0, or stock 0 with a negative cost (a null cost is never < 0)."""
    stock, cost = F.col("Stock"), F.col("CostStock")
    return (stock < 0) | ((stock == 0) & F.coalesce(cost < 0, F.lit(False)))


def _member(column: str, values: Sequence[str] | None) -> Column:
    if values is None:
        return F.col(column).isNotNull()
    if len(values) == 0:
        return F.lit(False)
    return F.col(column).isin(list(values))


def as_date(value: dt.date | str | None) -> dt.date | None:
    """A date given as such or as ``YYYY-MM-DD``; None stays None."""
    return value if value is None or isinstance(value, dt.date) else dt.date.fromisoformat(value)


def filter_condition(spec: HistoryFilter) -> Column:
    """The whole chain as one boolean column."""
    cond = _member("CompanyId", spec.zones) & _member("InventLocationId", spec.warehouses)
    if spec.only_negative:
        cond = cond & negative_row()
    if spec.search:
        cond = cond & F.col("ProductId").rlike("(?i)" + spec.search)
    excluded = comma_items(spec.exclude)
    if excluded:
        cond = cond & ~F.coalesce(F.col("ProductId").isin(excluded), F.lit(False))
    included = comma_items(spec.include)
    if included:
        cond = cond & F.coalesce(F.col("ProductId").isin(included), F.lit(False))
    if spec.date_from is not None:
        cond = cond & (F.col("fecha") >= F.lit(as_date(spec.date_from)))
    if spec.date_to is not None:
        cond = cond & (F.col("fecha") <= F.lit(as_date(spec.date_to)))
    return cond


def apply_history_filter(history: DataFrame, spec: HistoryFilter | None = None) -> DataFrame:
    """Keep the typed history rows that pass every test of ``spec``."""
    return history.where(filter_condition(spec or HistoryFilter()))
