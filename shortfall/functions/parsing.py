"""Column expressions that read the dirty text of landed files.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none raises on bad input under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional '.' part,
# blanks around allowed; no grouping commas, no exponent.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$"
# A whole number after cleaning: optional sign and digits only.
WHOLE_TEXT = r"^[+-]?[0-9]+$"
# Text placeholder written for a missing cell, as a spreadsheet reader prints it.
MISSING_TEXT = "nan"


def decimal_or_null(c: Column) -> Column:
    """Read ``c`` as a decimal number; anything else (or null) gives null."""
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))


def decimal_or_zero(c: Column) -> Column:
    """Read ``c`` as a decimal number; anything else (or null) gives 0."""
    return F.coalesce(decimal_or_null(c), F.lit(0.0))


def text_or_missing(c: Column) -> Column:
    """Null becomes the text ``'nan'``; other text is kept exactly."""
    return F.coalesce(c.cast("string"), F.lit(MISSING_TEXT))


def clean_code(c: Column) -> Column:
    """Product or pallet code as text: null → 'nan', commas removed, cut
    before the first '.', then trimmed (``' 1,000,711.0 '`` → ``'1000711'``)."""
    no_commas = F.replace(text_or_missing(c), F.lit(","), F.lit(""))
    return F.trim(F.split_part(no_commas, F.lit("."), F.lit(1)))


def code_as_integer(c: Column) -> Column:
    """Cleaned code read as a whole number; text that is not one gives 0."""
    cleaned = F.trim(F.split_part(F.replace(c, F.lit(","), F.lit("")), F.lit("."), F.lit(1)))
    return F.coalesce(F.when(cleaned.rlike(WHOLE_TEXT), cleaned.try_cast("bigint")), F.lit(0).cast("bigint"))


def blank(c: Column) -> Column:
    """True when ``c`` is null or only blanks."""
    return c.isNull() | (F.trim(c) == "")


def name_digits(name: Column) -> Column:
    """The first run of 8 consecutive digits in a file name, null if none."""
    d = F.regexp_extract(name, r"([0-9]{8})", 1)
    return F.when(d != "", d)


def _iso_from_digits(d: Column) -> Column:
    """``YYYYMMDD`` digits as a date; null when not a real calendar date.

    The text is rebuilt as ``YYYY-MM-DD`` and cast: Spark's cast checks the
    calendar (month 13 or February 30 give null) without the slower
    pattern-based parser.
    """
    iso = F.concat_ws("-", F.substring(d, 1, 4), F.substring(d, 5, 2), F.substring(d, 7, 2))
    return F.when(d.rlike(r"^[0-9]{8}$"), iso.try_cast("date"))


def name_date(name: Column) -> Column:
    """Report date carried by a file name: its first 8 digits as YYYYMMDD,
    null when there are none or they are not a real calendar date."""
    return _iso_from_digits(name_digits(name))


def strict_name_date(name: Column) -> Column:
    """Date read the strict way: split the name at '_', take the first piece
    made of exactly 8 digits. ``reporte_all_20261004-s00.xlsx`` has none."""
    pieces = F.filter(F.split(name, "_"), lambda p: p.rlike(r"^[0-9]{8}$"))
    return _iso_from_digits(F.get(pieces, 0))


def name_timestamp(name: Column) -> Column:
    """The ``YYYYMMDD_HHMMSS`` stamp of an export file name as a timestamp."""
    stamp = F.regexp_extract(name, r"([0-9]{8}_[0-9]{6})", 1)
    return F.try_to_timestamp(F.when(stamp != "", stamp), F.lit("yyyyMMdd_HHmmss"))


def iso_date(c: Column) -> Column:
    """Text ``YYYY-MM-DD`` that is a real calendar date, as a date; else null."""
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), c.try_cast("date"))


def us_date(c: Column) -> Column:
    """Text ``M/D/YYYY`` that is a real calendar date, as a date; else null."""
    pattern = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    iso = F.concat_ws("-", F.regexp_extract(c, pattern, 3), F.lpad(F.regexp_extract(c, pattern, 1), 2, "0"),
                      F.lpad(F.regexp_extract(c, pattern, 2), 2, "0"))
    return F.when(c.rlike(pattern), iso.try_cast("date"))


def comma_items(text: str | None) -> list[str]:
    """Parse a user's comma list: items trimmed, blank items ignored."""
    if not text:
        return []
    return [item.strip() for item in text.split(",") if item.strip()]


def exact_sum(c: Column, scale: int = 4) -> Column:
    """Sum of a money column computed in decimal so the result does not
    depend on partitioning or row order; returned as double."""
    return F.sum(c.cast(f"decimal(38,{scale})")).cast("double")
