"""How likely resolved pallets are to show negative stock again within a week.

The model is a table of return rates: of all pallets that stayed away for so many
days, the share that came back on the next one. Longer absences share their rates. It is learned from the gaps between
the dates of each pallet, with the pallets that are still away counted for as long
as they have been (a life table). Pallets seen more often have rates of their own.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortfall.functions.ordering import latest_value

#: Days after the cutoff on which a return counts.
HORIZON = 7
#: Pallets seen on this many dates or more share their rates.
OFTEN = 4
#: How many pallets the rates of all weigh against those of a group.
_WEIGHT = 20


def _seen(dates: Column) -> Column:
    return F.least(dates, F.lit(OFTEN)).cast("int")


def _band(days: int) -> int:
    """Days away with a rate in common: 1, 2, 3 to 4, 5 to 8, 9 to 16, ..."""
    return (days - 1).bit_length()


def return_chances(gaps: dict[tuple[int, int, bool], int]) -> dict[tuple[int, int], float]:
    """Chance of a return within the horizon, by times seen and days away.

    ``gaps`` counts gaps by times seen, days, and whether the pallet came back then. A
    gap stands for a day on which the pallet could have come back for each of its days.
    """
    returns, away = Counter(), Counter()
    longest = max((days for _, days, _ in gaps), default=0)
    for (seen, days, back), n in gaps.items():
        for group in (0, seen):
            if days:
                returns[group, _band(days)] += n * back
            for band in range(_band(days) + 1 if days else 0):
                first, last = (1 << band >> 1) + 1, 1 << band
                away[group, band] += n * (min(days, last) - first + 1)
    overall = sum(n for (group, _), n in returns.items() if not group) / max(1, sum(n for (group, _), n in away.items() if not group))
    chances = {}
    for seen in range(1, OFTEN + 1):
        rates = []
        for band in map(_band, range(1, longest + HORIZON + 1)):
            shared = (returns[0, band] + overall) / (away[0, band] + 1)
            rates.append((returns[seen, band] + _WEIGHT * shared) / (away[seen, band] + _WEIGHT))
        for days in range(1, longest + 1):
            chances[seen, days] = 1 - math.prod(1 - r for r in rates[days : days + HORIZON])
    return chances


def return_forecast(lines: DataFrame, cutoff: dt.date) -> DataFrame:
    """Pallets with lines before the cutoff and none on it, with their chance of a return.

    Only lines up to the cutoff are read. Gaps are counted in Spark; the table of their
    counts has at most one row for each length in days and number of times seen.
    """
    dates = lines.where(F.col("Fecha_Reporte") <= F.lit(cutoff)).select("ID_Unico_Pallet", "Fecha_Reporte").distinct()
    pallet = Window.partitionBy("ID_Unico_Pallet").orderBy("Fecha_Reporte")
    following = F.lead("Fecha_Reporte").over(pallet)
    gaps = dates.select(_seen(F.row_number().over(pallet)).alias("seen"), following.isNotNull().alias("back"),
                        F.datediff(F.coalesce(following, F.lit(cutoff)), "Fecha_Reporte").alias("days"))
    counts = {(r["seen"], r["days"], r["back"]): r["count"] for r in gaps.groupBy("seen", "days", "back").count().collect()}
    chances = lines.sparkSession.createDataFrame(
        [(*key, chance) for key, chance in return_chances(counts).items()], "seen int, dias_ausente int, probabilidad double")
    away = dates.groupBy("ID_Unico_Pallet").agg(F.max("Fecha_Reporte").alias("Ultima_Aparicion"), F.count("*").alias("n"))
    away = away.where(F.col("Ultima_Aparicion") < F.lit(cutoff)).select(
        F.lit(cutoff).alias("cutoff"), "ID_Unico_Pallet", "Ultima_Aparicion",
        F.datediff(F.lit(cutoff), "Ultima_Aparicion").alias("dias_ausente"), _seen(F.col("n")).alias("seen"))
    return away.join(F.broadcast(chances), ["seen", "dias_ausente"]).select(
        "cutoff", "ID_Unico_Pallet", "Ultima_Aparicion", "dias_ausente", "probabilidad")


def recurrence_forecast(lines: DataFrame) -> DataFrame:
    """The forecast for the latest report date, and for one a week or more before it with what then happened.

    ``volvio`` tells whether the pallet came back within a week; it is null for the
    latest date. Without reports the result is empty, and without an earlier date it
    has the latest one only.
    """
    latest = latest_value(lines, "Fecha_Reporte")
    latest = latest or dt.date(1970, 1, 1)
    earlier = latest_value(lines.where(F.col("Fecha_Reporte") <= F.lit(latest - dt.timedelta(days=HORIZON))), "Fecha_Reporte")
    columns = ["cutoff", "ID_Unico_Pallet", "Ultima_Aparicion", "dias_ausente", "volvio", "probabilidad"]
    now = return_forecast(lines, latest).withColumn("volvio", F.lit(None).cast("boolean")).select(columns)
    if earlier is None:
        return now
    week = F.col("Fecha_Reporte").between(F.lit(earlier + dt.timedelta(days=1)), F.lit(earlier + dt.timedelta(days=HORIZON)))
    back = lines.where(week).select("ID_Unico_Pallet").distinct().withColumn("back", F.lit(True))
    then = return_forecast(lines, earlier).join(back, "ID_Unico_Pallet", "left")
    return then.withColumn("volvio", F.coalesce("back", F.lit(False))).select(columns).union(now)
