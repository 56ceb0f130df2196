"""Per-pallet analysis of snapshot lines: summary, severity, state, score,
recurrences and ranked lists.

A pallet is ``ID_Unico_Pallet`` (code + '_' + pallet id). "First" values are
those of the pallet's first line in (Fecha_Reporte, Archivo_Origen, row_no)
order, computed with ``min_by`` over that struct: a map-side partial
aggregate, correct whatever the partitioning and input order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.functions.ordering import ranked_top
from shortfall.functions.parsing import exact_sum
from shortfall.session import computed_once
from shortfall.sources.reports import line_order

ANALYSIS_COLUMNS = [
    "ID_Unico_Pallet", "Codigo", "Nombre", "ID_Pallet", "Almacen", "Primera_Aparicion",
    "Ultima_Aparicion", "Veces_Reportado", "Cantidad_Promedio", "Cantidad_Minima",
    "Cantidad_Maxima", "Cantidad_Suma", "Dias_Acumulados", "Severidad", "Estado",
    "Score_Criticidad",
]

# Severity grades, lowest to highest, as the reports print them.
LOW, MEDIUM, HIGH, CRITICAL = "Bajo", "Medio", "Alto", "Crítico"
ACTIVE, RESOLVED = "Activo", "Resuelto"
# Decimal places of quantities that count in sums.
QUANTITY_DECIMALS = 10


def pallet_summary(lines: DataFrame) -> DataFrame:
    """Per pallet: first values, first/last date, lines, quantity statistics,
    days accumulated and x = |mean quantity|.

    Quantities are summed in decimal, so pallets with the same quantities in any order
    have the same mean, and with it the same grade.
    """
    first = F.min_by(F.struct("Codigo", "Nombre", "ID_Pallet", "Almacen"), line_order())
    agg = lines.groupBy("ID_Unico_Pallet").agg(
        first.alias("_first"),
        F.min("Fecha_Reporte").alias("Primera_Aparicion"),
        F.max("Fecha_Reporte").alias("Ultima_Aparicion"),
        F.count(F.lit(1)).alias("Veces_Reportado"),
        exact_sum(F.col("Cantidad_Negativa"), QUANTITY_DECIMALS).alias("Cantidad_Suma"),
        F.min("Cantidad_Negativa").alias("Cantidad_Minima"),
        F.max("Cantidad_Negativa").alias("Cantidad_Maxima"),
    ).withColumn("Cantidad_Promedio", F.col("Cantidad_Suma") / F.col("Veces_Reportado"))
    return agg.select(
        "ID_Unico_Pallet", "_first.Codigo", "_first.Nombre", "_first.ID_Pallet", "_first.Almacen",
        "Primera_Aparicion", "Ultima_Aparicion", "Veces_Reportado", "Cantidad_Promedio",
        "Cantidad_Minima", "Cantidad_Maxima", "Cantidad_Suma",
        (F.datediff("Ultima_Aparicion", "Primera_Aparicion") + 1).cast("int").alias("Dias_Acumulados"),
        F.abs("Cantidad_Promedio").alias("x"),
    )


@dataclass(frozen=True)
class SeverityStats:
    """What the severity rule needs over x = |mean quantity| of all pallets."""

    n: int
    low: float
    high: float
    q1: float
    q2: float
    q3: float
    latest: object = None


QUARTILES = (0.25, 0.5, 0.75)


#: Ranges of values that are counted in one pass for each quartile.
BINS = 2000


def _values_at(pallets: DataFrame, ranks: set[int], low: float, high: float) -> dict[int, float]:
    """The values of x at the given ranks (from 0), by counting ranges that grow narrower.

    Each pass counts the pallets of each range that holds a rank, split into equal
    parts, and keeps the part with the rank, until it has a single value. So no pass
    sorts or gathers pallets; the driver gets a few thousand counts at most.
    """
    found: dict[int, float] = {}
    open_ranges = {(low, high, 0): set(ranks)}
    while open_ranges:
        part = F.lit(None)
        for k, (first, last, _) in enumerate(open_ranges):
            place = F.floor((F.col("x") - first) * (BINS / (last - first))) if last > first else F.lit(0)
            part = F.when(F.col("x").between(first, last), F.struct(F.lit(k).alias("k"), place.cast("long").alias("bin"))).otherwise(part)
        counts = pallets.select("x", part.alias("part")).where("part is not null").groupBy("part.k", "part.bin").agg(
            F.count("*").alias("n"), F.min("x").alias("first"), F.max("x").alias("last")).collect()
        narrower: dict[tuple[float, float, int], set[int]] = {}
        for k, ((_, _, before), wanted) in enumerate(open_ranges.items()):
            for row in sorted((r for r in counts if r["k"] == k), key=lambda r: r["first"]):
                inside = {r for r in wanted if before <= r < before + row["n"]}
                if row["first"] == row["last"]:
                    found |= dict.fromkeys(inside, row["first"])
                elif inside:
                    narrower[row["first"], row["last"], before] = inside
                before += row["n"]
        open_ranges = narrower
    return found


def _exact_quartiles(pallets: DataFrame, n: int, low: float, high: float) -> tuple[float, ...]:
    """Quartiles of x, interpolated linearly between ranks."""
    spots = [q * (n - 1) for q in QUARTILES]
    values = _values_at(pallets, {f(p) for p in spots for f in (math.floor, math.ceil)}, low, high)
    return tuple(values[math.floor(p)] if p == int(p) else
                 (math.ceil(p) - p) * values[math.floor(p)] + (p - math.floor(p)) * values[math.ceil(p)] for p in spots)


def severity_stats(pallets: DataFrame, approximate: bool = False, accuracy: int = 10000) -> SeverityStats | None:
    """Count, min, max, quartiles of x and the latest date.

    Exact quartiles interpolate linearly between ranks. With
    ``approximate=True`` they come from ``percentile_approx``: a bounded
    sketch per task, each quartile a real value of x whose rank is within
    n/accuracy of the exact rank. Only one row of scalars reaches the driver.
    """
    latest = (F.max("Ultima_Aparicion") if "Ultima_Aparicion" in pallets.columns
              else F.lit(None).cast("date"))
    quartiles = F.array(*[F.lit(q) for q in QUARTILES])
    head = [F.count(F.lit(1)).alias("n"), F.min("x").alias("low"), F.max("x").alias("high"), latest.alias("latest")]
    if approximate:
        head.append(F.percentile_approx("x", quartiles, accuracy).alias("q"))
    row = pallets.agg(*head).first()
    if row is None or row["n"] == 0:
        return None
    if approximate:
        q1, q2, q3 = row["q"]
    else:
        q1, q2, q3 = _exact_quartiles(pallets, row["n"], row["low"], row["high"])
    return SeverityStats(row["n"], row["low"], row["high"], q1, q2, q3, row["latest"])


def severity_grade(x: Column, stats: SeverityStats | None) -> Column:
    """Grade of x under the statistics of all pallets.

    One distinct x: Medio. Fewer than 4 pallets: Crítico above the median,
    else Bajo. Otherwise quartile bins (right-closed) when min, q1, q2, q3
    and max all differ; when any coincide, 1.5 x median and the median split
    Alto / Medio / Bajo.
    """
    if stats is None:
        return F.lit(None).cast("string")
    q1, q2, q3 = F.lit(stats.q1), F.lit(stats.q2), F.lit(stats.q3)
    if stats.low == stats.high:
        return F.lit(MEDIUM)
    if stats.n < 4:
        return F.when(x > q2, F.lit(CRITICAL)).otherwise(F.lit(LOW))
    if stats.low < stats.q1 < stats.q2 < stats.q3 < stats.high:
        return (F.when(x <= q1, F.lit(LOW)).when(x <= q2, F.lit(MEDIUM))
                .when(x <= q3, F.lit(HIGH)).otherwise(F.lit(CRITICAL)))
    return F.when(x > F.lit(1.5) * q2, F.lit(HIGH)).when(x > q2, F.lit(MEDIUM)).otherwise(F.lit(LOW))


def pallet_analysis(lines: DataFrame) -> DataFrame:
    """The full per-pallet analysis with severity, state and criticality.

    The summary is written once, as the statistics, the quartiles and the grades need it.
    """
    pallets = computed_once(pallet_summary(lines))
    stats = severity_stats(pallets)
    latest = stats.latest if stats else None
    return pallets.select(
        *ANALYSIS_COLUMNS[:13],
        severity_grade(F.col("x"), stats).alias("Severidad"),
        F.when(F.col("Ultima_Aparicion") == F.lit(latest), F.lit(ACTIVE))
        .otherwise(F.lit(RESOLVED)).alias("Estado"),
        (F.col("Dias_Acumulados") * F.col("x")).cast("double").alias("Score_Criticidad"),
    )


def severity_approx(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Severity with approximate quartiles for very many pallets.

    ``percentile_approx`` keeps a bounded sketch per task instead of a map of
    every distinct x; a grade may differ from the exact one only for x lying
    between an exact quartile and its approximation (rank error ≤ n/accuracy).
    """
    pallets = computed_once(pallet_summary(lines).select("ID_Unico_Pallet", "x"))
    stats = severity_stats(pallets, approximate=True, accuracy=accuracy)
    return pallets.select("ID_Unico_Pallet", "x", severity_grade(F.col("x"), stats).alias("Severidad"))


def recurrences(lines: DataFrame) -> DataFrame:
    """Pallets whose negative stock came back after a gap of more than a day.

    Distinct dates d1 < ... < dk have a gap > 1 day exactly when
    (dk - d1 + 1) > k, so no window over a pallet's lines is needed. The
    date list per pallet is bounded by the number of report dates.
    """
    first = F.min_by(F.struct("Codigo", "Nombre", "Almacen"), line_order())
    agg = lines.groupBy("ID_Unico_Pallet").agg(
        first.alias("_first"),
        F.count_distinct("Fecha_Reporte").alias("_k"),
        F.min("Fecha_Reporte").alias("_lo"),
        F.max("Fecha_Reporte").alias("_hi"),
        F.collect_set("Fecha_Reporte").alias("_dates"),
    )
    gaps = agg.where((F.col("_k") >= 2) & (F.datediff("_hi", "_lo") + 1 > F.col("_k")))
    fechas = F.array_join(F.transform(F.array_sort("_dates"), lambda d: F.date_format(d, "dd-MM-yyyy")), ", ")
    return gaps.select("ID_Unico_Pallet", "_first.Codigo", "_first.Nombre", "_first.Almacen",
                       fechas.alias("Fechas"))


def analysis_kpis(analysis: DataFrame) -> DataFrame:
    """Pallets, active pallets, mean days (1 decimal) and total negative quantity."""
    return analysis.agg(
        F.count(F.lit(1)).alias("pallets"),
        F.count_if(F.col("Estado") == ACTIVE).alias("active"),
        F.coalesce(F.bround(F.avg("Dias_Acumulados"), 1), F.lit(0.0)).cast("double").alias("mean_days"),
        F.coalesce(F.bround(F.sum("Cantidad_Suma"), 0), F.lit(0.0)).cast("double").alias("total_negative"),
    )


def severity_counts(analysis: DataFrame) -> DataFrame:
    """Pallets per severity grade, most frequent first."""
    return (analysis.groupBy("Severidad").agg(F.count(F.lit(1)).alias("pallets"))
            .orderBy(F.desc("pallets"), F.asc("Severidad")))


TOP_COLUMNS = ["rank", "ID_Unico_Pallet", "Codigo", "Nombre", "Almacen", "Dias_Acumulados",
               "Cantidad_Promedio", "Severidad", "Estado", "Score_Criticidad"]


def top_critical(analysis: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (5..50) pallets with the highest criticality score, ranked;
    ties by pallet id. Keeps ID_Pallet for the pivot lookup."""
    if not 5 <= n <= 50:
        raise ValueError(f"n must be from 5 to 50, not {n}")
    top = ranked_top(analysis, n, [F.desc("Score_Criticidad"), F.asc("ID_Unico_Pallet")])
    return top.select(*TOP_COLUMNS, "ID_Pallet")


def analysis_view(analysis: DataFrame, warehouse: str = "all", severity: str = "all",
                  state: str = "all") -> DataFrame:
    """Analysis rows narrowed by warehouse, severity and state ('all' skips a facet)."""
    cond = F.lit(True)
    if warehouse != "all":
        cond = cond & (F.col("Almacen") == warehouse)
    if severity != "all":
        cond = cond & (F.col("Severidad") == severity)
    if state != "all":
        cond = cond & (F.col("Estado") == state)
    return analysis.where(cond).select("ID_Unico_Pallet", "Almacen", "Severidad", "Estado",
                                       "Dias_Acumulados", "Score_Criticidad")
