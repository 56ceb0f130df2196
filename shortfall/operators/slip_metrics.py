"""Closure and tablet metrics over clean return slips.

A slip is closed when Open is empty or '0' and it has a Counted_Date.
Tablet counts come from the code lists: Tablets holds every tablet of the
slip, Open the ones still open. All metrics are grouped aggregates with
map-side partial aggregation; ranked lists are distributed top-n.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.functions.ordering import latest_value, on_value, ranked_top
from shortfall.functions.parsing import us_date
from shortfall.operators.slips import OPEN_CODE, SLIP_KEY, bad_fields

MISSING_LIST = ["", "nan", "None"]
# Closure grades by closure percentage (at least 80, at least 70, below).
GRADE_EXCELLENT, GRADE_GOOD, GRADE_ATTENTION = "EXCELENTE", "BUENO", "REQUIERE_ATENCION"
ALERT_RATE, ALERT_OPEN_TABLETS = 70.0, 10


def is_closed() -> Column:
    """Open trimmed is '' or '0', and Counted_Date trimmed is not ''."""
    return F.trim(F.col("Open")).isin("", "0") & (F.trim(F.col("Counted_Date")) != "")


def _items(c: Column) -> Column:
    return F.size(F.filter(F.transform(F.split(c, ","), lambda x: F.trim(x)), lambda x: x != ""))


def with_tablet_counts(slips: DataFrame) -> DataFrame:
    """Per slip: t (tablets), o (open tablets) and closed tablets.

    A slip without Tablets adds nothing, even with open items; an Open of
    '', 'nan', 'None' or '0' means no open tablets.
    """
    has_tablets = ~F.col("Tablets").isin(MISSING_LIST)
    has_open = ~F.col("Open").isin(MISSING_LIST + ["0"])
    t = F.when(has_tablets, _items(F.col("Tablets"))).otherwise(0)
    o = F.when(has_tablets & has_open, _items(F.col("Open"))).otherwise(0)
    return slips.withColumn("_t", t.cast("bigint")).withColumn("_o", o.cast("bigint")) \
        .withColumn("_c", (F.col("_t") - F.col("_o")).cast("bigint"))


def _rate(closed: Column, total: Column) -> Column:
    return F.coalesce(F.try_divide(closed.cast("double") * 100.0, total), F.lit(0.0))


def closure_grade(pct: Column) -> Column:
    return (F.when(pct >= 80, F.lit(GRADE_EXCELLENT)).when(pct >= 70, F.lit(GRADE_GOOD))
            .otherwise(F.lit(GRADE_ATTENTION)))


def slip_kpis(slips: DataFrame) -> DataFrame:
    """Per report file: slips, closed, pending, closure % and its grade."""
    agg = slips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(is_closed()).alias("closed"))
    pct = _rate(F.col("closed"), F.col("total"))
    return agg.select("source_file", "total", "closed", (F.col("total") - F.col("closed")).alias("pending"),
                      pct.alias("closure_pct"), closure_grade(pct).alias("grade"))


def tablet_metrics(slips: DataFrame) -> DataFrame:
    """One row: all, open and closed tablets and the tablet close rate."""
    agg = with_tablet_counts(slips).agg(
        F.coalesce(F.sum("_t"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum("_o"), F.lit(0)).cast("bigint").alias("open"),
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("closed"))
    return agg.withColumn("close_rate", _rate(F.col("closed"), F.col("total")))


def tablets_by_warehouse(slips: DataFrame) -> DataFrame:
    """Per Return_Prefix: tablets, open, closed and close rate."""
    agg = with_tablet_counts(slips).groupBy("Return_Prefix").agg(
        F.sum("_t").cast("bigint").alias("Total_Tablillas"),
        F.sum("_o").cast("bigint").alias("Abiertas"),
        F.sum("_c").cast("bigint").alias("Cerradas"))
    return agg.withColumn("close_rate", _rate(F.col("Cerradas"), F.col("Total_Tablillas")))


def tablets_by_customer(slips: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the most open tablets, ranked."""
    agg = with_tablet_counts(slips).groupBy("Customer").agg(F.sum("_o").cast("bigint").alias("Abiertas"))
    return ranked_top(agg, n, [F.desc("Abiertas"), F.asc("Customer")]).select("rank", "Customer", "Abiertas")


def slip_alerts(slips: DataFrame) -> DataFrame:
    """Low global close rate, each warehouse with a low rate, and the top
    customer when it holds many open tablets."""
    global_rows = tablet_metrics(slips).where(F.col("close_rate") < ALERT_RATE).select(
        F.lit("global").alias("kind"), F.lit("all").alias("subject"), F.col("close_rate").alias("value"))
    wh_rows = tablets_by_warehouse(slips).where(F.col("close_rate") < ALERT_RATE).select(
        F.lit("warehouse").alias("kind"), F.col("Return_Prefix").alias("subject"),
        F.col("close_rate").alias("value"))
    cust_rows = tablets_by_customer(slips, 1).where(F.col("Abiertas") > ALERT_OPEN_TABLETS).select(
        F.lit("customer").alias("kind"), F.col("Customer").alias("subject"),
        F.col("Abiertas").cast("double").alias("value"))
    return global_rows.unionByName(wh_rows).unionByName(cust_rows)


def tablet_integrity(slips: DataFrame) -> DataFrame:
    """Slips whose Total differs from the number of coded open tablets."""
    checked = F.col("Total").rlike("^[0-9]+$") & ~F.col("Open").isin(MISSING_LIST)
    expected = F.col("Total").try_cast("int")
    found = F.regexp_count(F.col("Open"), F.lit(OPEN_CODE)).cast("int")
    rows = slips.where(checked).select(*SLIP_KEY, "Return_Slip", expected.alias("expected"),
                                       found.alias("found"))
    return rows.where(F.col("expected") != F.col("found")).withColumn(
        "difference", F.abs(F.col("expected") - F.col("found")).cast("int"))


def tablet_evolution(slips: DataFrame) -> DataFrame:
    """Tablet totals per slip file date."""
    agg = with_tablet_counts(slips).groupBy("fecha_archivo").agg(
        F.sum("_t").cast("bigint").alias("Total"), F.sum("_o").cast("bigint").alias("Abiertas"),
        F.sum("_c").cast("bigint").alias("Cerradas"))
    return agg.withColumn("Tasa_Cierre", _rate(F.col("Cerradas"), F.col("Total"))).orderBy("fecha_archivo")


def warehouse_evolution(slips: DataFrame) -> DataFrame:
    """Tablet totals per slip file date and warehouse."""
    return with_tablet_counts(slips).groupBy("fecha_archivo", "Return_Prefix").agg(
        F.sum("_t").cast("bigint").alias("Total"), F.sum("_o").cast("bigint").alias("Abiertas"),
        F.sum("_c").cast("bigint").alias("Cerradas")).orderBy("fecha_archivo", "Return_Prefix")


def latest_by_warehouse(slips: DataFrame) -> DataFrame:
    """Tablet totals per warehouse on the latest slip file date."""
    last = latest_value(slips, "fecha_archivo")
    return tablets_by_warehouse(slips.where(on_value("fecha_archivo", last))).drop("close_rate")


def slip_typed(slips: DataFrame) -> DataFrame:
    """Typed dates and numbers of each slip, with the fields failing their pattern."""

    def whole(c: str) -> Column:
        return F.when(F.col(c).rlike("^[0-9]+$"), F.col(c).try_cast("int"))

    flagged = slips.withColumn("bad_fields", bad_fields(slips))
    return flagged.select(
        *SLIP_KEY, "Return_Slip",
        us_date(F.col("Return_Date")).alias("return_date"),
        us_date(F.col("Invoice_Date1")).alias("invoice_date1"),
        us_date(F.col("Invoice_Date2")).alias("invoice_date2"),
        us_date(F.col("Counted_Date")).alias("counted_date"),
        whole("Total").alias("total"), whole("Tablets_Total").alias("tablets_total"),
        whole("Counting_Delay").alias("counting_delay"), whole("Validation_Delay").alias("validation_delay"),
        "bad_fields", (F.size("bad_fields") == 0).alias("valid"))


def slip_quality_checks(slips: DataFrame) -> DataFrame:
    """One row of counts of slips meeting each quality test."""
    return slips.agg(
        F.count(F.lit(1)).alias("slips"),
        F.count_if(F.col("Return_Slip").rlike("^7290000[0-9]{5}$")).alias("valid_slips"),
        F.count_if(F.col("Wh").rlike("^[A-Z]{2,3}$")).alias("valid_states"),
        F.count_if(F.length("Return_Prefix") <= 10).alias("short_warehouses"),
        F.count_if(F.col("Return_Slip").rlike("^[0-9]{12}$")).alias("twelve_digit_slips"),
        F.count_if(~F.trim(F.col("Tablets")).endswith(",") & ~F.trim(F.col("Open")).endswith(","))
        .alias("no_trailing_comma"),
    )


# A Monday: weekdays are counted in whole weeks from here.
_MONDAY = "1970-01-05"


def weekdays_through(d: Column) -> Column:
    """Number of Monday-Friday days from a fixed Monday up to and including
    ``d`` (negative before it); the difference of two values counts the
    weekdays in between. Pure arithmetic: no calendar table is needed."""
    n = F.datediff(d, F.lit(_MONDAY).cast("date"))
    return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)) + 1, F.lit(5))


def with_business_days(spark: SparkSession, slips: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``business_days``: days d with Return_Date < d <= Counted_Date that
    are Monday-Friday and not holidays, for closed slips with readable dates
    (0 when not counted after return); null otherwise.

    Weekdays come from ``weekdays_through``; the weekday holidays of the
    period are counted in the sorted holiday list, held as one array in a
    one-row table (its size is the holiday calendar, not the data), so each
    slip is priced by expressions alone.
    """
    days = holidays.select(F.col("holiday_date").cast("date").alias("h")).where(
        F.dayofweek("h").between(2, 6)).agg(F.array_sort(F.collect_set("h")).alias("_holidays"))
    start, end = us_date(F.col("Return_Date")), us_date(F.col("Counted_Date"))
    base = slips.withColumn("_start", start).withColumn("_end", end).withColumn("_one", F.lit(1))
    joined = base.join(F.broadcast(days.withColumn("_one", F.lit(1))), "_one", "left")
    off = F.size(F.filter(F.coalesce(F.col("_holidays"), F.array().cast("array<date>")),
                          lambda h: (h > F.col("_start")) & (h <= F.col("_end"))))
    worked = weekdays_through(F.col("_end")) - weekdays_through(F.col("_start")) - off
    value = F.when(is_closed() & F.col("_start").isNotNull() & F.col("_end").isNotNull(),
                   F.greatest(worked, F.lit(0)))
    return joined.withColumn("business_days", value.cast("int")).drop("_start", "_end", "_one", "_holidays")


def business_days_to_close(spark: SparkSession, slips: DataFrame, holidays: DataFrame) -> DataFrame:
    """Working days each closed slip took from return to count."""
    return with_business_days(spark, slips, holidays).select(
        *SLIP_KEY, "Return_Slip", "Return_Prefix", "business_days")


def warehouse_performance(spark: SparkSession, slips: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per Return_Prefix: slips, closed, closure rate and mean working days to close."""
    rows = with_business_days(spark, slips, holidays)
    agg = rows.groupBy("Return_Prefix").agg(
        F.count(F.lit(1)).alias("slips"), F.count_if(is_closed()).alias("closed"),
        F.avg("business_days").alias("mean_business_days"))
    return agg.select("Return_Prefix", "slips", "closed", _rate(F.col("closed"), F.col("slips")).alias("rate"),
                      "mean_business_days")

