"""Slip reports on four made-up slips, with results worked out by hand."""

import datetime as dt

import pytest

from shortfall.operators import slip_metrics as sm
from shortfall.operators.slips import SLIP_FIELDS

GOOD = dict(Wh="FL", Return_Prefix="RO-AB", Return_Slip="729000012345", Return_Date="1/5/2026", Jobsite="41234567",
            Cost_Center="FL123", Invoice_Date1="1/6/2026", Invoice_Date2="1/7/2026", Customer="Builder", Job_Name="Site",
            Definitive="Yes", Counted_Date="1/9/2026", Tablets="101, 102, 103", Total="0", Open="", Tablets_Total="3",
            Counting_Delay="4", Validation_Delay="")
SLIPS = [
    GOOD,
    GOOD | dict(Return_Prefix="612D", Definitive="No", Counted_Date="", Total="2", Open="101M, 103T"),
    GOOD | dict(Return_Prefix="612D", Wh="F1", Return_Slip="72900001234", Return_Date="2/30/2026", Tablets="7,", Total="x"),
    GOOD | dict(Return_Prefix="612D", Tablets=", ".join(str(k) for k in range(100, 120)),
                Open=", ".join(f"{k}L" for k in range(100, 112)), Counted_Date="", Definitive="No", Total="12"),
]
DAYS = [dt.date(2026, 1, 10), dt.date(2026, 1, 10), dt.date(2026, 1, 11), dt.date(2026, 1, 11)]


@pytest.fixture(scope="module")
def slips(spark):
    schema = "source_file string, page int, row_idx int, fecha_archivo date, " + ", ".join(f"{c} string" for c in SLIP_FIELDS)
    return spark.createDataFrame([("f", 1, k, day, *[s[c] for c in SLIP_FIELDS]) for k, (s, day) in enumerate(zip(SLIPS, DAYS))], schema)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_typed_slips(slips):
    day = lambda m, d: dt.date(2026, m, d)
    got = {r[2]: r[3:] for r in rows(sm.slip_typed(slips))}
    assert got[0] == ("729000012345", day(1, 5), day(1, 6), day(1, 7), day(1, 9), 0, 3, 4, None, [], True)
    assert got[2] == ("72900001234", None, day(1, 6), day(1, 7), day(1, 9), None, 3, 4, None,
                      ["Wh", "Return_Slip", "Tablets", "Total"], False)


def test_quality_checks(slips):
    assert rows(sm.slip_quality_checks(slips)) == [(4, 3, 3, 4, 3, 3)]


def test_alerts(slips):
    # 27 tablets, 14 of them open; 612D has 24 tablets.
    assert rows(sm.slip_alerts(slips)) == [
        ("customer", "Builder", 14.0), ("global", "all", 13 * 100 / 27), ("warehouse", "612D", 10 * 100 / 24)]


def test_tablets_by_date_and_warehouse(slips):
    first, second = dt.date(2026, 1, 10), dt.date(2026, 1, 11)
    assert rows(sm.tablet_evolution(slips)) == [(first, 6, 2, 4, 4 * 100 / 6), (second, 21, 12, 9, 9 * 100 / 21)]
    assert rows(sm.warehouse_evolution(slips)) == [(first, "612D", 3, 2, 1), (first, "RO-AB", 3, 0, 3), (second, "612D", 21, 12, 9)]
    assert rows(sm.latest_by_warehouse(slips)) == [("612D", 21, 12, 9)]


def test_warehouse_performance(spark, slips):
    holidays = spark.createDataFrame([(dt.date(2026, 1, 6), "Reyes")], "holiday_date date, holiday_name string")
    # From Monday the 5th to Friday the 9th there are four working days, one of them a holiday.
    assert rows(sm.warehouse_performance(spark, slips, holidays)) == [("612D", 3, 1, 100 / 3, None), ("RO-AB", 1, 1, 100.0, 3.0)]
