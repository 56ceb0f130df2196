"""Slip repairs on made-up extracted rows, and metric laws on the given tables."""

import datetime as dt

from pyspark.sql import functions as F

from shortfall.operators import slip_metrics, slips

SCHEMA = "source_file string, method string, page int, row_idx int, " + ", ".join(
    f"c{i} string" for i in range(18))

HEADER = ["Wh", "Return Prefix", "Return Slip", "Return Date", "Jobsite", "Cost Center", "Invoice Date",
          "Invoice Date", "Customer", "Job Name", "Definitive", "Counted Date", "Tablets", "Total", "Open",
          "Tablets Total", "Counting Delay", "Validation Delay"]


def _clean(spark, rows):
    # Made-up slip rows shaped like a PDF table extraction, for the test only.
    file = "devoluciones_FL_20251001_000001.pdf"
    data = [(file, "grid", 1, 0, *HEADER)]
    for i, cells in enumerate(rows, start=1):
        cells = list(cells) + [None] * (18 - len(cells))
        data.append((file, "grid", 1, i, *cells))
    df = slips.clean_slips(spark.createDataFrame(data, SCHEMA))
    return {r["row_idx"]: r.asDict() for r in df.collect()}


# A row without faults, made up for these tests; each test damages it in one way.
SOUND = ["GA", "44C", "729000040417", "3/9/2026", "41234567", "GA117", "2/1/2026", "2/28/2026", "Pine Ridge Dairy",
         "Barn Nine", "No", "", "210, 3344, 87", "2", "210A, 87L", "3", "6", "1"]


def _fields(row):
    return [row[name] for name in slips.SLIP_FIELDS]


def test_sound_row_stays(spark):
    assert _fields(_clean(spark, [SOUND])[1]) == SOUND


def test_cells_before_the_slip_number_part_again(spark):
    in_first = ["GA\n44c\n729000040417", *SOUND[3:]]
    in_third = ["GA", "", "44C 729000040417", *SOUND[3:]]
    got = _clean(spark, [in_first, in_third])
    assert _fields(got[1]) == SOUND and _fields(got[2]) == SOUND


def test_definitive_word_leaves_the_customer(spark):
    got = _clean(spark, [[*SOUND[:8], "Pine Ridge Dairy No", "Barn Nine", "", *SOUND[11:]]])[1]
    assert _fields(got) == SOUND


def test_dropped_counted_date_is_put_back(spark):
    assert _fields(_clean(spark, [[*SOUND[:11], *SOUND[12:]]])[1]) == SOUND


def test_total_and_open_part_also_across_line_breaks(spark):
    for between in (" ", "\n"):
        row = [*SOUND[:13], f"2{between}210A,\n87L", *SOUND[15:]]
        assert _fields(_clean(spark, [row])[1]) == SOUND


def test_codes_of_the_row_below_join_an_open_list(spark):
    got = _clean(spark, [[*SOUND[:14], "210A,", *SOUND[15:]], ["87L"]])
    assert set(got) == {1} and _fields(got[1]) == SOUND


def test_small_number_in_open_of_a_counted_slip_goes(spark):
    closed = [*SOUND[:10], "Yes", "3/12/2026", "210,\n3344,", "0", "4", *SOUND[15:]]
    got = _clean(spark, [closed])[1]
    assert (got["Tablets"], got["Open"]) == ("210, 3344", "")


def test_short_row_has_empty_fields(spark):
    assert _fields(_clean(spark, [SOUND[:10]])[1]) == SOUND[:10] + [""] * 8


def test_candidate_choice_prefers_score_then_name(spark):
    rows = [("f.pdf", m, 1, i, "FL" if m != "text" else "x", "", "7290000" + "00001", *[""] * 15)
            for m, n in (("grid", 3), ("flow", 3), ("text", 5)) for i in range(n)]
    scores = {r["method"]: (r["score"], r["chosen"], r["quality"])
              for r in slips.candidate_scores(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert scores == {"flow": (23, True, "good"), "grid": (23, False, "good"), "text": (15, False, "acceptable")}


def _brute(rows):
    """Per-slip closed flag and tablet counts computed in plain Python."""
    out = []
    for r in rows:
        def items(text):
            return [x.strip() for x in text.split(",") if x.strip()]
        closed = r["Open"].strip() in ("", "0") and r["Counted_Date"].strip() != ""
        has_tablets = r["Tablets"] not in ("", "nan", "None")
        t = len(items(r["Tablets"])) if has_tablets else 0
        o = len(items(r["Open"])) if has_tablets and r["Open"] not in ("", "nan", "None", "0") else 0
        out.append((r, closed, t, o))
    return out


def test_weekday_arithmetic_matches_calendar(spark):
    import random

    rng = random.Random(3)
    pairs = [(dt.date(1950, 1, 1) + dt.timedelta(days=rng.randint(0, 22000)), rng.randint(-20, 400))
             for _ in range(300)]
    rows = [(a, a + dt.timedelta(days=k)) for a, k in pairs]
    df = spark.createDataFrame(rows, "a date, b date")
    got = [r[0] for r in df.select(slip_metrics.weekdays_through(F.col("b"))
                                   - slip_metrics.weekdays_through(F.col("a"))).collect()]
    want = []
    for a, b in rows:
        step = 1 if b >= a else -1
        count, day = 0, a
        while day != b:
            day += dt.timedelta(days=step)
            inside = day if step == 1 else day + dt.timedelta(days=1)
            count += step * (inside.weekday() < 5)
        want.append(count)
    assert got == want
