"""Critical stock alerts: counts by hand, and revisions when late rows arrive."""

from shortfall import session
from shortfall.streaming.alert_stream import critical_alerts, line_minima, read_alerts, start_alert_stream

SCHEMA = ("id bigint, fecha string, CompanyId string, InventLocationId string, ProductId string, ProductName_es string, "
          "LabelId string, Stock bigint, CostStock double, created_at timestamp")


def history(spark, rows, typed=True):
    df = spark.createDataFrame([(k, f"2026-01-{d:02}", None, w, p, None, label, s, None, None)
                                for k, (d, w, p, label, s) in enumerate(rows)], SCHEMA)
    return df.selectExpr("* except (fecha)", "cast(fecha as date) fecha") if typed else df


FIRST = [(1, "W", "P", None, -150), (1, "W ", "Q", "L", -101), (5, "W", "P", "", -200), (5, "W", "P", None, 3), (9, "V", "P", "L", -500)]
LATE = [(3, "W", "Q", "L", -100), (3, None, "Q", "L", -900)]


def rows_of(df):
    columns = ["InventLocationId", "fecha", "critical_lines", "new_lines", "resolved_lines", "worst_stock"]
    return {(r[0], r[1].day): tuple(r)[2:] for r in df.select(columns).collect()}


WANTED = {("W", 1): (2, 2, 0, -150), ("W", 5): (1, 0, 1, -200), ("W", 9): (0, 0, 1, None), ("V", 9): (1, 1, 0, -500)}
REVISED = WANTED | {("W", 3): (0, 0, 2, None), ("W", 5): (1, 1, 0, -200)}


def test_alerts_by_hand(spark):
    assert rows_of(critical_alerts(line_minima(history(spark, FIRST)))) == WANTED
    assert rows_of(critical_alerts(line_minima(history(spark, FIRST + LATE)))) == REVISED


def test_late_rows_revise_alerts(spark, tmp_path):
    paths = [str(tmp_path / x) for x in ("in", "state", "alerts", "checkpoint")]
    for rows, wanted in ((FIRST, WANTED), (LATE, REVISED)):
        history(spark, rows, typed=False).coalesce(1).write.mode("append").parquet(paths[0])
        start_alert_stream(spark, *paths, SCHEMA).awaitTermination()
        assert rows_of(read_alerts(spark, paths[2])) == wanted


def test_minima_are_dealt_to_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 1)
    rows = history(spark, FIRST + LATE)
    assert line_minima(rows).rdd.getNumPartitions() == 7 and rows_of(critical_alerts(line_minima(rows))) == REVISED
