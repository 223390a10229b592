"""Report tables on small hand-made rows."""

from __future__ import annotations

import datetime as dt

from fundops.operators import reports

D = dt.date


def breaks(spark, rows):
    return spark.createDataFrame(rows, "break_id string, run_date date, pool_id string, security_id string, "
                                       "break_type string, mv_impact_cad double, severity string, status string")


def test_alert_level_ignores_case_and_spaces(spark):
    b = breaks(spark, [("B1", D(2026, 3, 2), "P", "S", "QUANTITY_MISMATCH", 1.0, " high ", "OPEN")])
    cash = spark.createDataFrame([(7, "Break"), (8, "OK")], "cash_id bigint, status string")
    trades = spark.createDataFrame([(1, "pending"), (2, None), (3, "SETTLED")], "id bigint, status string")
    got = {(r.source, r.row_ref): r.alert_level for r in reports.row_alert_level(b, cash, trades).collect()}
    assert got == {("break", "B1"): "red", ("cash", "7"): "red", ("cash", "8"): "none",
                   ("trade", "1"): "yellow", ("trade", "2"): "none", ("trade", "3"): "none"}


def test_break_counts(spark):
    b = breaks(spark, [
        ("B1", D(2026, 3, 2), "P", "S", "QUANTITY_MISMATCH", 5.0, "LOW", "OPEN"),
        ("B2", D(2026, 3, 2), "P", "T", " QUANTITY_MISMATCH ", 9.0, "HIGH", "OPEN"),
        ("B3", D(2026, 3, 3), "P", "U", "  ", 1.0, "LOW", "OPEN"),
        ("B4", D(2026, 3, 3), "P", "V", None, 2.0, "LOW", "CLOSED"),
    ])
    sev = {r.severity: (r.sort_order, r.break_count) for r in reports.breaks_by_severity(b).collect()}
    assert sev == {"HIGH": (1, 1), "MEDIUM": (2, 0), "LOW": (3, 3)}
    summary = {r.break_type: r.break_count for r in reports.break_type_summary(b).collect()}
    assert summary == {"QUANTITY_MISMATCH": 2, "TOTAL": 4}
    trend = {r.run_date: r.open_breaks for r in reports.open_break_trend(b).collect()}
    assert trend == {D(2026, 3, 2): 2, D(2026, 3, 3): 1}
    labels = {r.break_type: r.label for r in reports.breaks_by_type(b).collect()}
    assert labels["QUANTITY_MISMATCH"] == "Quantity Mismatch"


def test_top_breaks_daily_breaks_ties_by_id(spark):
    rows = [(f"B{i}", D(2026, 3, 2), "P", "S", "QUANTITY_MISMATCH", float(i % 3), "LOW", "OPEN") for i in range(1, 9)]
    top = reports.top_breaks_daily(breaks(spark, rows)).orderBy("rank_in_day").collect()
    assert [r.break_id for r in top] == ["B2", "B5", "B8", "B1", "B4"]


def test_weekly_rollup_takes_last_five_business_days(spark):
    from fundops.operators.calendar import calendar_between

    cal = calendar_between(spark, D(2026, 3, 2), D(2026, 3, 13))
    metrics = spark.createDataFrame(
        [(D(2026, 3, d), float(90 + d), 1.0, 0, 0) for d in (2, 3, 4, 5, 6, 9, 10, 12, 13)],
        "metric_date date, dq_score double, total_nav_cad double, breaks_total bigint, breaks_high bigint")
    out = reports.weekly_rollup(metrics, cal, "2026-03-12").collect()
    assert sorted(r.metric_date.day for r in out) == [6, 9, 10, 12]  # the 11th has no metrics row
    assert {r.week_mean_score for r in out} == {99.3}  # 99.25 rounds half away from zero
