"""Quality checks: pass rates, seven rows per day including empty days."""

from __future__ import annotations

import datetime as dt

from fundops.operators import quality
from fundops.operators.calendar import calendar_between
from fundops.sources.tables import load

D = dt.date


def test_pass_rate_rules(spark, small_dir):
    t = load(spark, small_dir)
    feeds = {n: t.get(n) for n in ("fact_price", "fact_fx", "fact_position_internal", "fact_position_custodian",
                                   "fact_trade", "fact_cash")}
    # a window that extends past the data: the extra days still get seven passing rows
    cal = calendar_between(spark, D(2026, 4, 23), D(2026, 4, 28))
    dq = quality.dq_check_results(feeds, t.dim_security, t.dim_pool, cal).collect()
    by_day = {}
    for r in dq:
        by_day.setdefault(r.run_date, []).append(r)
    assert sorted(by_day) == [D(2026, 4, 23), D(2026, 4, 24), D(2026, 4, 27), D(2026, 4, 28)]
    assert all(len(v) == 7 for v in by_day.values())
    empty = by_day[D(2026, 4, 27)]
    assert all(r.records_checked == 0 and r.pass_rate == 1.0 and r.detail for r in empty)
    for r in by_day[D(2026, 4, 23)]:
        if r.records_checked:
            assert r.pass_rate == round(1 - r.records_failed / r.records_checked, 4)


def test_scorecard_bands(spark):
    rows = [(D(2026, 3, 2), f"c{i}", 200, 50, 0.75) for i in range(7)] + \
           [(D(2026, 3, 3), f"c{i}", 0, 0, 1.0) for i in range(7)]
    dq = spark.createDataFrame(rows, "run_date date, check_name string, records_checked bigint, "
                                     "records_failed bigint, pass_rate double")
    got = {r.run_date: (r.overall_score, r.failed_records, r.checks_failing, r.band)
           for r in quality.dq_scorecard(dq).collect()}
    assert got[D(2026, 3, 2)] == (75.0, 350, 7, "Poor")
    assert got[D(2026, 3, 3)] == (100.0, 0, 0, "Healthy")
