"""Business calendar and business-day arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fundops.functions.dates import add_business_days
from fundops.operators.calendar import calendar_between

D = dt.date


def test_calendar_columns(spark):
    rows = calendar_between(spark, D(2026, 3, 27), D(2026, 4, 3)).orderBy("cal_date").collect()
    assert [r.cal_date for r in rows] == [D(2026, 3, 27), D(2026, 3, 30), D(2026, 3, 31), D(2026, 4, 1),
                                         D(2026, 4, 2), D(2026, 4, 3)]
    assert [r.day_index for r in rows] == [0, 1, 2, 3, 4, 5]
    assert rows[0].prior_date is None and rows[1].prior_date == D(2026, 3, 27)
    assert rows[0].settle_date == D(2026, 3, 31)  # Friday settles on Tuesday
    assert [r.is_month_end for r in rows] == [False, False, True, False, False, True]


def test_add_business_days_from_every_weekday(spark):
    start = D(2026, 3, 2)  # a Monday
    days = [start + dt.timedelta(days=i) for i in range(7)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select("d", add_business_days(F.col("d"), 2).alias("t"))
    got = {r.d: r.t for r in df.collect()}
    expected = {
        D(2026, 3, 2): D(2026, 3, 4), D(2026, 3, 3): D(2026, 3, 5), D(2026, 3, 4): D(2026, 3, 6),
        D(2026, 3, 5): D(2026, 3, 9), D(2026, 3, 6): D(2026, 3, 10),
        D(2026, 3, 7): D(2026, 3, 10), D(2026, 3, 8): D(2026, 3, 10),  # weekend counts from Monday
    }
    assert got == expected


def test_subtract_business_days(spark):
    start = D(2026, 3, 2)  # a Monday
    days = [start + dt.timedelta(days=i) for i in range(7)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select(
        "d", add_business_days(F.col("d"), -1).alias("b1"), add_business_days(F.col("d"), -3).alias("b3"))
    got = {r.d: (r.b1, r.b3) for r in df.collect()}
    assert got[D(2026, 3, 2)] == (D(2026, 2, 27), D(2026, 2, 25))  # Monday back to Friday, then Wednesday
    assert got[D(2026, 3, 4)] == (D(2026, 3, 3), D(2026, 2, 27))
    assert got[D(2026, 3, 7)] == (D(2026, 3, 6), D(2026, 3, 4))  # Saturday counts from Friday
    assert got[D(2026, 3, 8)] == (D(2026, 3, 6), D(2026, 3, 4))
