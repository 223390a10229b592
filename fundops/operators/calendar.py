"""Business calendar of the feed window (Monday-Friday, no holidays).

The calendar is generated from a single aggregated row (the window's first and
last feed_date), so it never needs a join or a global window; its size is the
number of days in the window, independent of data volume, which makes it safe
to broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundops import settings
from fundops.functions.dates import add_business_days, business_days_between


def feed_window(*feeds: DataFrame, date_col: str = "feed_date") -> DataFrame:
    """One row ``(lo, hi)``: the first and last feed_date over the given tables."""
    dates = reduce(DataFrame.unionAll, [f.select(F.col(date_col).alias("d")) for f in feeds])
    return dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))


def calendar_days(window: DataFrame) -> DataFrame:
    """Business calendar from a ``(lo, hi)`` row.

    Columns: cal_date, day_index (from 0), prior_date (NULL on the first day),
    next_date (NULL on the last), settle_date (two business days later) and
    is_month_end (no later calendar date in the same month).
    """
    days = window.select(business_days_between(F.col("lo"), F.col("hi")).alias("days"))
    exploded = days.select("days", F.posexplode("days").alias("day_index", "cal_date"))
    nxt = F.get(F.col("days"), F.col("day_index") + 1)
    return exploded.select(
        F.col("cal_date"),
        F.col("day_index").cast("int").alias("day_index"),
        F.when(F.col("day_index") > 0, F.get(F.col("days"), F.col("day_index") - 1)).alias("prior_date"),
        nxt.alias("next_date"),
        add_business_days(F.col("cal_date"), settings.SETTLEMENT_LAG).alias("settle_date"),
        (nxt.isNull() | (F.trunc(nxt, "month") != F.trunc(F.col("cal_date"), "month"))).alias("is_month_end"),
    )


def business_calendar(*feeds: DataFrame) -> DataFrame:
    """Calendar of the feed window of the given feed tables."""
    return calendar_days(feed_window(*feeds)).select(
        "cal_date", "day_index", "prior_date", "settle_date", "is_month_end"
    )


def calendar_of(*feeds: DataFrame) -> DataFrame:
    """Calendar with all helper columns, for joins (small: one row per business day).

    The window's two bounds are fetched once (a one-row aggregate) and the
    calendar is then generated from literals, so plans that use it many times
    do not rescan the feeds for it.
    """
    bounds = feed_window(*feeds).first()
    spark = feeds[0].sparkSession
    return calendar_between(spark, bounds["lo"], bounds["hi"])


def calendar_between(spark, lo, hi) -> DataFrame:
    """Calendar of the business days from ``lo`` to ``hi`` (dates, or None for an empty window)."""
    window = spark.range(1).select(
        F.lit(lo).cast("date").alias("lo"), F.lit(hi).cast("date").alias("hi")
    )
    return F.broadcast(calendar_days(window))


def prior_business_day(d: Column) -> Column:
    """Previous Monday-Friday date (ignores the window start)."""
    return F.when(F.weekday(d) == 0, F.date_sub(d, 3)).when(F.weekday(d) == 6, F.date_sub(d, 2)).otherwise(
        F.date_sub(d, 1)
    )
