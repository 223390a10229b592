"""Daily price, FX as of a day, scrubbed prices and the vendor overlay on small hand-made tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fundops.operators import pricing
from fundops.operators.calendar import calendar_between

D = dt.date


def price_rows(spark, rows):
    return spark.createDataFrame(
        rows, "id bigint, feed_date date, security_id string, price double"
    ).withColumn("price", F.nanvl("price", F.lit(None).cast("double")))


def test_daily_price_keeps_positive_prices_only(spark):
    p = price_rows(spark, [
        (1, D(2026, 3, 2), "A", 10.0), (2, D(2026, 3, 2), "A", 20.0), (3, D(2026, 3, 2), "A", 0.0),
        (4, D(2026, 3, 2), "A", None), (5, D(2026, 3, 2), "A", float("nan")), (6, D(2026, 3, 2), None, 5.0),
        (7, D(2026, 3, 2), "B", -1.0),
    ])
    got = {(r.security_id, r.avg_price, r.price_rows) for r in pricing.daily_price(p).collect()}
    assert got == {("A", 15.0, 2)}


def daily_rows(spark, rows):
    return spark.createDataFrame(rows, "feed_date date, security_id string, avg_price double")


def test_scrubbed_prices_follow_last_accepted_price(spark):
    cal = calendar_between(spark, D(2026, 3, 2), D(2026, 3, 9))  # Mon..Mon, six business days
    days = [D(2026, 3, 2), D(2026, 3, 3), D(2026, 3, 4), D(2026, 3, 5), D(2026, 3, 6), D(2026, 3, 9)]
    # daily prices 100, 150, 101, none, (0 is never a daily price), 110
    daily = daily_rows(spark, [(days[0], "S", 100.0), (days[1], "S", 150.0), (days[2], "S", 101.0),
                               (days[5], "S", 110.0),
                               (days[0], "T", 100.0), (days[1], "T", 200.0), (days[2], "T", 201.0)])
    out = pricing.scrubbed_prices(daily, cal).orderBy("security_id", "price_day").collect()
    s = [(r.scrubbed_price, r.accepted) for r in out if r.security_id == "S"]
    assert s == [(100.0, True), (100.0, False), (101.0, True), (101.0, False), (101.0, False), (110.0, True)]
    t = [r.scrubbed_price for r in out if r.security_id == "T"]
    assert t == [100.0, 100.0, 100.0, 100.0, 100.0, 100.0]


def test_scrubbed_prices_start_at_first_price(spark):
    cal = calendar_between(spark, D(2026, 3, 2), D(2026, 3, 4))
    daily = daily_rows(spark, [(D(2026, 3, 3), "S", 50.0)])
    out = pricing.scrubbed_prices(daily, cal).collect()
    assert [(r.price_day, r.scrubbed_price) for r in out] == [(D(2026, 3, 3), 50.0), (D(2026, 3, 4), 50.0)]


def fx_rows(spark, rows):
    return spark.createDataFrame(rows, "id bigint, feed_date date, from_ccy string, to_ccy string, rate double")


def test_fx_rates_carry_usd_and_default_cad(spark):
    cal = calendar_between(spark, D(2026, 3, 2), D(2026, 3, 5))
    fx = fx_rows(spark, [
        (1, D(2026, 3, 2), "USD", "CAD", 1.30), (2, D(2026, 3, 2), "USD", "CAD", 1.31),  # two quotes: last id wins
        (3, D(2026, 3, 2), "EUR", "CAD", 1.50),
        (4, D(2026, 3, 3), "EUR", "CAD", 1.51),
        (5, D(2026, 3, 4), "USD", "CAD", None),  # a NULL rate is no quote
        (6, D(2026, 3, 5), "CAD", "USD", 0.74),  # the inverse pair is not a quote into CAD
    ])
    got = {(r.rate_day, r.currency): (r.rate, r.origin) for r in pricing.fx_rates_asof(fx, cal).collect()}
    assert got[(D(2026, 3, 2), "USD")] == (1.31, "feed")
    assert got[(D(2026, 3, 3), "USD")] == (1.31, "carried")
    assert got[(D(2026, 3, 5), "USD")] == (1.31, "carried")
    assert got[(D(2026, 3, 3), "CAD")] == (1.0, "default")
    assert got[(D(2026, 3, 3), "EUR")] == (1.51, "feed")
    assert (D(2026, 3, 4), "EUR") not in got


def test_fx_rates_default_usd_without_history(spark):
    cal = calendar_between(spark, D(2026, 3, 2), D(2026, 3, 2))
    fx = fx_rows(spark, [(1, D(2026, 3, 2), "EUR", "CAD", 1.5)])
    got = {r.currency: (r.rate, r.origin) for r in pricing.fx_rates_asof(fx, cal).collect()}
    assert "USD" not in got  # USD is carried only when it is a currency of the feed
    fx2 = fx_rows(spark, [(1, D(2026, 3, 2), "USD", "CAD", None)])
    got2 = {r.currency: (r.rate, r.origin) for r in pricing.fx_rates_asof(fx2, cal).collect()}
    assert got2["USD"] == (1.35, "default")


def test_price_overlay_takes_largest_vendor_close_and_adds_no_rows(spark):
    price = spark.createDataFrame(
        [(1, "S1", D(2026, 3, 2), 10.0, "EOD"), (2, "S2", D(2026, 3, 2), 20.0, "EOD"), (3, "S1", D(2026, 3, 3), 11.0, "EOD")],
        "id bigint, security_id string, price_date date, price double, source string")
    sec = spark.createDataFrame([("S1", "AAA.TO"), ("S2", "BBB")], "security_id string, ticker string")
    vendor = spark.createDataFrame(
        [("AAA.TO", D(2026, 3, 2), 10.12345), ("AAA.TO", D(2026, 3, 2), 10.5), ("bbb", D(2026, 3, 2), 21.0),
         ("AAA.TO", D(2026, 3, 9), 12.0), ("AAA.TO", D(2026, 3, 3), None)],
        "ticker string, close_date date, close double")
    out = {r.id: (r.price, r.source) for r in pricing.price_overlay(price, vendor, sec).collect()}
    assert out == {1: (10.5, "VENDOR"), 2: (20.0, "EOD"), 3: (11.0, "EOD")}
