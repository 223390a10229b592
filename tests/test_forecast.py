"""Cash forecasts, break episodes and clients' shares of securities, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from fundops.operators import calendar as cal
from fundops.operators import forecast, reconcile, triage, valuation


def day(n):
    """Monday, 2 March 2026, is day 2."""
    return dt.date(2026, 3, n)


@pytest.fixture(scope="module")
def days(spark):
    return cal.calendar_between(spark, day(2), day(10))


@pytest.fixture(scope="module")
def security(spark):
    return spark.createDataFrame([("A", "CAD"), ("U", "USD")], "security_id string, currency string")


@pytest.fixture(scope="module")
def rates(spark):
    return spark.createDataFrame([(day(n), c, r) for n in (2, 3, 4, 5, 6, 9, 10) for c, r in (("CAD", 1.0), ("USD", 1.0 + n / 10))], "rate_day date, currency string, rate double")


TRADE = "id long, feed_date date, trade_id string, pool_id string, security_id string, side string, status string, quantity double, price double, settlement_date date"


def test_cash_forecast_follows_latest_reports(spark, days, security, rates):
    rows = [
        (1, day(2), "T1", "P", "A", "BUY", "PENDING", 10.0, 10.0, day(4)),  # settled on day 4
        (2, day(4), "T1", "P", "A", "BUY", "SETTLED", 10.0, 10.0, day(4)),
        (3, day(3), "T2", "P", "U", "SELL", "PENDING", 10.0, 5.0, day(5)),  # sent twice, stays open
        (4, day(3), "T2", "P", "U", "SELL", "PENDING", 10.0, 5.0, day(5)),
        (5, day(7), "T3", "P", "A", "BUY", "PENDING", 1.0, 30.0, None),  # arrives on a Saturday
        (6, day(9), None, "P", "A", "BUY", "PENDING", None, 30.0, None),  # no amount: only counted
    ]
    cash = spark.createDataFrame([(1, day(2), "P", 50.0), (2, day(9), "P", None)], "id long, feed_date date, pool_id string, closing_cash double")
    pools = spark.createDataFrame([("P",), ("Q",)], "pool_id string")
    found = {(r.forecast_date.day, r.pool_id): tuple(r)[2:] for r in forecast.cash_forecast(spark.createDataFrame(rows, TRADE), cash, pools, security, rates, days).collect()}
    assert len(found) == 14 and found[2, "Q"] == (0.0, 0, 0.0, 0.0, 0.0)
    assert found[2, "P"] == (50.0, 1, 0.0, 100.0, -50.0)
    # the purchase falls due before the sale
    assert found[3, "P"] == pytest.approx((0.0, 2, 65.0, 100.0, -100.0))
    assert found[4, "P"] == pytest.approx((0.0, 1, 70.0, 0.0, 0.0))
    # overdue sale and undated purchase are netted on the day itself
    assert found[9, "P"][0] is None and found[9, "P"][4] is None and found[9, "P"][1] == 3
    assert found[10, "P"] == pytest.approx((0.0, 3, 100.0, 30.0, 0.0))


def test_break_episodes_end_with_gaps(spark, days):
    broken = [("P", "A", n) for n in (2, 3, 3, 6, 9, 10)] + [(None, "A", n) for n in (4, 5, 7)]
    rows = [(p, s, "QUANTITY_MISMATCH", day(n), "LOW") for p, s, n in broken]
    breaks = spark.createDataFrame(rows, "pool_id string, security_id string, break_type string, run_date date, severity string")
    episodes = reconcile.break_episodes(breaks, days)
    found = {(r.pool_id, r.run_date.day, r.days, r.still_open) for r in episodes.collect()}
    # Friday, Monday and Tuesday are consecutive; the Saturday counts for nothing
    assert found == {("P", 2, 2, False), ("P", 6, 3, True), (None, 4, 2, False)}
    causes = episodes.selectExpr("break_id", "'UNKNOWN' AS root_cause", "'Custody' AS owner_team")
    assert tuple(reconcile.break_clearance(episodes, causes).first()) == ("UNKNOWN", "Custody", 3, 2, 1, 0, 2.0, 3)


def test_look_through_splits_every_holding(spark, security, rates):
    internal = spark.createDataFrame(
        [(day(6), "P", "A", 10.0, 1.0), (day(6), "P", "A", 5.0, 1.0), (day(6), "Q", "A", 4.0, 1.0), (day(6), "Q", "U", 10.0, 1.0),
         (day(6), "Q", None, 9.0, 1.0), (day(6), "Z", "A", 9.0, 1.0), (day(7), "P", "A", 99.0, 1.0)],
        "feed_date date, pool_id string, security_id string, quantity double, cost_basis_local double")
    scrubbed = spark.createDataFrame([(day(6), "A", 2.0)], "price_day date, security_id string, scrubbed_price double")
    pools = spark.createDataFrame([("P",), ("Q",)], "pool_id string")
    units = spark.createDataFrame([("C", "P", 1.0), ("D", "P", 2.0), ("C", "Q", 5.0), ("E", "Q", None), ("E", "Z", 1.0)], "client_id string, pool_id string, units_held double")
    found = {(r.client_id, r.security_id): (r.pools, r.exposure_cad, r.share_of_client) for r in valuation.client_look_through(internal, scrubbed, security, rates, pools, units).collect()}
    assert found == {("C", "A"): (2, 18.0, pytest.approx(18 / 34)), ("C", "U"): (1, 16.0, pytest.approx(16 / 34)), ("D", "A"): (1, pytest.approx(20.0), 1.0)}


def test_look_through_adds_up_many_pools_without_gathering_clients(spark, security, rates):
    # every pool holds A and client C owns all pools; each pool also holds a security of its own
    many = range(80)
    held = [(day(6), f"P{i}", s, 1.0, 1.0) for i in many for s in ("A", f"X{i}")]
    internal = spark.createDataFrame(held, "feed_date date, pool_id string, security_id string, quantity double, cost_basis_local double")
    scrubbed = spark.createDataFrame([(day(6), s, 1.0) for s in ["A", *(f"X{i}" for i in many)]], "price_day date, security_id string, scrubbed_price double")
    pools = spark.createDataFrame([(f"P{i}",) for i in many], "pool_id string")
    units = spark.createDataFrame([(c, f"P{i}", 1.0) for i in many for c in ("C", f"D{i}")], "client_id string, pool_id string, units_held double")
    master = spark.createDataFrame([(s, "CAD") for s in ["A", *(f"X{i}" for i in many)]], "security_id string, currency string")
    result = valuation.client_look_through(internal, scrubbed, master, rates, pools, units)
    found = {(r.client_id, r.security_id): (r.pools, r.exposure_cad) for r in result.collect()}
    assert found == {("C", "A"): (80, 40.0)} | {("C", f"X{i}"): (1, 0.5) for i in many} | {(f"D{i}", s): (1, 0.5) for i in many for s in ("A", f"X{i}")}
    assert "Window" not in result._jdf.queryExecution().toString()


def test_recent_trades_across_days(spark):
    rows = [(f"S{i % 2}", day(2 + i // 9), None if i % 7 == 0 else f"T{i * 37 % 50:02}", i, "PENDING" if i % 5 == 0 else "SETTLED") for i in range(60)]
    trades = spark.createDataFrame(rows, "security_id string, feed_date date, trade_id string, id long, status string")
    keys = [(day(n), s) for n in range(1, 12) for s in ("S0", "S1", "S2")]
    for r in triage.recent_trades(trades, spark.createDataFrame(keys, "run_date date, security_id string")).collect():
        known = sorted((x for x in rows if x[0] == r.security_id and x[1] <= r.run_date), key=lambda x: (x[1], x[2] or "", x[3]), reverse=True)[:6]
        assert r.recent_trade_ids == [x[2] for x in known] and r.has_pending_trade == any(x[4] == "PENDING" for x in known)
