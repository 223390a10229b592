"""NAV fold, holdings, P&L, roll-forward and the generated cash ledger."""

from __future__ import annotations

import datetime as dt

from fundops.operators import valuation
from fundops.operators.calendar import calendar_between
from fundops.sources.tables import load

D = dt.date
D1, D2, D3 = D(2026, 3, 2), D(2026, 3, 3), D(2026, 3, 4)


def test_nav_charges_fee_on_prior_nav(spark):
    cal = calendar_between(spark, D1, D3)
    internal = spark.createDataFrame(
        [(D1, "P1", "S1", 100.0, 10.0), (D2, "P1", "S1", 100.0, 10.0), (D3, "P1", "S1", None, 10.0)],
        "feed_date date, pool_id string, security_id string, quantity double, cost_basis_local double")
    cash = spark.createDataFrame([(1, D1, "P1", 500.0), (2, D1, "P1", 1000.0)],
                                 "id bigint, feed_date date, pool_id string, closing_cash double")
    scrub = spark.createDataFrame([(D1, "S1", 20.0), (D2, "S1", 30.0)],
                                  "price_day date, security_id string, scrubbed_price double")
    sec = spark.createDataFrame([("S1", "USD")], "security_id string, currency string")
    rates = spark.createDataFrame([(D1, "USD", 1.5, "feed"), (D2, "USD", 1.5, "carried")],
                                  "rate_day date, currency string, rate double, origin string")
    pools = spark.createDataFrame([("P1", 365), ("P2", 0)], "pool_id string, mgmt_fee_bps int")
    alloc = spark.createDataFrame([("C1", "P1", 100.0), ("C2", "P1", 100.0)],
                                  "client_id string, pool_id string, units_held double")
    nav = valuation.pool_nav(internal, cash, scrub, sec, rates, pools, alloc, cal)
    got = {(r.nav_date, r.pool_id): r for r in nav.collect()}
    d1 = got[(D1, "P1")]
    # gross = last cash row 1000 + 100 x 20 x 1.5; fee base is the day's gross on the first day
    assert d1.gross_asset_value_cad == 4000.0 and d1.liabilities_cad == 0.4 and d1.nav_cad == 3999.6
    assert d1.units_outstanding == 200.0 and d1.unit_price == 19.998
    d2 = got[(D2, "P1")]
    # no cash row counts 0; the fee is on the prior day's NAV
    assert d2.gross_asset_value_cad == 4500.0 and d2.liabilities_cad == 0.4 and d2.nav_cad == 4499.6
    assert got[(D3, "P1")].nav_cad is None  # a NULL quantity makes the day's value NULL
    assert got[(D1, "P2")].nav_cad == 0.0 and got[(D1, "P2")].unit_price == 0.0

    hold = valuation.client_holdings(
        spark.createDataFrame([("C1", "P1", 100.0), ("C3", "PX", 5.0), ("C4", "P1", None)],
                              "client_id string, pool_id string, units_held double"), nav, cal)
    h = {(r.holding_date, r.client_id): r.holding_value_cad for r in hold.collect()}
    assert h[(D1, "C1")] == 1999.8 and h[(D1, "C3")] == 0.0 and h[(D1, "C4")] is None
    assert h[(D3, "C1")] is None

    pnl = {(r.pnl_date, r.pool_id): (r.prior_nav_cad, r.daily_pnl_cad) for r in valuation.daily_pnl(nav, cal).collect()}
    assert pnl[(D1, "P1")] == (None, 0.0) and pnl[(D2, "P1")] == (3999.6, 500.0)
