"""NAV movement, corrected prices, weekend rows and the life of trades."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from fundops.operators.calendar import calendar_between
from fundops.plans import jobs
from fundops.plans.book import Book
from fundops.sources.tables import load

EFFECTS = ["price_effect", "fx_effect", "holdings_effect", "cash_effect", "fee_effect"]


def test_effects_add_up_to_the_change_of_nav(spark, medium_dir):
    moved = jobs.nav_movement_attribution(spark, medium_dir).toPandas()
    known = moved.dropna()
    assert len(known) > 50 and (known[EFFECTS].sum(axis=1) - known.nav_change).abs().max() <= 0.05
    assert all((known[c] != 0).any() for c in EFFECTS)
    b = jobs.book(spark, medium_dir)
    assert len(moved) == b.nav.join(b.calendar, F.col("cal_date") == F.col("nav_date")).where("prior_date IS NOT NULL").count()


def test_impact_of_corrected_prices_equals_two_valuations(spark, medium_dir):
    t = load(spark, medium_dir)
    day = t.price_redelivery.select("feed_date").first()[0]
    found = jobs.restatement_impact(spark, medium_dir).toPandas().set_index(["nav_date", "pool_id"]).sort_index()
    corrected = t.fact_price.where(F.col("feed_date") != F.lit(day)).unionByName(t.price_redelivery.select(*t.fact_price.columns))
    for tables, nav, price in ((t, "nav_cad", "unit_price"), (t.with_tables(fact_price=corrected), "restated_nav_cad", "restated_unit_price")):
        full = Book(tables).nav.where(F.col("nav_date") >= F.lit(day)).toPandas().set_index(["nav_date", "pool_id"]).sort_index()
        assert full.nav_cad.equals(found[nav].rename("nav_cad")) and full.unit_price.equals(found[price].rename("unit_price"))
    assert (found.nav_diff_cad.fillna(0) != 0).any() and found.holdings_changed.sum() > 0
    same = jobs.restatement_impact(spark, medium_dir, t.fact_price.where(F.col("feed_date") == F.lit(day)))
    assert same.where("nav_diff_cad <> 0 OR holdings_changed <> 0").count() == 0


@pytest.fixture(scope="module")
def weekend(spark):
    """A book on Friday the 6th, purchases on Saturday, Sunday and Monday; made up for the tests."""
    internal = spark.createDataFrame(
        [(1, date(2026, 3, 6), "P", "S", 100.0, 10.0), (2, date(2026, 3, 9), "P", "S", 220.0, 10.0), (3, date(2026, 3, 9), "P", "T", 5.0, 1.0)],
        "id long, feed_date date, pool_id string, security_id string, quantity double, cost_basis_local double")
    trades = [(9, date(2026, 3, 7), "a", "BUY", 100.0, 20.0), (2, date(2026, 3, 8), "b", "SELL", 50.0, 1.0), (1, date(2026, 3, 9), "c", "BUY", 50.0, 15.0)]
    trades = spark.createDataFrame([(*x, "SETTLED", "P", "S") for x in trades], "id long, feed_date date, trade_id string, side string, quantity double, price double, status string, pool_id string, security_id string")
    return internal, trades, calendar_between(spark, date(2026, 3, 6), date(2026, 3, 10))


def test_breaks_of_a_weekend_are_kept(spark, small_dir, tmp_path):
    t = load(spark, small_dir)
    for name in ("fact_position_internal", "fact_position_custodian", "fact_price", "fact_fx", "fact_trade", "fact_cash", "dim_security", "dim_pool"):
        df = spark.read.parquet(t.path(name))
        if "feed_date" in df.columns:
            df = df.withColumn("feed_date", F.when(F.col("feed_date") == "2026-03-06", F.lit("2026-03-07").cast("date")).otherwise(F.col("feed_date")))
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    found = jobs.position_reconciliation_run(spark, str(tmp_path))
    assert found.count() == jobs.book(spark, str(tmp_path)).breaks.count()
    assert found.where("run_date = '2026-03-07'").count() > 0
