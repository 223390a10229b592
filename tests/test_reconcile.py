"""Position matching, sizing, grading and numbering; cash controls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fundops.functions.numbering import number_within_groups
from fundops.functions.numeric import severity
from fundops.operators import reconcile

D = dt.date
DAY = D(2026, 3, 2)


def positions(spark, rows):
    return spark.createDataFrame(rows, "feed_date date, pool_id string, security_id string, quantity double")


def test_match_keeps_breaks_only_and_matches_null_keys(spark):
    internal = positions(spark, [
        (DAY, "P1", "A", 100.0), (DAY, "P1", "B", 100.01), (DAY, "P1", "C", 1000.01), (DAY, None, "D", 5.0),
        (DAY, "P1", "E", None), (DAY, "P1", "F", 10.0),
    ])
    custodian = positions(spark, [
        (DAY, "P1", "A", 100.0), (DAY, "P1", "B", 100.0), (DAY, "P1", "C", 1000.0), (DAY, None, "D", 5.0),
        (DAY, "P1", "E", 0.0), (DAY, "P2", "G", 3.0),
    ])
    got = {(r.pool_id, r.security_id, r.break_type) for r in reconcile.match_positions(internal, custodian).collect()}
    # 100.01 vs 100 breaks (the float difference exceeds 0.01); 1000.01 vs 1000 does not
    assert got == {("P1", "B", "QUANTITY_MISMATCH"), ("P1", "F", "MISSING_IN_CUSTODIAN"),
                   ("P2", "G", "MISSING_IN_INTERNAL")}


def test_repeated_keys_multiply(spark):
    internal = positions(spark, [(DAY, "P1", "A", 10.0), (DAY, "P1", "A", 20.0)])
    custodian = positions(spark, [(DAY, "P1", "A", 15.0), (DAY, "P1", "A", 10.0)])
    got = sorted((r.iq, r.cq) for r in reconcile.match_positions(internal, custodian).collect())
    assert got == [(10.0, 15.0), (20.0, 10.0), (20.0, 15.0)]


def test_severity_bounds(spark):
    df = spark.createDataFrame([(1_000_000.0,), (999_999.99,), (100_000.0,), (99_999.99,), (0.0,)], "x double")
    got = [r.s for r in df.select(severity(F.col("x"), 1_000_000.0, 100_000.0).alias("s")).collect()]
    assert got == ["HIGH", "MEDIUM", "MEDIUM", "LOW", "LOW"]


def test_numbering_is_dense_per_group_in_order(spark):
    rows = [(DAY, p, s) for p in ("P2", "P1", None) for s in ("B", "A", "C")] + [(D(2026, 3, 3), "P9", "Z")]
    df = spark.createDataFrame(rows, "run_date date, pool_id string, security_id string")
    out = number_within_groups(df, ["run_date"], "pool_id", [F.col("security_id")], out="seq")
    got = sorted((r.run_date, r.seq, r.pool_id, r.security_id) for r in out.collect())
    first_day = [(p, s) for d, _, p, s in got if d == DAY]
    assert first_day == [("P1", "A"), ("P1", "B"), ("P1", "C"), ("P2", "A"), ("P2", "B"), ("P2", "C"),
                         (None, "A"), (None, "B"), (None, "C")]
    assert [q for d, q, _, _ in got if d == D(2026, 3, 3)] == [1]


def test_break_ids_widen_past_four_digits(spark):
    df = spark.range(1, 10002).select(F.lit(DAY).alias("run_date"), F.lit("P1").alias("pool_id"),
                                      F.format_string("S%06d", "id").alias("security_id"),
                                      F.lit("MISSING_IN_CUSTODIAN").alias("break_type"),
                                      F.lit(1.0).alias("internal_qty"), F.lit(0.0).alias("custodian_qty"),
                                      F.lit(1.0).alias("qty_diff"), F.lit(1.0).alias("mv_impact_cad"),
                                      F.lit("LOW").alias("severity"))
    ids = {r.break_id for r in reconcile.register_breaks(df).collect()}
    assert "BRK202603020001" in ids and "BRK2026030210001" in ids and len(ids) == 10001


def test_cash_controls(spark):
    cash = spark.createDataFrame([
        (1, DAY, "P1", 0.0, 0.0, 0.0, -100.0, 1.0, -101.0),
        (2, D(2026, 3, 3), "P1", -101.0, 0.0, 0.0, 0.0, 1.0, -102.0),
        (3, D(2026, 3, 4), "P1", -50.0, 0.0, 0.0, 0.0, 1.0, -51.0),  # opening does not follow the prior close
        (4, D(2026, 3, 5), "P1", -51.0, 0.0, 0.0, 0.0, 1.0, None),  # NULL closing
    ], "id bigint, feed_date date, pool_id string, opening_cash double, subscriptions double, redemptions double, "
       "trade_settlement double, fees double, closing_cash double")
    trades = spark.createDataFrame([
        (DAY, "P1", "S1", "BUY", 10.0, 10.0, "SETTLED"), (DAY, "P1", "S1", "SELL", 5.0, 10.0, "PENDING"),
    ], "feed_date date, pool_id string, security_id string, side string, quantity double, price double, status string")
    sec = spark.createDataFrame([("S1", "CAD")], "security_id string, currency string")
    rates = spark.createDataFrame([(DAY, "CAD", 1.0, "default")], "rate_day date, currency string, rate double, origin string")
    out = {r.run_date: r for r in reconcile.cash_reconciliation(cash, trades, sec, rates).collect()}
    assert out[DAY].status == "OK" and out[DAY].settlement_diff == 0.0
    assert out[D(2026, 3, 3)].status == "OK"
    assert out[D(2026, 3, 4)].status == "BREAK" and out[D(2026, 3, 4)].continuity_diff == 52.0
    assert out[D(2026, 3, 5)].status == "BREAK"


def test_bucketed_ranking_equals_plain_window(spark):
    import random

    from pyspark.sql.window import Window

    from fundops.functions.numbering import descending_value_bucket

    rng = random.Random(7)
    rows = []
    for i in range(600):
        v = rng.choice([None, -5.0, 0.0, 0.5, 12.0, 12.0, rng.uniform(-100, 1e7)])
        rows.append((rng.choice(["P1", "P2", None]), f"C{i:04d}", v))
    df = spark.createDataFrame(rows, "pool_id string, client_id string, value double")
    order = [F.col("value").desc_nulls_last(), F.col("client_id")]
    split = df.withColumn("_b", descending_value_bucket(F.col("value")))
    got = number_within_groups(split, ["pool_id"], "_b", order, out="rank")
    plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("pool_id").orderBy(*order)))
    a = sorted((r.pool_id or "", r.client_id, r.rank) for r in got.collect())
    b = sorted((r.pool_id or "", r.client_id, r.rank) for r in plain.collect())
    assert a == b
