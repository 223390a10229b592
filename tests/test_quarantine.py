"""Quarantined feed and price rows agree with the quality checks and leave the clean rows whole."""

from __future__ import annotations

from pyspark.sql import functions as F

from fundops.operators import pricing, quality
from fundops.plans import jobs


def test_quarantine_counts_agree_with_checks(spark, small_dir):
    b = jobs.book(spark, small_dir)
    flags = quality.feed_quarantine_flags(b.feeds(), b.t.dim_security, b.t.dim_pool)
    missing = flags.where(F.array_contains("reasons", "missing_required")).groupBy("feed_date").count()
    unknown = flags.where(F.array_contains("reasons", "unknown_reference")).groupBy("feed_date").count()
    dq = {(r.run_date, r.check_name): r.records_failed for r in b.dq.collect()}
    for r in missing.collect():
        assert dq[(r.feed_date, "schema_validation")] == r["count"]
    for r in unknown.collect():
        assert dq[(r.feed_date, "referential_integrity")] == r["count"]


def test_price_exceptions_split_rows(spark, small_dir):
    t = jobs.load(spark, small_dir)
    flagged = pricing.price_exception_rows(t.fact_price, t.dim_security)
    total = t.fact_price.count()
    bad = flagged.where(F.size("reasons") > 0).count()
    assert 0 < bad < total
    assert flagged.count() == total
    stored = jobs.price_exception_rows(spark, small_dir)
    assert stored.count() == bad
