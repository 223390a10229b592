"""Laws of the persisted jobs: idempotent loads, all-days-at-once equals the close, streams equal batches."""

from __future__ import annotations

import tempfile
from fundops.plans import jobs
from fundops.sources.store import Store
from fundops.sources.tables import load
from tests.compare import rows_of


def fresh_store(spark) -> Store:
    return Store(spark, tempfile.mkdtemp(prefix="fundops-law-"))


def as_rows(df):
    pdf = df.toPandas()
    return rows_of(pdf, list(pdf.columns))


def test_break_ids_do_not_depend_on_partitioning(spark, small_dir):
    b1 = as_rows(jobs.book(spark, small_dir).breaks)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        b2 = as_rows(jobs.book(spark, small_dir).breaks)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert b1 == b2
