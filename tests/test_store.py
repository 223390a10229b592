"""Days are replaced as a whole, text is exported untrimmed, and streams read files that come later."""

from __future__ import annotations

import datetime
import os
import shutil
import tempfile
from fundops.sources.store import Store
from fundops.sources.tables import load

DAY = datetime.date(2026, 3, 2)


def fresh(spark) -> Store:
    return Store(spark, tempfile.mkdtemp(prefix="fundops-store-"))


def test_unpublished_load_leaves_the_earlier_one(spark):
    st = fresh(spark)
    rows = lambda x: spark.createDataFrame([(x, DAY)], "x int, day date")
    st.replace_days("t", rows(1), "day")
    before = st.read_days("t", rows(1).schema, "day")
    st.write_days("t", rows(2), "day", "stopped")
    read = lambda df: [r.x for r in df.collect()]
    assert read(st.read_days("t", rows(1).schema, "day")) == [1]
    st.replace_days("t", rows(3), "day")
    assert read(st.read_days("t", rows(1).schema, "day")) == [3]
    assert read(before) == [1]


def test_rows_that_lie_by_day_are_written_by_their_tasks(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    rows = spark.range(0, 4, 1, 4).selectExpr("id", "DATE'2026-03-02' AS feed_date")
    store.write_days("landed", rows, "feed_date", "a", by_day=True)
    assert len(list((tmp_path / "landed").rglob("part-*.parquet"))) == 4
