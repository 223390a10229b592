"""CSV delivery folders: listing and scanning by header name."""

from __future__ import annotations

import csv
import datetime
import glob
import os
import tempfile

from pyspark.sql import functions as F

from fundops import settings
from fundops.sources import csv_feeds
from fundops.sources.store import Store
from fundops.sources.tables import load, register_views


def test_csv_folders_round_trip(spark, small_dir):
    t = load(spark, small_dir)
    root = tempfile.mkdtemp(prefix="fundops-feeds-")
    trades = t.fact_trade.where(F.col("feed_date") <= "2026-03-04")
    days = sorted({r.feed_date for r in trades.select("feed_date").distinct().collect()})
    for d in days:
        folder = os.path.join(root, d.strftime("%Y%m%d"))
        part = trades.where(F.col("feed_date") == F.lit(d)).drop("id", "feed_date").toPandas()
        os.makedirs(folder)
        part.to_csv(os.path.join(folder, "trades.csv"), index=False)
    listing = csv_feeds.list_deliveries(spark, root).collect()
    assert sorted(r.feed_date for r in listing) == days
    assert all(r.feed_name == "trades" and r.file_bytes > 0 for r in listing)
    back = csv_feeds.read_feed(spark, root, "fact_trade", t.fact_trade.schema)
    assert back.count() == trades.count()
    key = ["feed_date", "trade_id", "quantity", "status"]
    assert sorted(map(tuple, back.select(*key).collect()), key=str) == \
        sorted(map(tuple, trades.select(*key).collect()), key=str)


#: Made up for the tests: text that breaks careless CSV.
ODD_TEXT = ['say "hi", ok', "two\nlines", "return\rhere", "  padded ", "back\\slash\\", '"', "é,", "a\r\nb", "plain"]


def test_days_load_by_column_name_or_not_at_all(spark):
    root = tempfile.mkdtemp(prefix="fundops-feeds-")
    columns = {"fact_price": ["id", "security_id", "price"]}
    schemas = {t: spark.createDataFrame([], "id long, feed_date date, security_id string, price double").schema for t in settings.FEED_TABLES}

    def deliver(day: str, header: list[str], rows: list[list], but: str = "", last: list[str] | None = None) -> None:
        os.makedirs(os.path.join(root, day))
        for table, name in settings.FEED_NAMES.items():
            if table != but:
                with open(os.path.join(root, day, name + ".csv"), "w", encoding="utf-8", newline="") as file:
                    csv.writer(file, lineterminator="\n").writerows([last if last and table == "fact_cash" else header, *rows])

    deliver("20260302", columns["fact_price"], [[i, t, 1.5 * i] for i, t in enumerate(ODD_TEXT)])
    deliver("20260303", ["price", "id"], [["NaN", 1], ["", 2], ["0.1", 3], ["0.1", 4]])
    deliver("20260304", columns["fact_price"], [[1, "a", 1]], last=["id", "price", "unknown"])
    deliver("20260305", columns["fact_price"], [[1, "a", 1]], but="fact_fx")
    deliver("20260306", columns["fact_price"], [])
    store = Store(spark, tempfile.mkdtemp(prefix="fundops-store-"))
    for _ in range(2):
        report = csv_feeds.load_days(spark, root, store, schemas)
    found = {(r.feed_date.day, r.column_name): tuple(r)[3:] for r in report.where("table_name = 'fact_price'").collect()}
    n = len(ODD_TEXT)
    assert found[2, "security_id"] == (True, True, n, n, n)
    assert found[3, "security_id"] == (True, False, 4, 0, 0) and found[3, "price"] == (True, True, 4, 2, 1) and found[3, "id"] == (True, True, 4, 4, 4)
    assert found[4, "id"] == (False, True, 0, 0, 0) == found[5, "id"] and found[6, "id"] == (True, True, 0, 0, 0)
    landed = store.read_days("landed_fact_price", schemas["fact_price"], "feed_date").where(F.col("feed_date") == datetime.date(2026, 3, 2))
    assert {r.id: (r.security_id, r.price) for r in landed.collect()} == {i: (t, 1.5 * i) for i, t in enumerate(ODD_TEXT)}


def test_views_take_parameters(spark, small_dir):
    register_views(load(spark, small_dir), ["fact_trade"])
    n = spark.sql("SELECT count(*) AS n FROM fact_trade WHERE feed_date = :d", args={"d": "2026-03-02"}).first().n
    assert n == load(spark, small_dir).fact_trade.where("feed_date = '2026-03-02'").count()
