"""The classifier is called once a day, and only its valid answers count."""

from __future__ import annotations

import datetime
import os
import tempfile

from fundops.operators import triage

FLAGS = ["has_pending_trade", "price_missing", "price_stale", "price_outlier", "price_bad", "fx_missing"]


def inputs(spark):
    """Made-up breaks of three days."""
    days = [datetime.date(2026, 3, d) for d in (2, 3, 4)]
    breaks = [(f"B{i}", days[i % 3], "QUANTITY_MISMATCH", ["HIGH", "MEDIUM", "LOW"][i % 2]) for i in range(30)]
    context = [(b, d, "S", "name", "CAD", ["T1"], *[i % 4 == 0] * 1, *[False] * 5) for i, (b, d, *_) in enumerate(breaks)]
    kinds = ", ".join(f"{f} boolean" for f in FLAGS)
    return (
        spark.createDataFrame(context, f"break_id string, run_date date, security_id string, security_name string, currency string, recent_trade_ids array<string>, {kinds}"),
        spark.createDataFrame(breaks, "break_id string, run_date date, break_type string, severity string"),
    )


def test_one_call_a_day_and_valid_answers_only(spark):
    context, breaks = inputs(spark)
    calls = tempfile.mkdtemp(prefix="fundops-calls-")

    def classifier(batches):
        for x in batches:
            day = x["run_date"].iloc[0]
            assert (x["run_date"] == day).all()
            with open(os.path.join(calls, str(day)), "a") as f:
                f.write("".join(f"{b}\n" for b in x["break_id"]))
            answers = x[["break_id"]].assign(root_cause="UNKNOWN", owner_team="Custody", priority="P3", resolution_note=None)
            answers.loc[x["break_id"] == "B0", "owner_team"] = "Nobody"
            answers.loc[x["break_id"] == "B3", "break_id"] = "B1"  # a break of another day
            yield answers
            if day.day == 3:
                raise RuntimeError("made-up failure of one day's call")

    found = {r.break_id: r for r in triage.triage_model(context, breaks, classifier).collect()}
    asked = [line for name in os.listdir(calls) for line in open(os.path.join(calls, name)).read().split()]
    assert sorted(asked) == sorted(found) and len(os.listdir(calls)) == 3
    model = {b for b, r in found.items() if r["mode"] == "model"}
    assert model == {f"B{i}" for i in range(30) if i % 3 != 1} - {"B0", "B3"}
    assert found["B0"].owner_team == "Trade Settlement" and found["B6"].owner_team == "Custody"


def test_example_classifier_keeps_priority(spark):
    context, breaks = inputs(spark)
    found = {r.break_id: r for r in triage.triage_model(context, breaks, triage.signal_classifier).collect()}
    assert (found["B0"]["mode"], found["B0"].priority, found["B0"].root_cause) == ("model", "P1", "UNSETTLED_TRADE")
    assert found["B1"]["mode"] == "rule"


def test_price_flags_are_set_before_prices_are_joined(spark):
    day, before = datetime.date(2026, 3, 3), datetime.date(2026, 3, 2)
    # prices made up for the test: B moves by half and carries an old timestamp
    rows = [(before, "A", 10.0, before), (before, "B", 10.0, before), (day, "A", 10.0, day), (day, "B", 15.0, before)]
    price = spark.createDataFrame(rows, "feed_date date, security_id string, price double, price_timestamp date")
    flags = triage.price_flags(price, price.withColumnRenamed("price", "avg_price"))
    found = {(r.run_date, r.security_id): (r.price_stale, r.price_outlier, r.price_bad) for r in flags.collect()}
    assert found == {(d, s): (True,) * 3 if (d, s) == (day, "B") else (False,) * 3 for d, s, *_ in rows}
    assert "price_timestamp" not in flags._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
