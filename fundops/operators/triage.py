"""Break triage: the context of each break, fixed rules, and a caller-supplied classifier."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType
from pyspark.sql.window import Window

from fundops import settings
from fundops.operators.calendar import prior_business_day

# One fixed note per root cause.
RESOLUTION_NOTES = {
    "DATA_ENTRY_ERROR": "Only the custodian shows this position. Data management compares the trade tickets with the book and enters what is absent.",
    "UNSETTLED_TRADE": "Open trades explain the difference. Trade settlement chases them; the break should close on settlement day.",
    "FX_MISMATCH": "The impact could not be converted for lack of a rate. Load the currency's rate, then size the break again.",
    "PRICING_ERROR": "The price behind this impact is flagged. Pricing checks it first, as the break may be smaller than it looks.",
    "TIMING_DIFFERENCE": "Both sides hold the security in different amounts. Compare with tomorrow's custodian file before changing anything.",
    "CORPORATE_ACTION": "The quantities differ by a ratio that an event would give. Custody looks up the event's terms and effective date.",
    "UNKNOWN": "None of the signals applies. Fund accounting traces the position back to the last day on which both sides agreed.",
}

CONTEXT_COLUMNS = [
    "break_id", "run_date", "security_id", "security_name", "currency", "recent_trade_ids", "has_pending_trade",
    "price_missing", "price_stale", "price_outlier", "price_bad", "fx_missing",
]


def recent_trades(trades: DataFrame, keys: DataFrame, depth: int = settings.RECENT_TRADE_DEPTH) -> DataFrame:
    """For each (run_date, security_id) in ``keys``: the ``depth`` latest trades with feed_date <= run_date.

    Works on trades alone first: each security and day keeps its ``depth`` latest trades,
    which Spark limits inside each task before the shuffle, so a much traded security
    brings no more rows than its days allow. A sliding window over the rest gives, at each
    day's last trade, the most recent trades of that moment. Those per-day snapshots are
    then carried forward onto the requested keys with a last-non-NULL window over the
    union, an as-of join that never pairs every break with every earlier trade.
    """
    t = trades.where(F.col("security_id").isNotNull()).select("security_id", "feed_date", "trade_id", "id", "status")
    latest = Window.partitionBy("security_id", "feed_date").orderBy(
        F.col("trade_id").desc_nulls_last(), F.col("id").desc()
    )
    t = t.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") <= depth)
    w = Window.partitionBy("security_id").orderBy("feed_date", F.col("_rn").desc()).rowsBetween(-(depth - 1), 0)
    t = t.withColumn("_recent", F.collect_list(F.struct("trade_id", "status")).over(w))
    snaps = t.where(F.col("_rn") == 1).select(
        "security_id", F.col("feed_date").alias("d"), F.lit(0).alias("kind"), "_recent"
    )
    asks = keys.select(
        "security_id", F.col("run_date").alias("d"), F.lit(1).alias("kind"),
        F.lit(None).cast(snaps.schema["_recent"].dataType).alias("_recent"),
    )
    wf = Window.partitionBy("security_id").orderBy("d", "kind").rowsBetween(Window.unboundedPreceding, 0)
    filled = (
        snaps.unionByName(asks)
        .withColumn("_asof", F.last("_recent", ignorenulls=True).over(wf))
        .where(F.col("kind") == 1)
    )
    recent = F.coalesce(F.col("_asof"), F.array().cast(snaps.schema["_recent"].dataType))
    return filled.select(
        F.col("d").alias("run_date"),
        "security_id",
        F.reverse(F.transform(recent, lambda x: x["trade_id"])).alias("recent_trade_ids"),
        F.exists(recent, lambda x: x["status"] == "PENDING").alias("has_pending_trade"),
    )


def price_flags(price: DataFrame, daily: DataFrame, move: float = settings.OUTLIER_MOVE) -> DataFrame:
    """Per feed_date and security: stale, outlier (vs the prior day's daily price) and bad flags."""
    prev = daily.select(F.col("feed_date").alias("_pday"), F.col("security_id").alias("_psec"), F.col("avg_price").alias("_pp"))
    stale = F.coalesce(F.to_date("price_timestamp") < F.col("feed_date"), F.lit(False))
    # the flag is set before the join, which then moves no timestamps
    p = price.where(F.col("security_id").isNotNull()).select(
        "feed_date", "security_id", "price", stale.alias("_stale"), prior_business_day(F.col("feed_date")).alias("_prev"))
    p = p.join(prev, (F.col("_prev") == F.col("_pday")) & (F.col("security_id") == F.col("_psec")), "left")
    outlier = F.coalesce(
        (F.col("price") > 0) & (F.abs(F.col("price") / F.col("_pp") - 1) > F.lit(move)), F.lit(False)
    )
    nonpos = F.coalesce(F.col("price") <= 0, F.lit(False))
    return p.groupBy("feed_date", "security_id").agg(
        F.bool_or("_stale").alias("price_stale"),
        F.bool_or(outlier).alias("price_outlier"),
        F.bool_or(nonpos).alias("_nonpos"),
    ).select(
        F.col("feed_date").alias("run_date"), "security_id", "price_stale", "price_outlier",
        (F.col("price_stale") | F.col("price_outlier") | F.col("_nonpos")).alias("price_bad"),
        F.lit(True).alias("_priced"),
    )


def break_context(
    breaks: DataFrame,
    trades: DataFrame,
    price: DataFrame,
    daily: DataFrame,
    fx: DataFrame,
    security: DataFrame,
    base: str = settings.BASE_CURRENCY,
    unknown_currency: str = settings.UNKNOWN_SECURITY_CURRENCY,
) -> DataFrame:
    """Per break: security name and currency, latest trades, and the day's price and FX warning signs."""
    sec = security.select(
        "security_id", F.col("name").alias("_name"), F.col("currency").alias("_ccy"), F.lit(True).alias("_known")
    )
    b = breaks.select("break_id", "run_date", "security_id").join(sec, "security_id", "left")
    b = b.withColumn("security_name", F.when(F.col("_known"), F.col("_name")).otherwise(F.col("security_id")))
    b = b.withColumn("currency", F.when(F.col("_known"), F.col("_ccy")).otherwise(F.lit(unknown_currency)))
    keys = breaks.where(F.col("security_id").isNotNull()).select("run_date", "security_id").distinct()
    b = b.join(recent_trades(trades, keys), ["run_date", "security_id"], "left")
    b = b.join(price_flags(price, daily), ["run_date", "security_id"], "left")
    quoted = fx.where(F.col("from_ccy").isNotNull()).select(
        F.col("feed_date").alias("run_date"), F.col("from_ccy").alias("currency")
    ).distinct().withColumn("_quoted", F.lit(True))
    b = b.join(F.broadcast(quoted), ["run_date", "currency"], "left")
    fx_missing = F.coalesce(F.col("currency") != base, F.lit(True)) & F.col("_quoted").isNull()
    return b.select(
        "break_id", "run_date", "security_id", "security_name", "currency",
        F.coalesce(F.col("recent_trade_ids"), F.array().cast("array<string>")).alias("recent_trade_ids"),
        F.coalesce(F.col("has_pending_trade"), F.lit(False)).alias("has_pending_trade"),
        F.col("_priced").isNull().alias("price_missing"),
        F.coalesce(F.col("price_stale"), F.lit(False)).alias("price_stale"),
        F.coalesce(F.col("price_outlier"), F.lit(False)).alias("price_outlier"),
        F.coalesce(F.col("price_bad"), F.lit(False)).alias("price_bad"),
        fx_missing.alias("fx_missing"),
    )


def triage_rules(context: DataFrame, breaks: DataFrame) -> DataFrame:
    """First matching rule gives root cause and owner team; priority follows severity."""
    j = context.join(breaks.select("break_id", "break_type", "severity"), "break_id")
    rules = [
        (F.col("break_type") == "MISSING_IN_INTERNAL", "DATA_ENTRY_ERROR", "Data Management"),
        (F.col("has_pending_trade"), "UNSETTLED_TRADE", "Trade Settlement"),
        (F.col("fx_missing"), "FX_MISMATCH", "Pricing"),
        (F.col("price_missing") | F.col("price_bad"), "PRICING_ERROR", "Pricing"),
        (F.col("break_type") == "MISSING_IN_CUSTODIAN", "TIMING_DIFFERENCE", "Custody"),
        (F.col("break_type") == "QUANTITY_MISMATCH", "TIMING_DIFFERENCE", "Fund Accounting"),
    ]
    cause = F.lit("UNKNOWN")
    team = F.lit("Fund Accounting")
    for cond, c, t in reversed(rules):
        cause = F.when(F.coalesce(cond, F.lit(False)), F.lit(c)).otherwise(cause)
        team = F.when(F.coalesce(cond, F.lit(False)), F.lit(t)).otherwise(team)
    priority = F.when(F.col("severity") == "HIGH", "P1").when(F.col("severity") == "MEDIUM", "P2").otherwise("P3")
    notes = F.create_map(*[x for k, v in RESOLUTION_NOTES.items() for x in (F.lit(k), F.lit(v))])
    return j.select(
        "break_id", "run_date", cause.alias("root_cause"), team.alias("owner_team"), priority.alias("priority"),
    ).withColumn("resolution_note", F.element_at(notes, F.col("root_cause"))).withColumn("mode", F.lit("rule"))


ANSWER_SCHEMA = StructType([
    StructField("break_id", StringType()),
    StructField("root_cause", StringType()),
    StructField("owner_team", StringType()),
    StructField("priority", StringType()),
    StructField("resolution_note", StringType()),
])

#: Takes the contexts and severities of one day's breaks in batches of
#: bounded size, and yields answers with the columns of ANSWER_SCHEMA.
Classifier = Callable[[Iterator[pd.DataFrame]], Iterable[pd.DataFrame]]


def triage_model(context: DataFrame, breaks: DataFrame, classifier: Classifier) -> DataFrame:
    """Classify breaks with ``classifier``; keep valid answers, fall back to the rules per break.

    The classifier is called once for each run_date. If a call fails, all answers of its
    day are discarded. Answers are stored before they are used, so that each break is
    classified once; they are validated against the code lists and must name a break of
    the same day.
    """
    ctx = context.withColumn("recent_trade_ids", F.array_join("recent_trade_ids", ","))
    ctx = ctx.join(breaks.select("break_id", "severity"), "break_id", "left")
    out_schema = StructType(
        [StructField("run_date", ctx.schema["run_date"].dataType), StructField("call_failed", BooleanType())]
        + list(ANSWER_SCHEMA.fields)
    )
    names = [f.name for f in ANSWER_SCHEMA.fields]

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next(batches)
        day = first["run_date"].iloc[0]
        try:
            for answers in classifier(chain([first], batches)):
                answers = pd.DataFrame(answers, columns=names)
                yield answers.assign(run_date=day, call_failed=False)[["run_date", "call_failed", *names]]
        except Exception:
            yield pd.DataFrame([[day, True, *[None] * len(names)]], columns=["run_date", "call_failed", *names])

    # ship this module's code with the task, so workers need not have the package installed
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    answers = ctx.groupBy("run_date").applyInPandas(call, out_schema).checkpoint()
    failed_days = answers.groupBy("run_date").agg(F.bool_or("call_failed").alias("_day_failed"))
    raw = answers.join(context.select("run_date", "break_id"), ["run_date", "break_id"], "left_semi")
    valid = (
        F.col("root_cause").isin(*settings.ROOT_CAUSES)
        & F.col("owner_team").isin(*settings.OWNER_TEAMS)
        & F.col("priority").isin(*settings.PRIORITIES)
    )
    kept = (
        raw.where(F.coalesce(valid, F.lit(False)))
        .join(failed_days.where(~F.col("_day_failed")), "run_date", "left_semi")
        .groupBy("break_id")
        .agg(F.first(F.struct("root_cause", "owner_team", "priority", "resolution_note"), ignorenulls=True).alias("a"))
    )
    rules = triage_rules(context, breaks)
    j = rules.join(kept, "break_id", "left")
    use = F.col("a").isNotNull()
    return j.select(
        "break_id",
        F.when(use, F.col("a.root_cause")).otherwise(F.col("root_cause")).alias("root_cause"),
        F.when(use, F.col("a.owner_team")).otherwise(F.col("owner_team")).alias("owner_team"),
        F.when(use, F.col("a.priority")).otherwise(F.col("priority")).alias("priority"),
        F.when(use, F.coalesce(F.col("a.resolution_note"), F.col("resolution_note"))).otherwise(
            F.col("resolution_note")).alias("resolution_note"),
        F.when(use, F.lit("model")).otherwise(F.lit("rule")).alias("mode"),
    )


def signal_classifier(days: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A small example classifier over the context flags.

    It answers only when the signals are unambiguous and abstains otherwise (those breaks
    keep the rule result); the priority follows the break's severity. Swap in any callable
    with the same input and output to use a trained or hosted model.
    """
    for x in days:
        flag = lambda name: x[name].fillna(False).astype(bool)
        pending, no_rate = flag("has_pending_trade"), flag("fx_missing") & ~flag("price_missing")
        cause = pd.Series("PRICING_ERROR", index=x.index).mask(no_rate, "FX_MISMATCH").mask(pending, "UNSETTLED_TRADE")
        clear = pending | no_rate | flag("price_stale") | flag("price_outlier")
        found = pd.DataFrame({"break_id": x["break_id"], "root_cause": cause, "owner_team": "Pricing"})
        found["priority"] = x["severity"].map({"HIGH": "P1", "MEDIUM": "P2"}).fillna("P3")
        found.loc[pending, "owner_team"] = "Trade Settlement"
        yield found.assign(resolution_note=cause.map(RESOLUTION_NOTES))[clear]
