"""Daily data-quality checks, their scorecard and latest-day quality lists.

Every check is a grouped aggregate by feed_date over one or two feeds, so all
days are checked in one plan; a small grid of (day, check) makes sure that a
day without data still gets its seven rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundops import settings
from fundops.functions.numeric import round_half_away
from fundops.operators.calendar import prior_business_day

RESULT_COLUMNS = ["run_date", "check_name", "severity", "records_checked", "records_failed", "pass_rate", "detail"]


def _any_null(cols: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def required_field_failures(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and day: rows and rows with a NULL required column."""
    parts = []
    for order, (table, cols) in enumerate(settings.REQUIRED_COLUMNS.items()):
        parts.append(
            feeds[table]
            .groupBy("feed_date")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(_any_null(cols)).alias("bad"))
            .select("feed_date", F.lit(order).alias("ord"), F.lit(table).alias("feed"), "n", "bad")
        )
    return reduce(DataFrame.unionByName, parts)


def check_schema_validation(feeds: dict[str, DataFrame]) -> DataFrame:
    per = required_field_failures(feeds)
    msgs = F.transform(
        F.array_sort(F.filter(F.collect_list(F.struct("ord", "feed", "bad")), lambda x: x["bad"] > 0)),
        lambda x: F.concat(x["feed"], F.lit(": "), x["bad"].cast("string"), F.lit(" rows with a missing required field")),
    )
    return per.groupBy("feed_date").agg(
        F.sum("n").alias("checked"),
        F.sum("bad").alias("failed"),
        F.array_join(msgs, "; ").alias("detail"),
    ).select(F.col("feed_date").alias("run_date"), F.lit("schema_validation").alias("check_name"),
             "checked", "failed", F.when(F.col("detail") != "", F.col("detail")).alias("detail"))


def check_price_completeness(price: DataFrame, internal: DataFrame, shown: int = 5) -> DataFrame:
    held = internal.where(F.col("security_id").isNotNull()).select("feed_date", "security_id").distinct()
    priced = price.select("feed_date", "security_id").distinct()
    missing = held.join(priced, ["feed_date", "security_id"], "left_anti")
    # first ids per day: a ranked filter, which Spark limits per task before the shuffle
    first = (
        missing.withColumn("_rn", F.row_number().over(Window.partitionBy("feed_date").orderBy("security_id")))
        .where(F.col("_rn") <= shown)
        .groupBy("feed_date")
        .agg(F.array_sort(F.collect_list("security_id")).alias("first_ids"))
    )
    counts = held.groupBy("feed_date").agg(F.count(F.lit(1)).alias("checked")).join(
        missing.groupBy("feed_date").agg(F.count(F.lit(1)).alias("failed")), "feed_date", "left"
    )
    j = counts.join(first, "feed_date", "left")
    failed = F.coalesce(F.col("failed"), F.lit(0))
    detail = F.when(
        failed > 0,
        F.concat(
            failed.cast("string"), F.lit(" held securities without a price: "),
            F.array_join(F.col("first_ids"), ", "), F.when(failed > shown, F.lit("...")).otherwise(F.lit("")),
        ),
    )
    return j.select(F.col("feed_date").alias("run_date"), F.lit("price_completeness").alias("check_name"),
                    "checked", failed.alias("failed"), detail.alias("detail"))


def check_price_staleness(price: DataFrame) -> DataFrame:
    agg = price.groupBy("feed_date").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.to_date("price_timestamp") < F.col("feed_date")).alias("failed"),
    )
    detail = F.when(F.col("failed") > 0, F.concat(F.col("failed").cast("string"),
                                                  F.lit(" prices with a timestamp before the day")))
    return agg.select(F.col("feed_date").alias("run_date"), F.lit("price_staleness").alias("check_name"),
                      "checked", "failed", detail.alias("detail"))


def prior_day_last_price(price: DataFrame) -> DataFrame:
    """Highest-id price per (day, security), keyed for a join on the next business day."""
    return (
        price.where(F.col("security_id").isNotNull())
        .groupBy("feed_date", "security_id")
        .agg(F.max_by("price", "id").alias("prior_price"))
        .select(F.col("feed_date").alias("prior_day"), F.col("security_id").alias("prior_sec"), "prior_price")
    )


def check_price_outlier(price: DataFrame, move: float = settings.OUTLIER_MOVE) -> DataFrame:
    p = price.withColumn("_prev", prior_business_day(F.col("feed_date")))
    p = p.join(
        prior_day_last_price(price),
        (F.col("_prev") == F.col("prior_day")) & (F.col("security_id") == F.col("prior_sec")),
        "left",
    )
    nonpos = F.col("price").isNull() | (F.col("price") <= 0)
    moved = ~nonpos & (F.col("prior_price") > 0) & (F.abs(F.col("price") / F.col("prior_price") - 1) > F.lit(move))
    agg = p.groupBy("feed_date").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(nonpos).alias("nonpos"),
        F.count_if(F.coalesce(moved, F.lit(False))).alias("moved"),
    )
    detail = F.when(
        F.col("nonpos") + F.col("moved") > 0,
        F.format_string(f"%d non-positive or missing, %d moved more than {move * 100:g}%% from the prior day",
                        F.col("nonpos"), F.col("moved")),
    )
    return agg.select(F.col("feed_date").alias("run_date"), F.lit("price_outlier").alias("check_name"),
                      "checked", (F.col("nonpos") + F.col("moved")).alias("failed"), detail.alias("detail"))


def check_price_duplicate(price: DataFrame) -> DataFrame:
    keys = price.groupBy("feed_date", "security_id", "price_date").agg(F.count(F.lit(1)).alias("n"))
    agg = keys.groupBy("feed_date").agg(F.sum("n").alias("checked"), (F.sum("n") - F.count(F.lit(1))).alias("failed"))
    detail = F.when(F.col("failed") > 0, F.concat(F.col("failed").cast("string"), F.lit(" repeated price rows")))
    return agg.select(F.col("feed_date").alias("run_date"), F.lit("price_duplicate").alias("check_name"),
                      "checked", "failed", detail.alias("detail"))


def unknown_reference_flags(positions: DataFrame, security: DataFrame, pool: DataFrame) -> DataFrame:
    """Position rows with ``unknown_ref``: a non-NULL security or pool id missing from the masters."""
    sec = security.select("security_id", F.lit(True).alias("_sec_known")).distinct()
    pl = pool.select("pool_id", F.lit(True).alias("_pool_known")).distinct()
    j = positions.join(sec, "security_id", "left").join(pl, "pool_id", "left")
    bad = (F.col("security_id").isNotNull() & F.col("_sec_known").isNull()) | (
        F.col("pool_id").isNotNull() & F.col("_pool_known").isNull()
    )
    return j.withColumn("unknown_ref", bad).drop("_sec_known", "_pool_known")


def check_referential_integrity(internal: DataFrame, custodian: DataFrame, security: DataFrame, pool: DataFrame) -> DataFrame:
    pos = internal.select("feed_date", "pool_id", "security_id").unionByName(
        custodian.select("feed_date", "pool_id", "security_id")
    )
    agg = unknown_reference_flags(pos, security, pool).groupBy("feed_date").agg(
        F.count(F.lit(1)).alias("checked"), F.count_if("unknown_ref").alias("failed")
    )
    detail = F.when(F.col("failed") > 0, F.concat(F.col("failed").cast("string"),
                                                  F.lit(" position rows name an unknown security or pool")))
    return agg.select(F.col("feed_date").alias("run_date"), F.lit("referential_integrity").alias("check_name"),
                      "checked", "failed", detail.alias("detail"))


def check_fx_completeness(internal: DataFrame, security: DataFrame, fx: DataFrame,
                          base: str = settings.BASE_CURRENCY) -> DataFrame:
    needed = (
        internal.select("feed_date", "security_id")
        .join(security.select("security_id", "currency"), "security_id")
        .where(F.col("currency") != base)
        .select("feed_date", "currency")
        .distinct()
    )
    have = fx.select("feed_date", F.col("from_ccy").alias("currency")).distinct()
    needed = needed.join(have.withColumn("_have", F.lit(True)), ["feed_date", "currency"], "left")
    agg = needed.groupBy("feed_date").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("_have").isNull()).alias("failed"),
        F.array_sort(F.collect_list(F.when(F.col("_have").isNull(), F.col("currency")))).alias("missing"),
    )
    detail = F.when(F.col("failed") > 0, F.concat(F.lit("no rate for "), F.array_join("missing", ", ")))
    return agg.select(F.col("feed_date").alias("run_date"), F.lit("fx_completeness").alias("check_name"),
                      "checked", "failed", detail.alias("detail"))


CLEAN_DETAIL = {
    "schema_validation": "all required fields present",
    "price_completeness": "every held security has a price",
    "price_staleness": "no stale prices",
    "price_outlier": "no non-positive prices or outsized moves",
    "price_duplicate": "no repeated price rows",
    "referential_integrity": "all positions name known securities and pools",
    "fx_completeness": "every held currency has a rate",
}


def check_grid(calendar: DataFrame) -> DataFrame:
    """One row per business day and check, with severity and report order."""
    checks = F.array(*[
        F.struct(F.lit(i + 1).alias("check_order"), F.lit(n).alias("check_name"), F.lit(s).alias("severity"))
        for i, (n, s) in enumerate(settings.DQ_CHECKS)
    ])
    return calendar.select(F.col("cal_date").alias("run_date"), F.inline(checks))


def dq_check_results(feeds: dict[str, DataFrame], security: DataFrame, pool: DataFrame, calendar: DataFrame,
                     with_order: bool = False) -> DataFrame:
    """Seven result rows per business day (dq_result layout)."""
    parts = [
        check_schema_validation(feeds),
        check_price_completeness(feeds["fact_price"], feeds["fact_position_internal"]),
        check_price_staleness(feeds["fact_price"]),
        check_price_outlier(feeds["fact_price"]),
        check_price_duplicate(feeds["fact_price"]),
        check_referential_integrity(feeds["fact_position_internal"], feeds["fact_position_custodian"], security, pool),
        check_fx_completeness(feeds["fact_position_internal"], security, feeds["fact_fx"]),
    ]
    results = reduce(DataFrame.unionByName, parts)
    j = check_grid(calendar).join(results, ["run_date", "check_name"], "left")
    checked = F.coalesce(F.col("checked"), F.lit(0)).cast("long")
    failed = F.coalesce(F.col("failed"), F.lit(0)).cast("long")
    rate = F.when(checked > 0, round_half_away(F.lit(1.0) - failed / checked, 4)).otherwise(F.lit(1.0))
    clean = F.create_map(*[x for k, v in CLEAN_DETAIL.items() for x in (F.lit(k), F.lit(v))])
    detail = F.coalesce(F.col("detail"), F.element_at(clean, F.col("check_name")))
    cols = [
        "run_date", "check_name", "severity", checked.alias("records_checked"), failed.alias("records_failed"),
        rate.alias("pass_rate"), detail.alias("detail"),
    ]
    if with_order:
        cols.insert(1, F.col("check_order").cast("int").alias("check_order"))
    return j.select(*cols)


def dq_scorecard(dq: DataFrame) -> DataFrame:
    """One row per day: mean pass rate x 100 (1 dp), failed records, failing checks and band."""
    agg = dq.groupBy("run_date").agg(
        round_half_away(F.avg("pass_rate") * 100, 1).alias("overall_score"),
        F.sum("records_failed").cast("long").alias("failed_records"),
        F.count_if(F.col("records_failed") > 0).cast("int").alias("checks_failing"),
    )
    return agg.withColumn("band", score_band(F.col("overall_score")))


def score_band(score: Column) -> Column:
    return (
        F.when(score >= settings.SCORE_HEALTHY, F.lit("Healthy"))
        .when(score >= settings.SCORE_WATCH, F.lit("Watch"))
        .otherwise(F.lit("Poor"))
    )


def unpriced_holdings(internal: DataFrame, price: DataFrame) -> DataFrame:
    """Distinct (security, pool) held on the latest book day with no price row that day."""
    d = internal.agg(F.max("feed_date")).scalar()
    held = internal.where(F.col("feed_date") == d).select("security_id", "pool_id")
    priced = price.where(F.col("feed_date") == d).select("security_id").distinct()
    return held.join(priced, "security_id", "left_anti").distinct()


def duplicate_prices(price: DataFrame) -> DataFrame:
    """Price keys delivered more than once on the latest price day (NULLs grouped together)."""
    d = price.agg(F.max("feed_date")).scalar()
    return (
        price.where(F.col("feed_date") == d)
        .groupBy("feed_date", "security_id", "price_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def feed_quarantine_flags(feeds: dict[str, DataFrame], security: DataFrame, pool: DataFrame) -> DataFrame:
    """Every feed row that fails, with its reasons: missing_required, unknown_reference."""
    out = []
    for table, cols in settings.REQUIRED_COLUMNS.items():
        df = feeds[table]
        if table in ("fact_position_internal", "fact_position_custodian"):
            df = unknown_reference_flags(df, security, pool)
            unknown = F.col("unknown_ref")
        else:
            unknown = F.lit(False)
        reasons = F.filter(
            F.array(F.when(_any_null(cols), F.lit("missing_required")), F.when(unknown, F.lit("unknown_reference"))),
            lambda x: x.isNotNull(),
        )
        out.append(df.select(F.lit(table).alias("feed"), "id", "feed_date", reasons.alias("reasons")))
    return reduce(DataFrame.unionByName, out).where(F.size("reasons") > 0)
