"""Report tables behind the daily workbook, the one-page report, the dashboard and the BI model.

All are small aggregates or ranked selections over the computed tables
(breaks, NAV, holdings, check results, trades). Per-day top-k uses a ranked
filter, which Spark limits inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundops import settings
from fundops.functions.numbering import descending_value_bucket, number_within_groups
from fundops.functions.numeric import exact_sum, round_half_away
from fundops.operators.quality import score_band


def _count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")


def break_counts_by_day(breaks: DataFrame) -> DataFrame:
    return breaks.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("breaks_total"),
        _count_where(F.col("severity") == "HIGH").alias("breaks_high"),
        _count_where(F.col("severity") == "MEDIUM").alias("breaks_medium"),
        _count_where(F.col("severity") == "LOW").alias("breaks_low"),
        _count_where(F.col("status") == "OPEN").alias("breaks_open"),
    )


def nav_totals_by_day(nav: DataFrame) -> DataFrame:
    return nav.groupBy("nav_date").agg(
        exact_sum(F.col("nav_cad")).alias("nav_sum"), F.count(F.lit(1)).alias("nav_rows")
    )


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


def daily_summary(calendar: DataFrame, scorecard: DataFrame, nav: DataFrame, breaks: DataFrame,
                  trades: DataFrame) -> DataFrame:
    trade_counts = trades.groupBy("feed_date").agg(
        F.count(F.lit(1)).alias("trades_total"),
        _count_where(F.col("status") == "FAILED").alias("trades_failed"),
        _count_where(F.col("status") == "PENDING").alias("trades_pending"),
    )
    c = calendar.select(F.col("cal_date").alias("run_date"))
    j = (
        c.join(scorecard.select("run_date", "overall_score"), "run_date", "left")
        .join(nav_totals_by_day(nav).withColumnRenamed("nav_date", "run_date"), "run_date", "left")
        .join(break_counts_by_day(breaks), "run_date", "left")
        .join(trade_counts.withColumnRenamed("feed_date", "run_date"), "run_date", "left")
    )
    return j.select(
        "run_date", F.col("overall_score").alias("dq_score"),
        F.coalesce(F.col("nav_sum"), F.lit(0.0)).alias("total_nav"),
        *[_zero(c) for c in ("breaks_high", "breaks_medium", "breaks_low", "trades_total", "trades_failed",
                             "trades_pending")],
    )


def run_status(days: DataFrame, scorecard: DataFrame, nav: DataFrame, breaks: DataFrame) -> DataFrame:
    """Status record per closed day: score, breaks, HIGH breaks and total NAV (0 without NAV)."""
    j = (
        days.join(scorecard.select(F.col("run_date").alias("date"), "overall_score"), "date", "left")
        .join(break_counts_by_day(breaks).withColumnRenamed("run_date", "date"), "date", "left")
        .join(nav_totals_by_day(nav).withColumnRenamed("nav_date", "date"), "date", "left")
    )
    return j.select(
        "date", F.col("overall_score").alias("dq_score"),
        F.coalesce(F.col("breaks_total"), F.lit(0)).cast("long").alias("breaks"),
        F.coalesce(F.col("breaks_high"), F.lit(0)).cast("long").alias("breaks_high"),
        F.coalesce(F.col("nav_sum"), F.lit(0.0)).alias("total_nav"),
    )


def run_totals(status: DataFrame) -> DataFrame:
    return status.agg(
        F.count(F.lit(1)).alias("days_run"),
        F.coalesce(F.sum("breaks"), F.lit(0)).cast("long").alias("total_breaks"),
        F.avg("dq_score").alias("mean_score"),
    )


def exception_report(breaks: DataFrame, triage: DataFrame) -> DataFrame:
    j = breaks.join(triage.select("break_id", "root_cause", "owner_team", "priority"), "break_id", "left")
    # rank within impact buckets, then offset, so a day's breaks are not sorted in one task
    j = j.withColumn("_bucket", descending_value_bucket(F.col("mv_impact_cad")))
    ranked = number_within_groups(
        j, ["run_date"], "_bucket", [F.col("mv_impact_cad").desc_nulls_last(), F.col("break_id")], out="rank_in_day"
    )
    return ranked.select(
        "run_date", "break_id", "pool_id", "security_id", "break_type", "qty_diff", "mv_impact_cad", "severity",
        "root_cause", "owner_team", "priority", "status", F.col("rank_in_day").cast("int"),
    )


def nav_report(nav: DataFrame, pools: DataFrame, pnl: DataFrame) -> DataFrame:
    j = nav.join(pools.select("pool_id", "pool_name"), "pool_id").join(
        pnl.select(F.col("pnl_date").alias("nav_date"), "pool_id", "daily_pnl_cad"), ["nav_date", "pool_id"], "left"
    )
    return j.select("nav_date", "pool_id", "pool_name", "nav_cad", "units_outstanding", "unit_price", "daily_pnl_cad")


def holdings_report(holdings: DataFrame, clients: DataFrame, pools: DataFrame) -> DataFrame:
    j = holdings.join(clients.select("client_id", "client_name"), "client_id").join(
        pools.select("pool_id", "pool_name"), "pool_id"
    )
    return j.select("holding_date", "client_id", "client_name", "pool_id", "pool_name", "units_held",
                    "holding_value_cad")


def trade_blotter(trades: DataFrame) -> DataFrame:
    return trades.select(
        "id", F.col("feed_date").alias("report_date"), "trade_id", "trade_date", "pool_id", "security_id", "side",
        "quantity", "price", "settlement_date", "status",
    )


def alert_level(value: Column) -> Column:
    v = F.upper(F.trim(value))
    return (
        F.when(v.isin(*settings.RED_VALUES), F.lit("red"))
        .when(v.isin(*settings.YELLOW_VALUES), F.lit("yellow"))
        .otherwise(F.lit("none"))
    )


def row_alert_level(breaks: DataFrame, cash_recon: DataFrame, trades: DataFrame) -> DataFrame:
    rows = (
        breaks.select(F.lit("break").alias("source"), F.col("break_id").alias("row_ref"), F.col("severity").alias("value"))
        .unionByName(cash_recon.select(F.lit("cash").alias("source"), F.col("cash_id").cast("string").alias("row_ref"),
                                       F.col("status").alias("value")))
        .unionByName(trades.select(F.lit("trade").alias("source"), F.col("id").cast("string").alias("row_ref"),
                                   F.col("status").alias("value")))
    )
    return rows.withColumn("alert_level", alert_level(F.col("value")))


def nav_trend(nav: DataFrame) -> DataFrame:
    return nav.groupBy("nav_date").agg((exact_sum(F.col("nav_cad")) / 1_000_000).alias("total_nav_millions"))


def top_breaks_daily(breaks: DataFrame, k: int = 5) -> DataFrame:
    w = Window.partitionBy("run_date").orderBy(F.col("mv_impact_cad").desc_nulls_last(), F.col("break_id"))
    return (
        breaks.withColumn("rank_in_day", F.row_number().over(w).cast("int"))
        .where(F.col("rank_in_day") <= k)
        .select("run_date", "rank_in_day", "break_id", "pool_id", "security_id", "break_type", "mv_impact_cad",
                "severity")
    )


def period_metrics(nav: DataFrame, scorecard: DataFrame, breaks: DataFrame) -> DataFrame:
    """Per day with NAV rows: score, total NAV (2 dp), breaks and HIGH breaks."""
    n = nav.groupBy(F.col("nav_date").alias("metric_date")).agg(
        round_half_away(exact_sum(F.col("nav_cad")), 2).alias("total_nav_cad")
    )
    j = n.join(scorecard.select(F.col("run_date").alias("metric_date"), F.col("overall_score").alias("dq_score")),
               "metric_date", "left").join(
        break_counts_by_day(breaks).withColumnRenamed("run_date", "metric_date"), "metric_date", "left")
    return j.select(
        "metric_date", "dq_score", "total_nav_cad",
        F.coalesce(F.col("breaks_total"), F.lit(0)).cast("long").alias("breaks_total"),
        F.coalesce(F.col("breaks_high"), F.lit(0)).cast("long").alias("breaks_high"),
    )


def weekly_rollup(metrics: DataFrame, calendar: DataFrame, week_end=None) -> DataFrame:
    """Metrics of the last five business days up to ``week_end`` (default: the last day) with their mean score."""
    end = F.lit(week_end).cast("date") if week_end is not None else calendar.agg(F.max("cal_date")).scalar()
    last5 = calendar.where(F.col("cal_date") <= end).orderBy(F.col("cal_date").desc()).limit(5)
    rows = metrics.join(F.broadcast(last5.select(F.col("cal_date").alias("metric_date"))), "metric_date", "left_semi")
    return rows.withColumn("week_mean_score", round_half_away(F.avg("dq_score").over(Window.partitionBy()), 1))


def monthly_rollup(metrics: DataFrame) -> DataFrame:
    m = metrics.withColumn("month", F.trunc("metric_date", "month").cast("date"))
    means = m.groupBy("month").agg(round_half_away(F.avg("dq_score"), 1).alias("month_mean_score"))
    return m.join(means, "month").select("metric_date", "dq_score", "total_nav_cad", "breaks_total", "breaks_high",
                                         "month", "month_mean_score")


def breaks_by_severity(breaks: DataFrame) -> DataFrame:
    spark = breaks.sparkSession
    levels = spark.createDataFrame([(s, i + 1) for i, s in enumerate(settings.SEVERITIES)], "severity string, sort_order int")
    counts = breaks.groupBy("severity").agg(F.count(F.lit(1)).alias("break_count"))
    return levels.join(counts, "severity", "left").select(
        "severity", "sort_order", F.coalesce(F.col("break_count"), F.lit(0)).cast("long").alias("break_count")
    )


def type_label(c: Column) -> Column:
    return F.initcap(F.lower(F.regexp_replace(c, "_", " ")))


def breaks_by_type(breaks: DataFrame) -> DataFrame:
    return breaks.groupBy("break_type").agg(F.count(F.lit(1)).alias("break_count")).select(
        "break_type", type_label(F.col("break_type")).alias("label"), "break_count"
    )


def dq_trend(dq: DataFrame) -> DataFrame:
    return dq.groupBy("run_date").agg((F.avg("pass_rate") * 100).alias("score_pct"))


def latest_date(df: DataFrame, col: str) -> Column:
    return df.agg(F.max(col)).scalar()


def nav_by_pool(nav: DataFrame, pools: DataFrame, as_of=None) -> DataFrame:
    d = F.lit(as_of).cast("date") if as_of is not None else latest_date(nav, "nav_date")
    return nav.where(F.col("nav_date") == d).join(pools.select("pool_id", "pool_name"), "pool_id").select(
        "pool_id", "pool_name", (F.col("nav_cad") / 1_000_000).alias("nav_millions")
    )


def client_totals(holdings: DataFrame, clients: DataFrame, as_of=None) -> DataFrame:
    d = F.lit(as_of).cast("date") if as_of is not None else latest_date(holdings, "holding_date")
    h = holdings.where(F.col("holding_date") == d).join(clients.select("client_id", "client_name"), "client_id")
    return h.groupBy("client_name").agg(exact_sum(F.col("holding_value_cad")).alias("total_value_cad"))


def largest_breaks(breaks: DataFrame, k: int = 8) -> DataFrame:
    return breaks.orderBy(F.col("mv_impact_cad").desc_nulls_last(), F.col("break_id")).limit(k)


def top_breaks_overall(largest: DataFrame, security: DataFrame, triage: DataFrame) -> DataFrame:
    """Rank the few ``largest`` breaks and describe each with its triage."""
    top = largest.withColumn(
        "overall_rank",
        F.row_number().over(Window.orderBy(F.col("mv_impact_cad").desc_nulls_last(), F.col("break_id"))).cast("int"),
    )
    j = top.join(security.select("security_id", F.col("name").alias("security_name")), "security_id", "left").join(
        triage.select("break_id", "root_cause", "owner_team"), "break_id", "left"
    )
    return j.select("overall_rank", "break_id", "run_date", "pool_id", "security_id", "security_name", "break_type",
                    "severity", "mv_impact_cad", "root_cause", "owner_team")


def kpi_snapshot(nav: DataFrame, scorecard: DataFrame, breaks: DataFrame) -> DataFrame:
    """Headline cards at the latest NAV date; raises when there is no NAV."""
    d = latest_date(nav, "nav_date")
    n = nav.where(F.col("nav_date") == d).agg(
        F.coalesce(exact_sum(F.col("nav_cad")), F.lit(0.0)).alias("total_nav"), F.count(F.lit(1)).alias("n_pools")
    )
    s = scorecard.where(F.col("run_date") == d).select(F.col("overall_score").alias("dq_score"))
    b = breaks.where(F.col("run_date") == d).agg(
        _count_where(F.col("status") == "OPEN").alias("open_breaks"),
        _count_where((F.col("status") == "OPEN") & (F.col("severity") == "HIGH")).alias("high_breaks"),
    )
    out = n.select(
        d.alias("as_of"), "total_nav", "n_pools", s.scalar().alias("dq_score"),
        b.select("open_breaks").scalar().alias("open_breaks"),
        b.select("high_breaks").scalar().alias("high_breaks"),
    )
    guard = F.when(F.col("as_of").isNull(), F.raise_error(F.lit("no NAV rows: run the valuation first")))
    return out.select(
        F.coalesce(guard.cast("date"), F.col("as_of")).alias("as_of"), "total_nav", "n_pools", "dq_score",
        "open_breaks", "high_breaks",
        score_band(F.col("dq_score")).alias("dq_label"),
        F.when(F.col("open_breaks") == 0, "Clear").otherwise("Review").alias("open_label"),
        F.when(F.col("high_breaks") == 0, "None").otherwise("Act today").alias("high_label"),
    )


def daily_narrative(kpi: DataFrame) -> DataFrame:
    """One plain-language sentence per headline snapshot."""
    score_txt = (
        F.when(F.col("dq_label") == "Healthy", F.lit("data quality is healthy"))
        .when(F.col("dq_label") == "Watch", F.lit("data quality needs watching"))
        .otherwise(F.lit("data quality is poor"))
    )
    breaks_txt = (
        F.when(F.col("open_breaks") == 0, F.lit("no position breaks are open"))
        .when(F.col("open_breaks") == 1, F.lit("1 position break is open"))
        .otherwise(F.concat(F.col("open_breaks").cast("string"), F.lit(" position breaks are open")))
    )
    high_txt = (
        F.when(F.col("high_breaks") == 0, F.lit(""))
        .when(F.col("high_breaks") == 1, F.lit(", 1 of them HIGH and to be worked today"))
        .otherwise(F.concat(F.lit(", "), F.col("high_breaks").cast("string"), F.lit(" of them HIGH and to be worked today")))
    )
    text = F.concat(
        F.lit("On "), F.date_format("as_of", "yyyy-MM-dd"), F.lit(", "), F.col("n_pools").cast("string"),
        F.lit(" pools held CAD "), F.format_number(F.col("total_nav") / 1_000_000, 1), F.lit(" million; "),
        score_txt, F.lit(" (score "), F.coalesce(F.format_number(F.col("dq_score"), 1), F.lit("n/a")), F.lit("), and "),
        breaks_txt, high_txt, F.lit("."),
    )
    return kpi.select("as_of", text.alias("narrative"))


def break_type_summary(breaks: DataFrame) -> DataFrame:
    t = F.trim(F.col("break_type"))
    per = breaks.where(t.isNotNull() & (t != "")).groupBy(t.alias("break_type")).agg(
        F.count(F.lit(1)).alias("break_count")
    )
    total = breaks.agg(F.count(F.lit(1)).alias("break_count")).select(F.lit("TOTAL").alias("break_type"), "break_count")
    return per.unionByName(total)


def bi_measures(calendar: DataFrame, pools: DataFrame, nav: DataFrame, dq: DataFrame, breaks: DataFrame,
                trades: DataFrame) -> DataFrame:
    """The BI model's measures per day and pool; each fact is aggregated to the slice before joining."""
    from fundops.operators.valuation import calendar_array

    days = calendar_array(calendar).scalar()
    grid = pools.select("pool_id", "asset_class", F.explode(days).alias("measure_date"))
    n = nav.groupBy(F.col("nav_date").alias("measure_date"), "pool_id").agg(exact_sum(F.col("nav_cad")).alias("total_nav"))
    q = dq.groupBy(F.col("run_date").alias("measure_date")).agg(
        (F.avg("pass_rate") * 100).alias("dq_score"), F.sum("records_failed").cast("long").alias("failed_records")
    )
    b = breaks.groupBy(F.col("run_date").alias("measure_date"), "pool_id").agg(
        _count_where(F.col("status") == "OPEN").alias("open_breaks"),
        _count_where(F.col("severity") == "HIGH").alias("high_breaks"),
        exact_sum(F.col("mv_impact_cad")).alias("mv_impact"),
    )
    t = trades.where(F.col("status") == "PENDING").groupBy(F.col("feed_date").alias("measure_date"), "pool_id").agg(
        F.count(F.lit(1)).alias("pending_trades")
    )
    j = (
        grid.join(n, ["measure_date", "pool_id"], "left")
        .join(F.broadcast(q), "measure_date", "left")
        .join(b, ["measure_date", "pool_id"], "left")
        .join(t, ["measure_date", "pool_id"], "left")
    )
    return j.select(
        "measure_date", "pool_id", "asset_class", "total_nav", "dq_score", "failed_records",
        F.coalesce(F.col("open_breaks"), F.lit(0)).cast("long").alias("open_breaks"),
        F.coalesce(F.col("high_breaks"), F.lit(0)).cast("long").alias("high_breaks"),
        "mv_impact",
        F.coalesce(F.col("pending_trades"), F.lit(0)).cast("long").alias("pending_trades"),
    )


def breaks_by_owner(breaks: DataFrame, triage: DataFrame) -> DataFrame:
    j = breaks.select("break_id").join(triage.select("break_id", "owner_team"), "break_id", "left")
    return j.groupBy("owner_team").agg(F.count(F.lit(1)).alias("break_count"))


def break_matrix(breaks: DataFrame) -> DataFrame:
    return breaks.groupBy("break_type").agg(
        _count_where(F.col("severity") == "HIGH").alias("high"),
        _count_where(F.col("severity") == "MEDIUM").alias("medium"),
        _count_where(F.col("severity") == "LOW").alias("low"),
    )


def open_break_trend(breaks: DataFrame) -> DataFrame:
    return breaks.groupBy("run_date").agg(_count_where(F.col("status") == "OPEN").alias("open_breaks"))


def unit_price_trend(nav: DataFrame, pools: DataFrame) -> DataFrame:
    return nav.join(pools.select("pool_id", "pool_name"), "pool_id").select("nav_date", "pool_id", "pool_name",
                                                                             "unit_price")


def escalations(calendar: DataFrame, status: DataFrame, dq: DataFrame) -> DataFrame:
    c = calendar.select(F.col("cal_date").alias("run_date"))
    s = status.select(F.col("date").alias("run_date"), "dq_score", "breaks_high", F.lit(True).alias("_has"))
    failing = dq.groupBy("run_date").agg(
        F.bool_or((F.col("severity") == "HIGH") & (F.col("records_failed") > 0)).alias("failing_high_check")
    )
    j = c.join(s, "run_date", "left").join(failing, "run_date", "left")
    st = F.when(F.coalesce(F.col("breaks_high") > 0, F.lit(False)), "ATTENTION").otherwise("OK")
    low = F.coalesce(F.col("dq_score") < 90, F.lit(False))
    fh = F.coalesce(F.col("failing_high_check"), F.lit(False))
    missing = F.col("_has").isNull()
    return j.select(
        "run_date", st.alias("status"), missing.alias("run_missing"), low.alias("low_score"),
        fh.alias("failing_high_check"), ((st == "ATTENTION") | missing | low | fh).alias("escalate"),
    )


def fx_gap_report(calendar: DataFrame, internal: DataFrame, security: DataFrame, rates: DataFrame,
                  fx: DataFrame, base: str = settings.BASE_CURRENCY) -> DataFrame:
    held = (
        internal.select("feed_date", "security_id")
        .join(security.select("security_id", "currency"), "security_id")
        .where(F.col("currency").isNotNull() & (F.col("currency") != base))
        .groupBy(F.col("feed_date").alias("rate_day"), "currency")
        .agg(F.count(F.lit(1)).alias("held_rows"))
        .join(calendar.select(F.col("cal_date").alias("rate_day")), "rate_day", "left_semi")
    )
    j = held.join(F.broadcast(rates), ["rate_day", "currency"], "left")
    quoted = (
        fx.where((F.col("to_ccy") == base) & F.col("rate").isNotNull())
        .select(F.col("feed_date").alias("q_day"), F.col("from_ccy").alias("currency"), F.lit(0).alias("kind"))
        .distinct()
    )
    marks = j.select(F.col("rate_day").alias("q_day"), "currency", F.lit(1).alias("kind"))
    w = Window.partitionBy("currency").orderBy("q_day", "kind").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        quoted.unionByName(marks)
        .withColumn("_last", F.max(F.when(F.col("kind") == 0, F.col("q_day"))).over(w))
        .where(F.col("kind") == 1)
        .select(F.col("q_day").alias("rate_day"), "currency", "_last")
    )
    j = j.join(last, ["rate_day", "currency"], "left")
    return j.select(
        "rate_day", "currency", "held_rows",
        F.coalesce(F.col("origin"), F.lit("assumed")).alias("origin"),
        F.coalesce(F.col("rate"), F.lit(1.0)).alias("rate"),
        F.datediff("rate_day", "_last").cast("int").alias("days_since_feed"),
    )


def distinct_held_securities_approx(internal: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates per day of distinct securities and distinct (pool, security) pairs."""
    pair = F.when(F.col("pool_id").isNotNull() & F.col("security_id").isNotNull(),
                  F.concat_ws("\u0001", "pool_id", "security_id"))
    return internal.groupBy("feed_date").agg(
        F.approx_count_distinct("security_id", rsd).cast("long").alias("securities_est"),
        F.approx_count_distinct(pair, rsd).cast("long").alias("holdings_est"),
    )


def break_impact_percentiles(breaks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of impact per day (Greenwald-Khanna sketch)."""
    q = F.percentile_approx("mv_impact_cad", [0.5, 0.9, 0.99], accuracy)
    return breaks.groupBy("run_date").agg(F.count(F.lit(1)).alias("n_breaks"), q.alias("_q")).select(
        "run_date", "n_breaks", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )
