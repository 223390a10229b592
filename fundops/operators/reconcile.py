"""Book-versus-custodian reconciliation, cash controls and trade audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundops import settings
from fundops.functions.dates import add_business_days
from fundops.functions.numbering import number_within_groups
from fundops.functions.numeric import exact_sum, round_half_away, severity, strict_sum
from fundops.operators.calendar import prior_business_day
from fundops.operators.pricing import attach_rate

#: Leading characters of a security id that split a pool's breaks for numbering; they keep the ids' order.
ID_PREFIX = 9

TRIAGE_FIELDS = ("ai_root_cause", "ai_resolution_note", "ai_owner_team", "ai_priority")


def match_positions(internal: DataFrame, custodian: DataFrame, tol: float = settings.QTY_TOLERANCE) -> DataFrame:
    """Full outer match of book and custodian rows per feed_date on (pool_id, security_id).

    NULL keys match each other and repeated keys multiply. Keeps only breaks:
    one-sided rows, and two-sided rows whose quantities (NULL as 0) differ by
    more than ``tol``. Both sides are shuffled once on the three keys, which
    spreads a large pool over its many securities.
    """
    i = internal.select(
        F.col("feed_date").alias("i_date"), F.col("pool_id").alias("i_pool"),
        F.col("security_id").alias("i_sec"), F.col("quantity").alias("iq"), F.lit(True).alias("i_here"),
    )
    c = custodian.select(
        F.col("feed_date").alias("c_date"), F.col("pool_id").alias("c_pool"),
        F.col("security_id").alias("c_sec"), F.col("quantity").alias("cq"), F.lit(True).alias("c_here"),
    )
    j = i.join(
        c,
        (F.col("i_date") == F.col("c_date"))
        & F.col("i_pool").eqNullSafe(F.col("c_pool"))
        & F.col("i_sec").eqNullSafe(F.col("c_sec")),
        "full_outer",
    )
    iq = F.coalesce(F.col("iq"), F.lit(0.0))
    cq = F.coalesce(F.col("cq"), F.lit(0.0))
    btype = (
        F.when(F.col("c_here").isNull(), F.lit("MISSING_IN_CUSTODIAN"))
        .when(F.col("i_here").isNull(), F.lit("MISSING_IN_INTERNAL"))
        .when(F.abs(iq - cq) > F.lit(tol), F.lit("QUANTITY_MISMATCH"))
    )
    return j.select(
        F.coalesce("i_date", "c_date").alias("run_date"),
        F.when(F.col("i_here"), F.col("i_pool")).otherwise(F.col("c_pool")).alias("pool_id"),
        F.when(F.col("i_here"), F.col("i_sec")).otherwise(F.col("c_sec")).alias("security_id"),
        btype.alias("break_type"),
        iq.alias("iq"),
        cq.alias("cq"),
    ).where(F.col("break_type").isNotNull())


def size_breaks(
    breaks: DataFrame,
    daily: DataFrame,
    internal: DataFrame,
    security: DataFrame,
    rates: DataFrame,
    high: float = settings.SEVERITY_HIGH,
    medium: float = settings.SEVERITY_MEDIUM,
) -> DataFrame:
    """CAD impact and grade of each break.

    unit = the day's daily price, else the day's mean non-NULL cost of the
    security over all pools, else 0; the rate follows the security's currency.
    Both lookups are aggregated to one row per (day, security) before joining.
    """
    cost = internal.groupBy("feed_date", "security_id").agg(F.avg("cost_basis_local").alias("avg_cost"))
    dp = daily.select(F.col("feed_date").alias("run_date"), "security_id", "avg_price")
    b = breaks.join(dp, ["run_date", "security_id"], "left").join(
        cost.withColumnRenamed("feed_date", "run_date"), ["run_date", "security_id"], "left"
    )
    b = attach_rate(b, security, rates, "run_date")
    unit = F.coalesce(F.col("avg_price"), F.col("avg_cost"), F.lit(0.0))
    diff = F.col("iq") - F.col("cq")
    impact = F.abs(diff) * unit * F.col("fx_rate")
    return b.select(
        "run_date", "pool_id", "security_id", "break_type",
        round_half_away(F.col("iq"), 4).alias("internal_qty"),
        round_half_away(F.col("cq"), 4).alias("custodian_qty"),
        round_half_away(diff, 4).alias("qty_diff"),
        round_half_away(impact, 2).alias("mv_impact_cad"),
        severity(impact, high, medium).alias("severity"),
    )


def register_breaks(sized: DataFrame) -> DataFrame:
    """Give each break its daily id ``BRK<yyyymmdd><seq>`` in (pool, security, type) order and status OPEN."""
    order = [
        F.col("security_id").asc_nulls_last(),
        F.col("break_type").asc_nulls_last(),
        F.col("internal_qty").asc_nulls_last(),
        F.col("custodian_qty").asc_nulls_last(),
    ]
    split = sized.withColumn("_part", F.substring("security_id", 1, ID_PREFIX))
    numbered = number_within_groups(split, ["run_date"], ["pool_id", "_part"], order, out="_seq")
    break_id = F.concat(F.lit("BRK"), F.date_format("run_date", "yyyyMMdd"), F.format_string("%04d", F.col("_seq")))
    return numbered.select(
        break_id.alias("break_id"),
        "run_date", "pool_id", "security_id", "break_type", "internal_qty", "custodian_qty",
        "qty_diff", "mv_impact_cad", "severity",
        *[F.lit(None).cast("string").alias(c) for c in TRIAGE_FIELDS],
        F.lit("OPEN").alias("status"),
    )


def open_breaks(
    internal: DataFrame,
    custodian: DataFrame,
    daily: DataFrame,
    security: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """Position breaks of every day, sized and graded, before they get ids: enough for counts and totals."""
    matched = match_positions(internal, custodian)
    return size_breaks(matched, daily, internal, security, rates).withColumn("status", F.lit("OPEN"))


def settled_trade_cash(trades: DataFrame, security: DataFrame, rates: DataFrame,
                       null_terms_as_zero: bool = False) -> DataFrame:
    """Per feed_date and pool: signed CAD value of SETTLED trades (SELL positive, any other side negative).

    NULL when any term is NULL (unless ``null_terms_as_zero``); ``n_trades`` lets
    callers tell 'no trades' from NULL.
    """
    t = trades.where(F.col("status") == "SETTLED")
    t = attach_rate(t, security, rates, "feed_date")
    notional = F.col("quantity") * F.col("price") * F.col("fx_rate")
    term = F.when(F.col("side") == "SELL", notional).otherwise(-notional)
    total = F.coalesce(exact_sum(term), F.lit(0.0)) if null_terms_as_zero else strict_sum(term)
    return t.groupBy("feed_date", "pool_id").agg(total.alias("settled"), F.count(F.lit(1)).alias("n_trades"))


def cash_reconciliation(cash: DataFrame, trades: DataFrame, security: DataFrame, rates: DataFrame) -> DataFrame:
    """Three controls per ledger row: identity, settlement tie-out and continuity."""
    settled = settled_trade_cash(trades, security, rates)
    prior_close = (
        cash.groupBy("feed_date", "pool_id")
        .agg(F.max_by("closing_cash", "id").alias("prior_closing"), F.lit(True).alias("has_prior"))
        .withColumnRenamed("feed_date", "prior_feed")
        .withColumnRenamed("pool_id", "prior_pool")
    )
    c = cash.join(settled, ["feed_date", "pool_id"], "left")
    c = c.withColumn("_prev", prior_business_day(F.col("feed_date")))
    c = c.join(
        prior_close,
        (F.col("_prev") == F.col("prior_feed")) & (F.col("pool_id") == F.col("prior_pool")),
        "left",
    )
    identity = (
        F.col("opening_cash") + F.col("subscriptions") - F.col("redemptions")
        + F.col("trade_settlement") - F.col("fees") - F.col("closing_cash")
    )
    settled_value = F.when(F.col("n_trades").isNull(), F.lit(0.0)).otherwise(F.col("settled"))
    settlement = F.col("trade_settlement") - settled_value
    continuity = F.when(F.col("has_prior").isNull(), F.lit(0.0)).otherwise(
        F.col("opening_cash") - F.col("prior_closing")
    )
    ok = (
        (F.abs(identity) < settings.CASH_IDENTITY_TOL)
        & (F.abs(settlement) < settings.CASH_SETTLEMENT_TOL)
        & (F.abs(continuity) < settings.CASH_CONTINUITY_TOL)
    )
    return c.select(
        F.col("feed_date").alias("run_date"),
        "pool_id",
        "closing_cash",
        round_half_away(identity, 4).alias("identity_diff"),
        round_half_away(settlement, 4).alias("settlement_diff"),
        round_half_away(continuity, 4).alias("continuity_diff"),
        F.when(F.coalesce(ok, F.lit(False)), F.lit("OK")).otherwise(F.lit("BREAK")).alias("status"),
        F.col("id").alias("cash_id"),
    )


def position_breaks_latest(internal: DataFrame, custodian: DataFrame, tol: float = settings.QTY_TOLERANCE) -> DataFrame:
    """Breaks of the latest book day, quantities as stored, plain-equality match (NULL matches nothing)."""
    d = internal.agg(F.max("feed_date")).scalar()
    i = internal.where(F.col("feed_date") == d).select(
        F.col("pool_id").alias("i_pool"), F.col("security_id").alias("i_sec"),
        F.col("quantity").alias("internal_qty"), F.lit(True).alias("i_here"),
    )
    c = custodian.where(F.col("feed_date") == d).select(
        F.col("pool_id").alias("c_pool"), F.col("security_id").alias("c_sec"),
        F.col("quantity").alias("custodian_qty"), F.lit(True).alias("c_here"),
    )
    j = i.join(c, (F.col("i_pool") == F.col("c_pool")) & (F.col("i_sec") == F.col("c_sec")), "full_outer")
    btype = (
        F.when(F.col("c_here").isNull(), F.lit("MISSING_IN_CUSTODIAN"))
        .when(F.col("i_here").isNull(), F.lit("MISSING_IN_INTERNAL"))
        .when(F.abs(F.col("internal_qty") - F.col("custodian_qty")) > F.lit(tol), F.lit("QUANTITY_MISMATCH"))
    )
    return j.select(
        F.coalesce("i_pool", "c_pool").alias("pool_id"),
        F.coalesce("i_sec", "c_sec").alias("security_id"),
        "internal_qty",
        "custodian_qty",
        btype.alias("break_type"),
    ).where(F.col("break_type").isNotNull())


def trade_aging(trades: DataFrame) -> DataFrame:
    """PENDING trades of the latest trade feed already past their settlement date."""
    d = trades.agg(F.max("feed_date")).scalar()
    t = trades.where(
        (F.col("feed_date") == d) & (F.col("status") == "PENDING") & (F.col("settlement_date") < d)
    )
    return t.select(
        "trade_id", "trade_date", "pool_id", "security_id", "side", "quantity", "settlement_date", "status",
        F.datediff(d, F.col("settlement_date")).cast("int").alias("days_overdue"),
    )


def severity_audit(breaks: DataFrame) -> DataFrame:
    """Severity recomputed from the stored, rounded impact beside the stored grade."""
    return breaks.select(
        "break_id", "pool_id", "security_id", "break_type", "mv_impact_cad",
        severity(F.col("mv_impact_cad"), settings.SEVERITY_HIGH, settings.SEVERITY_MEDIUM).alias("computed_severity"),
        F.col("severity").alias("stored_severity"),
    )


def settlement_date_audit(trades: DataFrame, lag: int = settings.SETTLEMENT_LAG) -> DataFrame:
    """Trades whose settlement date is not ``lag`` business days after the trade date, or NULL."""
    expected = add_business_days(F.col("trade_date"), lag)
    issue = (
        F.when(F.col("trade_date").isNull() | F.col("settlement_date").isNull(), F.lit("NULL_DATE"))
        .when(F.col("settlement_date") != expected, F.lit("WRONG_DATE"))
    )
    return trades.select(
        "id", "trade_id", "trade_date", "settlement_date", expected.alias("expected_settlement"), issue.alias("issue")
    ).where(F.col("issue").isNotNull())


def break_aging(breaks: DataFrame, calendar: DataFrame) -> DataFrame:
    """Consecutive business days, ending on each break's day, on which its (pool, security, type) broke.

    Gaps and islands: over the distinct (key, day) pairs, day_index minus the
    pair's rank within the key is constant along a run of consecutive days.
    """
    keys = ["pool_id", "security_id", "break_type"]
    cal = calendar.select(F.col("cal_date").alias("run_date"), "day_index")
    days = breaks.select(*keys, "run_date").distinct().join(cal, "run_date")
    w = Window.partitionBy(*keys).orderBy("day_index")
    days = days.withColumn("_island", F.col("day_index") - F.row_number().over(w))
    wi = Window.partitionBy(*keys, "_island")
    days = days.select(
        *[F.col(k).alias("_k_" + k) for k in keys],
        F.col("run_date").alias("_k_day"),
        F.min("run_date").over(wi).alias("first_seen"),
        (F.col("day_index") - F.min("day_index").over(wi) + 1).cast("int").alias("age_days"),
    )
    cond = [F.col(k).eqNullSafe(F.col("_k_" + k)) for k in keys] + [F.col("run_date") == F.col("_k_day")]
    return breaks.join(days, cond, "left").select(
        "break_id", "run_date", "pool_id", "security_id", "break_type", "first_seen", "age_days"
    )


def break_episodes(breaks: DataFrame, calendar: DataFrame) -> DataFrame:
    """Runs of consecutive business days on which the same pool, security and break type broke.

    Each run is described as the break of its first day (``run_date``, with a ``break_id`` made
    of its key, so that triage can explain it), its length in days, and whether it lasts until
    the calendar's end. Several breaks of a key on one day count once.
    """
    keys = ["pool_id", "security_id", "break_type"]
    cal = calendar.select(F.col("cal_date").alias("run_date"), "day_index")
    days = breaks.groupBy(*keys, "run_date").agg(F.max("severity").alias("severity")).join(cal, "run_date")
    w = Window.partitionBy(*keys).orderBy("day_index")
    runs = days.withColumn("_island", F.col("day_index") - F.row_number().over(w)).groupBy(*keys, "_island").agg(
        F.min("run_date").alias("run_date"), F.min_by("severity", "run_date").alias("severity"),
        F.count(F.lit(1)).cast("int").alias("days"), F.max("day_index").alias("_last"),
    )
    last = calendar.agg(F.max("day_index")).scalar()
    return runs.select(
        F.to_json(F.struct(*keys, "run_date")).alias("break_id"), "run_date", *keys, "severity", "days",
        (F.col("_last") == last).alias("still_open"),
    )


def break_clearance(episodes: DataFrame, triage_rows: DataFrame) -> DataFrame:
    """How many episodes each root cause and owner team had, and how long the cleared ones took."""
    causes = triage_rows.select("break_id", "root_cause", "owner_team")
    cleared = ~F.col("still_open")
    return episodes.join(causes, "break_id").groupBy("root_cause", "owner_team").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count_if(cleared).alias("cleared"),
        F.count_if("still_open").alias("still_open"),
        F.count_if(cleared & (F.col("days") == 1)).alias("cleared_after_one_day"),
        F.avg(F.when(cleared, F.col("days"))).alias("mean_days"),
        F.max("days").alias("longest_days"),
    )


def custodian_timing_lag(internal: DataFrame, custodian: DataFrame) -> DataFrame:
    """Custodian rows reported a day behind, per day and pool, and how many of them the book explains.

    A row lags when its position_date is before its feed_date. It is explained
    when its quantity equals the book's quantity (highest id) for the same pool
    and security on the previous business day, i.e. the custodian has not yet
    booked the day's change.
    """
    from fundops.operators.calendar import prior_business_day

    book = internal.where(F.col("pool_id").isNotNull() & F.col("security_id").isNotNull()).groupBy(
        "feed_date", "pool_id", "security_id").agg(F.max_by("quantity", "id").alias("_book_qty")).select(
        F.col("feed_date").alias("_bday"), F.col("pool_id").alias("_bpool"), F.col("security_id").alias("_bsec"),
        "_book_qty")
    lag = custodian.where(F.col("position_date") < F.col("feed_date")).withColumn(
        "_prev", prior_business_day(F.col("feed_date")))
    j = lag.join(book, (F.col("_bday") == F.col("_prev")) & (F.col("_bpool") == F.col("pool_id"))
                 & (F.col("_bsec") == F.col("security_id")), "left")
    explained = F.coalesce(F.abs(F.col("quantity") - F.col("_book_qty")) <= F.lit(settings.QTY_TOLERANCE), F.lit(False))
    return j.groupBy("feed_date", "pool_id").agg(
        F.count(F.lit(1)).alias("lagging_rows"), F.count_if(explained).alias("explained_rows"))
