"""Pool valuation: gross assets, fee accrual, NAV and unit price; client holdings and P&L."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundops import settings
from fundops.functions.numbering import descending_value_bucket, number_within_groups
from fundops.functions.numeric import exact_sum, round_half_away, sql_round, strict_sum
from fundops.operators.pricing import attach_rate, daily_price, scrubbed_prices

NAV_COLUMNS = ["nav_date", "pool_id", "gross_asset_value_cad", "liabilities_cad", "nav_cad",
               "units_outstanding", "unit_price"]


def calendar_array(calendar: DataFrame) -> DataFrame:
    """The business days as one sorted array (a one-row table used as a scalar subquery)."""
    return calendar.agg(F.sort_array(F.collect_list("cal_date")).alias("days"))


def position_values(internal: DataFrame, scrubbed: DataFrame, security: DataFrame, rates: DataFrame) -> DataFrame:
    """Per feed_date and pool: sum of quantity x (scrubbed price, else own cost) x rate; NULL if a term is.

    Aggregated with partial aggregation before the shuffle, so a pool holding a
    large share of the rows costs one partial row per task.
    """
    sp = scrubbed.select(F.col("price_day").alias("feed_date"), "security_id", "scrubbed_price")
    pos = internal.select("feed_date", "pool_id", "security_id", "quantity", "cost_basis_local").join(
        sp, ["feed_date", "security_id"], "left"
    )
    pos = attach_rate(pos, security, rates, "feed_date")
    term = F.col("quantity") * F.coalesce(F.col("scrubbed_price"), F.col("cost_basis_local")) * F.col("fx_rate")
    return pos.groupBy("feed_date", "pool_id").agg(strict_sum(term).alias("pos_value"))


NAV_STATE = "array<struct<nav_date:date,gross:double,liab:double,nav:double>>"


def pool_nav(
    internal: DataFrame,
    cash: DataFrame,
    scrubbed: DataFrame,
    security: DataFrame,
    rates: DataFrame,
    pools: DataFrame,
    allocation: DataFrame,
    calendar: DataFrame,
    days: DataFrame | None = None,
    seed: DataFrame | None = None,
) -> DataFrame:
    """NAV per business day and pool (fact_nav layout).

    gross = cash + positions (2 dp); the fee is charged on the prior business
    day's NAV (else today's gross), so NAV is a recurrence over days. After the
    position sums are reduced to one row per (day, pool), each pool's days are
    folded in date order with ``aggregate``; the fold's size is the number of
    days, independent of how many positions a pool holds.

    ``days`` limits the valued days; ``seed`` (nav_date, pool_id, nav_cad)
    holds stored NAVs, of which the one on the business day before the first
    valued day is the fee base of that day.
    """
    return nav_of_values(position_values(internal, scrubbed, security, rates), cash, pools, allocation, calendar, days, seed)


def closing_cash(cash: DataFrame) -> DataFrame:
    """The closing balance of each feed_date and pool: that of the highest-id ledger row."""
    return cash.groupBy("feed_date", "pool_id").agg(
        F.max_by("closing_cash", "id").alias("cash"), F.lit(True).alias("has_cash")
    )


def nav_of_values(
    values: DataFrame,
    cash: DataFrame,
    pools: DataFrame,
    allocation: DataFrame,
    calendar: DataFrame,
    days: DataFrame | None = None,
    seed: DataFrame | None = None,
) -> DataFrame:
    """The NAV of :func:`pool_nav` from given position values (feed_date, pool_id, pos_value)."""
    values = values.withColumn("has_pos", F.lit(True))
    cash_last = closing_cash(cash)
    valued = calendar if days is None else calendar.join(days, "cal_date", "left_semi")
    grid = pools.select("pool_id", "mgmt_fee_bps", F.explode(calendar_array(valued).scalar()).alias("feed_date"))
    prior = calendar.select(F.col("cal_date").alias("feed_date"), "prior_date")
    grid = grid.join(F.broadcast(prior), "feed_date", "left")
    g = grid.join(values, ["feed_date", "pool_id"], "left").join(cash_last, ["feed_date", "pool_id"], "left")
    # an absent cash row or position set counts 0; a NULL one makes gross NULL
    cash_term = F.when(F.col("has_cash"), F.col("cash")).otherwise(F.lit(0.0)).cast("decimal(38,10)")
    pos_term = F.when(F.col("has_pos"), F.col("pos_value")).otherwise(F.lit(0.0)).cast("decimal(38,10)")
    g = g.withColumn("gross", round_half_away((cash_term + pos_term).cast("double"), 2))
    # the fee base is the prior business day's NAV when that day was valued and its NAV is not NULL
    base = "CASE WHEN acc.last_date = x.prior_date AND acc.prior IS NOT NULL THEN acc.prior ELSE x.gross END"
    liab = sql_round(f"{base} * x.bps / {settings.BPS} / {settings.FEE_DAYS_PER_YEAR}", 2)
    nav = sql_round(f"x.gross - {liab}", 2)
    fold = F.expr(
        f"""aggregate(
            array_sort(rows),
            named_struct('last_date', seed_date, 'prior', seed_nav,
                         'out', CAST(array() AS {NAV_STATE})),
            (acc, x) -> named_struct(
                'last_date', x.nav_date,
                'prior', {nav},
                'out', concat(acc.out, array(named_struct(
                    'nav_date', x.nav_date, 'gross', x.gross, 'liab', {liab}, 'nav', {nav})))),
            acc -> acc.out)"""
    )
    per_pool = g.groupBy("pool_id").agg(
        F.collect_list(
            F.struct(F.col("feed_date").alias("nav_date"), "prior_date", "gross",
                     F.col("mgmt_fee_bps").cast("double").alias("bps"))
        ).alias("rows")
    )
    if seed is None:
        per_pool = per_pool.select("*", F.lit(None).cast("date").alias("seed_date"),
                                   F.lit(None).cast("double").alias("seed_nav"))
    else:
        first = calendar_array(valued).select(F.get(F.col("days"), 0).alias("d"))
        before = calendar.join(first, F.col("cal_date") == F.col("d")).select("prior_date")
        s = seed.where(F.col("nav_date") == before.scalar()).groupBy("pool_id").agg(
            F.max("nav_date").alias("seed_date"), F.first("nav_cad").alias("seed_nav"))
        per_pool = per_pool.join(s, "pool_id", "left")
    navs = per_pool.select("pool_id", F.inline(fold))
    units = allocation.groupBy("pool_id").agg(exact_sum(F.col("units_held")).alias("units"))
    n = navs.join(units, "pool_id", "left").withColumn("units", F.coalesce(F.col("units"), F.lit(0.0)))
    unit_price = F.when(F.col("units") != 0, round_half_away(F.col("nav") / F.col("units"), 6)).otherwise(F.lit(0.0))
    return n.select(
        "nav_date", "pool_id",
        (F.col("gross") + 0.0).alias("gross_asset_value_cad"),
        (F.col("liab") + 0.0).alias("liabilities_cad"),
        (F.col("nav") + 0.0).alias("nav_cad"),
        F.col("units").alias("units_outstanding"),
        unit_price.alias("unit_price"),
    )


def nav_movement(internal: DataFrame, cash: DataFrame, scrubbed: DataFrame, security: DataFrame, rates: DataFrame,
                 nav: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each pool's NAV change since the prior business day, split into five effects.

    A day's holdings are valued three ways in one pass: at their own day's prices and
    rates, at the next day's prices, and at the next day's prices and rates. The steps
    between these values are the effects of prices and of exchange rates; what then
    remains up to the next day's own value comes from holdings bought and sold. Cash and
    fee make up the rest. An effect with a NULL term is NULL.
    """
    steps = calendar.select(F.col("cal_date").alias("day"), "prior_date", "next_date")
    # each price serves the holdings of its own day and, as the next price, those of the day before
    own = F.struct(F.col("price_day").alias("feed_date"), F.col("scrubbed_price").alias("price"), F.lit(None).cast("double").alias("next_price"))
    ahead = F.struct(F.col("prior_date").alias("feed_date"), F.lit(None).cast("double").alias("price"), F.col("scrubbed_price").alias("next_price"))
    prices = (
        scrubbed.join(steps.select(F.col("day").alias("price_day"), "prior_date"), "price_day")
        .select("security_id", F.inline(F.array(own, ahead)))
        .groupBy("feed_date", "security_id").agg(F.max("price").alias("price"), F.max("next_price").alias("next_price"))
    )
    held = (
        internal.select("feed_date", "pool_id", "security_id", "quantity", "cost_basis_local")
        .join(steps.select(F.col("day").alias("feed_date"), "next_date"), "feed_date")
        .join(prices, ["feed_date", "security_id"], "left")
    )
    held = attach_rate(held, security, rates, "feed_date").withColumnRenamed("fx_rate", "rate")
    held = attach_rate(held, security, rates, "next_date").withColumnRenamed("fx_rate", "next_rate")
    now = F.col("quantity") * F.coalesce("price", "cost_basis_local")
    later = F.col("quantity") * F.coalesce("next_price", "cost_basis_local")
    values = held.groupBy("feed_date", "pool_id").agg(
        strict_sum(now * F.col("rate")).alias("value"),
        strict_sum(later * F.col("rate")).alias("at_prices"),
        strict_sum(later * F.col("next_rate")).alias("at_rates"),
        F.lit(True).alias("has_pos"),
    )
    keyed = nav.withColumnRenamed("nav_date", "feed_date")
    rows = keyed.join(values, ["feed_date", "pool_id"], "left").join(closing_cash(cash), ["feed_date", "pool_id"], "left")
    if_any = lambda flag, c: F.when(F.col(flag), F.col(c)).otherwise(F.lit(0.0)).alias(c)
    rows = rows.select(
        F.col("feed_date").alias("nav_date"), "pool_id", F.col("nav_cad").alias("nav"), F.col("liabilities_cad").alias("fee"),
        if_any("has_cash", "cash"), *[if_any("has_pos", c) for c in ("value", "at_prices", "at_rates")],
    )
    before = rows.join(steps.select(F.col("day").alias("nav_date"), "next_date"), "nav_date").where("next_date IS NOT NULL")
    before = before.select(F.col("next_date").alias("nav_date"), "pool_id", *[F.col(c).alias("prior_" + c) for c in rows.columns[2:]])
    change = lambda a, b, name: round_half_away(F.col(a) - F.col(b), 2).alias(name)
    return rows.join(before, ["nav_date", "pool_id"]).select(
        "nav_date", "pool_id",
        change("nav", "prior_nav", "nav_change"),
        change("prior_at_prices", "prior_value", "price_effect"),
        change("prior_at_rates", "prior_at_prices", "fx_effect"),
        change("value", "prior_at_rates", "holdings_effect"),
        change("cash", "prior_cash", "cash_effect"),
        change("prior_fee", "fee", "fee_effect"),
    )


def restatement_impact(internal: DataFrame, cash: DataFrame, price: DataFrame, corrected: DataFrame, daily: DataFrame,
                       scrubbed: DataFrame, security: DataFrame, rates: DataFrame, pools: DataFrame,
                       allocation: DataFrame, calendar: DataFrame) -> DataFrame:
    """How corrected price files would move NAV, unit price and client holdings, without booking them.

    ``corrected`` replaces all rows of ``price`` on each feed_date it holds. Only securities
    whose daily price differs on such a date are scrubbed again; every position is then
    valued at both prices in one pass. Returns a row per pool and business day from the
    first corrected date on, changed or not.
    """
    dates = corrected.select("feed_date").distinct()
    restated = daily_price(corrected)
    first = daily.join(F.broadcast(dates), "feed_date", "left_semi").select("feed_date", "security_id", F.col("avg_price").alias("first_price"))
    changed = (
        first.join(restated, ["feed_date", "security_id"], "full_outer")
        .where(~F.col("first_price").eqNullSafe(F.col("avg_price"))).select("security_id").distinct()
    )
    again = price.join(F.broadcast(dates), "feed_date", "left_anti").unionByName(corrected.select(*price.columns))
    walked = scrubbed_prices(daily_price(again.join(changed, "security_id", "left_semi")), calendar)
    both = (
        scrubbed.join(changed.withColumn("changed", F.lit(True)), "security_id", "left")
        .select("price_day", "security_id", "scrubbed_price", "changed")
        .join(walked.select("price_day", "security_id", F.col("scrubbed_price").alias("new_price"), F.lit(True).alias("walked")), ["price_day", "security_id"], "full_outer")
        .select(F.col("price_day").alias("feed_date"), "security_id", "scrubbed_price",
                F.when(F.coalesce("changed", "walked"), F.col("new_price")).otherwise(F.col("scrubbed_price")).alias("new_price"))
    )
    held = internal.select("feed_date", "pool_id", "security_id", "quantity", "cost_basis_local").join(both, ["feed_date", "security_id"], "left")
    held = attach_rate(held, security, rates, "feed_date")
    value = lambda c: strict_sum(F.col("quantity") * F.coalesce(c, "cost_basis_local") * F.col("fx_rate"))
    # kept, as both valuations read it
    values = held.groupBy("feed_date", "pool_id").agg(value("scrubbed_price").alias("old"), value("new_price").alias("new")).checkpoint()
    navs = [nav_of_values(values.select("feed_date", "pool_id", F.col(c).alias("pos_value")), cash, pools, allocation, calendar) for c in ("old", "new")]
    since = dates.agg(F.min("feed_date")).scalar()
    old, new = [n.where(F.col("nav_date") >= since) for n in navs]
    new = new.select("nav_date", "pool_id", F.col("nav_cad").alias("restated_nav_cad"), F.col("unit_price").alias("restated_unit_price"))
    out = old.join(new, ["nav_date", "pool_id"]).select("nav_date", "pool_id", "nav_cad", "restated_nav_cad", "unit_price", "restated_unit_price").checkpoint()
    moved = out.where(~F.col("unit_price").eqNullSafe(F.col("restated_unit_price")))
    holding = lambda c: round_half_away(F.col("units_held") * F.col(c), 2)
    differs = ~holding("unit_price").eqNullSafe(holding("restated_unit_price"))
    clients = allocation.join(moved, "pool_id").groupBy("nav_date", "pool_id").agg(F.count_if(differs).alias("holdings_changed"))
    return out.join(clients, ["nav_date", "pool_id"], "left").select(
        "nav_date", "pool_id", "nav_cad", "restated_nav_cad",
        round_half_away(F.col("restated_nav_cad") - F.col("nav_cad"), 2).alias("nav_diff_cad"),
        "unit_price", "restated_unit_price", F.coalesce("holdings_changed", F.lit(0)).cast("long").alias("holdings_changed"),
    )


def client_holdings(allocation: DataFrame, nav: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every allocation row valued on every business day at that day's rounded unit price."""
    days = calendar_array(calendar).scalar()
    a = allocation.select("client_id", "pool_id", "units_held", F.explode(days).alias("holding_date"))
    up = nav.select(F.col("nav_date").alias("holding_date"), "pool_id", "unit_price", F.lit(True).alias("has_nav"))
    j = a.join(up, ["holding_date", "pool_id"], "left")
    price = F.when(F.col("has_nav"), F.col("unit_price")).otherwise(F.lit(0.0))
    return j.select(
        "holding_date", "client_id", "pool_id", "units_held",
        round_half_away(F.col("units_held") * price, 2).alias("holding_value_cad"),
    )


def daily_pnl(nav: DataFrame, calendar: DataFrame) -> DataFrame:
    """NAV change against the prior business day per pool; 0.0 without a prior NAV."""
    cal = calendar.select(F.col("cal_date").alias("nav_date"), "prior_date")
    prev = nav.select(F.col("nav_date").alias("prior_date"), "pool_id", F.col("nav_cad").alias("prior_nav_cad"))
    j = nav.join(cal, "nav_date", "left").join(prev, ["prior_date", "pool_id"], "left")
    pnl = F.when(F.col("prior_nav_cad").isNull(), F.lit(0.0)).otherwise(
        round_half_away(F.col("nav_cad") - F.col("prior_nav_cad"), 2)
    )
    return j.select(F.col("nav_date").alias("pnl_date"), "pool_id", "nav_cad", "prior_nav_cad",
                    pnl.alias("daily_pnl_cad"))


def same_day_valuation(internal: DataFrame, daily: DataFrame, fx: DataFrame, security: DataFrame,
                       base: str = settings.BASE_CURRENCY,
                       fallback: float = settings.SAME_DAY_FALLBACK_RATE) -> DataFrame:
    """Latest-day position value per pool from that day's prices alone (no scrub, cash or FX carry)."""
    d = internal.agg(F.max("feed_date")).scalar()
    pos = internal.where(F.col("feed_date") == d).join(security.select("security_id", "currency"), "security_id")
    dp = daily.where(F.col("feed_date") == d).select("security_id", "avg_price")
    pos = pos.join(dp, "security_id", "left")
    q = fx.where((F.col("feed_date") == d) & (F.col("to_ccy") == base)).select(
        F.col("from_ccy").alias("_ccy"), F.col("rate").alias("_q")
    )
    pos = pos.join(F.broadcast(q), (F.col("currency") == F.col("_ccy")) & (F.col("currency") != base), "left")
    factor = F.when(F.col("currency") == base, F.lit(1.0)).otherwise(F.coalesce(F.col("_q"), F.lit(fallback)))
    term = F.col("quantity") * F.coalesce(F.col("avg_price"), F.col("cost_basis_local")) * factor
    return pos.groupBy("pool_id").agg(
        round_half_away(F.sum(term.cast("decimal(38,10)")).cast("double"), 2).alias("positions_value_cad")
    )


def client_concentration(holdings: DataFrame) -> DataFrame:
    """Clients ranked within each pool by holding value on the latest holding day."""
    d = holdings.agg(F.max("holding_date")).scalar()
    h = holdings.where(F.col("holding_date") == d).select("pool_id", "client_id", "holding_value_cad")
    # a pool may hold a large share of all clients: rank within value buckets, then offset
    h = h.withColumn("_bucket", descending_value_bucket(F.col("holding_value_cad")))
    ranked = number_within_groups(
        h, ["pool_id"], "_bucket",
        [F.col("holding_value_cad").desc_nulls_last(), F.col("client_id").asc_nulls_last()],
        out="rank_in_pool",
    )
    return ranked.select("pool_id", "client_id", "holding_value_cad", F.col("rank_in_pool").cast("int"))


def nav_tieout(nav: DataFrame, holdings: DataFrame) -> DataFrame:
    """Controls: client holdings add up to NAV, and gross minus liabilities equals NAV."""
    tot = holdings.groupBy(F.col("holding_date").alias("nav_date"), "pool_id").agg(
        exact_sum(F.col("holding_value_cad")).alias("holdings_total")
    )
    j = nav.join(tot, ["nav_date", "pool_id"], "left")
    total = F.coalesce(F.col("holdings_total"), F.lit(0.0))
    hold_ok = F.abs(total - F.col("nav_cad")) <= F.lit(0.0001) * F.abs(F.col("nav_cad"))
    ident_ok = F.abs(F.col("gross_asset_value_cad") - F.col("liabilities_cad") - F.col("nav_cad")) <= F.lit(0.01)
    return j.select(
        "nav_date", "pool_id", "nav_cad", total.alias("holdings_total"),
        F.coalesce(hold_ok, F.lit(False)).alias("holdings_ok"),
        F.coalesce(ident_ok, F.lit(False)).alias("identity_ok"),
    )


def currency_exposure(internal: DataFrame, scrubbed: DataFrame, security: DataFrame, rates: DataFrame,
                      unknown_currency: str = settings.UNKNOWN_SECURITY_CURRENCY) -> DataFrame:
    """Per day, pool and trading currency: book value in CAD, holdings and holdings that cannot be valued.

    Values use the same price and rate rules as the NAV (scrubbed price, else
    own cost; the day's rate, 1.0 without one). A holding whose value is NULL
    is counted as unvalued instead of being added.
    """
    sp = scrubbed.select(F.col("price_day").alias("feed_date"), "security_id", "scrubbed_price")
    pos = internal.select("feed_date", "pool_id", "security_id", "quantity", "cost_basis_local").join(
        sp, ["feed_date", "security_id"], "left")
    pos = attach_rate(pos, security, rates, "feed_date")
    ccy = security.select("security_id", F.col("currency").alias("_c"), F.lit(True).alias("_k"))
    pos = pos.join(ccy, "security_id", "left").withColumn(
        "currency", F.when(F.col("_k"), F.col("_c")).otherwise(F.lit(unknown_currency)))
    term = F.col("quantity") * F.coalesce(F.col("scrubbed_price"), F.col("cost_basis_local")) * F.col("fx_rate")
    return pos.groupBy("feed_date", "pool_id", "currency").agg(
        round_half_away(F.coalesce(exact_sum(term), F.lit(0.0)), 2).alias("value_cad"),
        F.count(F.lit(1)).alias("holdings"),
        F.count_if(term.isNull()).alias("unvalued_holdings"),
    )


def client_look_through(internal: DataFrame, scrubbed: DataFrame, security: DataFrame, rates: DataFrame,
                        pools: DataFrame, allocation: DataFrame, as_of=None) -> DataFrame:
    """What each client holds of every security through all its pools on one day.

    ``as_of`` defaults to the latest business day of the book. A client owns its share of the
    pool's units of each holding; cash is left out. Positions are reduced to one row per pool
    and security before they meet the clients of the pool. Rows without a security or value
    and allocations without units are left out.
    """
    if as_of is None:
        as_of = internal.where(F.weekday("feed_date") < 5).agg(F.max("feed_date")).scalar()
    else:
        as_of = F.lit(as_of).cast("date")
    prices = scrubbed.select(F.col("price_day").alias("feed_date"), "security_id", "scrubbed_price").where(F.col("feed_date") == as_of)
    held = internal.where((F.col("feed_date") == as_of) & F.col("security_id").isNotNull())
    held = held.join(pools.select("pool_id"), "pool_id", "left_semi").join(prices, ["feed_date", "security_id"], "left")
    held = attach_rate(held, security, rates, "feed_date")
    value = F.col("quantity") * F.coalesce(F.col("scrubbed_price"), F.col("cost_basis_local")) * F.col("fx_rate")
    # kept, as it is read three times; it has at most a row per pool and security
    held = held.withColumn("value", value).where(F.col("value").isNotNull()).groupBy("pool_id", "security_id").agg(
        F.sum("value").alias("value")).checkpoint()
    units = allocation.groupBy("pool_id").agg(exact_sum(F.col("units_held")).alias("units")).where("units != 0")
    shares = allocation.where("units_held != 0").join(units, "pool_id").groupBy("client_id", "pool_id").agg(
        F.sum(F.col("units_held") / F.col("units")).alias("share"))
    # a client's total follows from the pools' totals, before its holdings are listed
    worth = held.groupBy("pool_id").agg(F.sum("value").alias("_worth"))
    stakes = _with_other_pools(shares.join(worth, "pool_id"), "client_id", "_client_pools", total=F.sum(F.col("share") * F.col("_worth")))
    places = _with_other_pools(held, "security_id", "_security_pools")
    rows = _paired_by_pool(stakes, places).withColumn("exposure_cad", F.col("share") * F.col("value"))
    # only a security that may reach a client through several pools has rows to add up; all others are final here
    alone = F.coalesce(~F.arrays_overlap("_client_pools", "_security_pools"), F.lit(False))
    once = rows.where(alone).select("client_id", "security_id", F.lit(1).cast("long").alias("pools"), "exposure_cad", "total")
    added = rows.where(~alone).groupBy("client_id", "security_id").agg(
        F.count(F.lit(1)).alias("pools"), F.sum("exposure_cad").alias("exposure_cad"), F.first("total").alias("total"))
    return once.unionByName(added).select(
        "client_id", "security_id", "pools", "exposure_cad",
        F.when(F.col("total") != 0, F.col("exposure_cad") / F.col("total")).alias("share_of_client"))


def _with_other_pools(rows: DataFrame, key: str, out: str, total: Column | None = None, most: int = 64) -> DataFrame:
    """Add to each row the other pools of its ``key``, or NULL where these are more than ``most``.

    ``total`` is aggregated over the rows of the key.
    """
    extra = [] if total is None else [total.alias("total")]
    fields = [c for c in rows.columns if c != key]
    by_key = rows.groupBy(key).agg(F.collect_list(F.struct(*fields)).alias("_rows"), *extra)
    pools = F.when(F.size("_rows") <= most + 1, F.col("_rows.pool_id"))
    each = by_key.select(key, *[c for c in ("total",) if extra], pools.alias("_pools"), F.explode("_rows").alias("_row"))
    return each.select(key, *[c for c in ("total",) if extra], "_row.*", F.array_remove("_pools", F.col("_row.pool_id")).alias(out))


def _paired_by_pool(stakes: DataFrame, places: DataFrame, rows_per_task: int = 1_000_000) -> DataFrame:
    """Every stake with every holding of its pool, dealt to tasks by the number of pairs.

    Two short tables make very many pairs, so their own sizes say nothing about the work.
    The clients of a pool with more than ``rows_per_task`` pairs are split over several tasks.
    """
    count = lambda df, name: df.groupBy("pool_id").agg(F.count(F.lit(1)).alias(name))
    pairs = count(stakes, "_stakes").join(count(places, "_places"), "pool_id").select("pool_id", (F.col("_stakes") * F.col("_places")).alias("_pairs"))
    pairs = pairs.withColumn("_parts", F.ceil(F.col("_pairs") / rows_per_task).cast("int")).checkpoint()
    tasks = max(2 * stakes.sparkSession.sparkContext.defaultParallelism, (pairs.agg(F.sum("_pairs")).first()[0] or 0) // rows_per_task)
    parts = pairs.select("pool_id", "_parts")
    left = stakes.join(parts, "pool_id").withColumn("_part", F.pmod(F.xxhash64("client_id"), F.col("_parts")).cast("int"))
    right = places.join(parts, "pool_id").withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    deal = lambda df: df.drop("_parts").repartition(tasks, "pool_id", "_part")
    return deal(left).join(deal(right), ["pool_id", "_part"])


def client_statement(allocation: DataFrame, clients: DataFrame, nav: DataFrame, calendar: DataFrame) -> DataFrame:
    """Opening and closing value, fees borne and return per client, pool and calendar month.

    A month opens with the last business day before it (the first month with its own first
    one) and closes with its last. The client bears its share of the pool's fees of all days
    after the opening up to the closing. NAV is reduced to one row per pool and month first.
    """
    month = F.trunc("cal_date", "month")
    months = calendar.groupBy(month.alias("month")).agg(
        F.coalesce(F.min_by("prior_date", "cal_date"), F.min("cal_date")).alias("opening"), F.max("cal_date").alias("closing"))
    days = calendar.select(month.alias("month"), F.col("cal_date").alias("nav_date")).union(
        months.select("month", "opening")).distinct().join(months, "month")
    fee = F.when(F.col("nav_date") > F.col("opening"), F.coalesce(F.col("liabilities_cad"), F.lit(0.0)))
    price = lambda day: F.max(F.when(F.col("nav_date") == F.col(day), F.col("unit_price")))
    by_pool = nav.join(F.broadcast(days), "nav_date").groupBy("month", "pool_id").agg(
        F.coalesce(F.sum(fee), F.lit(0.0)).alias("fees"), F.max("units_outstanding").alias("units"),
        price("opening").alias("open_price"), price("closing").alias("close_price"), F.lit(True).alias("valued"))
    names = clients.groupBy("client_id").agg(F.first("client_name").alias("client_name"))
    every = F.sort_array(F.collect_list("month")).alias("months")
    rows = allocation.select("client_id", "pool_id", "units_held", F.explode(months.agg(every).scalar()).alias("month"))
    rows = rows.join(by_pool, ["month", "pool_id"], "left").join(names, "client_id", "left")
    # a pool without NAV is worth nothing; a NULL unit price leaves the value unknown
    value = lambda price: round_half_away(F.col("units_held") * F.when(F.col("valued"), F.col(price)).otherwise(F.lit(0.0)), 2)
    share = F.when(F.col("units") != 0, F.col("units_held") / F.col("units") * F.col("fees")).otherwise(F.lit(0.0))
    growth = F.when(F.col("open_price") != 0, (F.col("close_price") / F.col("open_price") - 1) * 100)
    return rows.select(
        "month", "client_id", "client_name", "pool_id", value("open_price").alias("opening_value_cad"),
        value("close_price").alias("closing_value_cad"),
        F.when(F.col("units_held").isNotNull(), share).alias("fees_cad"), growth.alias("return_pct"))
