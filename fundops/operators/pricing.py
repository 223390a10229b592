"""Prices and FX: daily price, FX rates as of a day, scrubbed prices, vendor overlay, price exceptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundops import settings
from fundops.functions.numeric import round_half_away


def daily_price(price: DataFrame) -> DataFrame:
    """One row per feed_date and security with a positive price: their mean and count.

    A plain grouped aggregate: partial (map-side) averaging happens before the
    shuffle on (feed_date, security_id).
    """
    return (
        price.where((F.col("price") > 0) & F.col("security_id").isNotNull())
        .groupBy("feed_date", "security_id")
        .agg(F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("price_rows"))
    )


def fx_day_quotes(fx: DataFrame, base: str = settings.BASE_CURRENCY) -> DataFrame:
    """The day's quote into the base currency per from_ccy: the highest-id non-NULL rate."""
    return (
        fx.where((F.col("to_ccy") == base) & F.col("rate").isNotNull() & F.col("from_ccy").isNotNull())
        .groupBy("feed_date", "from_ccy")
        .agg(F.max_by("rate", "id").alias("rate"))
    )


def fx_rates_asof(
    fx: DataFrame,
    calendar: DataFrame,
    base: str = settings.BASE_CURRENCY,
    carried: dict | None = None,
) -> DataFrame:
    """Rate into the base currency per business day and currency, with its origin.

    Currencies are every non-NULL from_ccy plus the base. The day's own quote
    wins ('feed'); the base defaults to 1.0; a carried currency takes its latest
    earlier quote ('carried') or its default ('default'); any other currency
    without a quote has no row. The table has days x currencies rows, so the
    per-currency carry window is small whatever the data volume.
    """
    carried = settings.CARRIED_CURRENCIES if carried is None else carried
    quotes = fx_day_quotes(fx, base)
    currencies = fx.where(F.col("from_ccy").isNotNull()).agg(
        F.array_union(F.collect_set("from_ccy"), F.array(F.lit(base))).alias("ccys")
    )
    grid = calendar.select(F.col("cal_date").alias("rate_day"), F.explode(currencies.scalar()).alias("currency"))
    own = grid.join(
        quotes.select(
            F.col("feed_date").alias("rate_day"), F.col("from_ccy").alias("currency"), F.col("rate").alias("own_rate")
        ),
        ["rate_day", "currency"],
        "left",
    )
    carried_names = list(carried)
    if carried_names:
        marks = own.where(F.col("currency").isin(carried_names)).select(
            "rate_day", "currency", F.lit(None).cast("double").alias("q"), F.lit(1).alias("kind")
        )
        history = quotes.where(F.col("from_ccy").isin(carried_names)).select(
            F.col("feed_date").alias("rate_day"), F.col("from_ccy").alias("currency"), F.col("rate").alias("q"),
            F.lit(0).alias("kind"),
        )
        w = Window.partitionBy("currency").orderBy("rate_day", "kind").rowsBetween(Window.unboundedPreceding, 0)
        carry = (
            marks.unionByName(history)
            .withColumn("carry_rate", F.last("q", ignorenulls=True).over(w))
            .where(F.col("kind") == 1)
            .select("rate_day", "currency", "carry_rate")
        )
        own = own.join(carry, ["rate_day", "currency"], "left")
        default_map = F.create_map(*[x for k, v in carried.items() for x in (F.lit(k), F.lit(float(v)))])
        carry_default = F.try_element_at(default_map, F.col("currency"))
    else:
        own = own.withColumn("carry_rate", F.lit(None).cast("double"))
        carry_default = F.lit(None).cast("double")
    is_base = F.col("currency") == base
    rate = (
        F.when(F.col("own_rate").isNotNull(), F.col("own_rate"))
        .when(is_base, F.lit(1.0))
        .when(F.col("carry_rate").isNotNull(), F.col("carry_rate"))
        .otherwise(carry_default)
    )
    origin = (
        F.when(F.col("own_rate").isNotNull(), F.lit("feed"))
        .when(is_base, F.lit("default"))
        .when(F.col("carry_rate").isNotNull(), F.lit("carried"))
        .when(carry_default.isNotNull(), F.lit("default"))
    )
    return own.select("rate_day", "currency", rate.alias("rate"), origin.alias("origin")).where(
        F.col("rate").isNotNull()
    )


def attach_rate(
    rows: DataFrame,
    security: DataFrame,
    rates: DataFrame,
    day_col: str,
    unknown_currency: str = settings.UNKNOWN_SECURITY_CURRENCY,
    default_rate: float = 1.0,
) -> DataFrame:
    """Add ``fx_rate`` to rows keyed by security_id and a day column.

    The security's stored currency selects the rate of that day; an unknown
    security counts as ``unknown_currency``; a currency without a rate (or a
    NULL currency) converts at ``default_rate``. The master is joined with a
    shuffle-free plan when small (AQE decides at run time); the rates table has
    one row per day and currency and is broadcast.
    """
    sec = security.select(
        "security_id", F.col("currency").alias("_sec_currency"), F.lit(True).alias("_sec_known")
    )
    joined = rows.join(sec, "security_id", "left")
    ccy = F.when(F.col("_sec_known"), F.col("_sec_currency")).otherwise(F.lit(unknown_currency))
    joined = joined.withColumn("_rate_ccy", ccy)
    r = F.broadcast(
        rates.select(F.col("rate_day").alias("_rday"), F.col("currency").alias("_rccy"), F.col("rate").alias("_rate"))
    )
    out = joined.join(r, (F.col(day_col) == F.col("_rday")) & (F.col("_rate_ccy") == F.col("_rccy")), "left")
    return out.withColumn("fx_rate", F.coalesce(F.col("_rate"), F.lit(default_rate))).drop(
        "_sec_currency", "_sec_known", "_rate_ccy", "_rday", "_rccy", "_rate"
    )


def scrubbed_prices(daily: DataFrame, calendar: DataFrame, move: float = settings.OUTLIER_MOVE) -> DataFrame:
    """Clean daily price per security: reject moves over ``move`` from the last accepted price.

    A true recurrence (each step depends on the last *accepted* value), so it is
    a fold: per security, collect its daily prices in date order, walk the business
    days from its first price with ``aggregate``, taking the next price whenever its
    day comes, and expand with ``inline``. The
    work per security is bounded by the number of days in the window and runs
    in the JVM; securities spread over all tasks.
    """
    cal_days = calendar.agg(F.sort_array(F.collect_list("cal_date")).alias("d"))
    per_sec = (
        daily.join(calendar.select(F.col("cal_date").alias("feed_date")), "feed_date", "left_semi")
        .groupBy("security_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("feed_date", "avg_price"))).alias("prices"),
            F.min("feed_date").alias("first_day"),
        )
    )
    due = "get(prices, acc.next).feed_date = d"
    price = "get(prices, acc.next).avg_price"
    fold = F.expr(
        f"""aggregate(
            filter(cal_days, d -> d >= first_day),
            named_struct('next', 0, 'last', CAST(NULL AS DOUBLE),
                         'out', CAST(array() AS array<struct<price_day:date,scrubbed_price:double,accepted:boolean>>)),
            (acc, d) -> CASE
                WHEN {due} AND {price} IS NOT NULL
                     AND (acc.last IS NULL OR abs({price} / acc.last - 1) <= {move})
                THEN named_struct('next', acc.next + 1, 'last', {price},
                                  'out', concat(acc.out, array(named_struct('price_day', d,
                                         'scrubbed_price', {price}, 'accepted', true))))
                ELSE named_struct('next', IF({due}, acc.next + 1, acc.next), 'last', acc.last,
                                  'out', concat(acc.out, array(named_struct('price_day', d,
                                         'scrubbed_price', acc.last, 'accepted', false))))
            END,
            acc -> acc.out)"""
    )
    return (
        per_sec.withColumn("cal_days", cal_days.scalar())
        .select("security_id", F.inline(fold))
        .select("price_day", "security_id", "scrubbed_price", "accepted")
    )


def price_overlay(price: DataFrame, vendor: DataFrame, security: DataFrame) -> DataFrame:
    """Vendor closes override feed prices where ticker and date match; rows are never added.

    The vendor table is first reduced to one close per (ticker, close_date),
    the largest non-NULL one, so the join cannot multiply price rows.
    """
    best = (
        vendor.where(F.col("close").isNotNull())
        .groupBy("ticker", "close_date")
        .agg(F.max("close").alias("vendor_close"))
    )
    tick = security.select("security_id", "ticker")
    p = price.join(tick, "security_id", "left")
    p = p.join(
        best,
        (p["ticker"] == best["ticker"]) & (p["price_date"] == best["close_date"]),
        "left",
    )
    hit = F.col("vendor_close").isNotNull()
    return p.select(
        "id",
        "security_id",
        "price_date",
        F.when(hit, round_half_away(F.col("vendor_close"), 4)).otherwise(F.col("price")).alias("price"),
        F.when(hit, F.lit("VENDOR")).otherwise(F.col("source")).alias("source"),
    )


def price_exception_rows(price: DataFrame, security: DataFrame, move: float = settings.OUTLIER_MOVE) -> DataFrame:
    """Price rows failing any test, each with the ordered list of reasons.

    Reasons: null_security, unknown_security, non_positive, stale, outlier
    (against the prior weekday's highest-id positive price) and duplicate (not
    the highest id of its feed_date, security_id, price_date). Returns all
    rows with a ``reasons`` array; callers split clean and quarantined rows.
    """
    from fundops.operators.calendar import prior_business_day

    known = security.select("security_id", F.lit(True).alias("_known"))
    last_of_day = (
        price.where(F.col("security_id").isNotNull())
        .groupBy("feed_date", "security_id")
        .agg(F.max_by("price", "id").alias("_prior_price"))
        .select(F.col("feed_date").alias("_pdate"), F.col("security_id").alias("_psec"), "_prior_price")
    )
    top_id = F.max("id").over(Window.partitionBy("feed_date", "security_id", "price_date"))
    p = price.withColumn("_top_id", top_id).join(known, "security_id", "left")
    p = p.withColumn("_prev_day", prior_business_day(F.col("feed_date")))
    p = p.join(
        last_of_day,
        (F.col("_pdate") == F.col("_prev_day")) & (F.col("_psec") == F.col("security_id")),
        "left",
    )
    pp = F.col("_prior_price")
    checks = [
        ("null_security", F.col("security_id").isNull()),
        ("unknown_security", F.col("security_id").isNotNull() & F.col("_known").isNull()),
        ("non_positive", F.col("price").isNull() | (F.col("price") <= 0)),
        ("stale", F.to_date("price_timestamp") < F.col("feed_date")),
        ("outlier", (F.col("price") > 0) & (pp > 0) & (F.abs(F.col("price") / pp - 1) > F.lit(move))),
        ("duplicate", F.col("id") != F.col("_top_id")),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )
    return p.select(
        *[c for c in price.columns], reasons.alias("reasons")
    )
