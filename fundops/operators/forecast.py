"""Cash that pending trades will bring or take as they settle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundops import settings
from fundops.operators.valuation import closing_cash

_REPORT = ("pool_id", "security_id", "side", "status", "quantity", "price", "settlement_date")


def pending_spans(trades: DataFrame) -> DataFrame:
    """The reports that leave a trade pending, each with the days on which it is the latest one.

    A report counts from its feed_date (``since``) until the trade is reported again
    (``until``, exclusive; NULL if it never is). Only the last report of a day counts. Rows
    without a trade_id are trades of their own.
    """
    reports = trades.where(F.col("feed_date").isNotNull())
    report = F.struct(*_REPORT)
    known = reports.where(F.col("trade_id").isNotNull()).groupBy("trade_id", "feed_date").agg(
        F.max_by(report, F.struct("id")).alias("report"))
    following = F.lead("feed_date").over(Window.partitionBy("trade_id").orderBy("feed_date"))
    spans = known.select(F.col("feed_date").alias("since"), following.alias("until"), "report").unionByName(
        reports.where(F.col("trade_id").isNull()).select(
            F.col("feed_date").alias("since"), F.lit(None).cast("date").alias("until"), report.alias("report")))
    return spans.where(F.col("report.status") == "PENDING").select("since", "until", "report.*")


def cash_forecast(
    trades: DataFrame,
    cash: DataFrame,
    pools: DataFrame,
    security: DataFrame,
    rates: DataFrame,
    calendar: DataFrame,
    unknown_currency: str = settings.UNKNOWN_SECURITY_CURRENCY,
) -> DataFrame:
    """Per business day and pool: cash now, open trades, and the lowest balance while they settle.

    Pending trades are first added up by pool, currency, due date and span, so only these
    few sums, and not the trades, are repeated for each day on which they are open. A trade
    that is overdue or has no settlement date falls due on the day itself; amounts of one
    due date are netted. A trade without an amount is only counted; unknown cash leaves the
    lowest balance unknown.
    """
    master = security.select("security_id", F.col("currency").alias("_currency"), F.lit(True).alias("_known"))
    currency = F.when(F.col("_known"), F.col("_currency")).otherwise(F.lit(unknown_currency))
    size = F.col("quantity") * F.col("price")
    signed = F.when(F.col("side") == "SELL", size).otherwise(-size)
    sums = (
        pending_spans(trades)
        .join(master, "security_id", "left")
        .groupBy("pool_id", currency.alias("currency"), "settlement_date", "since", "until")
        .agg(F.count(F.lit(1)).alias("trades"), F.sum(F.when(signed > 0, signed)).alias("in"), F.sum(F.when(signed < 0, signed)).alias("out"))
    )
    days = F.broadcast(calendar.select(F.col("cal_date").alias("day")))
    open_sums = sums.join(days, (F.col("day") >= F.col("since")) & (F.col("until").isNull() | (F.col("day") < F.col("until"))))
    quotes = F.broadcast(rates.select(F.col("rate_day").alias("day"), "currency", "rate"))
    rate = F.coalesce(F.col("rate"), F.lit(1.0))
    by_due = (
        open_sums.join(quotes, ["day", "currency"], "left")
        .groupBy("day", "pool_id", F.greatest("settlement_date", "day").alias("due"))
        .agg(F.sum("trades").alias("trades"), F.coalesce(F.sum(F.col("in") * rate), F.lit(0.0)).alias("in"),
             F.coalesce(F.sum(F.col("out") * rate), F.lit(0.0)).alias("out"))
    )
    so_far = Window.partitionBy("day", "pool_id").orderBy("due").rowsBetween(Window.unboundedPreceding, 0)
    moves = by_due.withColumn("balance", F.sum(F.col("in") + F.col("out")).over(so_far)).groupBy("day", "pool_id").agg(
        F.sum("trades").alias("trades"), F.sum("in").alias("in"), F.sum("out").alias("out"), F.min("balance").alias("lowest"))
    now = closing_cash(cash).withColumnRenamed("feed_date", "day")
    grid = pools.select("pool_id").distinct().join(days)
    none = F.lit(0.0)
    held = F.when(F.col("has_cash"), F.col("cash")).otherwise(none)
    return grid.join(now, ["day", "pool_id"], "left").join(moves, ["day", "pool_id"], "left").select(
        F.col("day").alias("forecast_date"), "pool_id", held.alias("cash_now"),
        F.coalesce("trades", F.lit(0)).cast("long").alias("open_trades"),
        F.coalesce("in", none).alias("receipts"), F.abs(F.coalesce("out", none)).alias("payments"),
        (held + F.least(none, F.coalesce("lowest", none))).alias("lowest_cash"),
    )
