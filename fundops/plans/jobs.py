"""Back-office jobs. Each takes a SparkSession and the folder of input tables.

Jobs that persist results write them to the :class:`~fundops.sources.store.Store`
of the session (under ``spark.checkpoint.dir``) and return what was stored,
read back; the others return a lazy DataFrame.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundops.operators import calendar as cal
from fundops.operators import forecast, pricing, quality, reconcile, valuation
from fundops.plans.book import Book
from fundops.sources.store import Store
from fundops.sources.tables import load


def book(spark: SparkSession, data_dir: str) -> Book:
    return Book(load(spark, data_dir))


def store_for(spark: SparkSession, data_dir: str) -> Store:
    """The store of one input folder: results of different inputs never mix."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return Store.for_session(spark, name=f"fundops/{key}")


# -- calendar and prices -----------------------------------------------------


def business_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    return cal.business_calendar(*b.feeds().values())


def daily_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return book(spark, data_dir).daily


def fx_rates_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    return book(spark, data_dir).rates


def scrubbed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return book(spark, data_dir).scrubbed


# -- reconciliation ----------------------------------------------------------

#: Breaks of all delivered days; those of closed days, with their triage, are in recon_exception.
ALL_BREAKS = "recon_all_days"

BREAK_COLUMNS = ["break_id", "run_date", "pool_id", "security_id", "break_type", "internal_qty", "custodian_qty",
                 "qty_diff", "mv_impact_cad", "severity", "status"]


def position_reconciliation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    st = store_for(spark, data_dir)
    st.replace_days(ALL_BREAKS, b.breaks, "run_date", days=_book_days(b))
    return st.read_days(ALL_BREAKS, b.breaks.schema, "run_date").select(*BREAK_COLUMNS)


def _book_days(b: Book) -> DataFrame:
    """Business days and all others on which a position feed has rows."""
    feeds = b.t.fact_position_internal.select("feed_date").union(b.t.fact_position_custodian.select("feed_date"))
    return b.calendar.select(F.col("cal_date").alias("run_date")).union(feeds.distinct()).distinct()


def _run_days(b: Book, col: str) -> DataFrame:
    return b.run_days.select(F.col("cal_date").alias(col))


def severity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.severity_audit(book(spark, data_dir).breaks)


def position_breaks_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return reconcile.position_breaks_latest(t.fact_position_internal, t.fact_position_custodian)


def trade_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.trade_aging(load(spark, data_dir).fact_trade)


def settlement_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.settlement_date_audit(load(spark, data_dir).fact_trade)


def cash_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return book(spark, data_dir).cash_recon.drop("cash_id")


def break_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    return reconcile.break_aging(b.breaks, b.calendar)


def break_clearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long breaks take to clear, per root cause and owner team; each episode is triaged on its first day."""
    b = book(spark, data_dir)
    episodes = reconcile.break_episodes(b.open_breaks, b.calendar).checkpoint(eager=True)
    return reconcile.break_clearance(episodes, rule_triage(b, episodes))


# -- data quality ------------------------------------------------------------

DQ_COLUMNS = quality.RESULT_COLUMNS


def dq_check_run(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    st = store_for(spark, data_dir)
    # kept apart from the checks of closed days, which cover accepted deliveries only
    st.replace_days("dq_all_days", b.dq, "run_date", days=_run_days(b, "run_date"))
    return st.read_days("dq_all_days", b.dq.schema, "run_date")


def dq_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return book(spark, data_dir).scorecard


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    return quality.dq_check_results(b.feeds(), b.t.dim_security, b.t.dim_pool, b.run_days, with_order=True)


def dq_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    from fundops.operators import reports

    return reports.dq_trend(book(spark, data_dir).dq)


def unpriced_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return quality.unpriced_holdings(t.fact_position_internal, t.fact_price)


def duplicate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_prices(load(spark, data_dir).fact_price)


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows of all six feeds with reasons; clean and quarantined rows are written per feed."""
    b = book(spark, data_dir)
    flags = quality.feed_quarantine_flags(b.feeds(), b.t.dim_security, b.t.dim_pool)
    st = store_for(spark, data_dir)
    st.overwrite("quarantine/feed_rows", flags)
    stored = st.read("quarantine/feed_rows", flags.schema)
    for table, df in b.feeds().items():
        bad = stored.where(F.col("feed") == table).select("id", "reasons")
        st.overwrite(f"quarantine/{table}", df.join(bad, "id"))
        st.overwrite(f"clean/{table}", df.join(bad, "id", "left_anti"))
    return stored


def price_exception_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows failing any test, with reasons; quarantined and clean rows are written."""
    t = load(spark, data_dir)
    flagged = pricing.price_exception_rows(t.fact_price, t.dim_security)
    st = store_for(spark, data_dir)
    st.overwrite("quarantine/price_rows", flagged.where(F.size("reasons") > 0))
    st.overwrite("clean/price_rows", flagged.where(F.size("reasons") == 0).drop("reasons"))
    return st.read("quarantine/price_rows", flagged.schema).select("id", "feed_date", "security_id", "reasons")


# -- valuation ---------------------------------------------------------------


def nav_run(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    st = store_for(spark, data_dir)
    # kept apart from the NAV of closed days, which covers accepted deliveries only
    st.replace_days("nav_all_days", b.nav, "nav_date", days=_run_days(b, "nav_date"))
    return st.read_days("nav_all_days", b.nav.schema, "nav_date")


def client_holding_run(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    st = store_for(spark, data_dir)
    st.replace_days("client_holding_all_days", b.holdings, "holding_date", days=_run_days(b, "holding_date"))
    return st.read_days("client_holding_all_days", b.holdings.schema, "holding_date")


def daily_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return book(spark, data_dir).pnl


def same_day_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    return valuation.same_day_valuation(b.t.fact_position_internal, b.daily, b.t.fact_fx, b.t.dim_security)


def client_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.client_concentration(book(spark, data_dir).holdings)


def nav_tieout(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    return valuation.nav_tieout(b.nav, b.holdings)


def nav_movement_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pool's daily NAV change by prices, exchange rates, holdings, cash and fee."""
    b = book(spark, data_dir)
    return valuation.nav_movement(b.t.fact_position_internal, b.t.fact_cash, b.scrubbed, b.t.dim_security, b.rates, b.nav, b.calendar)


def restatement_impact(spark: SparkSession, data_dir: str, corrected: DataFrame | None = None) -> DataFrame:
    """What corrected prices (default: the redelivered price files) would change; nothing is booked."""
    b = book(spark, data_dir)
    return valuation.restatement_impact(
        b.t.fact_position_internal, b.t.fact_cash, b.t.fact_price, b.t.price_redelivery if corrected is None else corrected,
        b.daily, b.scrubbed, b.t.dim_security, b.rates, b.t.dim_pool, b.t.client_allocation, b.calendar,
    )


def client_look_through(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """What each client holds of every security through all its pools."""
    b = book(spark, data_dir)
    return valuation.client_look_through(
        b.t.fact_position_internal, b.scrubbed, b.t.dim_security, b.rates, b.t.dim_pool, b.t.client_allocation, as_of)


def client_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statements of all clients; a month's earlier statements are replaced."""
    b = book(spark, data_dir)
    st = store_for(spark, data_dir)
    statements = valuation.client_statement(b.t.client_allocation, b.t.dim_client, b.nav, b.calendar)
    months = b.calendar.select(F.trunc("cal_date", "month").alias("month")).distinct()
    st.replace_days("client_statement", statements, "month", days=months)
    return st.read_days("client_statement", statements.schema, "month")


def cash_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pool's cash as its pending trades settle, as seen on every business day."""
    b = book(spark, data_dir)
    return forecast.cash_forecast(b.t.fact_trade, b.t.fact_cash, b.t.dim_pool, b.t.dim_security, b.rates, b.calendar)


# -- triage ------------------------------------------------------------------


def break_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return book(spark, data_dir).context


TRIAGE_COLUMNS = ["break_id", "run_date", "root_cause", "owner_team", "priority", "resolution_note", "mode"]


def triaged_breaks(breaks: DataFrame, triage_rows: DataFrame) -> DataFrame:
    """The breaks with the four triage fields filled in by break_id (status unchanged)."""
    t = triage_rows.select(
        "break_id", F.col("root_cause").alias("_rc"), F.col("resolution_note").alias("_note"),
        F.col("owner_team").alias("_team"), F.col("priority").alias("_prio"),
    )
    return breaks.join(t, "break_id", "left").select(
        "break_id", "run_date", "pool_id", "security_id", "break_type", "internal_qty", "custodian_qty",
        "qty_diff", "mv_impact_cad", "severity",
        F.coalesce("_rc", "ai_root_cause").alias("ai_root_cause"),
        F.coalesce("_note", "ai_resolution_note").alias("ai_resolution_note"),
        F.coalesce("_team", "ai_owner_team").alias("ai_owner_team"),
        F.coalesce("_prio", "ai_priority").alias("ai_priority"),
        "status",
    )


def write_triage(store: Store, table: str, breaks: DataFrame, triage_rows: DataFrame, days: DataFrame) -> DataFrame:
    """Write the triage fields onto the stored breaks by break_id (status unchanged)."""
    updated = triaged_breaks(breaks, triage_rows)
    # stage the update as a checkpoint: the store's own rows are read while being replaced
    staged = updated.checkpoint(eager=True)
    store.replace_days(table, staged, "run_date", days=days)
    return store.read_days(table, updated.schema, "run_date")


def rule_triage(b: Book, breaks: DataFrame) -> DataFrame:
    """Rule triage of the given (e.g. stored) breaks over the book's inputs."""
    from fundops.operators import triage

    ctx = triage.break_context(breaks, b.t.fact_trade, b.t.fact_price, b.daily, b.t.fact_fx, b.t.dim_security)
    return triage.triage_rules(ctx, breaks)


def break_triage_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage every stored break by the rules and write the fields onto the stored breaks."""
    b = book(spark, data_dir)
    st = store_for(spark, data_dir)
    days = _book_days(b)
    st.replace_days(ALL_BREAKS, b.breaks, "run_date", days=days)
    stored = st.read_days(ALL_BREAKS, b.breaks.schema, "run_date")
    final = write_triage(st, ALL_BREAKS, stored, rule_triage(b, stored), days)
    return final.select(
        "break_id", "run_date", F.col("ai_root_cause").alias("root_cause"), F.col("ai_owner_team").alias("owner_team"),
        F.col("ai_priority").alias("priority"), F.col("ai_resolution_note").alias("resolution_note"),
        F.lit("rule").alias("mode"),
    )


def triage_model(spark: SparkSession, data_dir: str, classifier=None) -> DataFrame:
    """Classifier triage with rule fallback, stored once so retries do not re-classify."""
    from fundops.operators import triage

    b = book(spark, data_dir)
    # the breaks and their context are computed once: answers, their validation and the rules all read them
    breaks = b.breaks.checkpoint(eager=True)
    context = triage.break_context(breaks, b.t.fact_trade, b.t.fact_price, b.daily, b.t.fact_fx, b.t.dim_security)
    result = triage.triage_model(context.checkpoint(eager=True), breaks, classifier or triage.signal_classifier)
    st = store_for(spark, data_dir)
    st.overwrite("triage_model", result)
    return st.read("triage_model", result.schema)


# -- book-keeping ------------------------------------------------------------


def position_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    from fundops.operators import books

    b = book(spark, data_dir)
    return books.position_rollforward(b.t.fact_position_internal, b.t.fact_trade, b.calendar)


def position_rollforward_vs_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and pool, the holdings that settled trades do not explain."""
    from fundops.operators import books

    b = book(spark, data_dir)
    rolled = books.position_rollforward(b.t.fact_position_internal, b.t.fact_trade, b.calendar)
    return books.rollforward_against_book(rolled, b.t.fact_position_internal, b.calendar)


def trade_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade through all its reports to its latest status."""
    from fundops.operators import books

    return books.trade_lifecycle(load(spark, data_dir).fact_trade)


def cash_ledger_build(spark: SparkSession, data_dir: str) -> DataFrame:
    from fundops.operators import books

    b = book(spark, data_dir)
    return books.cash_ledger_build(
        b.t.dim_pool, b.t.fact_position_internal, b.daily, b.t.dim_security, b.rates, b.t.fact_trade, b.calendar
    )


def security_master_build(spark: SparkSession, data_dir: str) -> DataFrame:
    from fundops.operators import books

    t = load(spark, data_dir)
    return books.security_master_build(t.dim_security, t.dim_pool)


def price_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return pricing.price_overlay(t.fact_price, t.vendor_close, t.dim_security)


# -- reports -----------------------------------------------------------------


def _reports():
    from fundops.operators import reports

    return reports


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    return _reports().daily_summary(b.calendar, b.scorecard, b.nav, b.open_breaks, b.t.fact_trade)


def exception_report(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    return _reports().exception_report(b.breaks, b.triage)


def nav_report(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    return _reports().nav_report(b.nav, b.t.dim_pool, b.pnl)


def holdings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    return _reports().holdings_report(b.holdings, b.t.dim_client, b.t.dim_pool)


def trade_blotter(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().trade_blotter(load(spark, data_dir).fact_trade)


def row_alert_level(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    return _reports().row_alert_level(b.breaks, b.cash_recon, b.t.fact_trade)


def nav_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().nav_trend(book(spark, data_dir).nav)


def top_breaks_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().top_breaks_daily(book(spark, data_dir).breaks)


def period_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    return _reports().period_metrics(b.nav, b.scorecard, b.open_breaks)


def weekly_rollup(spark: SparkSession, data_dir: str, week_end=None) -> DataFrame:
    b = book(spark, data_dir)
    r = _reports()
    return r.weekly_rollup(r.period_metrics(b.nav, b.scorecard, b.open_breaks), b.calendar, week_end)


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    r = _reports()
    return r.monthly_rollup(r.period_metrics(b.nav, b.scorecard, b.open_breaks))


def breaks_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().breaks_by_severity(book(spark, data_dir).open_breaks)


def breaks_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().breaks_by_type(book(spark, data_dir).open_breaks)


def nav_by_pool(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    b = book(spark, data_dir)
    return _reports().nav_by_pool(b.nav, b.t.dim_pool, as_of)


def client_totals(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    b = book(spark, data_dir)
    return _reports().client_totals(b.holdings, b.t.dim_client, as_of)


def top_breaks_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest breaks of all days; only these are triaged."""
    b = book(spark, data_dir)
    largest = _reports().largest_breaks(b.breaks).checkpoint(eager=True)
    return _reports().top_breaks_overall(largest, b.t.dim_security, rule_triage(b, largest))


def kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    return _reports().kpi_snapshot(b.nav, b.scorecard, b.open_breaks)


def daily_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _reports()
    b = book(spark, data_dir)
    return r.daily_narrative(r.kpi_snapshot(b.nav, b.scorecard, b.open_breaks))


def break_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().break_type_summary(book(spark, data_dir).open_breaks)


def bi_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    return _reports().bi_measures(b.calendar, b.t.dim_pool, b.nav, b.dq, b.open_breaks, b.t.fact_trade)


def breaks_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    return _reports().breaks_by_owner(b.breaks, b.triage)


def break_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().break_matrix(book(spark, data_dir).open_breaks)


def open_break_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().open_break_trend(book(spark, data_dir).open_breaks)


def unit_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    return _reports().unit_price_trend(b.nav, b.t.dim_pool)


def fx_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    return _reports().fx_gap_report(b.calendar, b.t.fact_position_internal, b.t.dim_security, b.rates, b.t.fact_fx)


def distinct_held_securities_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().distinct_held_securities_approx(load(spark, data_dir).fact_position_internal)


def break_impact_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().break_impact_percentiles(book(spark, data_dir).open_breaks)


# -- loading, daily close and restatement -----------------------------------


def feed_day_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the six feeds of every complete delivered day; six status rows per listed day."""
    from fundops.sources import landing

    t = load(spark, data_dir)
    st = store_for(spark, data_dir)
    days = landing.land_feeds(t, st)
    return landing.ingest_status(days, landing.landed_tables(t, st))


def reference_data_load(spark: SparkSession, data_dir: str) -> DataFrame:
    from fundops.sources import landing

    return landing.load_reference(load(spark, data_dir), store_for(spark, data_dir))


def close_days(spark: SparkSession, tables, store: Store, days: DataFrame | None = None) -> DataFrame:
    """Run the daily close over landed rows for ``days`` (default: every accepted day).

    Checks, breaks, NAV and holdings are computed in one plan for all the days
    and each result replaces its days in the store; triage is then written
    onto the stored breaks and one status record per day is stored (Parquet and
    one JSON document per day). Returns the status rows.
    """
    from fundops.operators import reports
    from fundops.plans import close_reports
    from fundops.sources import landing

    landed = landing.landed_tables(tables, store)
    accepted = landing.landed_days(store)
    if days is not None:
        accepted = accepted.join(days.select("cal_date"), "cal_date", "left_semi")
    b = Book(landed, days=accepted)
    run_days = b.run_days.select("cal_date").checkpoint(eager=True)
    from fundops.operators.valuation import NAV_COLUMNS

    nav_schema = b.nav.schema
    seed = store.read_days("fact_nav", nav_schema, "nav_date").select(*NAV_COLUMNS).checkpoint(eager=True)
    b = Book(landed, days=run_days, nav_seed=seed, calendar=b.calendar)

    def day_col(name: str) -> DataFrame:
        return run_days.select(F.col("cal_date").alias(name))

    from fundops.sources.store import new_load_id, run_concurrently

    # the day's breaks are fixed once (numbered, lineage cut) and triaged before they are stored,
    # so recon_exception is written once with its triage fields
    sides = [df.join(F.broadcast(day_col("feed_date")), "feed_date", "left_semi") for df in (landed.fact_position_internal, landed.fact_position_custodian)]
    # numbering reads its input twice, so positions are matched and sized before it
    sized = reconcile.open_breaks(*sides, b.daily, b.t.dim_security, b.rates).checkpoint(eager=True)
    breaks = reconcile.register_breaks(sized).checkpoint(eager=True)
    triaged = triaged_breaks(breaks, rule_triage(b, breaks))
    # checks, breaks and NAV are independent: written concurrently, then committed together
    first = new_load_id()
    run_concurrently(
        lambda: store.write_days("dq_result", b.dq, "run_date", first),
        lambda: store.write_days("recon_exception", triaged, "run_date", first),
        lambda: store.write_days("fact_nav", b.nav, "nav_date", first),
    )
    store.publish_days(["dq_result", "recon_exception", "fact_nav"], run_days, "cal_date", first)
    # holdings read the stored NAV instead of recomputing it
    stored_nav = store.read_days("fact_nav", b.nav.schema, "nav_date")
    holdings = valuation.client_holdings(b.t.client_allocation, stored_nav, b.run_days)
    store.replace_days("fact_client_holding", holdings, "holding_date", days=day_col("holding_date"))
    # fresh reads: a DataFrame lists its files when created, and the writes above replaced some
    dq = store.read_days("dq_result", b.dq.schema, "run_date")
    nav = store.read_days("fact_nav", b.nav.schema, "nav_date")
    final_breaks = store.read_days("recon_exception", b.breaks.schema, "run_date")
    from fundops.operators import quality

    status = reports.run_status(day_col("date"), quality.dq_scorecard(dq), nav, final_breaks)
    store.replace_days("run_status", status, "date", days=day_col("date"))
    stored = store.read_days("run_status", status.schema, "date")
    closed = stored.join(F.broadcast(day_col("date")), "date", "left_semi")
    close_reports.write_status_documents(store, closed)
    # reports of these days read what this close read and wrote, until they are closed again
    store.pin_days(run_days, "cal_date")
    return closed


def daily_close_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every delivered day, then close every accepted day; one status row per closed day."""
    from fundops.sources import landing

    t = load(spark, data_dir)
    st = store_for(spark, data_dir)
    landing.land_feeds(t, st)
    return close_days(spark, t, st)


def _closed_store(spark: SparkSession, data_dir: str) -> Store:
    """The store of the daily close; the close is run first if it never was."""
    from fundops.sources.store import PINS

    st = store_for(spark, data_dir)
    if not st.exists(PINS):
        daily_close_run(spark, data_dir)
    return st


def daily_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily workbook's seven tables for every closed day, from what its close stored."""
    from fundops.plans import close_reports

    return close_reports.write_report_pack(load(spark, data_dir), _closed_store(spark, data_dir))


def daily_close_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status document of each closed day, as the alerting flow reads it."""
    from fundops.plans import close_reports

    return close_reports.read_status_documents(_closed_store(spark, data_dir))


#: Breaks of a severity that are large for their pool.
LARGE_BREAKS = """
SELECT b.run_date, b.pool_id, count(*) AS breaks, sum(b.mv_impact_cad) AS impact_cad, max(n.nav_cad) AS nav_cad,
       try_divide(sum(b.mv_impact_cad), max(n.nav_cad)) AS impact_share
FROM recon_exception b LEFT JOIN fact_nav n ON n.nav_date = b.run_date AND n.pool_id = b.pool_id
WHERE b.severity = :severity
GROUP BY b.run_date, b.pool_id
"""


def sql_query(spark: SparkSession, data_dir: str, text: str = LARGE_BREAKS, values: dict | None = None) -> DataFrame:
    """Answer SQL over the input tables, dim_date and the four result tables, all by name.

    ``values`` fill the text's ``:name`` placeholders and never act as SQL. The tables are
    temporary views; only those that the text names are computed.
    """
    from fundops.sources import landing
    from fundops.sources.tables import register_views

    b = book(spark, data_dir)
    register_views(b.t)
    results = {
        "dim_date": landing.date_dimension(cal.feed_window(*b.feeds().values())), "dq_result": b.dq,
        "recon_exception": triaged_breaks(b.breaks, b.triage), "fact_nav": b.nav, "fact_client_holding": b.holdings,
    }
    for name, df in results.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args={"severity": "HIGH"} if values is None else values)


def catch_up(spark: SparkSession, data_dir: str, store: Store, target=None) -> DataFrame:
    """Business days up to ``target`` without stored NAV, in date order; they are then landed and closed.

    Days that follow one another are closed in one run. After a gap the next run begins
    with the stored NAV of the day before it, on which that day's fee is charged. Returns the list as it was before closing. A target outside the calendar is an error.
    """
    from pyspark.sql.window import Window

    from fundops.operators.valuation import NAV_COLUMNS
    from fundops.sources import landing

    t = load(spark, data_dir)
    calendar = cal.calendar_of(*[t.get(n) for n in cal_feeds()])
    end = calendar.agg(F.max("cal_date")).scalar() if target is None else F.lit(target).cast("date")
    known = calendar.where(F.col("cal_date") == end).count()
    if known == 0:
        raise ValueError(f"target {target} is not a business day of the feed window")
    nav_schema = Book(t, calendar=calendar).nav.schema
    closed = store.read_days("fact_nav", nav_schema, "nav_date").select(F.col("nav_date").alias("cal_date")).distinct()
    todo = (
        calendar.where(F.col("cal_date") <= end)
        .join(closed, "cal_date", "left_anti")
        .join(calendar.select("cal_date", F.row_number().over(Window.orderBy("cal_date")).alias("ordinal")), "cal_date")
        .withColumn("run_order", F.row_number().over(Window.orderBy("cal_date")).cast("int"))
        .withColumn("stretch", F.col("ordinal") - F.col("run_order"))
        .checkpoint(eager=True)
    )
    landing.land_feeds(t, store, only=todo.select(F.col("cal_date").alias("feed_date")))
    for row in todo.select("stretch").distinct().orderBy("stretch").collect():
        close_days(spark, t, store, days=todo.where(F.col("stretch") == row.stretch).select("cal_date"))
    return todo.select(F.col("cal_date").alias("run_date"), "run_order")


def cal_feeds() -> tuple[str, ...]:
    from fundops import settings

    return settings.FEED_TABLES


def catch_up_run(spark: SparkSession, data_dir: str, target=None) -> DataFrame:
    """Catch-up over the store kept for the input folder, which later sessions resume."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    st = Store.for_session(spark, name=f"fundops/{key}/catch_up")
    return catch_up(spark, data_dir, st, target)


def restate_day(spark: SparkSession, data_dir: str, store: Store, day, replacements: dict) -> DataFrame:
    """Replace the landed rows of ``day`` for the given feeds and recompute that day and every later one.

    ``replacements`` maps feed table names to DataFrames of corrected rows for
    the day. The replaced feeds are committed together; checks, breaks, NAV
    and holdings are then recomputed from ``day`` on, with the stored NAV of the
    day before as the first fee base. Returns the NAV of every calendar day from ``day``
    on, valued over all corrected feeds; the store holds the accepted days only.
    """
    from fundops.sources import landing
    from fundops.sources.store import new_load_id
    from fundops.sources.tables import clean_nan

    t = load(spark, data_dir)
    d = F.lit(day).cast("date")
    load_id = new_load_id()
    names, corrected = [], {}
    for table, rows in replacements.items():
        cols = t.get(table).columns
        fixed = clean_nan(rows).select(*cols).withColumn("feed_date", d)
        corrected[table] = t.get(table).where(~F.col("feed_date").eqNullSafe(d)).unionByName(fixed)
        store.write_days(landing.LANDED_PREFIX + table, fixed, "feed_date", load_id)
        names.append(landing.LANDED_PREFIX + table)
    day_df = spark.range(1).select(d.alias("feed_date"))
    store.publish_days(names, day_df, "feed_date", load_id)
    later = landing.landed_days(store).where(F.col("cal_date") >= d)
    close_days(spark, t, store, days=later)
    return Book(t.with_tables(**corrected)).nav.where(F.col("nav_date") >= d)


def bi_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the nine tables of the BI model as headed CSV folders; one row per export."""
    from fundops.sources import landing

    b = book(spark, data_dir)
    st = store_for(spark, data_dir)
    # computed once each: triage reads the breaks, holdings read the NAV
    breaks, nav = b.breaks.checkpoint(eager=True), b.nav.checkpoint(eager=True)
    window = cal.feed_window(*b.feeds().values())
    exports = {
        "fact_nav": nav,
        "fact_client_holding": valuation.client_holdings(b.t.client_allocation, nav, b.run_days),
        "recon_exception": triaged_breaks(breaks, rule_triage(b, breaks)),
        "dq_result": b.dq,
        "fact_trade": b.t.fact_trade,
        "dim_pool": b.t.dim_pool,
        "dim_security": b.t.dim_security,
        "dim_client": b.t.dim_client,
        "dim_date": landing.date_dimension(window),
    }
    return landing.export_csv(st, exports)


# -- streaming ---------------------------------------------------------------


def _stream_store(spark: SparkSession, data_dir: str, name: str) -> Store:
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return Store.for_session(spark, name=f"fundops/{key}/{name}")


def feed_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land delivered days as a stream; resumes from its checkpoints."""
    from fundops.streaming import jobs as streaming

    return streaming.feed_stream_ingest_into(spark, data_dir, _stream_store(spark, data_dir, "feed_stream"))


def dq_stream_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality checks revised as feed rows arrive; resumes from its checkpoints."""
    from fundops.streaming import jobs as streaming

    return streaming.dq_stream_monitor_into(spark, data_dir, _stream_store(spark, data_dir, "dq_stream"))


def break_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """HIGH-break alerts per day and pool, revised as position, price and FX rows arrive."""
    from fundops.streaming import jobs as streaming

    return streaming.break_alert_stream_into(spark, data_dir, _stream_store(spark, data_dir, "alert_stream"))


def daily_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status records a daily close would store, computed without writing.

    Only rows of accepted days count, as in the close; one row per accepted business day.
    """
    from fundops import settings
    from fundops.operators import quality, reports
    from fundops.sources import landing

    t = load(spark, data_dir)
    accepted = landing.delivery_days(t.feed_delivery).where("accepted").select("feed_date")
    kept = t.with_tables(**{
        n: t.get(n).join(F.broadcast(accepted), "feed_date", "left_semi") for n in settings.FEED_TABLES
    })
    b = Book(kept, days=accepted.select(F.col("feed_date").alias("cal_date")))
    days = b.run_days.select(F.col("cal_date").alias("date"))
    return reports.run_status(days, quality.dq_scorecard(b.dq), b.nav, b.open_breaks)


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports().run_totals(daily_status(spark, data_dir))


def escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    b = book(spark, data_dir)
    return _reports().escalations(b.calendar, daily_status(spark, data_dir), b.dq)


def currency_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book value in CAD per day, pool and trading currency."""
    b = book(spark, data_dir)
    return valuation.currency_exposure(b.t.fact_position_internal, b.scrubbed, b.t.dim_security, b.rates)


def custodian_timing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Custodian rows a day behind per day and pool, and how many the prior day's book explains."""
    t = load(spark, data_dir)
    return reconcile.custodian_timing_lag(t.fact_position_internal, t.fact_position_custodian)
