"""Lazily built intermediate results over one set of input tables.

A :class:`Book` wires the operators into one DAG: calendar, daily prices and
FX rates are shared by checks, reconciliation and valuation; triage follows
reconciliation; reports follow all of them. Nothing runs until a job asks for
a result.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundops import settings
from fundops.operators import calendar as cal
from fundops.operators import pricing, quality, reconcile, triage, valuation
from fundops.sources.store import ensure_checkpoint_dir
from fundops.sources.tables import Tables


class Book:
    def __init__(self, tables: Tables, days: DataFrame | None = None, nav_seed: DataFrame | None = None,
                 calendar: DataFrame | None = None):
        """``days`` (a ``cal_date`` column) limits the days that are checked and valued, e.g. to the
        accepted days of a daily close; by default every business day of the feed window."""
        self.t = tables
        self._days = days
        self._nav_seed = nav_seed
        if calendar is not None:
            self.__dict__["calendar"] = calendar

    @property
    def spark(self):
        return self.t.spark

    def feeds(self) -> dict[str, DataFrame]:
        return {name: self.t.get(name) for name in settings.FEED_TABLES}

    @cached_property
    def calendar(self) -> DataFrame:
        return cal.calendar_of(*self.feeds().values())

    @cached_property
    def run_days(self) -> DataFrame:
        """The calendar rows of the days that are checked and valued."""
        if self._days is None:
            return self.calendar
        return self.calendar.join(F.broadcast(self._days.select("cal_date")), "cal_date", "left_semi")

    @cached_property
    def daily(self) -> DataFrame:
        return pricing.daily_price(self.t.fact_price)

    @cached_property
    def rates(self) -> DataFrame:
        """FX rates per business day and currency, materialised once: the table has days x currencies
        rows whatever the data volume, and many plans join it, so it is checkpointed (into
        spark.checkpoint.dir) instead of being rederived in each of them."""
        ensure_checkpoint_dir(self.spark)
        return F.broadcast(pricing.fx_rates_asof(self.t.fact_fx, self.calendar).checkpoint(eager=True))

    @cached_property
    def scrubbed(self) -> DataFrame:
        return pricing.scrubbed_prices(self.daily, self.calendar)

    @cached_property
    def open_breaks(self) -> DataFrame:
        """Breaks without ids, for reports that only count or add them up: numbering costs a sort and a join."""
        return reconcile.open_breaks(
            self.t.fact_position_internal, self.t.fact_position_custodian, self.daily, self.t.dim_security, self.rates
        )

    @cached_property
    def breaks(self) -> DataFrame:
        """Registered breaks (recon_exception layout, triage fields NULL)."""
        return reconcile.register_breaks(self.open_breaks)

    @cached_property
    def dq(self) -> DataFrame:
        return quality.dq_check_results(self.feeds(), self.t.dim_security, self.t.dim_pool, self.run_days)

    @cached_property
    def scorecard(self) -> DataFrame:
        return quality.dq_scorecard(self.dq)

    @cached_property
    def nav(self) -> DataFrame:
        return valuation.pool_nav(
            self.t.fact_position_internal, self.t.fact_cash, self.scrubbed, self.t.dim_security, self.rates,
            self.t.dim_pool, self.t.client_allocation, self.calendar,
            days=None if self._days is None else self.run_days.select("cal_date"),
            seed=self._nav_seed,
        )

    @cached_property
    def holdings(self) -> DataFrame:
        return valuation.client_holdings(self.t.client_allocation, self.nav, self.run_days)

    @cached_property
    def pnl(self) -> DataFrame:
        return valuation.daily_pnl(self.nav, self.calendar)

    @cached_property
    def context(self) -> DataFrame:
        return triage.break_context(
            self.breaks, self.t.fact_trade, self.t.fact_price, self.daily, self.t.fact_fx, self.t.dim_security
        )

    @cached_property
    def triage(self) -> DataFrame:
        return triage.triage_rules(self.context, self.breaks)

    @cached_property
    def cash_recon(self) -> DataFrame:
        return reconcile.cash_reconciliation(self.t.fact_cash, self.t.fact_trade, self.t.dim_security, self.rates)
