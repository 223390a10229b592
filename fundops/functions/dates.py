"""Business-day arithmetic on a Monday-Friday calendar without holidays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def add_business_days(d: Column, n: int) -> Column:
    """Date plus ``n`` Monday-Friday days (``n`` < 0 steps back). A weekend start counts from the
    next Monday going forward and from the previous Friday going back.

    With w = weekday (Monday 0) and t = min(w, 4 if n > 0 else 5) + n, the result is
    d + 7 * floor(t / 5) + (t mod 5) - w.
    """
    if n == 0:
        return d
    w = F.weekday(d)
    t = F.least(w, F.lit(4 if n > 0 else 5)) + F.lit(n)
    return F.date_add(d, (F.lit(7) * F.floor(t / 5) + F.pmod(t, F.lit(5)) - w).cast("int"))


def business_days_between(lo: Column, hi: Column) -> Column:
    """Array of the Monday-Friday dates from ``lo`` to ``hi`` inclusive (empty when either is NULL)."""
    return F.coalesce(
        F.filter(F.sequence(lo, hi), lambda x: F.weekday(x) < 5),
        F.array().cast("array<date>"),
    )
