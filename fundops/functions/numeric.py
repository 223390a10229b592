"""Numeric column helpers: rounding, NULL-propagating sums, NaN clean-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money and quantity terms are summed as decimals so that the result does not
# depend on the order in which partitions are combined.
SUM_TYPE = DecimalType(38, 10)


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round half away from zero as ``round(x * 10^d) / 10^d`` on doubles.

    The scaled value is rounded to an integer (an exact tie only when the
    double is exactly k + 0.5), then scaled back; this is the rule most SQL
    engines apply to doubles. Adding 0.0 turns a negative zero positive.
    """
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10**digits)
    return F.round(c * F.lit(scale), 0) / F.lit(scale) + F.lit(0.0)


def sql_round(expr: str, digits: int) -> str:
    """The same rounding as :func:`round_half_away`, as SQL text for lambda bodies."""
    scale = float(10**digits)
    return f"(round(({expr}) * {scale}D, 0) / {scale}D)"


def nan_to_null(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def exact_sum(term: Column) -> Column:
    """Order-independent sum of double terms, returned as double; NULL terms are skipped."""
    return F.sum(term.cast(SUM_TYPE)).cast("double")


def strict_sum(term: Column) -> Column:
    """Sum that is NULL when any term is NULL, 0 over no rows."""
    return F.when(F.count_if(term.isNull()) > 0, F.lit(None).cast("double")).otherwise(
        F.coalesce(exact_sum(term), F.lit(0.0))
    )


def severity(impact: Column, high: float, medium: float) -> Column:
    """Grade a CAD impact: HIGH / MEDIUM / LOW, bounds inclusive."""
    return (
        F.when(impact >= F.lit(high), F.lit("HIGH"))
        .when(impact >= F.lit(medium), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )
