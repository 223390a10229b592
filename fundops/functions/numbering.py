"""Dense numbering of rows within groups, split so that no group is sorted whole in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def number_within_groups(
    df: DataFrame,
    group_cols: list[str],
    split_cols: str | list[str],
    order: list[Column],
    out: str = "seq",
) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each group, ordered by ``split_cols`` (NULLs last), then ``order``.

    A window partitioned by the group alone would sort a whole group (say a
    day's breaks) in one task. Here rows are numbered within (group,
    split_cols) sub-groups, and each sub-group is offset by the row count of
    the sub-groups before it: the counts (one row per sub-group) get a running
    sum per group and are joined back. Both uses read the same shuffle of
    ``df``, which Spark computes once. ``order`` should make the order total,
    so that recomputing a lost partition gives the same numbers.
    """
    splits = [split_cols] if isinstance(split_cols, str) else split_cols
    sub = group_cols + splits
    part = Window.partitionBy(*sub)
    numbered = df.withColumn("_rn", F.row_number().over(part.orderBy(*order))).withColumn(
        "_cnt", F.count(F.lit(1)).over(part)
    )
    counts = numbered.select(*sub, "_cnt").dropDuplicates(sub)
    w = Window.partitionBy(*group_cols).orderBy(*[F.col(c).asc_nulls_last() for c in splits]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(*[F.col(c).alias("_o_" + c) for c in sub],
                            F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off"))
    cond = [F.col(c).eqNullSafe(F.col("_o_" + c)) for c in sub]
    return numbered.join(offsets, cond, "inner").select(
        *df.columns, (F.col("_off") + F.col("_rn")).alias(out)
    )


def descending_value_bucket(value: Column, per_decade: int = 20) -> Column:
    """A split key for :func:`number_within_groups` when rows are ranked by ``value`` descending.

    Ascending bucket order is descending value order: log-spaced buckets (``per_decade``
    per power of ten) for values >= 0, then one bucket for negative values, then NULL.
    Each group's ranking is thereby spread over many sub-groups.
    """
    return F.when(value >= 0, -F.floor(F.log10(value + F.lit(1.0)) * per_decade)).when(
        value < 0, F.lit(1_000_000)
    ).cast("long")
