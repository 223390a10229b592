"""Bounded samples of labelled rows, for fitting small classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Longer texts give a passage of so many characters to a sample, so that its size in bytes is bounded too.
LONGEST = 20_000


def labelled_sample(rows: DataFrame, label: str, text: str, most: int, keys: list[str]) -> list[tuple]:
    """About ``most`` rows of each label, or all if there are fewer, as (label, text) on the driver.

    Rows are chosen by a hash of ``keys``, the same ones each time; a repeated row counts
    once. At most twice ``most`` rows per label are returned, whatever the hash does. The
    passage of a long text begins at a place that differs from text to text.
    """
    rows = rows.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, most / n))])
    ticket = F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))
    begin = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - LONGEST, F.lit(0)) + 1).cast("int") + 1
    picked = rows.where(ticket < share[F.col(label)]).select(F.col(label).alias("label"), F.substring(text, begin, F.lit(LONGEST)).alias("passage"), ticket.alias("ticket")).distinct()
    place = F.row_number().over(Window.partitionBy("label").orderBy("ticket", "passage"))
    return sorted((r[0], r[1]) for r in picked.withColumn("place", place).where(F.col("place") <= 2 * most).collect())
