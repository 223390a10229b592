"""Mixing sources to target weights by temperature."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundops.sources.store import ensure_checkpoint_dir

_STEPS = 16
_PASSES = 7
_BINS = 10


@dataclass(frozen=True)
class Mixture:
    """Rows repeated to the target weights, the plan by source, and the exponent that was found."""

    rows: DataFrame
    plan: DataFrame
    exponent: float


def _exponent(totals: DataFrame, max_repeats: float | None, min_entropy: float | None) -> float:
    """Search the exponent in [0, 1] that just meets the target.

    Each pass tries evenly spaced exponents in one aggregation over the sources and keeps
    the interval in which the answer changes; only these few figures reach the driver.
    """
    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        tried = [low + (high - low) * i / _STEPS for i in range(_STEPS + 1)]
        log = F.log("size")
        found = (
            totals.select("size", F.explode(F.array(*[F.lit(x) for x in tried])).alias("exponent"))
            .groupBy("exponent")
            .agg(F.sum(F.exp(F.col("exponent") * log)).alias("mass"), F.sum(F.exp(F.col("exponent") * log) * F.col("exponent") * log).alias("moment"), F.max("size").alias("most"), F.min("size").alias("least"))
            .select("exponent", (F.log("mass") - F.col("moment") / F.col("mass")).alias("entropy"), F.pow(F.col("most") / F.col("least"), 1 - F.col("exponent")).alias("repeats"))
            .orderBy("exponent")
            .collect()
        )
        # flattest weights within the repetition limit, or weights nearest to the natural ones with enough entropy
        if max_repeats is not None:
            i = next((i for i, r in enumerate(found) if r.repeats <= max_repeats), _STEPS)
        else:
            i = next((i for i, r in enumerate(found) if r.entropy < min_entropy), _STEPS)
        low, high = tried[max(0, i - 1)], tried[i]
    return high if max_repeats is not None else low


def mix_sources(docs: DataFrame, source: str, size: Column, keys: list[str], max_repeats: float | None = 2.0, min_entropy: float | None = None, budget: float | None = None, seed: int = 0) -> Mixture:
    """Repeat rows so that each source reaches its weight: its share of ``size`` to a common power.

    The exponent lies between 0 (all sources alike) and 1 (natural shares). It is the
    smallest with which no source is repeated more than ``max_repeats`` times as often as
    the least repeated one; or, with ``max_repeats=None``, the largest whose weights have
    an entropy of ``min_entropy`` nats. ``budget`` is the total size to reach. Without
    one, it is the smallest with which every row appears at least once, so nothing is lost.

    Each source spends its budget in passes. A pass is a fresh permutation of the source's
    rows by a hash of ``keys``, ``seed`` and the pass; the last pass stops at the row that
    reaches the budget. ``position`` (0 to 1) is where a copy stands in the mixed stream:
    sorted by it, every stretch of the stream has about the target weights.

    ``rows`` has the columns of ``docs`` and ``epoch`` (pass, from 0), ``position`` and
    ``weight``, which replace columns of those names. A missing source is a source of its
    own; rows without size count as size 0 and are repeated with the others of their
    source. An empty table gives an empty result and the exponent 1.
    """
    if (max_repeats is None) == (min_entropy is None):
        raise ValueError("give either max_repeats or min_entropy")
    ensure_checkpoint_dir(docs.sparkSession)
    row = F.xxhash64(F.lit(seed), *keys)
    slim = docs.select(F.col(source).alias("origin"), row.alias("row"), F.coalesce(size, F.lit(0)).cast("double").alias("size")).checkpoint()
    totals = slim.groupBy("origin").agg(F.greatest(F.sum("size"), F.lit(1.0)).alias("size")).checkpoint()
    exponent = 1.0 if totals.isEmpty() else _exponent(totals, max_repeats, min_entropy)

    mass = F.exp(F.col("exponent") * F.log("size"))
    sums = totals.withColumn("exponent", F.lit(exponent)).agg(F.sum(mass).alias("mass"), F.max(F.col("size") / mass).alias("cover")).first()
    total_mass = sums["mass"] or 1.0
    spend = total_mass * (sums["cover"] or 0.0) if budget is None else budget
    passes = F.col("weight") * spend / F.col("size")
    plan = (
        totals.withColumn("exponent", F.lit(exponent))
        .select("origin", "size", (mass / total_mass).alias("weight"))
        .withColumn("passes", F.when(F.abs(passes - F.round(passes)) < 1e-9, F.round(passes)).otherwise(passes))
        .withColumn("full", F.floor("passes"))
    )

    # where the last pass stops: first the bin of the permutation, then the row in it
    last = slim.join(plan.select(F.col("origin").alias("name"), "full", ((F.col("passes") - F.col("full")) * F.col("size")).alias("rest")), F.col("origin").eqNullSafe(F.col("name")))
    last = last.where("rest > 0").select("origin", "rest", "size", F.xxhash64("row", "full").alias("turn")).withColumn("bin", F.shiftright("turn", 64 - _BINS))
    bins = last.groupBy("origin", "rest", "bin").agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("origin").orderBy("bin")) - F.col("size")
    cut = bins.withColumn("before", before).where("before < rest and before + size >= rest").select(F.col("origin").alias("name"), F.col("bin").alias("at"), "before")
    inside = last.join(cut, F.col("origin").eqNullSafe(F.col("name")) & (F.col("bin") == F.col("at")))
    start = F.col("before") + F.sum("size").over(Window.partitionBy("origin").orderBy("turn")) - F.col("size")
    stop = inside.withColumn("start", start).where("start < rest").groupBy("origin").agg(F.max("turn").alias("stop"))
    plan = (
        plan.join(stop.withColumnRenamed("origin", "name"), F.col("origin").eqNullSafe(F.col("name")), "left")
        .select(F.col("origin").alias("source"), F.col("size").alias("source_size"), "weight", "passes", "full", "stop")
        .checkpoint()
    )

    given = docs.select(F.struct("*").alias("given"), F.col(source).alias("origin"), row.alias("row"))
    again = (F.col("stop").isNotNull() & (F.xxhash64("row", "full") <= F.col("stop"))).cast("long")
    fraction = (F.shiftright(F.xxhash64("row", "epoch"), 11) / F.lit(float(1 << 53))) + 0.5
    rows = (
        given.join(plan, F.col("origin").eqNullSafe(F.col("source")))
        .withColumn("copies", F.col("full") + again)
        .where("copies > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
        .withColumn("position", F.least((F.col("epoch") + fraction) / F.col("passes"), F.lit(1.0)))
    )
    kept = [F.col("given")[c].alias(c) for c in docs.columns if c.lower() not in ("epoch", "position", "weight")]
    return Mixture(rows.select(*kept, "epoch", "position", "weight"), plan, exponent)
