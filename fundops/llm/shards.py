"""A reproducible global shuffle that deals rows into shards of equal length."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundops.sources.store import ensure_checkpoint_dir

ROUNDS = 6


def number_rows(df: DataFrame, keys: list[str]) -> tuple[DataFrame, int]:
    """``df`` as a struct ``row`` with a gapless global ``number`` from 0, and the count of rows.

    The order is that of a hash of ``keys``, so it depends on the rows alone and not on
    files or partitions. Each range of hashes is numbered on its own and shifted by the
    count of the ranges before it; rows with equal keys count as interchangeable. There
    are a few ranges for each shuffle partition, and only their counts are broadcast.
    """
    spark = df.sparkSession
    bits = (8 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length()
    ranges = df.select(F.struct("*").alias("row"), F.xxhash64(*keys).alias("hash")).withColumn("range", F.shiftright("hash", 64 - bits))
    counts = ranges.groupBy("range").count()
    before = counts.select("range", (F.sum("count").over(Window.orderBy("range")) - F.col("count")).alias("before"))
    inside = F.row_number().over(Window.partitionBy("range").orderBy("hash", *[F.col(f"row.{k}") for k in keys]))
    total = counts.agg(F.sum("count")).first()[0] or 0
    return ranges.withColumn("inside", inside).join(F.broadcast(before), "range").select("row", (F.col("before") + F.col("inside") - 1).alias("number")), total


def permute(number: Column, total: int, seed: int) -> Column:
    """One pass of a Feistel network over a grid of about sqrt(total) by sqrt(total) cells.

    A permutation of the grid; the grid has fewer than sqrt(total) + 1 cells too many.
    """
    rows, cols = _grid(total)
    right = number % cols
    left = _div(number, cols)
    for i in range(ROUNDS):
        if i % 2:
            right = (right + F.pmod(F.xxhash64(F.lit(seed), F.lit(i), left), F.lit(cols))) % cols
        else:
            left = (left + F.pmod(F.xxhash64(F.lit(seed), F.lit(i), right), F.lit(rows))) % rows
    return left * cols + right


def _div(number: Column, by: int) -> Column:
    return F.call_function("div", number, F.lit(by))


def _grid(total: int) -> tuple[int, int]:
    rows = isqrt(max(total - 1, 0)) + 1
    return rows, max(1, -(-total // rows))


def _walks(df: DataFrame, total: int, seed: int) -> int:
    """How often the longest walk through the grid's surplus cells must go on until it is back below ``total``."""
    rows, cols = _grid(total)
    outside, steps = df.sparkSession.range(total, rows * cols), 0
    while not outside.isEmpty():
        outside = outside.select(permute(F.col("id"), total, seed).alias("id")).where(F.col("id") >= total)
        steps += 1
    return steps


def deal_into_shards(df: DataFrame, keys: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Shuffle all rows and deal them into ``shards`` shards, with at most one row of difference.

    Adds ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard); columns of these
    names are replaced. A row's place is a pure function of its number, the count of rows
    and ``seed``: a Feistel network permutes the row numbers, and a number that leaves
    the range is permuted again until it is back (cycle walking). How often that can
    happen is found beforehand from the few surplus numbers, so the expression is finite
    and exact.

    ``df`` is written once to the checkpoint folder: pass only the columns that matter.
    Keys may be missing or repeated; rows that agree in all keys are interchangeable.
    An empty table gives an empty result.
    """
    ensure_checkpoint_dir(df.sparkSession)
    numbered, total = number_rows(df.checkpoint(), keys)
    place = numbered.withColumn("place", permute(F.col("number"), total, seed))
    for _ in range(_walks(df, total, seed) if total else 0):
        place = place.withColumn("place", F.when(F.col("place") < total, F.col("place")).otherwise(permute(F.col("place"), total, seed)))
    kept = [F.col("row")[c].alias(c) for c in df.columns if c.lower() not in ("shard", "slot")]
    return place.select(*kept, (F.col("place") % shards).cast("int").alias("shard"), _div(F.col("place"), shards).alias("slot"))
