"""Exact search for the largest inner products with a pivot-distance index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundops.llm.vectors import centres, distinct_vectors, lists, matrix, nearest, per_batch, queries_of, ranked, sample_of, search_blocks
from fundops.sources.store import ensure_checkpoint_dir

_PIVOTS = 32
#: Vectors from which the pivots are made; any pivots give exact results.
_SAMPLE = 2000
#: Vectors in an annulus. There is one line of bounds for each annulus, so the table of
#: bounds that every task gets is about 1/100,000 of the vectors' size.
_ANNULUS = 4096


def _annuli(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Names the annulus of vectors that come sorted by pivot and distance."""
    name, pivot, count = None, None, 0
    for x in batches:
        names = []
        for row_pivot, key in zip(x["pivot"], x["key"]):
            if pivot != row_pivot or count == _ANNULUS:
                name, pivot, count = key, row_pivot, 0
            names.append(name)
            count += 1
        yield x.assign(block=np.array(names, dtype=np.int64))[["block", "pivot", "distance", "vector", "ids"]]


def exact_top(rows: DataFrame, asking: Column, k: int) -> DataFrame:
    """The ``k`` largest inner products of each asking row with all other rows.

    ``rows`` has ``vec_id`` and ``vector`` as :func:`fundops.llm.vectors.usable` returns
    them; ``asking`` marks the queries. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; ties go to the smaller ``vec_id``, and a query with fewer other rows
    gets all of them. Scores are exact in double precision. Rows that share the query's
    id count as its own row.

    Vectors are keyed by their nearest pivot and the distance to it, sorted, and cut into
    annuli. A query first searches the annulus that promises most. With its k-th score
    known, the triangle inequality rules out every annulus whose vectors must lie too far
    away; the query then searches the others.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    distinct = distinct_vectors(rows, k + 1).checkpoint()
    sample = sample_of(distinct, _SAMPLE)
    if not len(sample):
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    pivots = centres(sample, _PIVOTS)

    def key(x: pd.DataFrame) -> pd.DataFrame:
        pivot, distance = nearest(matrix(x.vector), pivots)
        return x.assign(pivot=pivot, distance=distance)

    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    annuli = (
        distinct.mapInPandas(per_batch(key), "vector array<double>, ids array<long>, pivot int, distance double")
        .withColumn("key", F.xxhash64("vector"))
        .repartitionByRange(parts, "pivot", "distance", "key")
        .sortWithinPartitions("pivot", "distance", "key")
        .mapInPandas(_annuli, "block long, pivot int, distance double, vector array<double>, ids array<long>")
        .checkpoint()
    )
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    bounds = annuli.groupBy("block", "pivot").agg(F.min("distance"), F.max("distance"), F.sqrt(F.max(square))).collect()
    names, pivot_of, near, far, longest = map(np.array, zip(*bounds))

    def promise(x: np.ndarray) -> np.ndarray:
        """For each query and annulus, a score that no vector in it can exceed."""
        away = np.sqrt(((x[:, None, :] - pivots[None, :, :]) ** 2).sum(axis=2))[:, pivot_of]
        gap = np.maximum(0, np.maximum(near - away, away - far))
        length = np.sqrt((x**2).sum(axis=1))[:, None]
        bound = np.minimum((length**2 + longest**2 - gap**2) / 2, length * longest)
        return bound + 1e-9 * (1 + length**2 + longest**2)

    def first(x: pd.DataFrame) -> pd.DataFrame:
        return x.assign(block=names[promise(matrix(x["query"])).argmax(axis=1)])

    def others(x: pd.DataFrame) -> pd.DataFrame:
        open_ = promise(matrix(x["query"])) >= x.least.fillna(-np.inf).to_numpy()[:, None]
        return x.drop(columns="least").assign(block=lists([[b for b in names[row].tolist() if b != done] for row, done in zip(open_, x.block)], x))

    asks = queries_of(rows, asking).mapInPandas(per_batch(first), "ask long, query_id long, query array<double>, block long").checkpoint()
    begun = ranked(search_blocks(annuli, asks, k), k).drop("rank").checkpoint()
    least = begun.groupBy("ask").agg(F.when(F.count("*") == k, F.min("score")).alias("least"))
    further = (
        asks.join(least, "ask", "left")
        .mapInPandas(per_batch(others), "ask long, query_id long, query array<double>, block array<long>")
        .withColumn("block", F.explode("block"))
        .checkpoint()
    )
    return ranked(begun.union(search_blocks(annuli, further, k)), k).select("query_id", "rank", "vec_id", "score")
