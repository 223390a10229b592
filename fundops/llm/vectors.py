"""What the vector searches share: usable vectors, equal vectors as one, and comparing a block with its queries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries that one task compares with a block at once.
ASKED = 20_000


def usable(df: DataFrame, vec_id: str, vector: Column, zero: bool = True) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles of one length) of the rows that take part.

    Rows without an id or vector, and vectors that are empty or hold a missing or
    non-finite component, take no part; with ``zero=False`` neither do zero vectors.
    Shorter vectors are filled up with zeros, which changes no inner product.
    """
    rows = df.select(F.col(vec_id).cast("long").alias("vec_id"), vector.cast("array<double>").alias("vector"))
    wrong = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0)).where(~wrong)
    if not zero:
        rows = rows.where(F.exists("vector", lambda x: x != 0))
    sizes = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if sizes[0] == sizes[1]:
        return rows
    return rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(sizes[1]) - F.size("vector"))))


def distinct_vectors(rows: DataFrame, keep: int) -> DataFrame:
    """Each different vector once, with its ``keep`` smallest different ids in order.

    No list of ``keep - 1`` neighbours needs more of one vector than that, as ties go to
    the smaller id and only the query's own id is left out. An id stands there once for
    each of its rows, up to ``keep`` times. Ids are first gathered in many parts, so that
    a vector that a large share of the rows has never meets in one list.
    """

    def smallest(ids: str) -> Column:
        copies = lambda x: F.array_repeat(x, F.least(F.size(F.filter(ids, lambda y: y == x)), F.lit(keep)))
        return F.flatten(F.transform(F.slice(F.sort_array(F.array_distinct(ids)), 1, keep), copies)).alias("ids")

    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    some = rows.groupBy("vector", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part")).agg(F.collect_list("vec_id").alias("every"))
    some = some.select("vector", smallest("every"))
    return some.groupBy("vector").agg(F.flatten(F.collect_list("ids")).alias("every")).select("vector", smallest("every"))


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()) if len(vectors) else np.zeros((0, 0))


def best_of(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest scores in each row; ties go to the earlier column."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k]
        row, column = np.nonzero(scores >= least[:, None])
    else:
        row, column = np.nonzero(np.ones_like(scores, dtype=bool))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.searchsorted(row, np.arange(len(scores)))
    kept = np.arange(len(row)) - first[row] < k
    return row[kept], column[kept]


def search_blocks(blocks: DataFrame, asks: DataFrame, k: int) -> DataFrame:
    """The best vectors of each block for the queries that ask it.

    ``blocks`` has ``block``, ``vector`` and ``ids``; ``asks`` has ``block``, ``ask``,
    ``query_id`` and ``query``. Both are of bounded size for each block: many queries of
    one block are dealt into parts, and each part gets its own copy of the block. If
    vectors have a ``code`` (0 to 62) and queries a ``mask``, a query sees only vectors
    whose code is among the mask's bits.
    Returns ``ask``, ``query_id``, ``vec_id`` and ``score``.
    """
    if "code" not in blocks.columns:
        blocks, asks = blocks.withColumn("code", F.lit(0)), asks.withColumn("mask", F.lit(1).cast("long"))
    most = asks.groupBy("block").count().agg(F.max("count")).first()[0] or 0
    parts = -(-most // ASKED)
    if parts > 1:
        blocks = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        asks = asks.withColumn("part", F.pmod(F.xxhash64("ask"), F.lit(parts)).cast("int"))
    else:
        blocks, asks = blocks.withColumn("part", F.lit(0)), asks.withColumn("part", F.lit(0))

    def compare(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(asked):
            return pd.DataFrame({"ask": [], "query_id": [], "ids": [], "score": []}, dtype=object)
        block = block.iloc[np.argsort([ids[0] for ids in block.ids], kind="stable")]
        data, ids, code, out = matrix(block.vector).T, block.ids.to_numpy(), block.code.to_numpy(), []
        for low in range(0, len(asked), 512):
            some = asked.iloc[low : low + 512]
            scores = matrix(some["query"]) @ data
            scores[(some["mask"].to_numpy()[:, None] >> code[None, :]) & 1 == 0] = -np.inf
            row, column = best_of(scores, k + 1)
            seen = scores[row, column] > -np.inf
            row, column = row[seen], column[seen]
            out.append(pd.DataFrame({"ask": some.ask.to_numpy()[row], "query_id": some.query_id.to_numpy()[row], "ids": ids[column], "score": scores[row, column]}))
        return pd.concat(out)

    found = (
        blocks.select("block", "part", "vector", "ids", "code")
        .groupBy("block", "part")
        .cogroup(asks.select("block", "part", "ask", "query_id", "query", "mask").groupBy("block", "part"))
        .applyInPandas(compare, "ask long, query_id long, ids array<long>, score double")
    )
    return found.select("ask", "query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query with their ``rank`` from 1; ties go to the smaller ``vec_id``."""
    order = Window.partitionBy("ask").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def queries_of(rows: DataFrame, chosen: Column) -> DataFrame:
    """The rows that ask, once each: ``ask`` tells apart rows that share an id but not a vector."""
    return rows.where(chosen).select(F.xxhash64("vec_id", "vector").alias("ask"), F.col("vec_id").alias("query_id"), F.col("vector").alias("query")).dropDuplicates(["ask"])


def centres(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Cluster centres of a small sample by Lloyd's method, from evenly spaced rows."""
    found = sample[np.linspace(0, len(sample) - 1, min(count, len(sample))).astype(int)].astype(np.float64)
    for _ in range(rounds):
        near = nearest(sample, found)[0]
        for i in range(len(found)):
            if (near == i).any():
                found[i] = sample[near == i].mean(axis=0)
    return found


def nearest(points: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and distance to the nearest centre of each point."""
    square = (points**2).sum(axis=1)[:, None] - 2 * points @ found.T + (found**2).sum(axis=1)[None, :]
    at = square.argmin(axis=1)
    return at, np.sqrt(((points - found[at]) ** 2).sum(axis=1))


def sample_of(distinct: DataFrame, most: int) -> np.ndarray:
    """At most ``most`` different vectors, chosen by hash, on the driver."""
    rows = distinct.select("vector").orderBy(F.xxhash64("vector")).limit(most).collect()
    return np.array([r[0] for r in rows], dtype=np.float64)


def lists(values: list[list[int]], like: pd.DataFrame) -> pd.Series:
    """A column of lists beside the rows of ``like``, also where all are empty."""
    return pd.Series(values, index=like.index, dtype=object)


def per_batch(function):
    """Apply a function of one pandas DataFrame to every batch of a partition."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            if len(x):
                yield function(x)

    return run
