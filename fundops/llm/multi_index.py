"""Approximate search for the largest inner products with an inverted multi-index."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundops.llm.vectors import centres, distinct_vectors, lists, matrix, nearest, per_batch, queries_of, ranked, sample_of, search_blocks
from fundops.sources.store import ensure_checkpoint_dir

#: Vectors on which the centroids are fitted, and centroids of each half.
_SAMPLE, _CENTROIDS = 5000, 63
#: A longer row of cells is split, and its queries search every part.
_LARGEST = 8192


def _walk(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: float) -> dict[int, int]:
    """Cells in order of the summed distance of their two centroids, until they hold ``enough`` vectors.

    Returns, for each first centroid met, the second centroids met with it as bits.
    """
    a, b = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    heap, cells, held = [(first[a[0]] + second[b[0]], 0, 0)], {}, 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        if sizes[a[i]][b[j]]:
            cells[a[i]] = cells.get(a[i], 0) | 1 << b[j]
            held += sizes[a[i]][b[j]]
        # each pair is reached once: along a row from its left, into a new row from above
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
    return cells


def approximate_top(rows: DataFrame, asking: Column, k: int, share: float = 0.5, least: int = 1000) -> DataFrame:
    """About the ``k`` largest inner products of each asking row with all other rows.

    Input and output are those of :func:`fundops.llm.pivots.exact_top`. Every vector is
    indexed: each half of it goes to its nearest centroid, and the two centroids name its
    cell. A query walks the cells by the sum of its halves' distances to the centroids
    (here: the negative inner product, so that longer vectors count as nearer) until they
    hold ``share`` of the different vectors (and ``least`` of them), and ranks all of
    these by their true scores. Half of the vectors give a recall above 0.9 even where
    directions are spread evenly, the worst case for any index; vectors that form
    clusters need a small part of that. Centroids are fitted on a sample of 5,000 vectors.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    distinct = distinct_vectors(rows, k + 1).checkpoint()
    sample = sample_of(distinct, _SAMPLE)
    if not len(sample):
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    half = -(-sample.shape[1] // 2)
    first, second = centres(sample[:, :half], _CENTROIDS), centres(sample[:, half:], _CENTROIDS)

    def place(x: pd.DataFrame) -> pd.DataFrame:
        v = matrix(x.vector)
        return x.assign(row=nearest(v[:, :half], first)[0], code=nearest(v[:, half:], second)[0])

    cells = distinct.mapInPandas(per_batch(place), "vector array<double>, ids array<long>, row int, code int").checkpoint()
    counts = np.zeros((len(first), len(second)), dtype=np.int64)
    for row, code, n in cells.groupBy("row", "code").count().collect():
        counts[row, code] = n
    enough, sizes = max(least, share * counts.sum()), counts.tolist()
    parts = np.maximum(1, -(-counts.sum(axis=1) // _LARGEST)).tolist()
    part = F.pmod(F.xxhash64("vector"), F.array(*map(F.lit, parts))[F.col("row")])
    blocks = cells.withColumn("block", F.col("row") + part * len(first))

    def walk(x: pd.DataFrame) -> pd.DataFrame:
        q = matrix(x["query"])
        met = [_walk(i, j, sizes, enough) for i, j in zip(-q[:, :half] @ first.T, -q[:, half:] @ second.T)]
        blocks = [[row + p * len(first) for row in cells for p in range(parts[row])] for cells in met]
        return x.assign(block=lists(blocks, x), mask=lists([[bits for row, bits in cells.items() for _ in range(parts[row])] for cells in met], x))

    asks = (
        queries_of(rows, asking)
        .mapInPandas(per_batch(walk), "ask long, query_id long, query array<double>, block array<long>, mask array<long>")
        .select("ask", "query_id", "query", F.explode(F.arrays_zip("block", "mask")).alias("x"))
        .select("ask", "query_id", "query", "x.block", "x.mask")
    )
    return ranked(search_blocks(blocks, asks.checkpoint(), k), k).select("query_id", "rank", "vec_id", "score")
