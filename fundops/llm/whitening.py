"""Whitening of vectors: uncorrelated components of variance one, from a QR reduction of all rows.

Tasks reduce their centred rows to one triangle each by QR, block after block; triangles
are merged in groups and the last few on the driver. The triangle's singular values and
right vectors (see ``bidiagonal``) are those of all rows, so no covariance is formed
and no digits are lost to squaring.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundops.llm.bidiagonal import right_directions

#: Triangles that reach the driver at most.
_MERGED = 32


def _matrix(batch: pa.RecordBatch, column: str = "vector") -> np.ndarray:
    vectors = batch.column(column)
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _summed(rows: DataFrame, total: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sum over all vectors of an array that ``total`` gives for a block of them, added up entry by entry on Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            if len(batch):
                found = total(_matrix(batch))
                sums = found if sums is None else sums + found
        if sums is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["at", "value"])

    parts = rows.select("vector").mapInArrow(run, f"at long, value {kind}")
    exact = F.sum(F.col("value").cast("decimal(38,0)")) if kind == "long" else F.sum("value")
    return [r[0] for r in parts.groupBy("at").agg(exact.alias("value")).orderBy("at").select("value").collect()]


def _stacked(triangles: list[np.ndarray]) -> np.ndarray:
    return np.linalg.qr(np.concatenate(triangles), mode="r")


def _triangle(rows: DataFrame, centred: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """R of the QR reduction of all centred rows: square, with rows of zeros if there are few vectors."""

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for batch in batches:
            if len(batch):
                r = _stacked([r, centred(_matrix(batch))])
        if len(r):
            yield pa.RecordBatch.from_arrays([pa.array([r.ravel()])], ["r"])

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"r": [_stacked([x.reshape(-1, width) for x in parts.r]).ravel()]})

    triangles = rows.select("vector").mapInArrow(reduce_rows, "r array<double>").withColumn("merge", F.spark_partition_id() % _MERGED)
    last = [np.array(x.r).reshape(-1, width) for x in triangles.groupBy("merge").applyInPandas(merge, "r array<double>").collect()]
    return _stacked([np.zeros((width, width)), *last])


def whiten(rows: DataFrame, components: int = 32) -> DataFrame:
    """Each vector's first ``components`` whitened components, largest variance first.

    ``rows`` has ``vec_id`` and ``vector``, an array of integers (round or scale real
    numbers first), so that means are exact and do not depend on partitions. Returns a
    row per vector and component: ``vec_id``, ``component`` (from 1), ``n`` (vectors in
    the fit, which are all), ``deviation`` (exact sum over the dimensions of (n * entry -
    sum) squared; missing where it exceeds a long), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (by how much the covariance
    of ``whitened`` differs from the identity at most, measured over all rows).

    Rows without a vector, or with missing entries, are left out. Repeated rows count
    each time, a missing ``vec_id`` stays missing. Vectors must have one length. There are
    only as many components as the vectors have directions of variance: none for an
    empty table or for equal vectors.
    """
    spark = rows.sparkSession
    rows = rows.where(F.col("vector").isNotNull() & ~F.exists("vector", F.isnull)).select("vec_id", F.col("vector").cast("array<bigint>").alias("vector"))
    shape = rows.agg(F.count("*").alias("n"), F.min(F.size("vector")).alias("least"), F.max(F.size("vector")).alias("most")).first()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not shape.most:
        return spark.createDataFrame([], schema)
    if shape.least != shape.most:
        raise ValueError(f"vectors have {shape.least} to {shape.most} entries")
    n, width = shape.n, shape.most
    sums = [int(x) for x in _summed(rows, lambda x: x.sum(axis=0), "long")]
    # whole and broken part of the mean: entries minus the whole part are exact
    whole = np.array([s // n for s in sums], dtype=np.int64)
    broken = np.array([s % n for s in sums], dtype=np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - broken / n

    def deviations(x: np.ndarray) -> list[int | None]:
        far = float(np.abs(x - whole).max(initial=0) + 1) * n
        if far * far * width < 2.0**63:
            return ((n * (x - whole) - broken) ** 2).sum(axis=1).tolist()
        exact = [sum((n * a - b) ** 2 for a, b in zip(row, broken.tolist())) for row in (x - whole).tolist()]
        return [d if d < 1 << 63 else None for d in exact]

    squares, directions = right_directions(_triangle(rows, centred, width))
    shares = squares[:components] / squares.sum()
    weights = directions[:, :components] * np.sqrt(n / squares[:components])
    kept = len(shares)
    if not kept:
        return spark.createDataFrame([], schema)

    def moments(x: np.ndarray) -> np.ndarray:
        y = centred(x) @ weights
        return np.concatenate([(y.T @ y).ravel(), y.sum(axis=0)])

    found = np.array(_summed(rows, moments, "double")) / n
    mean = found[kept * kept :]
    error = float(np.abs(found[: kept * kept].reshape(kept, kept) - np.outer(mean, mean) - np.eye(kept)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, len(batch), 2000)):
                x = _matrix(part)
                each = np.repeat(np.arange(len(x)), kept)
                columns = {
                    "vec_id": part.column("vec_id").take(pa.array(each)),
                    "component": pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                    "deviation": pa.array(deviations(x), pa.int64()).take(pa.array(each)),
                    "whitened": pa.array((centred(x) @ weights).ravel()),
                    "explained": pa.array(np.tile(shares, len(x))),
                }
                yield pa.RecordBatch.from_pydict(columns)

    long_rows = rows.select(F.col("vec_id").cast("long"), "vector").mapInArrow(project, "vec_id long, component int, deviation long, whitened double, explained double")
    return long_rows.select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))
