"""Small expressions that several operators of this package share."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id written as text; missing for a missing id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers 1,000 at a time, unless the session has a size of its own.

    Executors hold each batch several times over, as Arrow buffers and as Python objects;
    with Spark's default of 10,000 texts that takes hundreds of megabytes.
    """
    if _BATCH_ROWS not in spark.conf.getAll:
        spark.conf.set(_BATCH_ROWS, 1000)
