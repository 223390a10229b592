"""Input tables of the back office, read from a folder of Parquet files.

Every table is read lazily with ``spark.read.parquet``; Catalyst prunes columns
and pushes filters into the scan. Double columns of the feeds pass through
``nanvl`` so that NaN is NULL from the first operator on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from fundops import settings
from fundops.functions.numeric import nan_to_null

ALL_TABLES = settings.MASTER_TABLES + settings.FEED_TABLES + ("feed_delivery", "vendor_close", "price_redelivery")


def clean_nan(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column."""
    cols = [
        nan_to_null(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType))
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


class Tables:
    """Named access to the input tables of one folder.

    ``tables.fact_price`` returns the table as a DataFrame (NaN already NULL).
    Tables can be overridden, e.g. with a landed or corrected copy, through
    :meth:`with_tables`.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None, overrides: dict | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def path(self, name: str) -> str:
        if self.data_dir is None:
            raise KeyError(f"no folder given and no DataFrame for table {name}")
        return f"{self.data_dir.rstrip('/')}/{name}.parquet"

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            df = self.spark.read.parquet(self.path(name))
            self._frames[name] = clean_nan(df)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.data_dir, merged)


def load(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def register_views(tables: Tables, names=ALL_TABLES) -> None:
    """Register the named tables as temporary views, for SQL such as
    ``spark.sql("SELECT ... FROM fact_trade WHERE feed_date = :d", args={"d": day})``."""
    for name in names:
        tables.get(name).createOrReplaceTempView(name)
