"""Result store: Parquet tables under one shared folder, replaced day by day.

Layout: ``<root>/<table>/load_id=<id>/<day_col>=<date>/part-*.parquet`` plus a
manifest ``<root>/_manifest`` that only grows: its latest entry for a (table, day)
names the load id that is current.

Every load writes to a folder of its own and the manifest is switched last, so
a load that stops halfway leaves the earlier one in place. Readers keep only
the folders that the manifest names for their day. That gives these properties:

* a day replaced by zero rows reads as empty (its old rows lie in an old load);
* a DataFrame read earlier still works after its days were replaced;
* several tables written by one step become visible together, when the
  manifest for their days is written last;
* a reader never sees half of a day that is being rewritten;
* a day can be pinned: its loads of that moment are recorded, and later reads can ask
  for exactly these, whatever was loaded since.

The root defaults to ``<spark.checkpoint.dir>/fundops`` so that, on a cluster,
results land in the shared folder the cluster names for checkpoints.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST = "_manifest"
PINS = "_pins"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; on a local master without one, a new temporary folder."""
    conf = spark.sparkContext.getConf()
    # the configured folder, not the per-application subfolder Spark creates inside it
    root = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="fundops-checkpoint-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure Dataset.checkpoint() has a folder, reading the session's setting first."""
    if spark.sparkContext.getCheckpointDir():
        return spark.sparkContext.getCheckpointDir()
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


class Store:
    """Named result tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession, root: str | None = None, name: str = "fundops") -> "Store":
        if root is None:
            root = f"{checkpoint_root(spark).rstrip('/')}/{name}"
        ensure_checkpoint_dir(spark)
        return cls(spark, root)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jsc = self.spark.sparkContext._jsc
        p = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = p.getFileSystem(jsc.hadoopConfiguration())
        return fs.exists(p)

    # -- day-partitioned tables -------------------------------------------------

    def write_days(self, table: str, df: DataFrame, day_col: str, load_id: str, by_day: bool = False) -> None:
        """Write rows of ``df`` under ``load_id``; they are read once the load is published for their day.

        ``by_day`` says that each task already holds the rows of few days, which are then written as they lie.
        """
        # REBALANCE lets adaptive execution size the output: small days are merged into
        # one file, a large day is split over several tasks
        rows = df if by_day else df.hint("rebalance", day_col)
        rows.write.partitionBy(day_col).parquet(f"{self.path(table)}/load_id={load_id}")

    def publish_days(self, tables: list[str], days: DataFrame, day_col: str, load_id: str) -> None:
        """Make ``load_id`` current for ``days`` of each table (one manifest write for all of them)."""
        names = F.array(*[F.lit(t) for t in tables])
        m = days.select(F.col(day_col).alias("day")).distinct().select(
            F.explode(names).alias("table_name"), "day", F.lit(load_id).alias("load_id"),
            F.lit(time.time_ns()).alias("published"),
        )
        m.coalesce(1).write.mode("append").parquet(self.path(MANIFEST))

    def replace_days(self, table: str, df: DataFrame, day_col: str, days: DataFrame | None = None) -> str:
        """Replace the given days (default: the days in ``df``) of ``table`` by the rows of ``df``."""
        load_id = new_load_id()
        self.write_days(table, df, day_col, load_id)
        self.publish_days([table], df.select(day_col) if days is None else days, day_col, load_id)
        return load_id

    def read_days(self, table: str, schema: StructType, day_col: str, pinned: bool = False) -> DataFrame:
        """Current rows of a day-partitioned table, or those of its pinned loads (empty with ``schema`` if never written)."""
        if not self.exists(table):
            return self.spark.createDataFrame([], schema)
        raw = self.spark.read.schema(_with_load_id(schema)).parquet(self.path(table))
        loads = self.pins() if pinned else self.manifest()
        man = loads.where(F.col("table_name") == table).select(
            F.col("day").alias("_m_day"), F.col("load_id").alias("_m_load")
        )
        cur = raw.join(
            F.broadcast(man),
            (F.col(day_col) == F.col("_m_day")) & (F.col("load_id") == F.col("_m_load")),
            "left_semi",
        )
        return cur.select(*schema.fieldNames())

    def manifest(self) -> DataFrame:
        """The current ``load_id`` of each ``table_name`` and ``day``."""
        schema = "table_name string, day date, load_id string, published long"
        if not self.exists(MANIFEST):
            return self.spark.createDataFrame([], schema).drop("published")
        entries = self.spark.read.schema(schema).parquet(self.path(MANIFEST))
        return entries.groupBy("table_name", "day").agg(F.max_by("load_id", "published").alias("load_id"))

    def pin_days(self, days: DataFrame, day_col: str) -> None:
        """Record the current loads of all tables for ``days``, in place of earlier pins of these days."""
        chosen = days.select(F.col(day_col).alias("day")).distinct()
        loads = self.manifest().join(F.broadcast(chosen), "day").withColumn("published", F.lit(time.time_ns()))
        loads.select("table_name", "day", "load_id", "published").coalesce(1).write.mode("append").parquet(self.path(PINS))

    def pins(self) -> DataFrame:
        """The pinned ``load_id`` of each ``table_name`` and ``day``."""
        schema = "table_name string, day date, load_id string, published long"
        if not self.exists(PINS):
            return self.spark.createDataFrame([], schema).drop("published")
        entries = self.spark.read.schema(schema).parquet(self.path(PINS))
        latest = entries.groupBy("day").agg(F.max("published").alias("published"))
        return entries.join(F.broadcast(latest), ["day", "published"]).select("table_name", "day", "load_id")

    # -- named files ------------------------------------------------------------

    def write_files(self, folder: str, files: dict[str, str]) -> None:
        """Write small text files under their names; an earlier file of a name is replaced in one step."""
        jvm = self.spark.sparkContext._jvm
        path, options = jvm.org.apache.hadoop.fs.Path, getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
        fs = path(self.path(folder)).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        replace = self.spark.sparkContext._gateway.new_array(options, 1)
        replace[0] = options.OVERWRITE
        for name, text in files.items():
            fresh = path(f"{self.path(folder)}/_{uuid.uuid4().hex}")
            out = fs.create(fresh)
            try:
                out.write(text.encode("utf-8"))
            finally:
                out.close()
            context.rename(fresh, path(f"{self.path(folder)}/{name}"), replace)

    # -- whole tables -----------------------------------------------------------

    def overwrite(self, table: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(table))

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        if schema is not None:
            if not self.exists(table):
                return self.spark.createDataFrame([], schema)
            return self.spark.read.schema(schema).parquet(self.path(table))
        return self.spark.read.parquet(self.path(table))


def _with_load_id(schema: StructType) -> StructType:
    from pyspark.sql.types import StringType, StructField

    return StructType(list(schema.fields) + [StructField("load_id", StringType())])


def run_concurrently(*actions) -> list:
    """Run independent Spark actions from separate threads so their jobs share the cluster.

    Each action is a function without arguments; results come back in order and
    the first failure is raised. Used for writes to different tables (never to
    the same path), which are published afterwards in one manifest write.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]


def new_load_id() -> str:
    return uuid.uuid4().hex
