"""Daily feed folders of CSV files: listing, scanning by column name, and loading whole days.

A delivery folder per day (``<root>/YYYYMMDD/<feed>.csv``) is the delivered form of
the feeds. Spark binds the columns of a CSV scan by position, so files are first grouped
by their header; each layout is scanned on its own and the scans are joined by name. Only
the header lines reach the driver, one for each file. Values are cast with ``try_cast``,
so a bad value becomes NULL, and rows are tagged with the day taken from the file's folder.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from fundops import settings
from fundops.functions.numeric import nan_to_null
from fundops.sources.store import Store, new_load_id, run_concurrently

#: CSV as spreadsheets and other readers understand it: quotes are doubled, spaces and line breaks belong to the value.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
DAY_PATTERN = r"/(\d{8})/[^/]+$"


def list_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """One row per file under ``root``: feed_date, feed_name, file_path, received_at, file_bytes."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
        .select("path", "modificationTime", "length")
    )
    day = F.regexp_extract("path", DAY_PATTERN, 1)
    name = F.regexp_extract("path", r"/([^/]+?)(\.[^./]*)?$", 1)
    return files.where(day != "").select(
        F.xxhash64("path").alias("delivery_id"),
        F.to_date(day, "yyyyMMdd").alias("feed_date"),
        name.alias("feed_name"),
        F.col("path").alias("file_path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        F.col("length").alias("file_bytes"),
    )


def read_headers(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """The column names of each file, from its first line alone."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def first_line(path: str) -> str:
        place = jvm.org.apache.hadoop.fs.Path(path)
        stream = place.getFileSystem(conf).open(place)
        try:
            return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine() or ""
        finally:
            stream.close()

    with ThreadPoolExecutor(16) as pool:
        lines = list(pool.map(first_line, paths))
    return {path: next(csv.reader([line]), []) for path, line in zip(paths, lines)}


def _typed(raw: DataFrame, schema: StructType) -> DataFrame:
    """The columns of ``schema`` from text columns; a missing column, NaN and empty text are NULL."""
    day = F.to_date(F.regexp_extract(F.col("_metadata.file_path"), DAY_PATTERN, 1), "yyyyMMdd")
    columns = [day.alias("feed_date")]
    for field in schema.fields:
        if field.name == "feed_date":
            continue
        value = F.lit(None).cast(field.dataType)
        if field.name in raw.columns:
            value = F.nullif(F.col(field.name), F.lit("")).try_cast(field.dataType)
            value = nan_to_null(value) if isinstance(field.dataType, DoubleType) else value
        columns.append(value.alias(field.name))
    return raw.select(*columns)


def read_files(spark: SparkSession, headers: dict[str, list[str]], schema: StructType) -> DataFrame:
    """The rows of the given files, whatever the order of their columns; unknown columns are ignored.

    Values keep their line breaks, except that a file whose own lines end in CR LF reads
    such a break inside a value as LF.
    """
    layouts = defaultdict(list)
    for path, header in headers.items():
        layouts[tuple(header)].append(path)
    frames = [
        _typed(spark.read.options(**CSV_FORMAT, multiLine=True).schema(StructType([StructField(name, StringType()) for name in layout])).csv(paths), schema)
        for layout, paths in layouts.items()
    ]
    typed = StructType([schema["feed_date"], *[f for f in schema.fields if f.name != "feed_date"]])
    return reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], typed)


def read_feed(spark: SparkSession, root: str, table: str, schema: StructType) -> DataFrame:
    """All days of one feed: feed_date and the other columns of ``schema``, bound by header name."""
    files = list_deliveries(spark, root).where(F.col("feed_name") == settings.FEED_NAMES[table]).select("file_path").collect()
    return read_files(spark, read_headers(spark, [r.file_path for r in files]), schema)


def load_days(spark: SparkSession, root: str, store: Store, schemas: dict[str, StructType], prefix: str = "landed_") -> DataFrame:
    """Land the delivery folders under ``root``, each day's six files together or not at all.

    A day is rejected when a file is missing or empty, or has a column that its table does
    not know or that comes twice. A column that a file lacks loads as NULL. Loading again
    replaces the days. Returns a row per feed_date, table and column: ``accepted``, ``in_file``,
    ``rows_loaded``, ``filled`` (rows with a value) and ``distinct_values``; the counts of a
    rejected day are 0.
    """
    feeds = {name: table for table, name in settings.FEED_NAMES.items()}
    files = list_deliveries(spark, root).where(F.col("feed_name").isin(*feeds) & (F.col("file_bytes") > 0)).collect()
    headers = read_headers(spark, [r.file_path for r in files])
    delivered = {(r.feed_date, feeds[r.feed_name]): r.file_path for r in files}
    known = {table: [f.name for f in schema.fields if f.name != "feed_date"] for table, schema in schemas.items()}

    def fits(day, table: str) -> bool:
        header = headers.get(delivered.get((day, table)), [None])
        return len(set(header)) == len(header) and set(header) <= set(known[table])

    days = sorted({r.feed_date for r in files})
    accepted = {day: all(fits(day, table) for table in schemas) for day in days}
    load_id = new_load_id()

    def writer(table: str):
        chosen = {path: headers[path] for (day, name), path in delivered.items() if name == table and accepted[day]}
        # a file holds one day and is read by one task
        return lambda: store.write_days(prefix + table, read_files(spark, chosen, schemas[table]), "feed_date", load_id, by_day=True)

    run_concurrently(*[writer(table) for table in schemas])
    landed_days = spark.createDataFrame([(day,) for day in days if accepted[day]], "feed_date date")
    store.publish_days([prefix + table for table in schemas], landed_days, "feed_date", load_id)

    counts = []
    for table in schemas:
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in known[table]])
        values = store.read_days(prefix + table, schemas[table], "feed_date").select("feed_date", F.inline(cells))
        # counted value by value first, so that no task holds all values of a column
        values = values.groupBy("feed_date", "column_name", "value").agg(F.count("*").alias("n")).groupBy("feed_date", "column_name")
        filled = F.sum(F.when(F.col("value").isNotNull(), F.col("n")))
        counts.append(values.agg(F.sum("n").alias("rows_loaded"), filled.alias("filled"), F.count("value").alias("distinct_values")).withColumn("table_name", F.lit(table)))
    grid = [
        (day, table, column, accepted[day], column in headers.get(delivered.get((day, table)), []))
        for day in days for table in schemas for column in known[table]
    ]
    grid = spark.createDataFrame(grid, "feed_date date, table_name string, column_name string, accepted boolean, in_file boolean")
    found = grid.join(reduce(DataFrame.unionByName, counts), ["feed_date", "table_name", "column_name"], "left")
    count = lambda c: F.when(F.col("accepted"), F.coalesce(c, F.lit(0))).otherwise(0).cast("long").alias(c)
    return found.select("feed_date", "table_name", "column_name", "accepted", "in_file", *map(count, ("rows_loaded", "filled", "distinct_values")))
