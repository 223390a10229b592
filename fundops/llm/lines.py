"""Lines that earlier documents have already, found from hashes alone.

The lines' hashes are sorted within ranges, each hash by document and position, so the
first document of a line is the first row of its run. A run that would fill a task of its
own is taken out beforehand. What comes back for a document is a bitmap of the lines it
keeps; its text is read again only to apply it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundops.sources.store import ensure_checkpoint_dir

#: What is stripped from both ends of a line: the space and the control characters 9 to 13.
_BLANK = " \t\n\x0b\x0c\r"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Lines in a bitmap's word.
_WORD = 64
_LAST = (1 << 63) - 1


def _key(line: Column) -> Column:
    bare = F.btrim(line, F.lit(_BLANK))
    # lower() also changes letters beyond ASCII, so it serves only lines without any
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, _CAPITALS, _SMALL))


def _document(text: str) -> list[Column]:
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"), F.xxhash64(text).alias("text_key")]


def kept_lines(docs: DataFrame, least: int = 10) -> DataFrame:
    """Which lines each document keeps when a line stays only in the first document that has it.

    Lines count as equal without blanks at their ends and with A-Z as a-z; those of fewer
    than ``least`` characters always stay. In the first document, the one with the smallest
    ``doc_id``, repeats stay too.

    Returns a row for each document that loses lines: ``doc`` (its ``doc_id``), ``text_key``
    (xxhash64 of the text), ``n_dropped`` and ``keep``, a compressed bitmap: for each run of 64
    lines of which some go, its number and the bits of those that stay.

    Documents without an id count as one document that comes last. Rows that repeat an id
    count as one document; each text of it has its own row. A missing text has one empty
    line. An empty table gives an empty result. Lines are told apart by 128-bit hashes.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    lines = docs.select(*_document("text"), F.posexplode(F.split("text", "\n")).alias("at", "line")).withColumn("line", _key(F.col("line")))
    lines = lines.where(F.length("line") >= least).select(F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(1), "line").alias("hash2"), "doc", "text_key", "at").checkpoint()

    # fewer lines than there are tasks can have more than a task's share of all rows each
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    top = lines.agg(F.count("*").alias("n"), F.call_function("approx_top_k", "hash", F.lit(tasks), F.lit(64 * tasks)).alias("top")).first()
    frequent = [x["item"] for x in top.top or [] if x["count"] * tasks > top.n]
    often = F.col("hash").isin(frequent) if frequent else F.lit(False)
    first = lines.where(often).groupBy("hash", "hash2").agg(F.min("doc").alias("first"))
    gone = lines.where(often).join(F.broadcast(first), ["hash", "hash2"]).where("doc != first").select("doc", "text_key", "at")

    run = Window.partitionBy("hash", "hash2").orderBy("doc", "at").rowsBetween(Window.unboundedPreceding, 0)
    sorted_runs = lines.where(~often).repartitionByRange("hash", "hash2").withColumn("first", F.first("doc").over(run))
    gone = gone.union(sorted_runs.where("doc != first").select("doc", "text_key", "at"))

    words = gone.groupBy("doc", "text_key", F.expr(f"at div {_WORD}").cast("int").alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, at % {_WORD})")).alias("gone"))
    return words.groupBy("doc", "text_key").agg(
        F.sum(F.bit_count("gone")).alias("n_dropped"),
        F.sort_array(F.collect_list(F.struct("word", F.bitwise_not("gone").alias("bits")))).alias("keep"),
    )


def _unpacked(keep: Column) -> Column:
    """All words of a bitmap up to the last one with a line that goes."""
    all_set = F.lit(-1).cast("long")
    before = lambda i: F.coalesce(F.get(keep, i - 1)["word"], F.lit(-1))
    return F.flatten(F.transform(keep, lambda x, i: F.concat(F.array_repeat(all_set, x["word"] - before(i) - 1), F.array(x["bits"]))))


def without_repeated_lines(docs: DataFrame, least: int = 10) -> DataFrame:
    """``docs`` without the lines that an earlier document has; see ``kept_lines``.

    Adds ``n_lines`` (before dropping) and ``n_dropped``, which replace columns of those
    names. A missing text becomes an empty one; a document may lose all its lines.
    """
    found = kept_lines(docs, least).withColumnsRenamed({"doc": "found_doc", "text_key": "found_key"})
    given = docs.select(F.struct("*").alias("given"), F.coalesce("text", F.lit("")).alias("content"), *_document("text"))
    rows = given.join(found, (F.col("doc") == F.col("found_doc")) & (F.col("text_key") == F.col("found_key")), "left")
    rows = rows.withColumn("words", _unpacked(F.col("keep")))
    # lines beyond the last word stay
    stays = lambda line, at: F.coalesce(F.getbit(F.get("words", F.floor(at / _WORD).cast("int")), at % _WORD) == 1, F.lit(True))
    rest = F.array_join(F.filter(F.split("content", "\n"), stays), "\n")
    new = {"text": F.when(F.col("keep").isNull(), F.col("content")).otherwise(rest)}
    kept = [new.get(c.lower(), F.col("given")[c]).alias(c) for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    count = F.length("content") - F.length(F.replace("content", F.lit("\n"), F.lit(""))) + 1
    return rows.select(*kept, count.cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))
