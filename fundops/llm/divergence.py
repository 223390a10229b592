"""How far the sources of a language differ in their words.

Identical texts of a language are grouped first, with the number of copies in each
source, so that each text is split into terms once whatever its copies. Weighted counts
of the terms follow, and only terms that occur are passed on; the evaluation then
compares all sources of a language over bounded blocks of terms.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundops.sources.store import ensure_checkpoint_dir

#: ASCII letters and all characters beyond ASCII, in UTF-8.
_TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Counts that a task holds before it sends them on.
_HELD = 200_000
#: Counts, one for each source and term, that are compared at once, about.
_BLOCK = 100_000
#: A whole probability, and what is added to each count.
UNIT, ADDED = 1_000_000_000, 5


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal rows of a batch become one with their number, so that a text with very many copies is moved a few times only."""
    for batch in batches:
        equal = pa.Table.from_batches([batch]).group_by(["lang", "source", "text"], use_threads=False)
        yield from equal.aggregate([([], "count_all")]).rename_columns(["lang", "source", "text", "n"]).to_batches()


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of each term, and documents that hold it, by language and source."""
    held: dict[tuple, list[int]] = {}

    def flush() -> pd.DataFrame:
        rows = [(lang, source, term.decode("utf-8", "replace"), *counts) for (lang, source, term), counts in held.items()]
        return pd.DataFrame(rows, columns=["lang", "source", "term", "docs", "times"])

    for x in batches:
        for lang, text, copies in zip(x.lang, x.text, x.copies):
            # bytes.lower changes A-Z alone
            terms = Counter(_TERM.findall(text.encode("utf-8", "replace").lower()))
            for each in copies:
                source, n = each["source"], each["n"]
                for term, times in terms.items():
                    counts = held.setdefault((lang, source, term), [0, 0])
                    counts[0] += n
                    counts[1] += n * times
            if len(held) > _HELD:
                yield flush()
                held = {}
    if held:
        yield flush()


def _probability(times: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * times / total) by long division, so that nothing exceeds 64 bits."""
    found, rest = np.divmod(times, total)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total)
        found = found * 1000 + more
    return found + 1


def _compare(terms_kept: int):
    """Of a block of terms: the sources' differences from each other, and their most overused terms."""

    def run(terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values("source")
        names = groups.source.tolist()
        place = {name: i for i, name in enumerate(names)}
        times = np.zeros((len(names), len(terms)), dtype=np.int64)
        for column, copies in enumerate(terms.sources):
            for each in copies:
                times[place[each["source"]], column] = each["times"]
        total = groups.total.to_numpy(np.int64)
        added = ADDED * groups.kept.to_numpy(np.int64)
        rows: dict[str, list] = defaultdict(list)
        lang = groups.lang.iloc[0]

        def add(source: str, part: str, items: list, values: np.ndarray) -> None:
            rows["lang"] += [lang] * len(items)
            rows["source"] += [source] * len(items)
            rows["part"] += [part] * len(items)
            rows["item"] += items
            rows["value"] += values.tolist()

        if len(terms):
            share = _probability(times + ADDED, (total + added)[:, None])
            usual = _probability(times.sum(axis=0) + ADDED, total.sum() + added[0])
            words = terms.term.to_numpy()
        else:
            share = np.zeros((len(names), 0), dtype=np.int64)
        for i, name in enumerate(names):
            others = np.arange(len(names)) != i
            add(name, "pair", [x for x in names if x != name], np.abs(share[others] - share[i]).sum(axis=1))
            if len(terms):
                over = np.where(times[i] > 0, share[i] - usual, 0)
                found = np.flatnonzero(over > 0)
                if len(found) > terms_kept:
                    # equal values at the border all go on to the final ranking
                    border = np.partition(over[found], -terms_kept)[-terms_kept]
                    found = found[over[found] >= border]
                add(name, "term", words[found].tolist(), over[found])
        return pd.DataFrame(rows, columns=["lang", "source", "part", "item", "value"], dtype=object)

    return run


def source_divergence(docs: DataFrame, least_docs: int = 30, terms_kept: int = 50) -> DataFrame:
    """For each language and source: its difference from every other source, and the terms it overuses.

    Terms are runs of letters (ASCII letters, and every character beyond ASCII); A-Z count
    as a-z. A language keeps the terms that at least ``least_docs`` of its documents hold.
    A term's probability in a source, or in the language, is
    ``1 + floor(UNIT * (count + 5) / (all counts + 5 * kept terms))``, in whole numbers.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1 in
    each source and part, largest value first, then by ``item``). Part ``pair`` has a row for
    each other source of the language: the sum of absolute differences over all kept
    terms. Part ``term`` has up to ``terms_kept`` terms that the source holds and uses more
    than the language does, and by how much.

    A missing text, language or source counts as an empty one. Repeated rows count each
    time. A source without terms is still compared; a source that is alone in its
    language has no ``pair`` rows. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    filled = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # texts, and later terms, are moved once: both groupings that follow find them in place
    copies = filled.mapInArrow(_collapse, "lang string, source string, text string, n long").repartition("lang", "text")
    texts = copies.groupBy("lang", "text", "source").agg(F.sum("n").alias("n")).groupBy("lang", "text").agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    counted = texts.mapInPandas(_count_terms, "lang string, source string, term string, docs long, times long")
    terms = (
        counted.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("docs").alias("docs"), F.sum("times").alias("times"))
        .groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "times")).alias("sources"))
        .where(F.col("docs") >= least_docs)
        .select("lang", "term", "sources")
        .checkpoint()
    )
    totals = terms.select("lang", F.explode("sources").alias("x")).groupBy("lang", "x.source").agg(F.sum("x.times").alias("total"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("kept"))
    groups = (
        filled.select("lang", "source").distinct()
        .join(totals, ["lang", "source"], "left")
        .join(sizes, "lang", "left")
        .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("kept", F.lit(0)).alias("kept"))
    )
    groups = groups.checkpoint()
    widest = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    blocks = terms.count() * widest // _BLOCK + 1
    dealt = terms.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)))
    everywhere = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = dealt.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block")).applyInPandas(_compare(terms_kept), "lang string, source string, part string, item string, value long")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= terms_kept))
