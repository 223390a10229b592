"""Exact similarity join of documents on their word shingles, through a token-group matrix.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.
The join finds every component of linked documents without listing all pairs:

1. Equal sets become one class.
2. A class whose tokens are nearly all its own cannot link. Each class sends its smallest
   token hashes to the tokens' buckets and hears back how many of them others have too;
   too few rules out any link, whatever the rest of the text (see ``_reach``).
3. The remaining classes are dealt into bounded groups of sets that agree in their smallest
   token under some order. Links inside a group are exact; each component of a group goes on
   with one leader, and leaders are grouped again by other orders, so that a large group
   of near copies is one component before the next step.
4. The matrix of tokens and groups, restricted to tokens that several components share,
   names the pairs of groups that could still link. For such a pair the overlap of each
   document with the other group's token union bounds its similarity; only documents
   that pass the bound are compared one with another.

Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundops.llm.graph import connected_components
from fundops.llm.rows import small_batches
from fundops.llm.shingles import mix, shingle_sets
from fundops.sources.store import checkpoint_root, ensure_checkpoint_dir

#: Tokens in a group at most; a longer document is a group of its own.
GROUP_TOKENS = 400_000
#: Postings that a task combines before it sends them on.
HELD_TOKENS = 1_000_000
_TILE = 8192
#: Columns with a set's smallest token under several orders of all tokens: similar sets mostly agree in them.
_NEAR = ("near1", "near2", "near3", "near4")


def _floor_share(n: np.ndarray, percent: int) -> np.ndarray:
    """Tokens that a set of n must share at least with any partner: n * percent / 100, rounded up."""
    return -(-n * percent // 100)


def _reach(n: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of its smallest hashes a set of n sends, and how many others must have too.

    A partner shares at least ``c = ceil(percent / 100 * n)`` tokens. If both sides send
    their ``n - c + l`` smallest hashes, the ``l`` smallest common tokens are among both.
    ``l`` is a tenth of the set; the partner may be smaller by the threshold.
    """
    least = _floor_share(n, percent)
    return n - least + -(-n // 10), -(-least // 10)


def _set_id(tokens: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)


def _describe(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            sets = [(len(s), _set_id(s)) for s in shingle_sets(x.text, width)]
            yield pd.DataFrame({"doc_id": x.doc_id, "text_key": x.text_key, "n_shingles": [n for n, _ in sets], "set_id": [i for _, i in sets]})

    return run


def _postings(width: int, percent: int, buckets: int):
    """Sends the smallest hashes of each set to their buckets, combined over many documents.

    A token that two sets of this task have is known to be shared: it counts at once, and
    one nameless posting tells the other tasks. So a very common token costs a task one row.
    """

    def flush(held: dict[int, tuple[np.ndarray, int]]) -> pd.DataFrame:
        ids = np.array(list(held), dtype=np.int64)
        tokens = np.concatenate([t for t, _ in held.values()])
        owner = np.repeat(np.arange(len(ids)), [len(t) for t, _ in held.values()])
        order = np.argsort(tokens)
        tokens, owner = tokens[order], owner[order]
        first = np.concatenate(([True], tokens[1:] != tokens[:-1]))
        count = np.diff(np.append(np.flatnonzero(first), len(tokens)))
        here = np.repeat(count > 1, count)
        known = np.bincount(owner[here], minlength=len(ids))
        names = np.where(here, 0, ids[owner])[first]
        tokens = tokens[first]
        bucket = (tokens % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cut = np.searchsorted(bucket[order], np.arange(buckets + 1))
        short = (tokens[order] >> np.uint64(20)).astype(np.uint32)
        names, home = names[order], ids % buckets
        needs = np.array([need for _, need in held.values()], dtype=np.int64)
        rows = []
        for b in range(buckets):
            mine = home == b
            rows.append((b, short[cut[b] : cut[b + 1]].tobytes(), names[cut[b] : cut[b + 1]].tobytes(), ids[mine].tobytes(), known[mine].tobytes(), needs[mine].tobytes()))
        return pd.DataFrame(rows, columns=["bucket", "tokens", "names", "ids", "known", "needs"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, tuple[np.ndarray, int]] = {}
        size = 0
        for x in batches:
            for s in shingle_sets(x.text, width):
                if len(s):
                    send, need = _reach(np.int64(len(s)), percent)
                    held[_set_id(s)] = (s[:send].copy(), int(need))
                    size += int(send)
                if size > HELD_TOKENS:
                    yield flush(held)
                    held, size = {}, 0
        if held:
            yield flush(held)

    return run


def _heard(x: pd.DataFrame) -> pd.DataFrame:
    """Per set, how many postings of this bucket have a token that another set has too."""
    load = lambda column, kind: np.frombuffer(b"".join(x[column]), dtype=kind)
    tokens, names = load("tokens", np.uint32), load("names", np.int64)
    order = np.lexsort((names, tokens))
    tokens, names = tokens[order], names[order]
    new = np.concatenate(([True], tokens[1:] != tokens[:-1]))[: len(tokens)]
    keep = new | np.concatenate(([True], names[1:] != names[:-1]))[: len(tokens)]
    tokens, names, new = tokens[keep], names[keep], new[keep]
    count = np.diff(np.append(np.flatnonzero(new), len(tokens)))
    found, times = np.unique(names[np.repeat(count > 1, count) & (names != 0)], return_counts=True)
    return pd.DataFrame({
        "set_id": np.concatenate([found, load("ids", np.int64)]),
        "shared": np.concatenate([times, load("known", np.int64)]),
        "need": np.concatenate([np.zeros(len(found), dtype=np.int64), load("needs", np.int64)]),
    })


def _flat(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])


def _overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each set of ``a`` with each of ``b``."""
    out = np.zeros((len(a), len(b)), dtype=np.float32)
    (ta, da), (tb, db) = _flat(a), _flat(b)
    common = np.intersect1d(ta, tb)
    if not len(common):
        return out
    pa, pb = np.searchsorted(common, ta), np.searchsorted(common, tb)
    ka, kb = common[np.minimum(pa, len(common) - 1)] == ta, common[np.minimum(pb, len(common) - 1)] == tb
    (pa, da), (pb, db) = (pa[ka], da[ka]), (pb[kb], db[kb])
    for low in range(0, len(common), _TILE):
        width = min(_TILE, len(common) - low)
        x, y = np.zeros((len(a), width), dtype=np.float32), np.zeros((len(b), width), dtype=np.float32)
        ia, ib = (pa >= low) & (pa < low + width), (pb >= low) & (pb < low + width)
        x[da[ia], pa[ia] - low] = 1
        y[db[ib], pb[ib] - low] = 1
        out += x @ y.T
    return out


def _linked(a: list[np.ndarray], b: list[np.ndarray], percent: int) -> np.ndarray:
    both = _overlaps(a, b).astype(np.int64)
    sizes = np.array([len(s) for s in a])[:, None] + np.array([len(s) for s in b])[None, :]
    return 100 * both >= percent * (sizes - both)


def _lead(percent: int):
    """Names the leader of each set of a group that has another one: in each component, the set with the most links."""

    def run(g: pd.DataFrame) -> pd.DataFrame:
        label = np.arange(len(g))
        links = _linked(list(g.tokens), list(g.tokens), percent)
        while True:
            low = np.where(links, label[None, :], len(g)).min(axis=1)
            low = low[low]
            if (low == label).all():
                break
            label = low
        best: dict[int, int] = {}
        for i in np.argsort(-links.sum(axis=1), kind="stable").tolist():
            best.setdefault(int(label[i]), i)
        label = np.array([best[int(x)] for x in label])
        ids = g.set_id.to_numpy()
        led = label != np.arange(len(g))
        return pd.DataFrame({"set_id": ids[led], "leader": ids[label[led]]})

    return run


def _load(width: int):
    """Each text's set, with the columns that ``_side_by_side`` sorts by."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            sets = list(shingle_sets(x.text, width))
            near = {name: [int(mix(s ^ np.uint64(i)).min().astype(np.int64)) for s in sets] for i, name in enumerate(_NEAR, 1)}
            yield pd.DataFrame({"set_id": [_set_id(s) for s in sets], "tokens": [s.view(np.int64) for s in sets], **near})

    return run


def _divided(sets: DataFrame, key: str, most: int) -> DataFrame:
    """Gives each set a ``part`` of its key, so that a part has about ``most`` sets and GROUP_TOKENS tokens at most."""
    crowd = sets.groupBy(key).agg(F.ceil(F.greatest(F.count("*") / most, F.sum("n") / GROUP_TOKENS)).alias("parts"), F.count("*").alias("crowd"))
    return sets.join(crowd, key).withColumn("part", F.pmod(F.xxhash64("set_id"), "parts")).drop("parts")


def _leaders(sets: DataFrame, percent: int, most: int) -> DataFrame:
    """Each set's component after grouping by one order after another: ``set_id`` and ``component``.

    Sets are compared with those that agree with them in the order's column.
    """
    component = sets.select("set_id", F.col("set_id").alias("component"))
    heads = sets.select("set_id", F.size("tokens").alias("n"), *_NEAR)
    for near in _NEAR[1:]:
        places = _divided(heads, near, most).where("crowd > 1").select("set_id", near, "part")
        led = sets.select("set_id", "tokens").join(places, "set_id").groupBy(near, "part").applyInPandas(_lead(percent), "set_id long, leader long").checkpoint()
        heads = heads.join(led, "set_id", "left_anti")
        component = component.join(led.withColumnRenamed("set_id", "component"), "component", "left").select("set_id", F.coalesce("leader", "component").alias("component"))
    return component


def _places(sets: DataFrame, most: int) -> DataFrame:
    """A ``group`` for each set, shared with the largest crowd that agrees with it in one of the orders."""
    ways = F.posexplode(F.array(*_NEAR)).alias("way", "near")
    ways = sets.select("set_id", F.size("tokens").alias("n"), ways).withColumn("key", F.xxhash64("way", "near"))
    largest = _divided(ways, "key", most).groupBy("set_id").agg(F.max(F.struct("crowd", "key", "part")).alias("x"))
    return largest.select("set_id", F.xxhash64("x.key", "x.part").alias("group"))


def _pack(key: tuple, g: pd.DataFrame) -> pd.DataFrame:
    """One row for a group of sets that may still link with others."""
    return pd.DataFrame({"group": [key[0]], "ids": [g.set_id.to_numpy()], "components": [g.component.to_numpy()], "sizes": [[len(t) for t in g.tokens]], "tokens": [np.concatenate(list(g.tokens))]})


def _open(percent: int):
    """Compares two groups: bound by token unions first, then set by set; yields links between components."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            found = []
            for row in x.itertuples(index=False):
                sides = []
                for sizes, tokens, components, other in ((row.sizes, row.tokens, row.components, row.tokens2), (row.sizes2, row.tokens2, row.components2, row.tokens)):
                    union = np.unique(other)
                    at = np.minimum(np.searchsorted(union, tokens), len(union) - 1)
                    start = np.cumsum(sizes) - sizes
                    within = np.add.reduceat((union[at] == tokens).astype(np.int64), start)
                    passed = np.flatnonzero(100 * within >= percent * sizes)
                    sides.append(([tokens[start[i] : start[i] + sizes[i]] for i in passed], components[passed]))
                (a, ca), (b, cb) = sides
                if a and b:
                    i, j = np.nonzero(_linked(a, b, percent) & (ca[:, None] != cb[None, :]))
                    found += set(zip(ca[i].tolist(), cb[j].tolist()))
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def _late_links(sets: DataFrame, percent: int, most: int) -> DataFrame:
    """Links between sets of different components, as pairs of components; a pair may come more than once."""
    tokens = sets.select("set_id", "component", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    spread = tokens.groupBy("token").agg(F.count("*").alias("times"), F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    # tokens that one component has for itself come first in the common order, then rare before frequent ones
    ordered = (
        tokens.join(spread.select("token", "times"), "token")
        .groupBy("set_id")
        .agg(F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("times", "token"))).alias("shared"))
        .withColumn("spare", F.size("shared") - F.ceil(F.col("n") * percent / F.lit(100)).cast("int") + 1)
        .where("spare > 0")
        .select("set_id", "n", F.expr("transform(slice(shared, 1, spare), x -> x.token)").alias("probe"))
        .checkpoint()
    )
    open_sets = sets.join(ordered.select("set_id"), "set_id", "left_semi").checkpoint()
    groups = (
        open_sets.join(_places(open_sets, most), "set_id")
        .select("group", "set_id", "component", "tokens")
        .groupBy("group")
        .applyInPandas(_pack, "group long, ids array<long>, components array<long>, sizes array<long>, tokens array<long>")
        .checkpoint()
    )
    home = groups.select("group", F.explode(F.arrays_zip("ids", "components")).alias("x")).select("group", F.col("x.ids").alias("set_id"), F.col("x.components").alias("component"))
    matrix = (
        ordered.join(home, "set_id")
        .select("group", "component", "n", F.explode("probe").alias("token"))
        .groupBy("token", "group")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("n").alias("least"), F.max("n").alias("most"))
    )
    other = matrix.select("token", *[F.col(c).alias(c + "2") for c in ("group", "low", "high", "least", "most")])
    pairs = (
        matrix.join(other, "token")
        # a group is also compared with itself: sets of several components may share it
        .where("group <= group2 and not (low = high and low2 = high2 and low = low2)")
        .where(f"100 * most >= {percent} * least2 and 100 * most2 >= {percent} * least")
        .select("group", "group2")
        .distinct()
    )
    second = groups.select(*[F.col(c).alias(c + "2") for c in ("group", "components", "sizes", "tokens")])
    return pairs.join(groups.drop("ids"), "group").join(second, "group2").mapInPandas(_open(percent), "a long, b long")


def similar_components(docs: DataFrame, percent: int = 80, width: int = 5, group_docs: int = 256) -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of ``percent``/100 or more.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Returns a
    row per input row: ``doc_id``, ``text_key`` (xxhash64 of the text), ``n_shingles``,
    ``component`` (a number of the component's own, missing for an empty set) and
    ``component_id``, the smallest ``doc_id`` reachable by links.

    ``group_docs`` bounds the groups that are compared in memory; it does not change the result.

    Texts are taken whole. A missing text or one without words has the empty set and
    links with nothing: its ``component_id`` is its own ``doc_id``. Rows that repeat a
    ``doc_id`` are kept, each with the component of its own text; a missing ``doc_id``
    stays missing unless a linked document has one. An empty table gives an empty result.
    """
    if not 10 < percent <= 100:
        raise ValueError("percent must be above 10 and at most 100")
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    small_batches(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    slim = docs.mapInPandas(_describe(width), "doc_id long, text_key long, n_shingles long, set_id long").checkpoint()

    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    hopeful = (
        docs.select("text")
        .mapInPandas(_postings(width, percent, buckets), "bucket int, tokens binary, names binary, ids binary, known binary, needs binary")
        .groupBy("bucket")
        .applyInPandas(_heard, "set_id long, shared long, need long")
        .groupBy("set_id")
        .agg(F.sum("shared").alias("shared"), F.max("need").alias("need"))
        .where("shared >= need")
        .select("set_id")
    )
    # one row of each hopeful class brings its text
    chosen = slim.where("n_shingles > 0").join(hopeful, "set_id").groupBy("set_id").agg(F.min(F.struct("doc_id", "text_key")).alias("x")).select(F.col("x.doc_id").alias("id"), F.col("x.text_key").alias("key"))
    texts = docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left_semi")

    sets = texts.select("text").mapInPandas(_load(width), "set_id long, tokens array<long>, " + ", ".join(f"{near} long" for near in _NEAR)).dropDuplicates(["set_id"]).checkpoint()

    member = _leaders(sets, percent, group_docs).checkpoint()

    late = connected_components(_late_links(sets.join(member, "set_id"), percent, group_docs))
    classes = member.join(late.select(F.col("node").alias("component"), F.col("component").alias("root")), "component", "left").select("set_id", F.coalesce("root", "component").alias("class"))
    # equal sets first, so that a large component costs one row for each distinct set
    alone = slim.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("smallest"))
    linked = classes.join(alone, "set_id")
    together = linked.join(linked.groupBy("class").agg(F.min("smallest").alias("low")), "class").select("set_id", "class", "low")
    placed = alone.join(together, "set_id", "left").select("set_id", F.coalesce("class", "set_id").alias("component"), F.coalesce("low", "smallest").alias("smallest"))
    return slim.join(placed, "set_id", "left").select("doc_id", "text_key", "n_shingles", "component", F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``docs`` with one row of each component: that of the smallest ``doc_id``, then of the smallest text hash.

    Rows without words are linked with nothing and all stay. A missing ``doc_id`` comes
    last. Of rows that repeat both id and text one stays.
    """
    found = similar_components(docs, percent, width).where("n_shingles > 0").select("doc_id", "text_key", "component").checkpoint()
    first = found.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_key")).alias("first"))
    rows = found.groupBy("component", "doc_id", "text_key").count().join(first, "component")
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    marked = rows.select(F.col("doc_id").alias("copy_id"), F.col("text_key").alias("copy_key"), stays.alias("stays"), "count").where("NOT stays OR count > 1")
    # written first, so that Spark knows the list's size before it decides whether the texts must be shuffled
    path = f"{checkpoint_root(docs.sparkSession).rstrip('/')}/copies-{uuid.uuid4().hex}"
    marked.write.parquet(path)
    copies = docs.sparkSession.read.parquet(path)
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"))
    same = F.col("id").eqNullSafe(F.col("copy_id")) & (F.col("key") == F.col("copy_key"))
    single = keyed.join(copies, same, "left_anti")
    repeated = keyed.join(copies.where("stays"), same, "left_semi").dropDuplicates(["id", "key"])
    return single.union(repeated).select("row.*")
