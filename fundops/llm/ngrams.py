"""A word n-gram language model in a trie of compact, memory-mapped levels.

Level 1 lists all words of the training texts by hash, with their counts. On each further
level an n-gram hangs below its first n-1 words, and its last word is stored relative to
its context: as its rank among the words that follow the same words less the first. So
levels hold small numbers, and a query finds the rank on one level and searches it on the
next. Elias-Fano pointers tell where each context's followers begin. Probabilities are
smoothed by absolute discounting, interpolated down to single words, and stored in steps
of 1/4096 of a decimal order.

Each level is counted and built in shards by Spark tasks, which write them to the shared
checkpoint folder; tasks that score map the files into memory.
"""

from __future__ import annotations

import io
import mmap
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundops.llm import monotone
from fundops.llm.shingles import WordHasher, in_batches
from fundops.sources.store import checkpoint_root, ensure_checkpoint_dir

#: Taken off the count of every n-gram of two or more words, for words that its context has not had yet.
DISCOUNT = 0.75
#: The token that ends each text, and stands before it as context.
_END = np.uint64(0xE0D0E0D0E0D0E0D1)
_NONE = 0xFFFFFFFF
_STEPS = 4096
#: Tokens that a task handles at once.
_CHUNK = 1 << 20


def _coded(p: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-np.log10(np.maximum(p, 1e-16)) * _STEPS), 0, 65535).astype(np.uint16)


_DECODED = 10.0 ** (-np.arange(65536) / _STEPS)


def _arrow_uri(folder: str) -> str:
    """The folder as Arrow names it: Hadoop's schemes for S3 are ``s3a`` and ``s3n``, Arrow's is ``s3``."""
    scheme, mark, rest = folder.partition("://")
    return f"s3://{rest}" if mark and scheme.lower() in ("s3a", "s3n") else folder


def _write(folder: str, name: str, array: np.ndarray) -> None:
    """Write a file at once, so that a task that runs again replaces it by the same content."""
    system, path = fs.FileSystem.from_uri(_arrow_uri(folder))
    raw = io.BytesIO()
    np.save(raw, array)
    if isinstance(system, fs.LocalFileSystem):
        os.makedirs(path, exist_ok=True)
        own = f"{path}/.{name}-{uuid.uuid4().hex}"
        with open(own, "wb") as file:
            file.write(raw.getbuffer())
        os.replace(own, f"{path}/{name}")
    else:
        with system.open_output_stream(f"{path}/{name}") as file:
            file.write(raw.getbuffer())


def _mapped(folder: str, name: str) -> np.ndarray:
    """A file as a memory-mapped array; one from another store is mapped from an unnamed local copy."""
    system, path = fs.FileSystem.from_uri(_arrow_uri(folder))
    if isinstance(system, fs.LocalFileSystem):
        array = np.load(f"{path}/{name}", mmap_mode="r" if os.path.getsize(f"{path}/{name}") > 4096 else None)
        return np.asarray(array)
    with tempfile.TemporaryFile() as file, system.open_input_stream(f"{path}/{name}") as source:
        while part := source.read(1 << 20):
            file.write(part)
        file.flush()
        whole = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    header = io.BytesIO(whole[:256])
    np.lib.format.read_magic(header)
    shape, _, kind = np.lib.format.read_array_header_1_0(header)
    return np.frombuffer(whole, dtype=kind, offset=header.tell(), count=shape[0])


@dataclass(frozen=True)
class Level:
    """Where a level's shards lie: ``keys[i]`` is the first key of shard ``i``, ``starts[i]`` its first entry."""

    folder: str
    keys: tuple[int, ...]
    starts: tuple[int, ...]


@lru_cache(maxsize=4096)
def _shard(folder: str, shard: int, names: tuple[str, ...]) -> dict[str, np.ndarray]:
    return {name: _mapped(folder, f"{shard}-{name}.npy") for name in names}


def _by_shard(level: Level, keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The shards that sorted keys fall into, each with its stretch of the keys."""
    cut = np.append(np.searchsorted(keys, np.array(level.keys[1:], dtype=keys.dtype)), len(keys))
    begin = 0
    for shard, end in enumerate(cut.tolist()):
        if end > begin:
            yield shard, slice(begin, end)
        begin = end


def find_words(level: Level, words: np.ndarray) -> np.ndarray:
    """The entry of each word, or ``_NONE``."""
    unique, back = np.unique(words, return_inverse=True)
    found = np.full(len(unique), _NONE, dtype=np.uint32)
    for shard, part in _by_shard(level, unique):
        known = _shard(level.folder, shard, ("words",))["words"]
        if len(known):
            at = np.minimum(np.searchsorted(known, unique[part]), len(known) - 1)
            found[part] = np.where(known[at] == unique[part], at + level.starts[shard], _NONE)
    return found[back]


def counts_of(level: Level, entries: np.ndarray) -> np.ndarray:
    """Counts of sorted entries of the level of words."""
    out = np.zeros(len(entries), dtype=np.int64)
    for shard, part in _by_shard(Level(level.folder, level.starts, level.starts), entries):
        out[part] = _shard(level.folder, shard, ("counts",))["counts"][entries[part] - level.starts[shard]]
    return out


def follow(level: Level, context: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Search each follower below its context, where both are known.

    Returns the entry, the rank below the context, the discounted probability (0 if
    training had no such n-gram) and the weight of the shorter context.
    """
    known = context != _NONE
    unique, back = np.unique((context[known].astype(np.uint64) << np.uint64(32)) | rank[known].astype(np.uint64), return_inverse=True)
    above, wanted = (unique >> np.uint64(32)).astype(np.int64), (unique & np.uint64(_NONE)).astype(np.int64)
    entry, place = np.full(len(unique), _NONE, dtype=np.uint32), np.full(len(unique), _NONE, dtype=np.uint32)
    p, rest = np.zeros(len(unique)), np.ones(len(unique))
    for shard, part in _by_shard(level, above):
        x = _shard(level.folder, shard, ("followers", "above", "chances", "rests", "low", "bits", "ones"))
        at = above[part] - level.keys[shard]
        rest[part] = _DECODED[x["rests"][at]]
        start, stop = monotone.value_at(x, at), monotone.value_at(x, at + 1)
        low, high, goal = start.copy(), stop.copy(), wanted[part]
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) >> 1
            less = _follower(x, middle) < goal[open_]
            low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
            open_ = open_[low[open_] < high[open_]]
        hit = np.flatnonzero(low < stop)
        hit = hit[_follower(x, low[hit]) == goal[hit]]
        where = hit + part.start
        entry[where], place[where] = low[hit] + level.starts[shard], (low - start)[hit]
        p[where] = _DECODED[x["chances"][low[hit]]]
    out = [np.full(len(context), _NONE, dtype=np.uint32), np.full(len(context), _NONE, dtype=np.uint32), np.zeros(len(context)), np.ones(len(context))]
    for whole, found in zip(out, (entry, place, p, rest)):
        whole[known] = found[back]
    return tuple(out)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte place by byte place, as the high places of small numbers are all 0."""
    return zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(raw: bytes) -> np.ndarray:
    places = np.frombuffer(zstandard.decompress(raw), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(places.T).view("<u8").ravel()


def _halves(followers: np.ndarray) -> dict[str, np.ndarray]:
    """The lower 16 bits of each follower, and the upper ones in one byte if that holds them, or none if all are 0."""
    above = followers >> np.uint64(16)
    most = int(above.max()) if len(above) else 0
    return {"followers": followers.astype(np.uint16), "above": above.astype(np.min_scalar_type(most)) if most else np.zeros(0, dtype=np.uint8)}


def _follower(x: dict[str, np.ndarray], at: np.ndarray) -> np.ndarray:
    low = x["followers"][at].astype(np.int64)
    return low + (x["above"][at].astype(np.int64) << 16) if len(x["above"]) else low


def _combined(keys: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    every, count = np.concatenate(keys), np.concatenate(times)
    order = np.argsort(every, kind="stable")
    every, count = every[order], count[order]
    new = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1]))[: len(every)])
    return every[new], np.add.reduceat(count, new) if len(new) else count[:0]


def _counted(keys_of: Callable[[pd.DataFrame], Iterator[np.ndarray]], cuts: np.ndarray):
    """Counts keys within a task, and sends each shard its part, keys as steps from one to the next."""

    def send(keys: list, times: list) -> pd.DataFrame:
        key, count = _combined(keys, times)
        cut = np.append(np.searchsorted(key, cuts), len(key))
        rows = [(i, _packed(np.diff(key[a:b], prepend=np.uint64(0))), _packed(count[a:b])) for i, (a, b) in enumerate(zip(cut, cut[1:])) if b > a]
        return pd.DataFrame(rows, columns=["shard", "keys", "times"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, times, size = [], [], 0
        for x in batches:
            for found in keys_of(x):
                unique, count = np.unique(found, return_counts=True)
                keys.append(unique)
                times.append(count)
                size += len(unique)
                if size > 4 * _CHUNK:
                    yield send(keys, times)
                    keys, times, size = [], [], 0
        if keys:
            yield send(keys, times)

    return run


def _word_hashes(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of some texts, each text followed by the end token, and the count of tokens of each text."""
    hasher = WordHasher()
    for batch in in_batches(texts):
        words, begin = hasher.batch(batch)
        yield np.insert(words, begin[1:], _END), np.diff(begin) + 1


def _arrays(x: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return _combined([np.cumsum(_unpacked(raw), dtype=np.uint64) for raw in x["keys"]], [_unpacked(raw).astype(np.int64) for raw in x["times"]])


class NgramModel:
    """Scores token sequences; holds only the places of the levels' files."""

    def __init__(self, levels: list[Level], tokens: int, words: int) -> None:
        self.levels, self.tokens, self.words = levels, tokens, words

    def walk(self, ids: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each level from 2 on: entry, rank, probability and rest of every token in its context.

        ``ids`` are the tokens of texts one after another, ``sizes`` their counts. The end
        token of the text before serves as the first word's context, which is why one
        more is put in front; no context reaches further back.
        """
        first = np.cumsum(sizes) - sizes
        end = ids[sizes[0] - 1]
        entry = rank = ids
        before = np.concatenate(([end], ids[:-1]))
        for n, level in enumerate(self.levels[1:], start=2):
            context = before.copy()
            for back in range(n - 2):
                context[np.minimum(first + back, len(ids) - 1)] = _NONE
            entry, rank, p, rest = follow(level, context, rank)
            yield entry, rank, p, rest
            before = np.concatenate(([_NONE], entry[:-1])).astype(np.uint32)

    def scores(self, ids: np.ndarray, sizes: np.ndarray) -> pd.DataFrame:
        """Token counts and log10 probabilities of texts, under single words and under the whole model."""
        first = np.cumsum(sizes) - sizes
        known = ids != _NONE
        unique, back = np.unique(ids[known], return_inverse=True)
        count = np.zeros(len(ids))
        count[known] = counts_of(self.levels[0], unique.astype(np.int64))[back]
        p = (count + 0.1) / (self.tokens + 0.1 * (self.words + 1))
        total = lambda values: np.add.reduceat(values, first)
        base = total(np.log10(p))
        for _, _, chance, rest in self.walk(ids, sizes):
            p = chance + rest * p
        return pd.DataFrame({"n_tokens": sizes, "n_known": total(known.astype(np.int64)), "base_score": base, "score": total(np.log10(p))})


def _chunks(ids: pd.Series) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Texts' token ids in runs of bounded size; a longer text is a run of its own."""
    arrays = [_unpacked(raw).astype(np.uint32) for raw in ids]
    begin, size = 0, 0
    for i, x in enumerate(arrays):
        if size and size + len(x) > _CHUNK:
            yield slice(begin, i), np.concatenate(arrays[begin:i]), np.array([len(a) for a in arrays[begin:i]])
            begin, size = i, 0
        size += len(x)
    if size:
        yield slice(begin, len(arrays)), np.concatenate(arrays[begin:]), np.array([len(a) for a in arrays[begin:]])


def _word_level(texts: DataFrame, folder: str, shards: int) -> tuple[Level, int, int]:
    cuts = np.array([(i << 64) // shards for i in range(shards)], dtype=np.uint64)

    def build(key: tuple, x: pd.DataFrame) -> pd.DataFrame:
        words, count = _arrays(x)
        _write(folder, f"{key[0]}-words.npy", words)
        _write(folder, f"{key[0]}-counts.npy", count.astype(np.uint32 if count.max() < _NONE else np.uint64))
        return pd.DataFrame({"shard": [key[0]], "entries": [len(words)], "total": [int(count.sum())]})

    keys_of = lambda x: (words for words, _ in _word_hashes(x.text))
    made = texts.mapInPandas(_counted(keys_of, cuts), "shard int, keys binary, times binary").groupBy("shard").applyInPandas(build, "shard int, entries long, total long").collect()
    rows = {r.shard: r for r in made}
    for shard in set(range(shards)) - set(rows):
        _write(folder, f"{shard}-words.npy", np.zeros(0, dtype=np.uint64))
        _write(folder, f"{shard}-counts.npy", np.zeros(0, dtype=np.uint32))
    sizes = [rows[i].entries if i in rows else 0 for i in range(shards)]
    return Level(folder, tuple(cuts.tolist()), tuple((np.cumsum(sizes) - sizes).tolist())), sum(r.total for r in made), sum(sizes)


def _next_level(ids: DataFrame, model: NgramModel, contexts: int, folder: str, shards: int) -> tuple[Level, int]:
    """Count and build the level below the model's last one, which has ``contexts`` entries."""
    if contexts >= _NONE:
        raise ValueError("a level holds fewer than 2**32 n-grams: take a lower order")
    starts = [i * contexts // shards for i in range(shards + 1)]
    cuts = np.array(starts[:-1], dtype=np.uint64) << np.uint64(32)

    def keys_of(x: pd.DataFrame) -> Iterator[np.ndarray]:
        for _, tokens, sizes in _chunks(x.ids):
            entry = rank = tokens
            before = np.concatenate(([tokens[sizes[0] - 1]], tokens[:-1]))
            for entry, rank, _, _ in model.walk(tokens, sizes):
                before = np.concatenate(([_NONE], entry[:-1])).astype(np.uint32)
            if len(model.levels) > 1:
                first = np.cumsum(sizes) - sizes
                for back in range(len(model.levels) - 1):
                    before[np.minimum(first + back, len(tokens) - 1)] = _NONE
            both = (before != _NONE) & (rank != _NONE)
            yield (before[both].astype(np.uint64) << np.uint64(32)) | rank[both].astype(np.uint64)

    def save(shard: int, keys: np.ndarray, count: np.ndarray) -> int:
        low, size = starts[shard], starts[shard + 1] - starts[shard]
        context = (keys >> np.uint64(32)).astype(np.int64) - low
        # a text goes on after every word, up to its end, so followers add up to their context's count
        whole = np.bincount(context, weights=count, minlength=size)
        degree = np.bincount(context, minlength=size)
        rest = np.where(degree > 0, DISCOUNT * degree / np.maximum(whole, 1), 1)
        arrays = _halves(keys & np.uint64(_NONE)) | {"chances": _coded((count - DISCOUNT) / whole[context]), "rests": _coded(rest)}
        for name, array in (arrays | monotone.encode(np.concatenate(([0], np.cumsum(degree))))).items():
            _write(folder, f"{shard}-{name}.npy", array)
        return len(keys)

    def build(key: tuple, x: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shard": [key[0]], "entries": [save(key[0], *_arrays(x))]})

    made = ids.mapInPandas(_counted(keys_of, cuts), "shard int, keys binary, times binary").groupBy("shard").applyInPandas(build, "shard int, entries long").collect()
    rows = {r.shard: r.entries for r in made}
    empty = np.zeros(0, dtype=np.uint64)
    sizes = [rows[i] if i in rows else save(i, empty, empty.astype(np.int64)) for i in range(shards)]
    return Level(folder, tuple(starts[:-1]), tuple((np.cumsum(sizes) - sizes).tolist())), sum(sizes)


def score_texts(docs: DataFrame, order: int = 3) -> DataFrame:
    """Train an n-gram model on the rows whose column ``learn`` is true, and score all rows with it.

    ``docs`` has ``doc_id``, ``text`` and ``learn``; other columns are ignored. Returns a
    row per input row: ``doc_id``, ``learn``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under single words,
    with 0.1 added to each count) and ``score`` (under the whole model). Tokens are words
    and one end for each text, so a missing or empty text has one token. Without training
    rows no word is known and every text scores 0.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = f"{checkpoint_root(spark).rstrip('/')}/ngrams-{uuid.uuid4().hex}"
    shards = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 2)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("learn", F.lit(False)).alias("learn"), "text")
    words, tokens, entries = _word_level(docs.where("learn").select("text"), f"{folder}/1", shards)

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            out: list[bytes] = []
            for hashes, sizes in _word_hashes(x.text):
                out += [_packed(part) for part in np.split(find_words(words, hashes), np.cumsum(sizes)[:-1])]
            yield x.drop(columns="text").assign(ids=pd.Series(out, index=x.index, dtype=object))

    # words are looked up once; the passes below read at most four bytes a token
    ids = docs.mapInPandas(identify, "doc_id long, learn boolean, ids binary").checkpoint()
    model = NgramModel([words], tokens, entries)
    for n in range(2, order + 1):
        level, entries = _next_level(ids.where("learn").select("ids"), model, entries, f"{folder}/{n}", shards)
        model = NgramModel([*model.levels, level], model.tokens, model.words)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            for part, tokens, sizes in _chunks(x.ids):
                given = x.iloc[part][["doc_id", "learn"]].reset_index(drop=True)
                yield pd.concat([given, model.scores(tokens, sizes)], axis=1).assign(train_tokens=model.tokens)

    return ids.mapInPandas(score, "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
