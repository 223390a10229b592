"""Byte-pair encoding and decoding with the vocabulary of a public tokenizer file.

The file's text steps (canonical composition, white space to one space, lower case, the
split into words, bytes as letters, a mark at each word's end) are done as the
``tokenizers`` library does them. The merges are not replayed: an Aho-Corasick automaton
finds every token in a word, and the encoder takes the longest one that may follow the
token before it, stepping back where none may. Two tokens may stand side by side if their
joined text merges to just these two; a text whose neighbours all may is the one that the
merges would give.
"""

from __future__ import annotations

import hashlib
import json
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fundops.llm.rows import small_batches
from tokenizers import Tokenizer

#: Stands for the end-of-word mark inside a word; no byte letter has this code.
_END = "\x00"
#: Ranks below this are merges.
_NEVER = 1 << 60
#: White space as Unicode defines it.
_SPACE = r"\t-\r\x20\x85\xa0  -     　"
#: Words and token pairs that a task remembers.
_REMEMBERED = 100_000
#: Texts whose ids a task hands over at once.
_HANDED = 500


def _byte_letters() -> list[str]:
    """Each byte's letter: printable ones stand for themselves, others follow from code 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def _has_new_letters(text: str) -> bool:
    """Whether a text has characters that Python's own tables do not know yet."""
    return not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text))


class BytePairCodec:
    """Encodes texts to token ids and decodes them again.

    ``spec`` is the content of a tokenizer file of this kind: a BPE model with an end-of-word
    suffix, whose token ids rise in the order of the merges.
    """

    def __init__(self, spec: str) -> None:
        file = json.loads(spec)
        model = file["model"]
        suffix = model["end_of_word_suffix"]
        inner = lambda token: token[: -len(suffix)] + _END if token.endswith(suffix) else token
        ids = {inner(token): i for token, i in model["vocab"].items()}
        self._length = {i: len(token) for token, i in ids.items()}
        # the merge that makes each token, and each pair's rank
        self._parts: dict[int, tuple[int, int]] = {}
        self._rank: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = map(inner, pair if isinstance(pair, list) else pair.split(" "))
            self._rank[ids[a], ids[b]] = rank
            self._parts.setdefault(ids[a + b], (ids[a], ids[b]))
        special = {x["content"]: x["id"] for x in file["added_tokens"]}
        self._special = special
        self._special_at = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        pattern = file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._words = regex.compile(pattern.replace(r"[^\s", "[^" + _SPACE)).findall
        self._letters = str.maketrans({chr(b): c for b, c in enumerate(_byte_letters())})
        # the text steps for characters newer than Python's tables; the model is left out
        self._library = Tokenizer.from_str(json.dumps({**file, "added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}, "post_processor": None}))
        self._find = ahocorasick.Automaton()
        for token, i in ids.items():
            self._find.add_word(token, i)
        self._find.make_automaton()
        self._beside: dict[tuple[int, int], bool] = {}
        self._edges: tuple[dict[int, list], dict[int, list]] = ({}, {})
        self._known: dict[str, bytes] = {}
        texts = {**model["vocab"], **special}
        ordered = sorted(texts, key=texts.get)
        # the texts of all tokens in one string, and where each begins
        self._pool = "".join(ordered)
        self._offsets = np.zeros(max(texts.values()) + 2, dtype=np.int64)
        self._offsets[[texts[t] + 1 for t in ordered]] = [len(t) for t in ordered]
        self._offsets = np.cumsum(self._offsets).tolist()

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces that stand at a token's left (0) or right (1) edge while it is merged, each with the rank that ends it."""
        known = self._edges[side].get(token)
        if known is None:
            known, piece, ends = [], token, _NEVER
            while True:
                known.append((piece, ends))
                if piece not in self._parts:
                    break
                ends, piece = self._rank[self._parts[piece]], self._parts[piece][side]
            known.reverse()
            self._edges[side][token] = known
        return known

    def _may_follow(self, a: int, b: int) -> bool:
        """Whether no merge across the border comes before the merges that complete both tokens.

        Of equal merges the one further left comes first.
        """
        known = self._beside.get((a, b))
        if known is None:
            if len(self._beside) >= _REMEMBERED:
                self._beside.clear()
            left, right = iter(self._edge(a, 1)), iter(self._edge(b, 0))
            (x, x_ends), (y, y_ends) = next(left), next(right)
            while True:
                across = self._rank.get((x, y), _NEVER)
                if across < x_ends and across <= y_ends:
                    known = False
                elif x_ends == y_ends == _NEVER:
                    known = True
                elif x_ends <= y_ends:
                    x, x_ends = next(left)
                    continue
                else:
                    y, y_ends = next(right)
                    continue
                break
            self._beside[a, b] = known
        return known

    def _encode_word(self, word: str) -> bytes:
        return self._encode_letters(word.encode("utf-8", "replace").decode("latin-1").translate(self._letters))

    def _encode_letters(self, word: str) -> bytes:
        text = word + _END
        length, may_follow = self._length, self._may_follow
        starts: list[list[int]] = [[] for _ in text]
        for end, token in self._find.iter(text):
            starts[end + 1 - length[token]].append(token)
        # matches come by their end, so the last of a start is the longest; each is tried once, longest first
        taken: list[int] = []
        at = 0
        while at < len(text):
            choices = starts[at]
            while choices:
                token = choices.pop()
                if not taken or may_follow(taken[-1], token):
                    taken.append(token)
                    at += length[token]
                    break
            else:
                at -= length[taken.pop()]
        return struct.pack(f"<{len(taken)}I", *taken)

    def encode(self, text: str | None) -> bytes:
        """The token ids of a text as little-endian unsigned 32-bit integers; none for a missing text."""
        out, begin, text = [], 0, text or ""
        for found in self._special_at.finditer(text):
            out += [self._encode_plain(text[begin : found.start()]), np.uint32(self._special[found[0]]).tobytes()]
            begin = found.end()
        return b"".join([*out, self._encode_plain(text[begin:])])

    def _encode_plain(self, text: str) -> bytes:
        if _has_new_letters(text):
            words = self._library.pre_tokenizer.pre_tokenize_str(self._library.normalizer.normalize_str(text))
            return b"".join([self._encode_letters(word) for word, _ in words])
        # letter by letter, a capital sigma has one small form wherever it stands
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        known, out = self._known, []
        for word in self._words(text):
            ids = known.get(word)
            if ids is None:
                if len(known) >= _REMEMBERED:
                    known.clear()
                ids = known[word] = self._encode_word(word)
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids: the tokens' own texts with spaces between them."""
        pool, offsets = self._pool, self._offsets
        return " ".join([pool[offsets[i] : offsets[i + 1]] for i in np.frombuffer(ids, dtype="<u4").tolist()])


@lru_cache(maxsize=1)
def _codec(spec: str) -> BytePairCodec:
    """The codec of a worker process, built once for all its tasks."""
    return BytePairCodec(spec)


class BytePairEncoder:
    """Columns that encode texts on Spark; the file is read once and sent to the tasks (about 2 MB)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        small_batches(spark)
        with open(path, encoding="utf-8") as file:
            self._spec = spark.sparkContext.broadcast(file.read())

    def digests(self, text: Column | str) -> Column:
        """Encode and decode: a struct of ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``."""
        spec = self._spec

        @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            codec = _codec(spec.value)
            for texts in batches:
                rows = []
                for text in texts:
                    ids = codec.encode(text)
                    rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(codec.decode(ids).encode("utf-8")).hexdigest()))
                yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

        return run(text)

    def ids(self, text: Column | str) -> Column:
        """The token ids of each text as an array; empty for a missing or empty text."""
        spec = self._spec

        @F.pandas_udf("array<int>")
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            codec = _codec(spec.value)
            for texts in batches:
                for i in range(0, len(texts), _HANDED):
                    yield pd.Series([np.frombuffer(codec.encode(text), dtype="<i4") for text in texts.iloc[i : i + _HANDED]])

        return run(text)
