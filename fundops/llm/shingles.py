"""Word and word-shingle hashes of whole texts, computed with numpy over a batch of texts.

A word is a maximal run of bytes other than space and the control characters 9 to 13;
A-Z count as a-z. In UTF-8 these bytes never occur inside another character, so bytes
and characters give the same words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
#: An odd base for the rolling hash, so that it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes hashed at once; a longer text is hashed on its own.
BATCH_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers (a bijection, so distinct inputs stay distinct)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = mix(_LOWER.astype(np.uint64) + np.uint64(1))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordHasher:
    """Hashes the words of texts; keeps the powers of the base between batches."""

    def __init__(self) -> None:
        self._up = _powers(_BASE, 0)
        self._down = _powers(_INVERSE, 0)

    def batch(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and where each text's words begin (one entry more than texts)."""
        data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", dtype=np.uint8)
        if len(data) > len(self._up):
            size = max(len(data), 2 * BATCH_BYTES)
            self._up, self._down = _powers(_BASE, size), _powers(_INVERSE, size)
        space = _SPACE[data]
        edge = np.flatnonzero(space[1:] != space[:-1]) + 1
        start, end = edge[::2], edge[1::2]
        total = _LETTER[data]
        total *= self._up[: len(data)]
        np.cumsum(total, out=total)
        words = mix((total[end - 1] - total[start - 1]) * self._down[start] + (end - start).astype(np.uint64))
        begin = np.cumsum([1] + [len(t) + 1 for t in texts])
        return words, np.searchsorted(start, begin)


def in_batches(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The texts as UTF-8, in lists of about BATCH_BYTES; a missing text counts as empty."""
    held, size = [], 0
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass")
        if held and size + len(raw) > BATCH_BYTES:
            yield held
            held, size = [], 0
        held.append(raw)
        size += len(raw)
    if held:
        yield held


def shingle_sets(texts: Iterable[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """Each text's set of word shingles as sorted distinct hashes.

    A text of fewer than ``width`` words has its whole word sequence as its one
    shingle; a text without words has the empty set.
    """
    hasher = WordHasher()
    place = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in in_batches(texts):
        words, begin = hasher.batch(batch)
        n = max(0, len(words) - width + 1)
        rolled = np.zeros(n, dtype=np.uint64)
        for j in range(width):
            rolled += words[j : j + n] * place[j]
        rolled = mix(rolled)
        for lo, hi in zip(begin[:-1].tolist(), begin[1:].tolist()):
            if hi - lo >= width:
                found = np.sort(rolled[lo : hi - width + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif hi > lo:
                short = words[lo:hi] * place[: hi - lo]
                yield mix(short.sum(dtype=np.uint64, keepdims=True) + np.uint64(hi - lo))
            else:
                yield np.zeros(0, dtype=np.uint64)
