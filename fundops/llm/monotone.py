"""Elias-Fano coding of non-decreasing integers, with access by position in numpy."""

from __future__ import annotations

import numpy as np

_BYTE_ONES = np.array([bin(b).count("1") for b in range(256)], dtype=np.uint8)
#: Position of the k-th set bit of each byte.
_BYTE_SELECT = np.array([([i for i in range(8) if b >> i & 1] + [0] * 8)[:8] for b in range(256)], dtype=np.uint8)


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """Split each value into low bits, stored as they are, and a high part.

    The high parts are steps in a string of bits: value ``i`` sets the bit at its high
    part plus ``i``. ``ones`` counts the set bits before each byte. The low part has 0, 8
    or 16 bits, whichever fits the mean gap.
    """
    gap = int(values[-1]) // len(values) if len(values) else 0
    width = 0 if gap < 64 else 8 if gap < 1 << 14 else 16
    low = (values & ((1 << width) - 1)).astype(np.uint8 if width <= 8 else np.uint16)
    at = (values >> width) + np.arange(len(values))
    bits = np.zeros(int(at[-1]) // 8 + 1 if len(at) else 1, dtype=np.uint8)
    np.bitwise_or.at(bits, at >> 3, (1 << (at & 7)).astype(np.uint8))
    ones = np.concatenate(([0], np.cumsum(_BYTE_ONES[bits], dtype=np.int64)[:-1]))
    return {"low": low if width else low[:0], "bits": bits, "ones": ones.astype(np.uint32)}


def value_at(code: dict[str, np.ndarray], at: np.ndarray) -> np.ndarray:
    """The values at positions ``at``."""
    byte = np.searchsorted(code["ones"], at.astype(np.uint32), side="right") - 1
    bit = _BYTE_SELECT[code["bits"][byte], at - code["ones"][byte]]
    high = byte.astype(np.int64) * 8 + bit - at
    if not len(code["low"]):
        return high
    return (high << (8 * code["low"].itemsize)) + code["low"][at]
