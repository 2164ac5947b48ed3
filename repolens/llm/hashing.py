"""Vectorized 64-bit fingerprints of byte ranges."""

from __future__ import annotations

import numpy as np

_BASES = (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if len(_POWERS.get(base, ([],))[0]) < size:
        steps = []
        for factor in (base, pow(base, -1, 1 << 64)):
            row = np.full(size * 5 // 4, factor, np.uint64)
            row[0] = 1
            steps.append(np.multiply.accumulate(row))
        _POWERS[base] = tuple(steps)
    return _POWERS[base]


class ByteRanges:
    """Fingerprints of any ranges of one buffer, each in constant time: the
    range's polynomial comes from two prefix sums.  ``which`` picks one of two
    independent hash functions."""

    def __init__(self, data: bytes | np.ndarray, which: int = 0):
        values = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
        up, self._down = _powers(_BASES[which], len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts])


def word_bounds(texts: list[str], lower: bool = False) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All words of the texts joined by single spaces, the words' start and end
    offsets there, and for each text the index of its first word (with one more
    entry at the end).  Words are runs free of ASCII white space."""
    words: list[bytes] = []
    first = np.zeros(len(texts) + 1, np.int64)
    for k, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass")
        words += (data.lower() if lower else data).split()
        first[k + 1] = len(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    return b" ".join(words), ends - lengths, ends, first
