"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a maximal run of bytes other than ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return). Hashes depend only on
the word's bytes, so they agree between tasks and runs. Texts are taken from
Arrow buffers a slice at a time, which bounds a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of SplitMix64)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        for i, base in enumerate((_BASE, pow(_BASE, -1, _MASK + 1))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:end]`` for every span, from one running polynomial sum."""
    power, inverse = _base_powers(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(np.take(_BYTE_VALUE, data) * power[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of consecutive texts: word i covers bytes starts[i]:ends[i] of ``data`` and has ``hashes[i]``.

    Text t has the words first[t]:first[t + 1] and the bytes offsets[t]:offsets[t + 1].
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words of the texts that lie back to back in ``data``; ``lower`` folds A-Z only."""
    space = np.take(_SPACE, data)
    before = np.empty(len(data), dtype=bool)
    before[:1] = True
    before[1:] = space[:-1]
    cut = offsets[(offsets > 0) & (offsets < len(data))]
    before[cut] = True
    starts = np.flatnonzero(~space & before)
    after = np.empty(len(data), dtype=bool)
    after[-1:] = True
    after[:-1] = space[1:]
    after[cut - 1] = True
    ends = np.flatnonzero(~space & after) + 1
    hashes = span_hashes(np.take(_LOWER, data) if lower else data, starts, ends)
    return Words(data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


def slices(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, Words]]:
    """(index of the first text, its words and those of the texts after it), a slice at a time.

    Nulls count as empty texts.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        until = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
        until = min(until, len(texts))
        yield at, find_words(data[offsets[at] : offsets[until]], offsets[at : until + 1] - offsets[at], lower)
        at = until


def shingle_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` words; runs may cross texts, so callers cut at text borders."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for j in range(k):
        total *= np.uint64(_BASE)
        total += hashes[j : j + n]
    return mix(total)
