"""Vectorised text primitives that the corpus operators run inside their tasks.

Words are runs of characters other than space and the control characters 9 to 13; A-Z are
lower-cased. Each word becomes a 64-bit hash, computed for a whole Arrow batch at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WHITE = "[\\x20\\x09-\\x0D]"
WORD = "[^\\x20\\x09-\\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_FOLD = np.arange(256)
_FOLD[65:91] += 32
_CODE = np.random.default_rng(20240229).integers(1, 2**64, 256, np.uint64)[_FOLD]
_BASE = 0x9E3779B97F4A7C15
_SLICE = 1 << 20
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that sums and products of hashes stay well spread."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each row's start in them (one more entry than rows).
    Null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, starts, data = column.buffers()
    starts = np.frombuffer(starts, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse, modulo 2**64."""
    size = _SLICE if n <= _SLICE else 1 << (n - 1).bit_length()
    if size not in _powers:
        _powers.clear()
        made = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _powers[size] = tuple(made)
    return _powers[size]


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each row's first word (one more entry than rows)."""
    word = ~_SPACE[data]
    begin = word.copy()
    begin[1:] &= ~word[:-1]
    edges = starts[1:-1]
    edges = edges[edges < len(data)]
    begin[edges] = word[edges]
    first = np.flatnonzero(begin)
    end = word.copy()
    end[:-1] &= ~word[1:] | begin[1:]
    last = np.flatnonzero(end) + 1
    hashes = np.empty(len(first), np.uint64)
    at = 0
    while at < len(first):  # slices of about a megabyte that end between words bound the memory
        to = max(at + 1, int(np.searchsorted(last, first[at] + _SLICE, "right")))
        low = first[at]
        part = data[low : last[to - 1]]
        power, inverse = _power_tables(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODE[part] * power[: len(part)], out=sums[1:])
        a, b = first[at:to] - low, last[at:to] - low
        hashes[at:to] = mix((sums[b] - sums[a]) * inverse[a])
        at = to
    return hashes, np.searchsorted(first, starts)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; of the whole sequence if shorter."""
    if not len(words):
        return words
    size_used = min(size, len(words))
    n = len(words) - size_used + 1
    total = np.full(n, size_used, np.uint64)
    for i in range(size_used):
        total = mix(total * np.uint64(0xD6E8FEB86659FD93) + words[i : i + n])
    return np.unique(total)
