"""Search of shingle sets for large overlaps: T-occurrence search with long lists skipped.

``num / den`` is the least Jaccard similarity of a link: two sets with ``i`` common elements
link when ``den * i >= num * size of the union``.
"""

from __future__ import annotations

import heapq
import math
from functools import lru_cache
from itertools import groupby

import numpy as np

from ledgerline.llm.arrays import mix

# Weight of a binary probe against a step of the merge when the number of skipped lists is chosen.
PROBE_WEIGHT = 0.01


# Chance that two linked sets get no common key, like that of a hash collision.
LOSS = 1e-9


@lru_cache(maxsize=None)
def size_class(level: int, num: int, den: int) -> tuple[int, int]:
    """Smallest set size of a class, and of the next. Linked sets lie in one class or close ones."""
    low = 1 if level == 0 else size_class(level - 1, num, den)[1]
    return low, max(low + 1, low * den // num)


@lru_cache(maxsize=None)
def parts(level: int, num: int, den: int) -> tuple[int, int]:
    """Into how many parts the sets of a class are cut, and how many elements a part needs for a key.

    Linked sets of the class differ in at most ``d`` elements, so of ``d + 1`` parts one is always
    equal. Fewer and larger parts do if the chance that all of them differ stays below ``LOSS``;
    the same holds for leaving small parts out, which unrelated sets share too easily.
    """
    low, after = size_class(level, num, den)
    d = (den - num) * (after - 1) // num

    def lost(k: int, share: float) -> float:
        return (1 - (1 - 1 / k) ** d * share) ** k

    k = next((k for k in range(d // 4 + 2, d + 2) if lost(k, 1) < LOSS), d + 2)
    mean = num * low / den / k
    least, chance = 1, math.exp(-mean)
    small = chance
    while True:
        chance *= mean / least
        small += chance
        if lost(k, 1 - small) >= LOSS:
            return k, least
        least += 1


@lru_cache(maxsize=256)
def _cuts(parts: int) -> np.ndarray:
    return np.array([i * 2**64 // parts for i in range(1, parts)], np.uint64)


def signatures(elements: np.ndarray, num: int, den: int) -> np.ndarray:
    """Keys of which two different linked sets share one.

    The hash range is cut into parts; a key is the hash of one part's elements. Where a set has
    several empty parts, they count too: if only ``d + 2`` parts are enough, the equal ones may be
    just these.
    """
    n, found, level = len(elements), [], 0
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(elements), out=sums[1:])
    smallest = -(-num * n // den)  # size of the smallest set that can link
    while size_class(level, num, den)[0] <= n:
        after = size_class(level, num, den)[1]
        if after > smallest and (den - num) * (after - 1) >= num:
            count, least = parts(level, num, den)
            at = np.concatenate([[0], np.searchsorted(elements, _cuts(count)), [n]])
            keys = sums[at[1:]] - sums[at[:-1]]
            keys = mix(keys + mix(np.arange(count, dtype=np.uint64) + np.uint64(level << 32)))
            held = np.diff(at)
            found.append(keys if least == 1 and (held == 0).sum() > 1 else keys[held >= least])
        level += 1
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


class OverlapIndex:
    """Inverted lists of a bounded number of sets: for each element, the sets that hold it."""

    def __init__(self, sets: list[np.ndarray], num: int, den: int):
        self.num, self.den = num, den
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, self.element = np.unique(np.concatenate(sets) if sets else np.zeros(0, np.uint64), return_inverse=True)
        order = np.argsort(self.element, kind="stable")
        self.lists = self.owner[order]
        counts = np.bincount(self.element)
        self.starts = np.concatenate([[0], np.cumsum(counts)])
        # One sorted array of (element, set) pairs, for binary probes into any list.
        self.pairs = self.element[order] * len(sets) + self.lists
        self.first = np.concatenate([[0], np.cumsum(self.sizes)])

    def _links(self, query: int, others: np.ndarray, common: np.ndarray) -> np.ndarray:
        return others[self.den * common >= self.num * (self.sizes[query] + self.sizes[others] - common)]

    def scan(self, query: int) -> np.ndarray:
        """Sets linked with one, by counting its elements in all sets: for a set most others link to."""
        held = np.zeros(len(self.starts) - 1, bool)
        held[self.element[self.first[query] : self.first[query + 1]]] = True
        common = np.bincount(self.owner[held[self.element]], minlength=len(self.sizes))
        return self._links(query, np.arange(len(self.sizes)), common)

    def search(self, query: int) -> np.ndarray:
        """Sets linked with one: merge its short lists with a heap, probe the long ones."""
        elements = self.element[self.first[query] : self.first[query + 1]]
        lengths = self.starts[elements + 1] - self.starts[elements]
        needed = -(-self.num * len(elements) // self.den)  # elements that any linked set shares
        skipped = int(needed / (PROBE_WEIGHT * math.log2(lengths.max() + 1) + 1))
        skipped = max(0, min(skipped, needed - 1))
        order = np.argsort(lengths, kind="stable")
        short, long = elements[order[: len(order) - skipped]], elements[order[len(order) - skipped :]]
        lists = [self.lists[self.starts[e] : self.starts[e + 1]].tolist() for e in short[self.starts[short + 1] - self.starts[short] > 1]]
        seen = [(k, sum(1 for _ in g)) for k, g in groupby(heapq.merge(*lists))]
        found = np.array([x for x in seen if x[1] >= needed - skipped and x[0] != query], np.int64).reshape(-1, 2)
        sizes = self.sizes[found[:, 0]]
        found = found[(self.den * sizes >= self.num * len(elements)) & (self.num * sizes <= self.den * len(elements))]
        others, common = found[:, 0], found[:, 1]
        if len(others) and len(long):
            keys = (long[None, :] * len(self.sizes) + others[:, None]).ravel()
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            common = common + (self.pairs[at] == keys).reshape(len(others), -1).sum(axis=1)
        return self._links(query, others, common)


def linked_groups(sets: list[np.ndarray], num: int, den: int, queries: np.ndarray | None = None) -> np.ndarray:
    """For each set, the position of the first set that links lead to.

    With ``queries`` (flags), only links with a flagged set count. Links between sets that are
    known to be connected are not searched again.
    """
    index, parent = OverlapIndex(sets, num, den), list(range(len(sets)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def join(query: int, others: np.ndarray) -> None:
        for other in others.tolist():
            a, b = root(query), root(other)
            parent[max(a, b)] = min(a, b)

    if queries is None:
        if len(sets) > 1:
            join(0, index.scan(0))
        queries = np.array([root(i) != 0 for i in range(len(sets))], bool)
    for query in np.flatnonzero(queries).tolist():
        join(query, index.search(query))
    return np.array([root(i) for i in range(len(sets))], np.int64)
