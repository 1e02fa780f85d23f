"""A trie over letter counts that finds words one edit apart.

Letters are dealt to groups, and a word's path in the trie is how often each group occurs in it. One
inserted letter raises one count; one replaced letter raises one and lowers another. So the near words
of a word lie on paths that stray from its own by one surplus and one deficit at most. Few other
words do, and those found are verified letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerline.llm.arrays import mix

# Letters with a group of their own, by how often they occur in European languages; others share.
FREQUENT = "enitaorshldu"
SHARED = 6
GROUPS = len(FREQUENT) + SHARED
PAIRS = 2_000_000  # candidate pairs that are verified at once
_BASE = 0x9E3779B97F4A7C15

_OWN = np.full(128, -1)
_OWN[[ord(letter) for letter in FREQUENT]] = np.arange(len(FREQUENT))


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in one row, and where each word starts (one more entry than words)."""
    flat = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
    return flat, np.concatenate([[0], np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False))]).astype(np.int64)


def letter_counts(words: pa.Array) -> np.ndarray:
    """How often each word (row) has a letter of each group (column)."""
    flat, starts = _letters(words)
    own = np.where(flat < 128, _OWN[np.minimum(flat, 127)], -1)
    group = np.where(own < 0, len(FREQUENT) + flat % SHARED, own)
    row = np.repeat(np.arange(len(words)), np.diff(starts))
    return np.bincount(row * GROUPS + group, minlength=len(words) * GROUPS).reshape(-1, GROUPS)


def one_edit(a: str, b: str) -> bool:
    """Whether ``b`` is ``a`` with one letter replaced or inserted."""
    longer = len(b) - len(a)
    if longer not in (0, 1) or a == b:
        return False
    at = 0
    for x, y in zip(a, b):
        if x != y:
            break
        at += 1
    return a[at + 1 - longer :] == b[at + 1 :]


class LetterTrie:
    """Trie over different words, with all words' counts sorted so that a node is a range of rows."""

    def __init__(self, words: pa.Array):
        counts = letter_counts(words)
        self.order = np.lexsort(counts.T[::-1])
        counts = counts[self.order]
        self.children, node = [], np.zeros(len(words), np.int64)
        for level in range(GROUPS):
            # A child's key is its parent's number and its own count; keys ascend with the rows.
            keys, node = np.unique((node << 32) + counts[:, level], return_inverse=True)
            self.children.append(keys)
        self.ends = np.searchsorted(node, np.arange(len(self.children[-1]) + 1))

    def leaves(self, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
        """Depth-first search for many words at once: (rows of ``counts``, leaves, surplus, deficit).

        A path first has a surplus and then, if the words are equally long, a deficit. Where the deficit
        comes first, the pair is found from the other word.
        """
        def visit(level: int, rows: np.ndarray, nodes: np.ndarray, surplus: int, deficit: int):
            if not len(rows):
                return
            if level == GROUPS:
                yield rows, nodes, surplus, deficit
                return
            keys, own = self.children[level], (nodes << 32) + counts[rows, level]
            for change in (0, 1) if not surplus else (0, -1) if not deficit else (0,):
                at = np.minimum(np.searchsorted(keys, own + change), len(keys) - 1)
                kept = keys[at] == own + change
                if change < 0:
                    kept &= counts[rows, level] > 0
                yield from visit(level + 1, rows[kept], at[kept], surplus + (change > 0), deficit + (change < 0))

        if len(self.order):
            yield from visit(0, np.arange(len(counts)), np.zeros(len(counts), np.int64), 0, 0)


class _Halves:
    """Hashes of the words' front and back halves: of two near words, one half is equal."""

    def __init__(self, words: pa.Array):
        flat, starts = _letters(words)
        power, self.inverse = (self._powers(base, len(flat) + 1) for base in (_BASE, pow(_BASE, -1, 2**64)))
        self.sums = np.zeros(len(flat) + 1, np.uint64)
        np.cumsum(mix(flat.astype(np.uint64)) * power[:-1], out=self.sums[1:])
        first, end = starts[:-1], starts[1:]
        middle, shorter = first + (end - first) // 2, first + np.maximum(0, end - first - 1) // 2
        self.front, self.back = self._hash(first, middle), self._hash(middle, end)
        # The same halves of a word one letter shorter, if a letter of the other half is left out.
        self.less_front, self.less_back = self._hash(first, shorter), self._hash(np.minimum(shorter + 1, end), end)

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        steps = np.full(count, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    def _hash(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal for equal letters wherever they stand."""
        return (self.sums[b] - self.sums[a]) * self.inverse[a]


def top_keys(counts: np.ndarray, levels: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Key of each word's node ``levels`` deep, and the nodes its search may visit: (rows, keys) each."""
    weight = 1 << 20 * np.arange(levels, dtype=np.int64)[::-1]
    own = counts[:, :levels] @ weight
    visits = [(np.arange(len(own)), own)]
    for up in range(levels):
        visits.append((np.arange(len(own)), own + weight[up]))
        for down in range(up + 1, levels):
            held = np.flatnonzero(counts[:, down])
            visits.append((held, own[held] + weight[up] - weight[down]))
    return own, visits


def near_pairs(words: pa.Array, known: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Pairs of words one edit apart, in batches: (positions in ``words``, positions in ``known``, mutual).

    A pair is found from one of its words: the shorter one, or the one whose counts are first higher in the
    other. Only words of equal counts find each other; such pairs are mutual. Neither side holds a word twice.
    """
    trie, asked, held = LetterTrie(known), _Halves(words), _Halves(known)
    texts, known_texts = words.to_pylist(), known.to_pylist()
    counts = letter_counts(words)
    order = np.lexsort(counts.T[::-1])  # words on neighbouring paths look up neighbouring nodes
    for rows, leaves, surplus, deficit in trie.leaves(counts[order]):
        rows, longer = order[rows], surplus > deficit
        sizes = trie.ends[leaves + 1] - trie.ends[leaves]
        cut = np.searchsorted(np.cumsum(sizes), np.arange(PAIRS, sizes.sum() + PAIRS, PAIRS), "left") + 1
        for part in np.split(np.arange(len(rows)), cut[:-1]):
            n = sizes[part]
            a = np.repeat(rows[part], n)
            b = trie.order[np.arange(n.sum()) + np.repeat(trie.ends[leaves[part]] - np.cumsum(n) + n, n)]
            front, back = (held.less_front, held.less_back) if longer else (held.front, held.back)
            starts, ends = asked.front[a] == front[b], asked.back[a] == back[b]
            half = starts | ends if longer else starts != ends
            a, b = a[half], b[half]
            near = np.fromiter((one_edit(texts[i], known_texts[j]) for i, j in zip(a.tolist(), b.tolist())), bool, len(a))
            yield a[near], b[near], not surplus
