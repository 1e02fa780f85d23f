"""Score texts with a bigram model that backs off to single words (Katz smoothing).

The history of a word is the word before it, whatever it is, or the start of the text. A history that
was never seen while learning leaves the word its own probability.

Words that make up a thousandth of all tokens are frequent; there are at most a thousand, at any size
of the corpus. Pairs of two frequent words are counted for all tasks at once. Every other pair holds a
rarer word, and those are dealt out by hash: a task gets every occurrence of its words with the word
before and a frequent word after, so it knows the exact counts of the words and pairs, and no word is
common enough to overload it. Which words are frequent only decides where a pair is counted.

A task adds up what each document needs. The discounts depend on the whole corpus and are applied
last. The backoff weight of a rarer history needs all words that followed it: their counts are dealt
out once more, by the history, together with the documents that ask for the weight.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.arrays import text_bytes, word_hashes
from ledgerline.session import checkpointed

FREQUENT = 1e-3  # share of all tokens
DISCOUNTED = 5  # counts up to this one are discounted
BUCKET_TOKENS = 1_000_000  # occurrences of rarer words that one task counts
_END = np.uint64(1)
_BLOCK = 3_000_000  # bytes of text that are encoded at once

_TURNS = 4
_DEALS = 2  # the buckets are dealt in as many turns, so that only a share of all words is on disk at once
_DEALT = ("words", "times", "before", "hashes", "after", "docs", "ids", "learn", "block")
_ASKED = ("followed", "times", "pairs", "counts", "asked", "askers")

Learns = Callable[[int], bool]


def _packed(values: np.ndarray) -> bytes:
    """Compressed values, first bytes first: the high bytes of small numbers are alike."""
    return zlib.compress(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _tokens(batch: pa.RecordBatch, learns: Learns) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, flags of the documents to learn from, tokens and each token's document, block by block."""
    ids = batch.column(0).to_numpy()
    data, starts = text_bytes(batch.column(1))
    at = 0
    while at < len(ids):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + _BLOCK, "right")) - 1)
        words, first = word_hashes(data[starts[at] : starts[to]], starts[at : to + 1] - starts[at])
        ends = first[1:]
        tokens = np.insert(words, ends, _END)
        docs = np.repeat(np.arange(to - at), np.diff(first) + 1)
        yield ids[at:to], np.array([learns(int(i)) for i in ids[at:to]], bool), tokens, docs
        at = to


def _frequent(learns: Learns):
    """Count words that make up at least a tenth of the wanted share of a block, and all tokens (0)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, learn, tokens, docs in _tokens(batch, learns):
                tokens = tokens[learn[docs]]
                words, n = np.unique(tokens, return_counts=True)
                many = n >= FREQUENT / 10 * len(tokens)
                words, n = np.append(words[many], np.uint64(0)), np.append(n[many], len(tokens))
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return run


def _coded(tokens: np.ndarray, docs: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code of each token and of its history: place among the frequent words, or their number for a
    rarer word; one more for the start of a text."""
    at = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
    code = np.where(frequent[at] == tokens, at, len(frequent))
    history = np.concatenate([[0], code[:-1]])
    history[np.concatenate([[True], docs[1:] != docs[:-1]])] = len(frequent) + 1
    return code, history


def _pairs(learns: Learns, frequent: np.ndarray):
    """Count the pairs of a history and a frequent word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, learn, tokens, docs in _tokens(batch, learns):
                code, history = _coded(tokens, docs, frequent)
                used = learn[docs] & (code < len(frequent))
                pairs, n = np.unique(history[used] * len(frequent) + code[used], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    return run


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each hash; sorted hashes have sorted buckets."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _dealt(learns: Learns, frequent: np.ndarray, buckets: int, turn: int):
    """Send each rarer word of this turn's buckets there with the words around it and its document, one row per block and bucket."""
    n = len(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, learn, tokens, docs in _tokens(batch, learns):
                code, history = _coded(tokens, docs, frequent)
                rare = np.flatnonzero(code == n)
                rare = rare[_bucket(tokens[rare], buckets) % np.uint64(_DEALS) == turn]
                rare = rare[np.argsort(tokens[rare], kind="stable")]
                cuts = np.searchsorted(_bucket(tokens[rare], buckets), np.arange(buckets + 1))
                rows = []
                for b in np.flatnonzero(np.diff(cuts)):
                    at = rare[cuts[b] : cuts[b + 1]]
                    words, times = np.unique(tokens[at], return_counts=True)
                    before = history[at]
                    # Only documents that hold one of these words travel: else each would go to every bucket.
                    held, doc = np.unique(docs[at], return_inverse=True)
                    # A text ends with a frequent token, so each rarer word has a next one.
                    parts = (
                        words, times.astype(np.uint32), before.astype(np.uint16), tokens[at[before == n] - 1],
                        code[at + 1].astype(np.uint16), doc.astype(np.uint32), ids[held], learn[held], ids[:1],
                    )
                    # Hashes in text order are as good as random, so packing them gains nothing.
                    rows.append((int(b), *(x.tobytes() if name == "hashes" else _packed(x) for name, x in zip(_DEALT, parts))))
                columns = [pa.array([r[i] for r in rows], pa.binary() if i else pa.int64()) for i in range(1 + len(_DEALT))]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", *_DEALT])

    return run


def _classes(values: np.ndarray, groups: np.ndarray, n: int, most: int) -> np.ndarray:
    """For each of ``n`` groups, how often the values 0 to ``most`` occur."""
    low = values <= most
    return np.bincount(groups[low] * (most + 1) + values[low], minlength=n * (most + 1)).reshape(n, -1)


def _statistics(words_of: np.ndarray, words: np.ndarray, pairs: np.ndarray, histories: np.ndarray, n: int, single: np.ndarray) -> np.ndarray:
    """What the backoff weight of each history needs, and in the last row the same for the ``single`` words.

    Columns: pairs with the counts 1 to 6, sum of pair counts; then, over the words seen after the
    history, words with the counts 1 to 5, sum of word counts, number of words.
    """
    seen = pairs > 0
    h, p, w = histories[seen], pairs[seen], words[words_of[seen]]
    top = DISCOUNTED + 1
    own = np.column_stack([
        _classes(p, h, n, top)[:, 1:], np.bincount(h, p, n), _classes(w, h, n, DISCOUNTED)[:, 1:], np.bincount(h, w, n), np.bincount(h, minlength=n),
    ])
    known = single[single > 0]
    last = np.concatenate([np.bincount(known[known <= top], minlength=top + 1)[1:], [known.sum()], np.zeros(DISCOUNTED), [0, len(known)]])
    return np.vstack([own, last]).astype(float)


def _count(words: np.ndarray, before: np.ndarray, hashes: np.ndarray, after: np.ndarray, doc: np.ndarray, learn: np.ndarray, totals: np.ndarray) -> tuple:
    """Count all occurrences of some rarer words, given with the words around them.

    Returns the model's statistics, each document's sums, the documents and places of pairs that are
    new after a frequent history, the known pairs of rarer histories (history, count, count of the
    word) and the new ones (history, document).
    """
    n, size = len(totals), len(learn)
    words, word = np.unique(words, return_inverse=True)
    n_word = np.bincount(word[learn[doc]], minlength=len(words))
    own = n_word[word]
    base, known = np.bincount(doc, np.log10(own + 0.1), size), np.bincount(doc[own > 0], minlength=size)
    # Each word is the history of the next one, so its count is the total of that history.
    total = np.bincount(doc, np.log10(own + 1), size)

    # All pairs: the words after their histories, then the frequent words after these words.
    far, follows = before == n, after < n
    rarer, place = np.unique(np.concatenate([hashes[far], words]), return_inverse=True)
    place += n + 2
    history = before.astype(np.int64)
    history[far] = place[: -len(words)]
    history = np.concatenate([history, place[-len(words) :][word[follows]]])
    second = np.concatenate([word, len(words) + after[follows].astype(np.int64)])
    doc = np.concatenate([doc, doc[follows]])
    counts, width = np.concatenate([n_word, totals]), n + 2 + len(rarer)
    pairs, pair = np.unique(second * width + history, return_inverse=True)
    n_pair = np.bincount(pair[learn[doc]], minlength=len(pairs))
    of, to = pairs % width, counts[pairs // width]
    stats = _statistics(pairs // width, counts, n_pair, np.where(of < n + 2, of, n), n + 2, n_word)

    w, p = counts[second], n_pair[pair]
    new = p == 0
    used = np.where(new, w, p)
    sums = np.column_stack([
        base, np.bincount(doc, np.log10(np.maximum(used, 1)), size) - total, known,
        _classes(p[~new], doc[~new], size, DISCOUNTED)[:, 1:], _classes(w[new], doc[new], size, DISCOUNTED),
    ])
    near, asked, held = new & (history < n + 2), new & (history >= n + 2), (n_pair > 0) & (of >= n + 2)
    return stats, sums, doc[near], history[near], rarer[of[held] - n - 2], n_pair[held], to[held], rarer[history[asked] - n - 2], doc[asked]


def _counted(totals: np.ndarray, buckets: int):
    """Count one bucket's words and pairs; add up each document's terms and the model's statistics.

    ``totals`` are the counts of the frequent words. For the rarer histories, lists the pairs they are
    in and the documents that need their backoff weight, by the history's bucket.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = dict(zip(_DEALT, (np.uint64, np.uint32, np.uint16, np.uint64, np.uint16, np.uint32, np.int64, bool, np.int64)))
        parts: dict[str, list[np.ndarray]] = {name: [] for name in _DEALT}
        for batch in batches:  # copied one batch at a time, so that none of them stays in memory
            for name, kind in kinds.items():
                read = np.frombuffer if name == "hashes" else _unpacked
                parts[name] += [read(x.as_py(), kind) for x in batch.column(name)]

        def joined(name: str) -> np.ndarray:
            return np.concatenate(parts.pop(name))

        ids = parts.pop("ids")
        first = np.concatenate([[0], np.cumsum([len(i) for i in ids])])
        doc = np.concatenate([d + f for d, f in zip(parts.pop("docs"), first)]).astype(np.int64)
        words, before, after = np.repeat(joined("words"), joined("times")), joined("before"), joined("after")
        hashes, learn = np.zeros(len(words), np.uint64), joined("learn")
        hashes[before == len(totals)] = joined("hashes")
        every = np.concatenate(ids)
        stats, sums, lists = 0, 0, []
        for i in range(_TURNS):  # a share of the words at a time bounds the memory
            at = np.flatnonzero(words % np.uint64(_TURNS) == i)
            if len(at):
                more, terms, *rest = _count(words[at], before[at], hashes[at], after[at], doc[at], learn, totals)
                stats, sums = stats + more, sums + terms
                lists.append(rest)
        del words, before, after, hashes, doc
        new_doc, new_history, followed, n_pair, n_word, wanted, asker = (np.concatenate(x) for x in zip(*lists))
        del lists

        rows = [{"h": h, "stats": s} for h, s in enumerate(stats.tolist())]
        order = np.argsort(new_doc, kind="stable")
        new_doc, new_history = new_doc[order], new_history[order].astype(np.uint16)
        cuts = np.searchsorted(new_doc, first)
        for block, i, a, b, c, d in zip(parts.pop("block"), ids, first, first[1:], cuts, cuts[1:]):
            rows.append({
                "block": int(block[0]),
                "ids": _packed(i), "sums": _packed(sums[a:b, :2].T.ravel()), "classes": _packed(sums[a:b, 2:].T.astype(np.uint32).ravel()),
                "new_docs": _packed((new_doc[c:d] - a).astype(np.uint32)), "new_histories": _packed(new_history[c:d]),
            })
        order = np.argsort(followed)
        followed, n_pair, n_word = followed[order], np.minimum(n_pair[order], DISCOUNTED + 1).astype(np.uint8), n_word[order]
        order = np.argsort(wanted)
        wanted, asker = wanted[order], every[asker[order]]
        cuts, ask = (np.searchsorted(_bucket(x, buckets), np.arange(buckets + 1)) for x in (followed, wanted))
        for b in np.flatnonzero(np.diff(cuts) + np.diff(ask)):
            here, there = slice(cuts[b], cuts[b + 1]), slice(ask[b], ask[b + 1])
            names, times = np.unique(followed[here], return_counts=True)
            packed = (_packed(x) for x in (names, times, n_pair[here], n_word[here], wanted[there], asker[there]))
            rows.append({"bucket": int(b), **dict(zip(_ASKED, packed))})
        kinds = [("h", pa.int32()), ("stats", pa.list_(pa.float64())), ("block", pa.int64()), *((c, pa.binary()) for c in ("ids", "sums", "classes", "new_docs", "new_histories")), ("bucket", pa.int64()), *((c, pa.binary()) for c in _ASKED)]
        for i in range(0, len(rows), 1000):
            yield pa.RecordBatch.from_pylist(rows[i : i + 1000], pa.schema(kinds))

    return run


def good_turing(counts: np.ndarray) -> np.ndarray:
    """Factors for the counts 0 to 5, given how many events have the counts 1 to 6.

    Katz's discounts; where the counts are too few for them, an absolute discount.
    """
    n, c = np.concatenate([[0.0], counts]), np.arange(1, DISCOUNTED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        cut = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        factors = ((c + 1) * n[c + 1] / (c * n[c]) - cut) / (1 - cut)
    if not (np.isfinite(factors).all() and (factors > 0).all() and (factors <= 1).all()):
        factors = 1 - (n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5) / c
    return np.concatenate([[1.0], factors])


class KatzModel:
    """Discounts, and the counts and backoff weights of frequent words, all from whole-corpus counts.

    A history seen ``n`` times gives a word that followed it ``c`` times the probability
    ``discount(c) * c / (n + 1)``. The rest, which is never nothing, goes to all other words in
    proportion to their own probability; single words leave their rest to an unknown word.
    """

    def __init__(self, stats: np.ndarray, frequent_pairs: np.ndarray):
        n = frequent_pairs.shape[1]
        self.pairs, self.words = frequent_pairs, frequent_pairs.sum(axis=0)
        every, of = frequent_pairs.copy(), np.repeat(np.arange(n + 2), n)
        every[n] = 0  # rarer histories: the buckets have counted each of them
        stats = stats + _statistics(np.tile(np.arange(n), n + 2), self.words, every.ravel(), of, n + 2, self.words)
        top, c = DISCOUNTED + 1, np.arange(1, DISCOUNTED + 1)
        self.tokens, self.distinct = stats[-1, top], int(stats[-1, -1])
        self.word_factor = good_turing(stats[-1, :top])
        self.pair_factor = good_turing(stats[:-1, :top].sum(axis=0))
        stats[n] = 0  # their weights differ and are not kept here

        def mass(classes: np.ndarray, total: np.ndarray, factor: np.ndarray) -> np.ndarray:
            return total - classes @ (c * (1 - factor[1:]))

        self.unknown = 1 - mass(stats[-1, :DISCOUNTED], self.tokens, self.word_factor) / (self.tokens + 1)
        self.seen = stats[:-1, top] + 1
        left = 1 - mass(stats[:-1, :DISCOUNTED], stats[:-1, top], self.pair_factor) / self.seen
        rest = 1 - mass(stats[:-1, top + 1 : top + 1 + DISCOUNTED], stats[:-1, -2], self.word_factor) / (self.tokens + 1)
        self.backoff = left / rest
        factor = np.concatenate([self.word_factor, np.ones(1)])
        alone = factor[np.minimum(self.words, top)] * self.words / (self.tokens + 1)
        alone = np.where(self.words > 0, alone, self.unknown)
        factor = np.concatenate([self.pair_factor, np.ones(1)])
        self.log_frequent = np.log10(np.where(
            self.pairs > 0, factor[np.minimum(self.pairs, top)] * self.pairs / self.seen[:, None], self.backoff[:, None] * alone
        ))


def _frequent_part(learns: Learns, frequent: np.ndarray, model: KatzModel):
    """Each document's tokens, and the terms of its frequent words."""
    base = np.log10(model.words + 0.1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, tokens, docs in _tokens(batch, learns):
                code, history = _coded(tokens, docs, frequent)
                n, here = len(ids), code < len(frequent)
                d, w = docs[here], code[here]
                # The totals of rarer histories are in the buckets.
                both, half = here & (history != len(frequent)), ~here & (history != len(frequent))
                score = np.bincount(docs[both], model.log_frequent[history[both], code[both]], n) - np.bincount(docs[half], np.log10(model.seen[history[half]]), n)
                yield _part(ids, 1, np.bincount(docs, minlength=n), np.bincount(d[model.words[w] > 0], minlength=n), np.bincount(d, base[w], n), score)

    return run


def _rare_part(model: KatzModel):
    """Terms of a block's documents from all buckets, but for the backoff weights of rarer histories."""
    weights = np.log10(np.concatenate([model.pair_factor[1:], [model.unknown], model.word_factor[1:] / (model.tokens + 1)]))
    # Words above the discounted counts that follow a history for the first time lack the total too.
    new_word = np.log10(model.backoff) + np.log10(model.seen) - np.log10(model.tokens + 1)
    weights[DISCOUNTED:] += np.log10(model.tokens + 1)

    def run(table: pa.Table) -> pa.Table:
        found = []
        for row in table.to_pylist():
            ids = _unpacked(row["ids"], np.int64)
            sums, classes = (_unpacked(row[k], t).reshape(-1, len(ids)) for k, t in (("sums", np.float64), ("classes", np.uint32)))
            doc, history = _unpacked(row["new_docs"], np.uint32), _unpacked(row["new_histories"], np.uint16)
            found.append((ids, classes[0], sums[0], sums[1] + weights @ classes[1:] + np.bincount(doc, new_word[history], len(ids))))
        ids, *terms = (np.concatenate(x) for x in zip(*found))
        ids, doc = np.unique(ids, return_inverse=True)
        known, base, score = (np.bincount(doc, x, len(ids)) for x in terms)
        return pa.Table.from_batches([_part(ids, 0, np.zeros(len(ids), np.int64), known.astype(np.int64), base, score)])

    return run


def _backed_off(model: KatzModel):
    """Add up the backoff weights, times their history's total, that documents ask for in a bucket of histories."""
    c, factor = np.arange(DISCOUNTED + 2), np.append(model.pair_factor, 1.0)
    saved, factor = c * (1 - factor), np.append(model.word_factor, 1.0)

    def run(table: pa.Table) -> pa.Table:
        blocks = table.select(list(_ASKED)).to_pylist()
        asked, of = np.unique(np.concatenate([_unpacked(b["asked"], np.uint64) for b in blocks]), return_inverse=True)
        ids, doc = np.unique(np.concatenate([_unpacked(b["askers"], np.int64) for b in blocks]), return_inverse=True)
        left, rest = np.ones(len(asked)), np.ones(len(asked))
        for b in blocks if len(asked) else []:
            times, pairs, counts = (_unpacked(b[k], t) for k, t in (("times", np.int64), ("pairs", np.uint8), ("counts", np.int64)))
            names = _unpacked(b["followed"], np.uint64)
            at = np.minimum(np.searchsorted(asked, names), len(asked) - 1)
            here, at = np.repeat(asked[at] == names, times), np.repeat(at, times)
            at, pairs, counts = at[here], pairs[here], counts[here]
            left += np.bincount(at, saved[pairs], len(asked))
            rest -= np.bincount(at, factor[np.minimum(counts, DISCOUNTED + 1)] * counts / (model.tokens + 1), len(asked))
        score = np.bincount(doc, (np.log10(left / rest) - np.log10(model.tokens + 1))[of], len(ids))
        none = np.zeros(len(ids), np.int64)
        return pa.Table.from_batches([_part(ids, 0, none, none, none.astype(float), score.astype(float))])

    return run


def _part(ids: np.ndarray, rows: int, tokens: np.ndarray, known: np.ndarray, base: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    columns = [ids, np.full(len(ids), rows), tokens, known, base, score]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "rows", "tokens", "known", "base", "score"])


def score_texts(
    docs: DataFrame, learns: Learns, id_col: str = "doc_id", text_col: str = "text", bucket_tokens: int = BUCKET_TOKENS
) -> DataFrame:
    """Log10 probability of each whole text: (``id_col``, n_tokens, n_known, train_tokens, base_score, score).

    Tokens are the lower-cased words (A-Z only) and one end per text. The model learns from the
    documents whose id ``learns`` accepts. ``base_score`` is that of single words with 0.1 added to
    each count; ``n_known`` counts tokens seen while learning.

    Null and empty texts have only an end. Rows without an id are left out; rows that repeat an id
    must repeat its text and give one result. Other columns are ignored.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = {r.word: r.n for r in rows.mapInArrow(_frequent(learns), "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where("word = 0 OR n > 0").orderBy(F.expr("word = 0").desc(), F.desc("n"), "word").limit(1 + int(10 / FREQUENT)).collect()}
    total = found.pop(0, 0)
    frequent = np.array([w for w, n in found.items() if n >= FREQUENT * total], np.int64).view(np.uint64)
    frequent = np.unique(np.append(frequent, _END))
    n = len(frequent)

    pairs = np.zeros((n + 2) * n, np.int64)
    for r in rows.mapInArrow(_pairs(learns, frequent), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toLocalIterator():
        pairs[r.pair] = r.n
    buckets = 16 + total // bucket_tokens
    kind = ", ".join(["h int, stats array<double>, block long, ids binary, sums binary, classes binary, new_docs binary, new_histories binary, bucket long", *(f"{c} binary" for c in _ASKED)])
    count = _counted(pairs.reshape(n + 2, n).sum(axis=0), buckets)
    counted = reduce(DataFrame.unionAll, (
        checkpointed(rows.mapInArrow(_dealt(learns, frequent, buckets, turn), ", ".join(["bucket long", *(f"{c} binary" for c in _DEALT)])).groupBy("bucket").applyInArrow(count, kind))
        for turn in range(_DEALS)
    ))
    width = 2 * DISCOUNTED + 4
    stats = np.zeros((n + 3, width))
    for r in counted.where("h IS NOT NULL").groupBy("h").agg(F.array(*(F.sum(F.col("stats")[i]) for i in range(width))).alias("s")).collect():
        stats[r.h] = r.s
    model = KatzModel(stats, pairs.reshape(n + 2, n))

    kind = "id long, rows long, tokens long, known long, base double, score double"
    parts = rows.mapInArrow(_frequent_part(learns, frequent, model), kind).unionByName(
        counted.where("ids IS NOT NULL").select("block", "ids", "sums", "classes", "new_docs", "new_histories").groupBy("block").applyInArrow(_rare_part(model), kind)
    ).unionByName(counted.where("bucket IS NOT NULL").select("bucket", *_ASKED).groupBy("bucket").applyInArrow(_backed_off(model), kind))
    sums = parts.groupBy("id").agg(*(F.sum(c).alias(c) for c in ("rows", "tokens", "known", "base", "score")))
    each = np.log10(model.tokens + 0.1 * (model.distinct + 1))
    return sums.select(
        F.col("id").alias(id_col), (F.col("tokens") / F.col("rows")).cast("long").alias("n_tokens"), (F.col("known") / F.col("rows")).cast("long").alias("n_known"),
        F.lit(int(model.tokens)).cast("long").alias("train_tokens"), ((F.col("base") - F.col("tokens") * F.lit(float(each))) / F.col("rows")).alias("base_score"),
        (F.col("score") / F.col("rows")).alias("score"),
    )


def in_training(doc_id: int) -> bool:
    """Nine tenths of all documents, by the CRC-32 of the id as text."""
    return zlib.crc32(str(doc_id).encode()) % 10 != 0


def score_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of nine tenths of them; the others are marked as held out."""
    scored = score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), in_training)
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0).alias("held_out")
    return scored.select("doc_id", held_out, *scored.columns[1:])
