"""Find credentials in texts: fixed patterns, and a conditional random field for what they miss."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import checkpointed

# Kinds in the order in which spans at the same place are listed. The last one is the model's.
KINDS = ("assign", "access", "hex", "model")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")
_WHITE = re.compile(r"[\x20\x09-\x0D]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_HEAD = re.compile(r"""["'(<\[{]*+(?:[^=:]*+[=:]["']?)?(?=[^"'=:])""")
_TAIL = "\"')>]},;.!?"
_KEY = re.compile("pass|secret|token|key|credential|auth|bearer|login|pwd", re.I)
# Words that may be a secret by themselves: with a digit or sign, a key word, mixed case, many capitals
# or consonants in a row, or long.
_SIGNAL = re.compile(rf"[0-9=:]|(?i:{_KEY.pattern})|[a-z][A-Z]|[A-Z]{{12}}|[b-df-hj-np-tv-xz]{{6}}|[^\x20\x09-\x0D]{{20}}")
_LEAD = re.compile(f"[=:]|{_KEY.pattern}", re.I)
_NEAR = 5  # words after a key word, ``=`` or ``:`` that may be a secret, whatever they look like
_FEATURES = 27
EXAMPLES = 2000  # runs of words that training uses at most, half of them with secrets


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of the fixed patterns, in characters."""
    spans = []
    if "=" in text or ":" in text:
        spans = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _values(text: str) -> list[tuple[int, int, str]]:
    """The fixed patterns' spans without the names that values are assigned to."""
    spans = []
    for start, end, kind in pattern_spans(text):
        spans.append((_ASSIGN.match(text, start).start(2) if kind == "assign" else start, end, kind))
    return sorted(spans)


def signal_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of adjacent words that may be a secret by their look or by the words before, as word spans.

    All other words count as outside a secret, so each run is a chain of its own.
    """
    run, at, near = [], 0, 0
    while signal := (_WORD if near else _SIGNAL).search(text, at):
        start, end = signal.span()
        if not near:
            while start > at and not _WHITE.match(text, start - 1):
                start -= 1
            space = _WHITE.search(text, end)
            end = space.start() if space else len(text)
        near = _NEAR if _LEAD.search(text, start, end) else max(0, near - 1)
        if run and _WORD.search(text, run[-1][1], start):
            yield run
            run = []
        run.append((start, end))
        at = end
    if run:
        yield run


def _core(text: str, start: int, end: int) -> tuple[int, int]:
    """Span of a word's value: without the name before ``=`` or ``:``, quotes and punctuation."""
    word = text[start:end]
    head = _HEAD.match(word)
    return (start + head.end(), start + max(head.end() + 1, len(word.rstrip(_TAIL)))) if head else (start, end)


def file_flags(text: str) -> tuple[bool, bool]:
    """What the features of all words say about their text: whether it assigns values, and is short."""
    return text.count("=") > 2, len(text) < 500


def features(text: str, run: list[tuple[int, int]], file: tuple[bool, bool]) -> np.ndarray:
    """One row of flags for each word of a run: shape, neighbouring words and ``file_flags``."""
    found = np.zeros((len(run), _FEATURES), np.float32)
    before = _WORD.findall(text[max(0, run[0][0] - 60) : run[0][0]])[-_NEAR:]
    keyed = [bool(_KEY.search(x)) for x in before]
    for row, (start, end) in zip(found, run):
        word = text[start:end]
        a, b = _core(text, start, end)
        core = text[a:b]
        n, digits = len(core), sum(c.isdigit() for c in core)
        letters = sum(c.isalpha() for c in core)
        kinds = "".join("d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "s" for c in core[:200])
        turns = sum(x != y for x, y in zip(kinds, kinds[1:]))
        named = a > start and word[: a - start].rstrip("\"'")[-1:] in ("=", ":")
        row[:] = [
            1, n < 8, 8 <= n < 16, 16 <= n < 32, n >= 32, digits == 0, digits == n, digits > 0 and letters > 0,
            turns >= 4, turns >= 8, letters > 0 and core.islower(), letters > 0 and core.isupper(),
            n - digits - letters == 0, n - digits - letters > 2, "@" in core, core.count(".") >= 2, "://" in word,
            named, named and bool(_KEY.search(word[: a - start])), word in ("=", ":"),
            bool(before) and before[-1][-1] in "=:", bool(before) and keyed[-1],
            len(before) > 1 and before[-1] in ("=", ":") and keyed[-2], letters == 0, any(keyed),
            *file,
        ]
        before, keyed = [*before[1 - _NEAR :], word], [*keyed[1 - _NEAR :], bool(_KEY.search(word))]
    return found


class Tagger:
    """Linear-chain conditional random field with the tags outside, begin and inside."""

    def __init__(self) -> None:
        self.weights = np.zeros((_FEATURES, 3))
        self.moves = np.zeros((3, 3))
        self.first = np.zeros(3)
        self._bar()

    def _bar(self) -> None:
        self.moves[0, 2] = self.first[2] = -50.0  # inside only follows begin or inside

    def fit(self, runs: list[np.ndarray], tags: list[np.ndarray], steps: int = 300, rate: float = 0.1, decay: float = 1e-3) -> Tagger:
        """Maximise the likelihood of the tags by gradient steps over all runs at once."""
        size, longest = len(runs), max(map(len, runs))
        x, y, on = np.zeros((size, longest, _FEATURES)), np.zeros((size, longest), int), np.zeros((size, longest), bool)
        for i, (run, tag) in enumerate(zip(runs, tags)):
            x[i, : len(run)], y[i, : len(run)], on[i, : len(run)] = run, tag, True
        params = [self.weights, self.moves, self.first]
        speed, size_ = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        for step in range(1, steps + 1):
            grads = [g / size - decay * p for g, p in zip(self._gradient(x, y, on), params)]
            for p, g, m, v in zip(params, grads, speed, size_):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            self._bar()
        return self

    def _gradient(self, x: np.ndarray, y: np.ndarray, on: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts of the given tags less those expected, by the forward-backward recursion."""
        scores, length = x @ self.weights, x.shape[1]
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0] + self.first
        for t in range(1, length):
            new = np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.moves, axis=1) + scores[:, t]
            ahead[:, t] = np.where(on[:, t, None], new, ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            new = np.logaddexp.reduce(self.moves + (scores[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
            back[:, t] = np.where(on[:, t + 1, None], new, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        share = np.exp(ahead + back - total[:, None, None]) * on[..., None]
        off = np.eye(3)[y] * on[..., None] - share
        pairs = np.zeros((3, 3))
        for t in range(1, length):
            both = ahead[:, t - 1, :, None] + self.moves + (scores[:, t] + back[:, t])[:, None, :] - total[:, None, None]
            pairs -= (np.exp(both) * on[:, t, None, None]).sum(axis=0)
            np.add.at(pairs, (y[on[:, t], t - 1], y[on[:, t], t]), 1)
        return np.einsum("rtf,rtk->fk", x, off), pairs, off[:, 0].sum(axis=0)

    def tag(self, run: np.ndarray) -> list[int]:
        """Best tags of a run (Viterbi)."""
        scores, steps = run @ self.weights, []
        best = scores[0] + self.first
        for row in scores[1:]:
            reach = best[:, None] + self.moves
            steps.append(reach.argmax(axis=0))
            best = reach.max(axis=0) + row
        tags = [int(best.argmax())]
        for step in reversed(steps):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]


class Covered:
    """Tells whether a stretch of text meets any of the spans, which are in order of their start."""

    def __init__(self, spans: list[tuple[int, int, str]]):
        self.starts, self.ends = [s[0] for s in spans], list(accumulate((s[1] for s in spans), max))

    def meets(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start


def _pattern_tags(text: str, run: list[tuple[int, int]], covered: Covered) -> list[int]:
    """Tags of a run's words: inside a secret where a pattern covers the end of their value."""
    tags = []
    for start, end in run:
        a, b = _core(text, start, end)
        held = b - a >= 6 and covered.meets(b - 1, b)
        tags.append(0 if not held else 1)
    return tags


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: dict[tuple[bytes, bytes], None] = {}
        for text in batch.column(0):
            text = text.as_py() or ""
            covered, file = Covered(_values(text)), file_flags(text)
            for run in signal_runs(text):
                for at in range(0, len(run), 20):
                    part = run[at : at + 20]
                    rows[features(text, part, file).tobytes(), bytes(_pattern_tags(text, part, covered))] = None
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1)], ["features", "tags"])


def train(docs: DataFrame, text_col: str = "text", examples: int = EXAMPLES) -> Tagger | None:
    """Learn what the words that the fixed patterns find look like, and where they stand.

    Uses at most ``examples`` different runs of words, half of them with a secret, picked by a
    hash. Returns None if no text holds a secret or none holds anything else.
    """
    runs = checkpointed(docs.select(text_col).mapInArrow(_examples, "features binary, tags binary").distinct())
    secret = F.locate("01", F.hex("tags")) > 0
    picked = []
    for kind in (secret, ~secret):
        rows = runs.where(kind).orderBy(F.xxhash64("features", "tags"), "features", "tags").limit(examples // 2).collect()
        if not rows:
            return None
        picked += rows
    x = [np.frombuffer(r.features, np.float32).reshape(-1, _FEATURES) for r in picked]
    return Tagger().fit(x, [np.frombuffer(bytes(r.tags), np.uint8).astype(int) for r in picked])


def find(text: str, tagger: Tagger | None) -> list[tuple[int, int, str]]:
    """All spans of a text; the model's only where no pattern found something."""
    spans = pattern_spans(text)
    if tagger is None:
        return spans
    more, file, covered = [], file_flags(text), Covered(spans)
    for run in signal_runs(text):
        start = None
        tags = tagger.tag(features(text, run, file))
        for i, tag in enumerate(tags):
            if tag == 1:
                start = _core(text, *run[i])[0]
            if tag and (i + 1 == len(tags) or tags[i + 1] != 2):
                end = _core(text, *run[i])[1]
                if not covered.meets(start, end):
                    more.append((start, end, "model"))
    return sorted(spans + more, key=lambda s: (s[0], KINDS.index(s[2])))


def scan(docs: DataFrame, tagger: Tagger | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of each whole text: (``id_col``, spans), one row per input row.

    ``spans`` is an array of (kind, start, end) by start, in characters, ``end`` excluded. Null and
    empty texts have none. Other columns are ignored.
    """
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": k, "start": a, "end": b} for a, b, k in find(t.as_py() or "", tagger)] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(item))], ["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, spans array<struct<kind string, start long, end long>>").withColumnRenamed("id", id_col)


def scan_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = scan(docs, train(docs))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "model")), 256)
    return found.select("doc_id", *map(count, KINDS), base.alias("base_sha256"), listed(F.col("spans")).alias("spans"))
