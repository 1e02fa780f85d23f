"""Language identification in two steps: the language family, then the language within it."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.arrays import text_bytes

# Families by ISO 639-1 code; a language that is not listed forms a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb yi",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk bg sr hr sl mk bs",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz ky tk tt",
    "indo-aryan": "hi ur bn pa mr gu ne si",
    "dravidian": "ta te kn ml",
    "semitic": "ar he am mt",
    "austronesian": "id ms tl jv",
}
UNKNOWN = "und"

FEATURES = 1 << 13
TRAIN_ROWS = 2000  # labelled texts that a model learns from, shared equally by the languages
SURE = 0.6  # confidence of each vote in a text whose language can be told; letter noise gets about a half
_SLICE = 1 << 22

_CLASS = np.arange(256)
_CLASS[65:91] += 32
_CLASS[:65] = 32  # digits, signs and white space all end a word
_CLASS[91:97] = _CLASS[123:128] = 32


def _buckets(data: np.ndarray) -> np.ndarray:
    """Hash bucket of the three letters that begin at each byte."""
    c = _CLASS[data].astype(np.uint32)
    c = np.concatenate([c, np.full(2, 32, np.uint32)])
    code = (c[:-2] << np.uint32(16)) | (c[1:-1] << np.uint32(8)) | c[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(19)


def _profiles(texts: pa.Array) -> np.ndarray:
    """Share of each bucket in each text, scaled to length 1."""
    data, starts = text_bytes(texts)
    found = np.zeros((len(texts), FEATURES), np.float32)
    for i, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
        for at in range(a, b, _SLICE):
            found[i] += np.bincount(_buckets(data[at : min(b, at + _SLICE)]), minlength=FEATURES)
        found[i, _BLANK] = 0
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


_BLANK = int(_buckets(np.array([32, 32, 32], np.uint8))[0])


def _svm(x: np.ndarray, a: np.ndarray, b: np.ndarray, penalty: float = 1e-4, epochs: int = 12) -> np.ndarray:
    """Linear support vector machine that tells rows ``a`` of ``x`` (flags) from rows ``b``, by averaged
    subgradient steps. Only a few rows at a time are copied and widened."""
    rows = np.flatnonzero(a | b)
    y = np.where(a, 1.0, -1.0)[rows]
    order, w, mean, step = np.random.default_rng(0), np.zeros(x.shape[1]), np.zeros(x.shape[1]), 0
    share = np.where(y > 0, (y < 0).mean(), (y > 0).mean()) * 2  # both classes weigh the same
    for epoch in range(epochs):
        for batch in np.array_split(order.permutation(len(y)), max(1, len(y) // 32)):
            step += 1
            rate = 1 / (penalty * (step + 1000))
            part = x[rows[batch]].astype(np.float32)
            wrong = y[batch] * (part @ w) < 1
            w *= 1 - rate * penalty
            w += rate / len(batch) * ((y[batch] * share[batch])[wrong] @ part[wrong])
            mean += w * (epoch >= epochs // 2)
    margins = [x[rows[at : at + 256]].astype(np.float32) @ mean for at in range(0, len(rows), 256)]
    return mean / max(1e-9, np.abs(np.concatenate(margins)).mean())  # margins of about 1 on average


@dataclass
class LanguageModel:
    """Families, their languages and one weight vector for each pair to tell apart."""

    families: list[list[str]]
    weights: np.ndarray  # one column for each pair: first the families, then languages within each

    def vote(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and confidence of each row of margins."""
        top, sure, at = _rounds(margins, len(self.families), 0)
        names = np.empty(len(margins), object)
        for i, languages in enumerate(self.families):
            own, within, at = _rounds(margins, len(languages), at)
            here = top == i
            names[here] = np.array(languages, object)[own[here]]
            sure[here] *= within[here]
        return names, sure


def _rounds(margins: np.ndarray, n: int, at: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Winner of the votes between ``n`` classes, its least confidence in them, and the next column."""
    wins, least = np.zeros((len(margins), n)), np.ones((len(margins), n))
    for a, b in combinations(range(n), 2):
        p = 1 / (1 + np.exp(-4 * np.clip(margins[:, at], -20, 20)))
        wins[:, a] += p
        wins[:, b] += 1 - p
        least[:, a], least[:, b] = np.minimum(least[:, a], p), np.minimum(least[:, b], 1 - p)
        at += 1
    best = wins.argmax(axis=1)
    return best, least[np.arange(len(margins)), best], at


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", families: Mapping[str, str] = FAMILIES, rows: int = TRAIN_ROWS) -> LanguageModel:
    """Learn from about ``rows`` different labelled texts, never over twice as many, picked by a hash of the text.

    Only rows with a language and a letter in their text count, copies once. Texts are read whole, but the
    sample prefers none by length.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    chance = F.shiftrightunsigned(F.xxhash64("text", F.lit(3)), 11) / F.lit(float(2**53))
    texts = labelled.select("lang", chance.alias("chance")).distinct().groupBy("lang").agg(F.count("*").alias("n"), F.min("chance").alias("least"))
    counts = {x.lang: (x.n, x.least) for x in texts.orderBy(F.desc("n"), "lang").limit(rows).collect()}
    if not counts:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32))
    each = max(1, rows // len(counts))
    # A hash up to the language's own bound picks about ``each`` different texts of it, and always one.
    bounds = F.create_map(*(F.lit(v) for k, (n, least) in counts.items() for v in (k, max(least, min(1.0, each / n)))))
    sample = labelled.where(chance <= bounds[F.col("lang")]).mapInArrow(_sampled, "lang string, profile binary").distinct()
    sample = sample.orderBy(F.xxhash64("profile"), "lang", "profile").limit(2 * rows).toPandas()
    sample = sample.sort_values(["lang", "profile"])
    x = np.stack([_unpacked(p) for p in sample["profile"]])
    lang = sample["lang"].to_numpy()
    family = {code: name for name, codes in families.items() for code in codes.split()}
    own = np.array([family.get(code, code) for code in lang], object)
    groups = [sorted(set(lang[own == f])) for f in sorted(set(own))]
    weights = [_svm(x, a, b) for a, b in combinations([np.isin(lang, g) for g in groups], 2)]
    for g in groups:
        weights += [_svm(x, a, b) for a, b in combinations([lang == code for code in g], 2)]
    return LanguageModel(groups, np.array(weights, np.float32).reshape(-1, FEATURES).T.copy())


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            packed = [zlib.compress(p.astype(np.float16).tobytes(), 1) for p in _profiles(part.column(1))]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(packed, pa.binary())], ["lang", "profile"])


def _unpacked(profile: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(profile), np.float16)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike("\\p{L}"), F.lit(False))


def _margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Margin of each whole text for each pair: sums of the weights of its letters, scaled."""
    data, starts = text_bytes(texts)
    found = np.zeros((len(texts), weights.shape[1]))
    for i, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
        counts = np.zeros(FEATURES, np.int64)
        for at in range(a, b, _SLICE):
            counts += np.bincount(_buckets(data[at : min(b, at + _SLICE)]), minlength=FEATURES)
        counts[_BLANK] = 0
        held = np.flatnonzero(counts)
        n = counts[held].astype(np.float64)
        found[i] = n @ weights[held] / max(1e-9, np.sqrt(n @ n))
    return found


def _predictor(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sure = model.vote(_margins(batch.column(1), model.weights))
            known = batch.column(2).to_numpy(zero_copy_only=False)
            names[~known], sure[~known] = UNKNOWN, 0.0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(sure, pa.float64())], ["id", "lang_pred", "score"])

    return run


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of each whole text: (``id_col``, lang_pred, score), one row per input row.

    ``score`` is the least confidence of the votes that the language won, times that of its family.
    A text that is null or has no letter gets ``und`` and score 0, as does every text if the model
    saw no labelled text. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), has_letter(F.col(text_col)).alias("known"))
    kind = rows.schema["id"].dataType.simpleString()
    if not model.families:
        return rows.select(F.col("id").alias(id_col), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(_predictor(model), f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Rows whose text is in one of the model's languages, with all their columns.

    The votes for the family and for the language must be won with a confidence of ``SURE`` on
    average. A model that has nothing to choose from keeps every text with a letter.
    """
    docs = docs.where(has_letter(F.col(text_col)))
    if not model.weights.shape[1]:
        return docs
    votes = {code: (len(model.families) > 1) + (len(f) > 1) for f in model.families for code in f}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sure = model.vote(_margins(batch.column(text_col), model.weights))
            yield batch.filter(pa.array(sure >= np.array([SURE ** votes[x] for x in names]), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def split_of(id_col: str, parts: int) -> Column:
    """Number from 0 to ``parts - 1`` that assigns a row to a fold, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts, F.lit(0))


def identify_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = split_of("doc_id", 4) == 2
    found = predict(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
