"""Group spelling variants: lead rare words to the frequent word one edit away.

The words of a corpus are the leaves of a trie over letter counts (``letter_trie``). Its top levels deal the words
to tasks; a word is sent to the few nodes there that its search may visit, and the search goes on inside.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.letter_trie import letter_counts, near_pairs, top_keys
from ledgerline.session import bounded_broadcast, checkpointed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TOP = 3  # levels of the trie that deal words to tasks
SLICE = 100_000  # words that one search task holds, and searches for
_FOUND = "word string, n_near long, form_n long, form string"


def letter_runs(docs: DataFrame, least: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each unbroken run of at least ``least`` Latin letters in the whole texts: (``id_col``, word).

    A-Z are lower-cased, accented letters stay as they are. Null texts have none.
    """
    runs = F.regexp_extract_all(F.translate(text_col, UPPER, LOWER), F.lit(f"[a-zÀ-ÿ]{{{least},}}"), F.lit(0))
    return docs.select(id_col, F.explode(runs).alias("word"))


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own, visits = top_keys(letter_counts(batch.column("word")), TOP)
        rows = np.concatenate([np.arange(len(own))] + [rows for rows, _ in visits])
        keys = np.concatenate([own] + [keys for _, keys in visits])
        asked = np.arange(len(rows)) >= len(own)
        yield batch.take(pa.array(rows)).append_column("key", pa.array(keys)).append_column("asked", pa.array(asked))


def _best(links: list[tuple[np.ndarray, np.ndarray]], words: pa.Table, others: pa.Table) -> pa.Table:
    """Number of near words of each linked word, and the most frequent of them."""
    order = pc.sort_indices(others, [("n", "descending"), ("word", "ascending")]).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    best, count = np.full(len(words), len(order)), np.zeros(len(words), np.int64)
    for own, other in links:
        np.minimum.at(best, own, place[other])
        count += np.bincount(own, minlength=len(words))
    own = np.flatnonzero(count)
    form = others.take(pa.array(order[best[own]]))
    return pa.table([words["word"].take(pa.array(own)), pa.array(count[own]), form["n"], form["word"]], ["word", "n_near", "form_n", "form"])


def _search(table: pa.Table) -> pa.Table:
    known, asked = (table.filter(flags).combine_chunks() for flags in (pc.invert(table["asked"]), table["asked"]))
    there, back = [], []
    if len(known) and len(asked):
        for a, b, mutual in near_pairs(asked["word"].combine_chunks(), known["word"].combine_chunks()):
            there.append((a, b))
            if not mutual:
                back.append((b, a))
    return pa.concat_tables([_best(there, asked, known), _best(back, known, asked)])


def spelling_forms(words: DataFrame, least: int = 7, least_count: int = 2, ratio: int = 10, slice_words: int = SLICE) -> DataFrame:
    """The usual spelling of each word: (word, form, root, n, n_near, form_n).

    ``words`` has a row for each occurrence, in the column ``word``. Words of at least ``least`` code points
    count if they occur ``least_count`` times (``n``). Two words are near if they differ by one inserted,
    deleted or replaced code point; a word has ``n_near`` of them. Its form is the most frequent near word
    (ties: the first in code point order) if that occurs at least ``ratio`` times as often, else null, and
    ``form_n`` is how often. ``root`` is where the forms lead to in the end, the word itself if it has none.

    Nulls are no words. Other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, so that forms end at a root")
    counted = checkpointed(
        words.where(F.length("word") >= least).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)
    )
    placed = counted.mapInArrow(_keys, "word string, n long, key long, asked boolean")
    held = F.count(F.when(~F.col("asked"), 1))
    # A key is a node near the root, of which there are few at any number of words.
    sizes = checkpointed(placed.groupBy("key").agg(
        F.ceil(held / slice_words).alias("slices"), F.ceil((F.count(F.lit(1)) - held) / slice_words).alias("rounds")
    ).where("slices > 0"))
    placed = placed.join(bounded_broadcast(sizes), "key")

    def dealt(count: str, everywhere: Column) -> Column:
        """Numbers of the parts that a word goes to: all of them, or one by its hash."""
        every = F.sequence(F.lit(0).cast("long"), F.col(count) - 1)
        return F.explode(F.when(everywhere, every).otherwise(F.array(F.pmod(F.xxhash64("word"), count))))

    placed = placed.withColumn("slice", dealt("slices", F.col("asked"))).withColumn("round", dealt("rounds", ~F.col("asked")))
    found = placed.select("word", "n", "asked", "key", "slice", "round").groupBy("key", "slice", "round").applyInArrow(_search, _FOUND)
    every = counted.selectExpr("word", "n", "0L AS n_near", "NULL AS near").unionByName(
        found.select("word", "n_near", F.struct((-F.col("form_n")).alias("less"), "form").alias("near")), allowMissingColumns=True
    )
    near = every.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("near").alias("near"))
    usual = -F.col("near.less") >= ratio * F.col("n")
    forms = checkpointed(near.select(
        "word", F.when(usual, F.col("near.form")).alias("form"), "n", "n_near", F.when(usual, -F.col("near.less")).alias("form_n")
    ))

    # Each form is ``ratio`` times as frequent as its word, which bounds the steps to the root.
    led = forms.where("form IS NOT NULL").withColumn("root", F.col("form"))
    onward = forms.where("form IS NOT NULL").select(F.col("word").alias("root"), F.col("form").alias("next"))
    most = counted.agg(F.max("n")).first()[0] or 0
    reach = least_count * ratio * ratio
    while reach <= most:
        led = led.join(onward, "root", "left").withColumn("root", F.coalesce("next", "root")).drop("next")
        reach *= ratio
    columns = ["word", "form", "root", "n", "n_near", "form_n"]
    return forms.where("form IS NULL").withColumn("root", F.col("word")).select(columns).unionByName(led.select(columns))
