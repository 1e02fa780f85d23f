"""Join documents whose sets of word n-grams have a large Jaccard similarity.

1. Documents with equal sets are folded into one.
2. Every set gets signature keys (``overlap.signatures``): linked sets share a key. The smallest
   id with a key heads a block of all sets that have the key, so linked sets meet in a block. A set
   can be in several blocks; sets that only others connect do not meet.
3. Inside a block, T-occurrence search finds the links: short inverted lists are merged with a
   heap, long ones are probed (``overlap.OverlapIndex``).
4. Connected components of the links of all blocks are the groups.

A block larger than one task should hold is cut into slices. Each slice also gets the block's
head; documents that it does not reach are then searched in all other slices, so no link
is missed and a block of near copies never costs all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.arrays import mix, shingles, text_bytes, word_hashes
from ledgerline.llm.overlap import linked_groups, signatures
from ledgerline.operators.graph import connected_components
from ledgerline.operators.semijoin import with_keys
from ledgerline.session import checkpointed

# n-grams that one search task holds, about 4 MB of hashes.
SLICE_NGRAMS = 500_000
TEXTS = 500  # texts that are hashed at once


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    for at in range(0, len(texts), TEXTS):
        hashes, first = word_hashes(*text_bytes(texts.slice(at, TEXTS)))
        for a, b in zip(first[:-1], first[1:]):
            yield shingles(hashes[a:b], words)


def _digest(elements: np.ndarray) -> bytes:
    """128 bits that stand for a set; nothing for an empty one."""
    return np.array([mix(elements).sum(), mix(~elements).sum()], np.uint64).tobytes() if len(elements) else None


def _profile(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _digest(s)) for s in _sets(batch.column(1), words)]
            sizes, digests = pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, digests], ["id", "n", "digest"])

    return run


def _keys(words: int, num: int, den: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, int] = {}  # copies in this task give keys only for a smaller id, which may stand for them all
        for batch in batches:
            ids, keys = [], []
            for i, s in zip(batch.column(0).to_pylist(), _sets(batch.column(1), words)):
                digest = _digest(s)
                if digest is not None and i is not None and i < seen.get(digest, i + 1):
                    seen[digest] = i
                    ids.append(i)
                    keys.append(signatures(s, num, den).view(np.int64))
            starts = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            flat = pa.array(np.concatenate(keys) if keys else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.ListArray.from_arrays(pa.array(starts), flat)], ["id", "keys"])

    return run


def _search(words: int, num: int, den: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("id")
        sets = list(_sets(table["text"].combine_chunks(), words))
        queries = table["query"].to_numpy(zero_copy_only=False) if "query" in table.column_names else None
        group = linked_groups(sets, num, den, queries)
        return pa.table({"block": table["block"], "id": table["id"], "linked": table["id"].take(pa.array(group))})

    return run


def _blocks(keyed: DataFrame) -> DataFrame:
    """Sets that share a key (id, key) under the smallest id that has it: (block, node)."""
    same = Window.partitionBy("key")
    shared = keyed.select(F.min("id").over(same).alias("block"), F.col("id").alias("node"), F.count("id").over(same).alias("held"))
    return shared.where("held > 1").select("block", "node").distinct()


def linked_documents(
    docs: DataFrame, words: int = 5, similarity: tuple[int, int] = (4, 5), id_col: str = "doc_id",
    text_col: str = "text", slice_ngrams: int = SLICE_NGRAMS,
) -> DataFrame:
    """Groups of documents connected by links: (``id_col``, n_shingles, component_id).

    Two documents link when the Jaccard similarity of their sets of distinct ``words``-grams is at
    least ``similarity`` (a fraction). A text with fewer words is one n-gram. ``component_id`` is
    the smallest id that links lead to, the document itself included. One row per input row.

    Null and blank texts have no n-grams and link with nothing. Rows that repeat an id count as one
    document; a row without an id only takes the component of documents with an equal set. Other
    columns are ignored. ``docs`` must give the same rows each time it is read.
    """
    num, den = similarity
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    profile = checkpointed(texts.mapInArrow(_profile(words), "id long, n long, digest binary"))
    nodes = profile.where("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("node"), F.first("n").alias("n"))

    keyed = texts.mapInArrow(_keys(words, num, den), "id long, keys array<long>").select("id", F.explode("keys").alias("key"))
    members = checkpointed(nodes.groupBy("node").agg(F.max("n").alias("n")).join(_blocks(keyed), "node"))
    parts = members.groupBy("block").agg(F.count("node").alias("held"), F.ceil(F.sum("n") / slice_ngrams).alias("slices"))
    members = checkpointed(members.join(parts.where("held > 1").drop("held"), "block").withColumn("slice", F.pmod(F.xxhash64("node"), "slices")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))
    heads = members.where("slices > 1 AND node = block").select("block", "node", every.alias("slice"))
    placed = members.select("block", "node", "slice").unionByName(heads).distinct()
    search, links = _search(words, num, den), "block long, id long, linked long"
    found = checkpointed(
        _with_text(placed, texts).groupBy("block", "slice").applyInArrow(search, links)
    )

    cut = members.where("slices > 1")
    if not cut.isEmpty():
        # What a slice did not connect with the head of its block is searched in all slices.
        reached = found.where("linked = block").select("block", F.col("id").alias("node"))
        apart = cut.join(reached, ["block", "node"], "left_anti").select("block", "node", "n", "slices")
        rounds = apart.groupBy("block").agg(F.ceil(F.sum("n") / slice_ngrams).alias("rounds"))
        asked = apart.join(rounds, "block").select(
            "block", "node", every.alias("slice"), F.pmod(F.xxhash64("node", F.lit(1)), "rounds").alias("round"), F.lit(True).alias("query")
        )
        held = cut.join(rounds, "block").select(
            "block", "node", "slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rounds") - 1)).alias("round"), F.lit(False).alias("query")
        )
        more = _with_text(held.unionByName(asked), texts).groupBy("block", "slice", "round").applyInArrow(search, links)
        found = found.unionByName(more)

    linked = connected_components(found.where("id != linked").select(F.col("id").alias("src"), F.col("linked").alias("dst")))
    groups = nodes.join(linked, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    return profile.join(groups, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def _with_text(placed: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the texts of a small share of all documents: only these texts are shuffled, and none is sorted."""
    wanted = with_keys(texts, "id", placed.select(F.col("node").alias("id")))
    return wanted.join(placed.hint("shuffle_hash"), F.col("id") == F.col("node")).drop("node")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their distinct three-word n-grams."""
    return linked_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, similarity=(9, 10))
