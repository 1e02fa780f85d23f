"""Exact deduplication of texts with an index of live digests that batches can extend and prune."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.arrays import WHITE
from ledgerline.llm.cuckoo import CuckooIndex
from ledgerline.session import checkpointed

# Digests that one index task holds.
BUCKET_DIGESTS = 100_000
INDEX = "digest binary, keep_id long, keep_chars long, copies long"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without white space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE, ""), 256))


def _better(new: tuple, old: tuple) -> bool:
    """Whether a text stays rather than another: more characters, then the smaller id, null last."""
    return (-new[1], new[0] is None, new[0] or 0) < (-old[1], old[0] is None, old[0] or 0)


def _table(found: dict) -> pa.RecordBatch:
    columns = [list(found), [x[0] for x in found.values()], [x[1] for x in found.values()], [x[2] for x in found.values()]]
    kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["digest", "keep_id", "keep_chars", "copies"])


def _rows(table: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(table.column(name).to_pylist() for name in ("digest", "keep_id", "keep_chars", "copies")))


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the copies in a batch, so that a text with many copies is sent a few times only."""
    for batch in batches:
        found: dict[bytes, list] = {}
        for digest, i, chars, copies in _rows(batch):
            entry = found.setdefault(digest, [i, chars, 0])
            entry[2] += copies
            if _better((i, chars), entry):
                entry[:2] = i, chars
        yield _table(found)


def _merge(table: pa.Table) -> pa.Table:
    """Apply one bucket's changes: stored digests first, then deletions, then new texts."""
    index, entries = CuckooIndex(), []
    table = table.sort_by("step")
    for step, (digest, i, chars, copies) in zip(table["step"].to_pylist(), _rows(table)):
        if step == 1:
            index.delete(digest)
            continue
        row = index.find(digest)
        if row < 0:
            index.insert(digest)
            entries.append([i, chars, copies])
            continue
        entry = entries[row]
        entry[2] += copies
        if _better((i, chars), entry):
            entry[:2] = i, chars
    return pa.Table.from_batches([_table({d: e for d, e in zip(index.digests, entries) if d is not None})])


def update_index(index: DataFrame | None, added: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    """Index of live digests after a batch: (digest, keep_id, keep_chars, copies).

    ``added`` holds (id, digest, chars), ``removed`` holds digests to forget before; ``index`` is
    what an earlier call returned. ``keep_id`` is the copy with the most characters, then the
    smallest id; ``copies`` counts rows.
    """
    new = added.select("digest", F.col("id").alias("keep_id"), F.col("chars").alias("keep_chars"), F.lit(1).cast("long").alias("copies"))
    changes = new.mapInArrow(_fold, INDEX).withColumn("step", F.lit(2))
    total = added.count()
    if index is not None:
        total += index.count()
        changes = changes.unionByName(index.withColumn("step", F.lit(0)))
    if removed is not None:
        changes = changes.unionByName(removed.select("digest", F.lit(1).alias("step")), allowMissingColumns=True)
    buckets = 1 + total // BUCKET_DIGESTS
    return changes.groupBy(F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket")).applyInArrow(_merge, INDEX)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which text of each group of equal ones stays: (``id_col``, keep_id, group_size, kept, text_sha256).

    Texts are equal when they are identical without white space (space and characters 9 to 13);
    null counts as empty. The longest text of a group stays, then the smallest id. One row per
    input row; rows that repeat an id and its text are kept or dropped together. A group without
    any id has a null ``keep_id`` and is kept. Other columns are ignored.
    """
    rows = checkpointed(docs.select(
        F.col(id_col).cast("long").alias("id"), text_digest(F.col(text_col)).alias("digest"),
        F.coalesce(F.length(text_col), F.lit(0)).cast("long").alias("chars"),
    ))
    repeated = update_index(None, rows).where("copies > 1")
    return rows.join(repeated, "digest", "left").select(
        F.col("id").alias(id_col), F.coalesce("keep_id", "id").alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce("keep_id", "id").eqNullSafe(F.col("id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal apart from white space, and which one stays."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


EXACT_DUPLICATES_SQL = """
WITH t AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         sha256(regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]', '', 'g')) AS text_sha256
  FROM documents
), g AS (
  SELECT doc_id, text_sha256, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size
  FROM t WINDOW w AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id)
)
SELECT doc_id, keep_id, group_size::BIGINT AS group_size, doc_id = keep_id AS kept, text_sha256 FROM g
"""
