import os
import random

import duckdb
from pyspark.sql import functions as F

from ledgerline.llm import exact_dedup
from ledgerline.llm.cuckoo import CuckooIndex


def test_index_keeps_live_digests_through_growth():
    r, index, live = random.Random(5), CuckooIndex(2), {}
    for _ in range(20_000):
        digest = r.randrange(3000).to_bytes(16, "little")
        if digest in live:
            assert index.find(digest) == live[digest]
            if r.random() < 0.5:
                assert index.delete(digest) == live.pop(digest)
        else:
            assert index.find(digest) == -1 and index.delete(digest) == -1
            live[digest] = index.insert(digest)
    assert all(index.find(d) == row for d, row in live.items())


def test_matches_reference_sql(spark, small_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{os.path.join(small_dir, 'documents.parquet')}')")
    want = sorted(con.sql(exact_dedup.EXACT_DUPLICATES_SQL).fetchall())
    assert sorted(map(tuple, exact_dedup.exact_duplicates_job(spark, small_dir).collect())) == want


def test_longest_then_smallest_id_stays(spark):
    rows = [(3, "a b"), (2, "ab"), (1, "\tab"), (9, None), (8, ""), (7, " "), (6, "A b"), (None, "x"), (5, " x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("keep_id", F.lit("other"))
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == {
        (3, 1, 3, False), (2, 1, 3, False), (1, 1, 3, True), (9, 8, 2, False), (8, 8, 2, True), (7, 7, 1, True),
        (6, 6, 1, True), (None, 5, 2, False), (5, 5, 2, True),
    }
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_batches_extend_and_prune_the_index(spark):
    def batch(*rows):
        frame = spark.createDataFrame(rows, "id long, text string")
        return frame.select("id", exact_dedup.text_digest(F.col("text")).alias("digest"), F.length("text").cast("long").alias("chars"))

    first = exact_dedup.update_index(None, batch((1, "a"), (2, "b"), (3, "b")))
    second = exact_dedup.update_index(first, batch((4, "b "), (5, "c"), (6, "a")), batch((0, "a")))
    assert sorted((r.keep_id, r.copies) for r in second.collect()) == [(4, 3), (5, 1), (6, 1)]
