import numpy as np
import pytest

from ledgerline.llm import neighbours


def _expected(ids, x, queries, k):
    score = {q: (x * x[list(ids).index(q)]).sum(axis=1) for q in queries}
    return {q: [i for i in np.array(ids)[np.lexsort((ids, -s))] if i != q][:k] for q, s in score.items()}


def test_recall_against_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    got = {}
    for r in neighbours.nearest_embeddings_job(spark, folder).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    want = _expected(ids, x, ids[ids % 20 == 0], 20)
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want]) >= 0.95


@pytest.mark.parametrize("scaled", [False, True])
def test_index_finds_large_inner_products(scaled):
    r = np.random.default_rng(3)
    x = r.normal(size=(4000, 24)) * (r.uniform(0.2, 3, (4000, 1)) if scaled else 1)
    index = neighbours.PermutationIndex(x, x[:128], np.sqrt((x * x).sum(axis=1)).max())
    top = np.argsort(-(x[:60] @ x.T), axis=1)[:, :10]
    found = index.candidates(x[:60], 200)
    assert np.mean([len(np.intersect1d(a, b)) / 10 for a, b in zip(found, top)]) >= 0.9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [1.0]), (9, []), (None, [1.0, 1.0]), (10, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS rank", "2 AS score")
    got = [tuple(r) for r in neighbours.nearest(vectors, vectors, k=2).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 2, 2.0), (0, 2, 1, 1.0), (1, 1, 2, 2.0), (1, 2, 0, 1.0), (2, 1, 0, 2.0), (2, 2, 1, 2.0), (10, 1, 2, 2.0), (10, 2, 0, 1.0)]
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0
