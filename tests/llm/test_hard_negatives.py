import numpy as np

from ledgerline.llm import hard_negatives as mining
from ledgerline.llm.hyperplane_tree import HyperplaneTree


def _expected(rows, anchors, positives=5, negatives=5):
    """Brute force: (id, label, whole-number vector) rows against each other."""
    out = []
    for a, label, x in rows:
        if a not in anchors:
            continue
        near = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for i, other, y in rows if i != a)
        for s, i, other in [n for n in near if n[2] == label][:positives]:
            fits = [(j, -t) for t, j, o in near if o != label and 80 * -s <= 100 * -t <= 100 * -s][:negatives]
            out += [(a, i, rank + 1, j, -s, t) for rank, (j, t) in enumerate(fits)]
    return sorted(out)


def test_embeddings_equal_brute_force(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet")
    rows = [(r.vec_id, r.label, [int(np.floor(x * 256)) for x in r.embedding]) for r in table.collect()]
    vectors = table.withColumn("embedding", mining.whole_numbers("embedding"))
    got = sorted(tuple(r) for r in mining.hard_negatives(vectors, vectors.where("vec_id % 100 = 0")).collect())
    assert got == _expected(rows, {r[0] for r in rows if r[0] % 100 == 0}) and got


def test_many_regions_slices_and_rounds(spark):
    random = np.random.default_rng(5)
    centres = random.integers(-40, 40, (6, 5))
    x = centres[random.integers(0, 6, 400)] + random.integers(-3, 4, (400, 5))
    x[50:120] = x[50]  # copies, so that many scores are equal
    rows = [(i, int(i % 3), [int(v) for v in x[i]]) for i in range(400)]
    table = spark.createDataFrame([(i, label, [float(v) for v in y]) for i, label, y in rows], "vec_id long, label int, embedding array<double>")
    table = table.selectExpr("*", "1 AS region", "2 AS score")
    got = mining.hard_negatives(table, table.where("vec_id % 9 = 0"), regions=4, slice_rows=60, round_rows=20)
    assert sorted(tuple(r) for r in got.collect()) == _expected(rows, set(range(0, 400, 9)))


def test_tree_skips_far_subtrees():
    random = np.random.default_rng(1)
    centres = random.normal(size=(20, 8)) * 50
    x = centres[random.integers(0, 20, 5000)] + random.normal(size=(5000, 8))
    tree = HyperplaneTree(x, np.arange(5000), np.zeros(5000, int), np.sqrt((x * x).sum(axis=1)).max(), leaf=50)
    leaves = 5000 // 50
    query, open_ended = x[:1], np.array([np.inf])
    best = tree.search(query, np.array([-1]), np.array([0]), -open_ended, open_ended, True, 3)
    assert best.scores[0].tolist() == sorted((x * x[0]).sum(axis=1).tolist())[::-1][:3]
    assert tree.visited < leaves / 2


def test_odd_rows(spark):
    nan = float("nan")
    rows = [
        (0, 1, [2.0, 0.0]), (1, 1, [5.0, 1.0]), (2, 2, [4.0, 9.0]), (2, 2, [4.0, 9.0]), (3, 3, [5.0]), (4, 2, [3.0, 0.0]),
        (5, None, [5.0, 0.0]), (6, 2, None), (7, 2, [5.0, None]), (8, 2, [5.0, nan]), (None, 2, [5.0, 0.0]), (9, 2, []),
    ]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = mining.hard_negatives(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 3, 10.0, 10.0), (0, 1, 2, 2, 10.0, 8.0)]
    assert mining.hard_negatives(table.limit(0), table.limit(0)).count() == 0
