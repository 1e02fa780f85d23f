"""Approximate nearest neighbours with a permutation index.

Vectors that are close see a set of pivots in a similar order. The index stores, for every pivot, at
which place each vector ranks it. A query sums the differences to its own places (the footrule
distance) over these lists, and only the vectors with the smallest sums are compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIVOTS = 128
RERANKED = 0.12  # share of the vectors in a block that are compared in full
BLOCK = 5_000  # vectors, and queries, that one task holds


def usable(vector: Column) -> Column:
    """Whether a vector has no null or non-finite component and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class PermutationIndex:
    """Places at which each of a block's vectors ranks the pivots, one list for each pivot.

    The largest inner product is wanted, so vectors count as lifted to the length of the longest one
    by an extra component; then the nearest pivot is the one with the largest inner product.
    """

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, longest: float):
        self.vectors, self.pivots, self.longest = vectors, pivots, longest
        self.places = self._places(vectors, self._lift(vectors)).T.copy()

    def _lift(self, x: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, self.longest**2 - (x * x).sum(axis=1)))

    def _places(self, x: np.ndarray, lift: np.ndarray) -> np.ndarray:
        near = x @ self.pivots.T + lift[:, None] * self._lift(self.pivots)
        order = np.argsort(-near, axis=1, kind="stable")
        places = np.empty(order.shape, np.int16)
        np.put_along_axis(places, order, np.arange(order.shape[1], dtype=np.int16)[None, :], axis=1)
        return places

    def candidates(self, queries: np.ndarray, least: int, share: float = RERANKED) -> list[np.ndarray]:
        """For each query, the vectors with the smallest footrule distances, ties included."""
        n, found = self.places.shape[1], []
        count = max(least, int(share * n))
        for places in self._places(queries, np.zeros(len(queries))):
            if count >= n:
                found.append(np.arange(n))
                continue
            distance = np.zeros(n, np.int32)
            for pivot, place in enumerate(places):
                distance += np.abs(self.places[pivot] - place)
            found.append(np.flatnonzero(distance <= np.partition(distance, count)[count]))
        return found


def _search(pivots: dict[int, tuple[np.ndarray, float]], k: int):
    def run(table: pa.Table) -> pa.Table:
        asked = table["asked"].to_numpy()
        ids, size = table["id"].to_numpy(), table["size"][0].as_py()
        vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size)
        known, queries = np.flatnonzero(~asked), np.flatnonzero(asked)
        rows: list[list] = [[], [], []]
        if len(known) and len(queries):
            index = PermutationIndex(vectors[known], *pivots[size])
            for query, near in zip(queries, index.candidates(vectors[queries], 20 * k)):
                near = near[ids[known[near]] != ids[query]]
                score = (index.vectors[near] * vectors[query]).sum(axis=1)
                best = np.lexsort((ids[known[near]], -score))[:k]
                for column, values in zip(rows, (np.full(len(best), ids[query]), ids[known[near[best]]], score[best])):
                    column.append(values)
        kinds = (np.int64, np.int64, np.float64)
        return pa.table([np.concatenate(c) if c else np.zeros(0, t) for c, t in zip(rows, kinds)], ["query", "id", "score"])

    return run


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
    n_pivots: int = PIVOTS, block: int = BLOCK,
) -> DataFrame:
    """The ``k`` vectors found with the largest inner product for each query: (query_id, rank, ``id_col``, score).

    ``queries`` has the columns of ``vectors``. Ranks start at 1; ties go to the smaller id. A vector is
    never its own neighbour: candidates with the query's id are left out. Vectors that are null,
    zero or hold null or non-finite components, and rows without id, take no part; vectors are
    only compared with others of their length. Repeated rows are found as often as they occur.

    Pivots are ``n_pivots`` vectors of each length, picked by a hash of their values. Each block of
    queries meets each block of vectors in one task.
    """
    def ready(frame: DataFrame, asked: bool) -> DataFrame:
        return frame.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
            F.size(vector_col).alias("size"), F.lit(asked).alias("asked"),
        )

    known, asked = ready(vectors, False), ready(queries, True)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    sizes = {r["size"]: r for r in known.groupBy("size").agg(F.max(length).alias("longest"), F.count(F.lit(1)).alias("n")).collect()}
    pivots = {}
    for size, r in sizes.items():
        rows = known.where(F.col("size") == size).select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(n_pivots).collect()
        pivots[size] = np.array([x.vector for x in rows]), r.longest
    blocks = 1 + sum(r.n for r in sizes.values()) // block
    rounds = 1 + asked.count() // block

    def dealt(frame: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_count))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long")))
        )

    met = dealt(known, "block", blocks, "round", rounds).unionByName(dealt(asked, "round", rounds, "block", blocks))
    found = met.groupBy("size", "block", "round").applyInArrow(_search(pivots, k), "query long, id long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score"
    )


def nearest_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
