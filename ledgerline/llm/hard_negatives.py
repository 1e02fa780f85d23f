"""Mine hard negatives: rows of another label that score almost as high as an anchor's positives.

Vectors are dealt to the regions around a few split points, the top level of a multiway hyperplane
tree (``hyperplane_tree``). An anchor visits only regions whose distances to the split points can
reach its window of scores; there, every slice of a region is searched with a tree of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.hyperplane_tree import HyperplaneTree, distances, lifted, ranges, reached, rings
from ledgerline.session import checkpointed

REGIONS = 16  # split points of the top level
SLICE = 20_000  # vectors that one search task holds
ROUND = 5_000  # queries that one search task holds
_FOUND = "query long, goal double, id long, score double"


def finite(vector: Column | str) -> Column:
    """Whether a vector is not null and has no null or non-finite component."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


class _Regions:
    """Split points of the top level and what they tell about each region."""

    def __init__(self, known: DataFrame, width: int, count: int):
        length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
        self.width, self.longest = width, known.agg(F.max(length)).first()[0] or 0.0
        picked = known.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(count).collect()
        points = np.array([r.vector for r in picked] or [[0.0] * width], float)
        self.points = lifted(points.reshape(len(points), width), self.longest)
        self.low = self.high = np.zeros((0, 0))

    def _near(self, batch: pa.RecordBatch) -> np.ndarray:
        return distances(lifted(_matrix(batch.column("vector"), self.width), self.longest), self.points)

    def deal(self, known: DataFrame) -> DataFrame:
        """Add the region of each vector: its nearest split point."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column("region", pa.array(self._near(batch).argmin(axis=1), pa.int64()))

        return known.mapInArrow(run, f"{_columns(known)}, region long")

    def measure(self, dealt: DataFrame) -> None:
        """Find the least and greatest distance of each region to each split point."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                low, high = ranges(self._near(batch), batch.column("region").to_numpy(), len(self.points))
                region, point = np.nonzero(np.isfinite(low))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(region), pa.array(point), pa.array(low[region, point]), pa.array(high[region, point])],
                    ["region", "point", "low", "high"],
                )

        found = dealt.select("vector", "region").mapInArrow(run, "region long, point long, low double, high double")
        shape = len(self.points), len(self.points)
        self.low, self.high = np.full(shape, np.inf), np.full(shape, -np.inf)
        for r in found.groupBy("region", "point").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect():
            self.low[r.region, r.point], self.high[r.region, r.point] = r.low, r.high

    def route(self, queries: DataFrame) -> DataFrame:
        """One row per query and region that may hold vectors in the query's window."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                asked = _matrix(batch.column("vector"), self.width)
                near = distances(np.hstack([asked, np.zeros((len(asked), 1))]), self.points)
                ring = rings(asked, batch.column("low").to_numpy(), batch.column("high").to_numpy(), self.longest)
                row, region = np.nonzero(reached(near, *ring, self.low, self.high))
                yield batch.take(pa.array(row)).append_column("region", pa.array(region, pa.int64()))

        return queries.mapInArrow(run, f"{_columns(queries)}, region long")


def _columns(frame: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in frame.schema)


def _search(width: int, longest: float, same: bool, k: int):
    def run(known: pa.Table, asked: pa.Table) -> pa.Table:
        tree = HyperplaneTree(_matrix(known["vector"], width), known["id"].to_numpy(), known["label"].to_numpy(), longest)
        names = ("id", "label", "low", "high")
        ids, labels, low, high = (asked[name].to_numpy() for name in names)
        best = tree.search(_matrix(asked["vector"], width), ids, labels, low, high, same, k)
        row, rank = np.nonzero(best.scores > -np.inf)
        return pa.table([ids[row], asked["goal"].to_numpy()[row], best.ids[row, rank], best.scores[row, rank]], ["query", "goal", "id", "score"])

    return run


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100),
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    regions: int = REGIONS, slice_rows: int = SLICE, round_rows: int = ROUND,
) -> DataFrame:
    """Hard negatives of each anchor and positive: (anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score).

    A row's score is its inner product with the anchor; higher scores come first, ties by smaller id.
    An anchor's positives are its first rows of the same label, its negatives for a positive the first
    rows of another label whose score is from ``window[0]`` to ``window[1]`` percent of the positive's.
    Ranks start at 1. Scores are exact for vectors of whole numbers while they stay below 2**45.

    ``anchors`` has the columns of ``vectors``. Rows with a null id, label or vector, or with a null or
    non-finite component, take no part. Shorter vectors count as filled up with zeros. No row with
    the anchor's id is its positive or negative. Equal rows count once; of anchors that share an id, the one
    with the smallest label and vector counts. Anchors without positives, and positives without negatives in
    the window, have no rows. Other columns are ignored.
    """
    def ready(frame: DataFrame) -> DataFrame:
        usable = finite(F.col(vector_col)) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()
        return frame.where(usable).select(
            F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
        ).distinct()

    known, asked = ready(vectors), ready(anchors)
    width = max(frame.agg(F.max(F.size("vector"))).first()[0] or 0 for frame in (known, asked))
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))).alias("vector")
    known, asked = (frame.select("id", "label", filled) for frame in (known, asked))
    asked = asked.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")

    top = _Regions(known, width, regions)
    dealt = checkpointed(top.deal(known))
    top.measure(dealt)
    sizes = dealt.groupBy("region").agg(F.ceil(F.count(F.lit(1)) / slice_rows).alias("slices"))
    dealt = dealt.join(F.broadcast(sizes), "region").withColumn("slice", F.pmod(F.xxhash64("id"), "slices")).drop("slices")

    def best(queries: DataFrame, same: bool, k: int) -> DataFrame:
        """The ``k`` best vectors in each query's window, which is named by its goal."""
        rounds = 1 + queries.count() // round_rows
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(rounds - 1).cast("long")))
        placed = queries.join(F.broadcast(sizes), "region").withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
        placed = placed.withColumn("round", F.pmod(F.xxhash64("id", "goal"), F.lit(rounds))).drop("slices")
        keys = ["region", "slice", "round"]
        pairs = dealt.withColumn("round", every).groupBy(*keys).cogroup(placed.groupBy(*keys))
        found = pairs.applyInArrow(_search(width, top.longest, same, k), _FOUND)
        order = Window.partitionBy("query", "goal").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    # The best rows of the anchor's own region bound how far the others must be looked for.
    anywhere = asked.withColumns({"goal": F.lit(0.0), "low": F.lit(float("-inf")), "high": F.lit(float("inf"))})
    first = best(top.deal(anywhere), True, positives).where(F.col("rank") == positives).select(F.col("query").alias("id"), F.col("score").alias("found"))
    bounded = anywhere.join(first, "id", "left").withColumn("low", F.coalesce("found", "low")).drop("found")
    liked = checkpointed(best(top.route(bounded), True, positives).select("query", F.col("id").alias("positive"), "score"))

    # Positives with one score share a window, so that it is searched once.
    goals = liked.select(F.col("query").alias("id"), F.col("score").alias("goal")).distinct()
    windows = asked.join(goals, "id").withColumns({"low": F.col("goal") * window[0] / 100, "high": F.col("goal") * window[1] / 100})
    found = best(top.route(windows.where("low <= high")), False, negatives).withColumnRenamed("score", "near")
    return liked.join(found.withColumnRenamed("goal", "score"), ["query", "score"]).select(
        F.col("query").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("score").alias("positive_score"), F.col("near").alias("negative_score"),
    )


def whole_numbers(vector: Column | str, scale: int = 256) -> Column:
    """A vector's components times ``scale``, rounded down, so that scores are exact. Null if not finite."""
    return F.when(finite(vector), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))
