"""Top-k per group without sending a whole group to one task.

Rows are first ranked inside (group, shard) slices, where the shard is a hash of the ordering
tie-breaker, and only the k best of each slice survive; the final ranking runs over at most
``k * shards`` candidates per group. Because the order is total, the global top k of a group is
always among the union of the slice top-k lists, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group_cols: list[str], order: list[Column], k: int, shard_on: list[str],
    shards: int = 32, rank_col: str = "rank",
) -> DataFrame:
    shard = F.pmod(F.xxhash64(*shard_on), F.lit(shards))
    sliced = df.withColumn("_shard", shard)
    w1 = Window.partitionBy(*group_cols, "_shard").orderBy(*order)
    candidates = sliced.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_shard")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(w2).cast("int")).where(F.col(rank_col) <= k)
