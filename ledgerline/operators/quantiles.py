"""Exact nearest-rank percentiles per group without collecting a group into one task.

Values are range-partitioned and sorted on (group, value), so even a group holding a third of
all rows is spread over many sorted partitions. Each (partition, group) block learns its row
offset from a prefix sum over the block counts (one row per block), every row gets its exact
rank inside its group, and the target ranks ``ceil(q * n)`` are picked with an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import bounded_broadcast, checkpointed


def exact_percentiles(df: DataFrame, group: str, value: str, qs: dict[str, float]) -> DataFrame:
    """One row per group: n_<value count> as ``n`` and one column per name in ``qs`` holding the
    smallest value v with at least ceil(q * n) values <= v."""
    v = df.where(F.col(value).isNotNull()).select(F.col(group).alias("_g"), F.col(value).alias("_v"))
    n_parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = v.repartitionByRange(n_parts, "_g", "_v").sortWithinPartitions("_g", "_v")
    ordered = checkpointed(
        ordered.withColumn("_p", F.spark_partition_id()).withColumn("_m", F.monotonically_increasing_id())
    )
    blocks = ordered.groupBy("_p", "_g").agg(F.count(F.lit(1)).alias("_c"), F.min("_m").alias("_m0"))
    w = Window.partitionBy("_g").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_off", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    counts = blocks.groupBy("_g").agg(F.sum("_c").alias("n"))
    b = bounded_broadcast(blocks.select(F.col("_p").alias("_bp"), F.col("_g").alias("_bg"), "_off", "_m0"))
    ranked = ordered.join(b, (ordered["_p"] == b["_bp"]) & ordered["_g"].eqNullSafe(b["_bg"])).select(
        "_g", "_v", (F.col("_off") + (F.col("_m") - F.col("_m0")) + 1).alias("_rank")
    )
    targets = counts.select(
        F.col("_g").alias("_tg"), "n",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("q"), F.greatest(F.ceil(F.col("n") * F.lit(q)), F.lit(1)).alias("r"))
            for name, q in qs.items()
        ])).alias("t"),
    ).select("_tg", "n", "t.q", "t.r")
    t = bounded_broadcast(targets)
    picks = ranked.join(t, ranked["_g"].eqNullSafe(t["_tg"]) & (ranked["_rank"] == t["r"]))
    wide = picks.groupBy("_tg", "n").pivot("q", list(qs)).agg(F.first("_v"))
    return wide.withColumnRenamed("_tg", group)
