"""Gap-based sessionisation that stays balanced when one user makes a large share of clicks.

A plain ``Window.partitionBy(user)`` would sort all of a heavy user's clicks in one task. Here
the clicks are first cut into segments inside (user, time bucket) slices, so each task sorts
one user-hour at most; the segments (a few per user-hour) are then chained per user with a
second, much smaller window. A new visit starts when the gap to the previous click is over the
limit; a gap of exactly the limit stays in the visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(
    clicks: DataFrame, user: str = "user_id", time: str = "click_time",
    gap_seconds: int = 1800, bucket_seconds: int = 3600,
) -> DataFrame:
    """One row per user and visit: session_no (1.. in time order), session_start,
    session_end and n_clicks. Rows with a null user or time are ignored."""
    gap = gap_seconds * 1_000_000
    c = clicks.where(F.col(user).isNotNull() & F.col(time).isNotNull()).select(
        F.col(user).alias("_u"), F.unix_micros(F.col(time)).alias("_t")
    )
    c = c.withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_seconds * 1_000_000)))
    w = Window.partitionBy("_u", "_b").orderBy("_t")
    prev = F.lag("_t").over(w)
    c = c.withColumn("_new", F.when(prev.isNull() | (F.col("_t") - prev > gap), 1).otherwise(0))
    c = c.withColumn("_seg", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    segs = c.groupBy("_u", "_b", "_seg").agg(
        F.min("_t").alias("_s"), F.max("_t").alias("_e"), F.count(F.lit(1)).alias("_n")
    )
    w2 = Window.partitionBy("_u").orderBy("_s", "_e")
    prev_end = F.lag("_e").over(w2)
    segs = segs.withColumn("_new", F.when(prev_end.isNull() | (F.col("_s") - prev_end > gap), 1).otherwise(0))
    segs = segs.withColumn("_sess", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    return segs.groupBy("_u", "_sess").agg(
        F.min("_s").alias("_s"), F.max("_e").alias("_e"), F.sum("_n").alias("_n")
    ).select(
        F.col("_u").alias(user),
        F.col("_sess").cast("int").alias("session_no"),
        F.timestamp_micros("_s").alias("session_start"),
        F.timestamp_micros("_e").alias("session_end"),
        F.col("_n").cast("long").alias("n_clicks"),
    )


def running_total(
    df: DataFrame, key: str, order: list[str], value: str, out: str,
    bucket: F.Column, bucket_name: str = "_bucket",
) -> DataFrame:
    """Cumulative sum of ``value`` (null as 0) per ``key`` in ``order``.

    Two-level prefix sum: totals per (key, bucket) are prefixed by a small per-key window, and
    each row adds its running sum inside its own (key, bucket) slice. ``bucket`` must be
    monotone in ``order`` (for example the month of the ordering time).
    """
    v = F.coalesce(F.col(value), F.lit(0.0))
    d = df.withColumn(bucket_name, bucket)
    totals = d.groupBy(key, bucket_name).agg(F.sum(v).alias("_bt"))
    wk = Window.partitionBy(key).orderBy(bucket_name).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, bucket_name, F.coalesce(F.sum("_bt").over(wk), F.lit(0.0)).alias("_off"))
    wb = Window.partitionBy(key, bucket_name).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = d.withColumn("_in", F.sum(v).over(wb))
    return inner.join(offsets, [key, bucket_name]).withColumn(out, F.col("_off") + F.col("_in")).drop(
        "_off", "_in", bucket_name
    )
