"""Graphs built from clicks: people behind several user ids, and page importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.urls import page_path
from ledgerline.operators.graph import connected_components, pagerank
from ledgerline.plans.clicks import cleaned_clicks
from ledgerline.sources import tables
from ledgerline.session import checkpointed, use_utc


def identity_components(click_raw: DataFrame) -> DataFrame:
    """Users linked by sharing a tracker session, grouped into connected components.

    Each session links its users to the session's smallest user id (a star, not all pairs),
    which keeps the edge count linear in the session's distinct users."""
    pairs = click_raw.where(F.col("user_id").isNotNull()).select("session_id", "user_id").distinct()
    root = pairs.groupBy("session_id").agg(F.min("user_id").alias("root"))
    edges = pairs.join(root, "session_id").select(F.col("user_id").alias("src"), F.col("root").alias("dst"))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("component_id"), "component_size"
    )


def identity_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity_components(tables.click_raw(spark, data_dir))


def page_steps(clicks: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """How often each path was followed by which next path within a session, in order of time, then
    path: (path, nxt, n). Every path has at least one row; ``nxt`` may equal it or be null.

    Sessions are cut into time buckets so no task sorts a whole long session: moves inside a
    bucket come from a window over that bucket, and the move across a bucket boundary joins
    each bucket's last click with the next bucket's first click of the same session."""
    c = clicks.where(F.col("click_time").isNotNull()).select(
        "session_id", F.unix_micros("click_time").alias("t"), page_path("page_url").alias("path"),
    ).withColumn("b", F.floor(F.col("t") / F.lit(bucket_seconds * 1_000_000)))
    w = Window.partitionBy("session_id", "b").orderBy("t", "path")
    inner = c.select("path", F.lead("path").over(w).alias("nxt"))
    ends = c.groupBy("session_id", "b").agg(
        F.min(F.struct("t", "path")).alias("first"), F.max(F.struct("t", "path")).alias("last")
    )
    wb = Window.partitionBy("session_id").orderBy("b")
    cross = ends.select(
        F.col("last.path").alias("path"), F.lead("first").over(wb).getField("path").alias("nxt")
    ).where(F.col("nxt").isNotNull())
    return inner.unionByName(cross).groupBy("path", "nxt").agg(F.count(F.lit(1)).alias("n"))


def page_transitions(clicks: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Weighted edges (src, dst, weight) of moves to a different next page within a session."""
    return _moves(page_steps(clicks, bucket_seconds))


def _moves(steps: DataFrame) -> DataFrame:
    return steps.where("path != nxt").select(F.col("path").alias("src"), F.col("nxt").alias("dst"), F.col("n").alias("weight"))


def page_rank_transitions(clicks: DataFrame) -> DataFrame:
    steps = checkpointed(page_steps(clicks))  # the clicks are read once for all nodes and edges
    edges = _moves(steps)
    ranks = pagerank(edges, steps.select(F.col("path").alias("node")))
    out_w = edges.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("out_weight"))
    return ranks.join(out_w, "node", "left").select(
        F.col("node").alias("path"), "rank", F.coalesce("out_weight", F.lit(0)).cast("long").alias("out_weight")
    )


def page_rank_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return page_rank_transitions(cleaned_clicks(spark, data_dir))


# --- DuckDB reference SQL (tests compare the jobs above with these) -------------------------

IDENTITY_COMPONENTS_SQL = """
WITH RECURSIVE pairs AS (SELECT DISTINCT session_id, user_id FROM click_raw WHERE user_id IS NOT NULL),
e AS (SELECT DISTINCT a.user_id AS src, b.user_id AS dst FROM pairs a JOIN pairs b USING (session_id)),
reach(node, label) AS (
  SELECT DISTINCT user_id, user_id FROM pairs
  UNION
  SELECT e.dst, r.label FROM reach r JOIN e ON r.node = e.src
),
comp AS (SELECT node, min(label) AS component_id FROM reach GROUP BY node)
SELECT node AS user_id, component_id, count(*) OVER (PARTITION BY component_id)::BIGINT AS component_size FROM comp
"""
