"""Click streams: deduplicating ingest into the click store, ten-minute page counts and
gap-based visit windows over that store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.timeparse import parse_utc
from ledgerline.functions.urls import page_path
from ledgerline.operators.clean import CLICK_VERSION, usable_clicks
from ledgerline.session import bounded_broadcast, checkpointed
from ledgerline.streaming.batches import commit_stream, publish, published
from ledgerline.streaming.common import landed_stream, null_safe, run_until_caught_up

CLICK_STORE_SCHEMA = "user_id bigint, session_id string, page_url string, click_time timestamp, " \
                     "device string, location string, ingest_date date"


def new_clicks(batch: DataFrame, root: str) -> DataFrame:
    """A landed batch's clicks that the store under ``root`` does not hold yet, each once, with its earliest ingest_date.

    Copies share the click's time, so only stored clicks since the batch's first one are read.
    """
    clicks = checkpointed(usable_clicks(batch).groupBy(*CLICK_VERSION).agg(F.min("ingest_date").alias("ingest_date")))
    first = clicks.agg(F.min("click_time").alias("first")).select(F.unix_micros("first")).first()[0]
    earlier = stored_clicks(batch.sparkSession, root)
    since = F.lit(False) if first is None else F.col("click_time") >= F.timestamp_micros(F.lit(first))
    earlier = earlier.where(F.col("click_time").isNull() | since).select(*CLICK_VERSION)
    return clicks.join(earlier, null_safe(clicks, earlier, CLICK_VERSION), "left_anti")


def ingest_clicks(
    spark: SparkSession, landing_glob: str, root: str, quarantine_path: str, checkpoint_root: str,
    audit: Callable[[int], None] | None = None, files_per_trigger: int = 1,
) -> None:
    """Stream landed click rows into the click store under ``root``, partitioned by ingest_date.

    Copies are dropped across days, however late they come, by comparing each batch with the store; rows
    with unparseable times go to the quarantine sink. A click gets the earliest ingest_date of the batch
    that brings it first, so a batch may carry several landing days. A restart from the same checkpoint
    neither loses nor repeats rows, wherever the stream stopped. ``audit`` may stop a batch before it
    becomes visible (see ``batches.publish``).
    """
    # Copies are found in landing order, batch by batch; bad rows need no order.
    raw, unordered = (landed_stream(spark, landing_glob, schemas.CLICK_RAW, files) for files in (files_per_trigger, 1000))
    parsed = unordered.withColumn("parsed_time", parse_utc("click_time"))
    bad = parsed.where(F.col("click_time").isNotNull() & F.col("parsed_time").isNull()).select(
        "src_file", "src_line", "ingest_date", F.col("click_time").alias("raw_time"),
        F.lit("unparseable_time").alias("reason"),
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        publish(batch.sparkSession, root, batch_id, {"clickstream": (new_clicks(batch, root), ["ingest_date"])}, audit)

    q1 = (bad.writeStream.format("parquet").option("path", quarantine_path)
          .option("checkpointLocation", f"{checkpoint_root}/click_quarantine")
          .trigger(availableNow=True).start())
    q2 = (raw.writeStream.foreachBatch(store).option("checkpointLocation", f"{checkpoint_root}/click_store")
          .trigger(availableNow=True).start())
    run_until_caught_up(q1)
    run_until_caught_up(q2)


def stored_clicks(spark: SparkSession, root: str, commits: DataFrame | None = None) -> DataFrame:
    """The click store, or what the given commits added to it."""
    return published(spark, root, "clickstream", CLICK_STORE_SCHEMA, commits).select(*schemas.CLEAN_CLICK_COLUMNS)


def _follow(spark: SparkSession, store_root: str, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Hand the clicks of newly committed store batches to ``handle``, each batch once."""
    def run(commits: DataFrame, batch_id: int) -> None:
        handle(stored_clicks(commits.sparkSession, store_root, commits), batch_id)

    run_until_caught_up(commit_stream(spark, store_root).writeStream.foreachBatch(run)
                        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def page_counts_tumbling(
    spark: SparkSession, store_root: str, out_root: str, checkpoint_root: str, window: str = "10 minutes",
) -> DataFrame:
    """Page views per path in tumbling event-time windows, kept up to date from the click store.

    Each batch adds the counts of its own clicks, so late clicks count however late they are,
    no window state is held and a window's rows are as few as the batches that had clicks in it."""
    def count(clicks: DataFrame, batch_id: int) -> None:
        counts = clicks.where(F.col("click_time").isNotNull()).groupBy(
            F.window("click_time", window).start.alias("window_start"), page_path("page_url").alias("path")
        ).agg(F.count(F.lit(1)).alias("n_views"))
        publish(spark, out_root, batch_id, {"page_counts": (counts, [])})

    _follow(spark, store_root, f"{checkpoint_root}/page_counts", count)
    counts = published(spark, out_root, "page_counts", "window_start timestamp, path string, n_views bigint")
    return counts.groupBy("window_start", "path").agg(F.sum("n_views").alias("n_views"))


def _segments(clicks: DataFrame, gap_us: int, bucket_us: int = 3_600_000_000) -> DataFrame:
    """(user_id, s, e, n) runs of clicks with gaps <= gap inside (user, hour) slices."""
    c = clicks.select("user_id", F.unix_micros("click_time").alias("t")).withColumn(
        "b", F.floor(F.col("t") / F.lit(bucket_us))
    )
    w = Window.partitionBy("user_id", "b").orderBy("t")
    prev = F.lag("t").over(w)
    c = c.withColumn("nw", F.when(prev.isNull() | (F.col("t") - prev > gap_us), 1).otherwise(0))
    c = c.withColumn("seg", F.sum("nw").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return c.groupBy("user_id", "b", "seg").agg(
        F.min("t").alias("s"), F.max("t").alias("e"), F.count(F.lit(1)).alias("n")
    ).select("user_id", "s", "e", "n")


def _chain(segs: DataFrame, gap_us: int) -> DataFrame:
    """Merge (user_id, s, e, n) segments whose gap is <= gap into sessions."""
    w = Window.partitionBy("user_id").orderBy("s", "e")
    run_end = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    segs = segs.withColumn("nw", F.when(run_end.isNull() | (F.col("s") - run_end > gap_us), 1).otherwise(0))
    segs = segs.withColumn("k", F.sum("nw").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return segs.groupBy("user_id", "k").agg(
        F.min("s").alias("s"), F.max("e").alias("e"), F.sum("n").alias("n")
    ).drop("k")


VISIT = "user_id bigint, window_start timestamp, window_end timestamp, n_clicks bigint, end_date date"


def visits(spark: SparkSession, root: str) -> DataFrame:
    """The visit table: for each day on which visits end, what the last committed batch wrote for it."""
    days = published(spark, root, "written_days", "end_date date, batch_id bigint")
    latest = days.groupBy("end_date").agg(F.max_by("attempt", "batch_id").alias("attempt"))
    rows = published(spark, root, "visits", VISIT)
    return rows.join(bounded_broadcast(latest), ["end_date", "attempt"]).drop("attempt")


def merge_session_batch(clicks: DataFrame, batch_id: int, root: str, gap_seconds: int, audit: Callable[[int], None] | None = None) -> None:
    """Fold one batch of clicks into the visit table under ``root``.

    Only visits that can touch the new clicks are written again: visits are partitioned by the
    UTC date of their last click, and those from the earliest new click minus the gap onward are
    chained anew with the new clicks' segments. All days written, also those left without visits,
    switch to their new version together, when the batch is committed.
    """
    spark = clicks.sparkSession
    gap_us = gap_seconds * 1_000_000
    clicks = clicks.where(F.col("user_id").isNotNull() & F.col("click_time").isNotNull())
    lo = clicks.agg(F.min(F.unix_micros("click_time")).alias("lo")).collect()[0]["lo"]
    if lo is None:
        return
    old = visits(spark, root).where(F.col("end_date") >= F.to_date(F.timestamp_micros(F.lit(lo - gap_us))))
    old_segments = old.select(
        "user_id", F.unix_micros("window_start").alias("s"), (F.unix_micros("window_end") - F.lit(gap_us)).alias("e"),
        F.col("n_clicks").alias("n"),
    )
    merged = checkpointed(_chain(old_segments.unionByName(_segments(clicks, gap_us)), gap_us).select(
        "user_id", F.timestamp_micros("s").alias("window_start"),
        F.timestamp_micros(F.col("e") + F.lit(gap_us)).alias("window_end"),
        F.col("n").cast("long").alias("n_clicks"), F.to_date(F.timestamp_micros("e")).alias("end_date"),
    ))
    days = merged.select("end_date").unionByName(old.select("end_date")).distinct()
    days = days.withColumn("batch_id", F.lit(batch_id).cast("long")).coalesce(1)
    publish(spark, root, batch_id, {"visits": (merged, ["end_date"]), "written_days": (days, [])}, audit)


def session_windows(
    spark: SparkSession, store_root: str, out_root: str, checkpoint_root: str, gap_seconds: int = 1800,
) -> DataFrame:
    """Per-user visit windows (a click at most ``gap`` after the previous one stays in the
    visit; window_end is the last click plus the gap), kept up to date from the click store."""
    _follow(spark, store_root, f"{checkpoint_root}/sessions", lambda c, i: merge_session_batch(c, i, out_root, gap_seconds))
    return visits(spark, out_root).select("user_id", "window_start", "window_end", "n_clicks")
