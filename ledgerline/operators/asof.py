"""As-of lookup of the rate snapshot in force at an event's time.

Snapshots become validity intervals [fetched_at, next fetched_at). Each interval is listed under
every UTC day it touches, and events join on their day (clamped to the last snapshot day, so
the open-ended last interval still matches), then keep the one interval containing their time.
This is an equi-join plus a range filter: no nested-loop join, no sort of the event side, and
the interval table (a few rows per day) is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import bounded_broadcast


def snapshot_intervals(snapshots: DataFrame) -> DataFrame:
    """snapshot_id, valid_from, valid_to (null for the newest), day (one row per day touched)."""
    w = Window.orderBy("fetched_at", "snapshot_id")
    iv = snapshots.select(
        "snapshot_id",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(w).alias("valid_to"),
    )
    last_day = snapshots.agg(F.to_date(F.max("fetched_at")).alias("last_day"))
    return iv.crossJoin(last_day).select(
        "snapshot_id", "valid_from", "valid_to", "last_day",
        F.explode(
            F.sequence(F.to_date("valid_from"), F.to_date(F.coalesce("valid_to", "valid_from")))
        ).alias("day"),
    )


def prepared_intervals(snapshots: DataFrame) -> DataFrame:
    """The interval table in join-ready form, marked for broadcast after a size check. Build it
    once and pass it to ``asof_snapshot`` when the same snapshots serve many lookups."""
    return bounded_broadcast(
        snapshot_intervals(snapshots).select(
            F.col("snapshot_id").alias("_sid"), F.col("valid_from").alias("_from"),
            F.col("valid_to").alias("_to"), F.col("day").alias("_iday"), F.col("last_day").alias("_ilast"),
        )
    )


def asof_snapshot(
    events: DataFrame, time_col: str, snapshots: DataFrame | None = None, intervals: DataFrame | None = None,
) -> DataFrame:
    """Adds ``snapshot_id``: the snapshot with the greatest fetched_at at or before the event's
    time (null before the first snapshot or for a null time)."""
    iv = intervals if intervals is not None else prepared_intervals(snapshots)
    last_day = F.broadcast(iv.agg(F.max("_ilast").alias("_last_day")))
    ev = events.crossJoin(last_day).withColumn(
        "_day", F.least(F.to_date(F.col(time_col)), F.col("_last_day"))
    )
    t = F.col(time_col)
    cond = (
        (F.col("_day") == F.col("_iday"))
        & (t >= F.col("_from"))
        & (F.col("_to").isNull() | (t < F.col("_to")))
    )
    joined = ev.join(iv, cond, "left")
    return joined.select(*[F.col(f"`{c}`") for c in events.columns], F.col("_sid").alias("snapshot_id"))


def asof_snapshot_by_day(
    events: DataFrame, day_col: str, snapshots: DataFrame | None = None, intervals: DataFrame | None = None,
) -> DataFrame:
    """Adds ``snapshot_id``: the snapshot with the latest fetched_at on or before the end (UTC)
    of the event's day. Resolved on the distinct days (one row per calendar day), then joined
    back by broadcast."""
    days = events.select(F.col(day_col).alias("_d")).distinct()
    ends = days.withColumn("_end", F.to_timestamp(F.date_add("_d", 1)) - F.expr("INTERVAL 1 MICROSECOND"))
    chosen = asof_snapshot(ends, "_end", snapshots, intervals).select("_d", "snapshot_id")
    lookup = F.broadcast(chosen)
    return events.join(lookup, F.col(day_col) == F.col("_d"), "left").drop("_d")
