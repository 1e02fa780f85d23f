"""Session helpers: time zone, shared work folders and bounded broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows a lookup table may hold before it is joined by shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 200_000

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_utc(spark: SparkSession) -> None:
    """Dates of instants are UTC dates in every job, and stored instants are plain
    microsecond timestamps any Parquet reader understands."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir (or the context's checkpoint dir)."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir to a location every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/ledgerline/{name}-{uuid.uuid4().hex[:12]}"


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a lookup table for broadcast only after checking it is small.

    The count runs on the (already small) lookup side only. Above the limit the table is
    returned unmarked, so the join falls back to a shuffle join and AQE decides.
    """
    n = df.count()
    return F.broadcast(df) if n <= limit else df


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage by writing to the shared checkpoint folder (survives executor loss).

    What was shuffled for it is removed at once, not when the driver happens to collect its garbage.
    """
    spark = df.sparkSession
    shared_dir(spark)
    before = spark.conf.get(_REMOVE_SHUFFLES, "false")
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df = df.select("*")  # a frame follows the setting with which it was made
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)
    return df.checkpoint(eager=True)
