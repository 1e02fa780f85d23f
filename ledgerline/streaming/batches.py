"""What a stream's batches store, made visible batch by batch in one step.

A batch writes all its datasets under an attempt of its own and is then committed by one small file
that names the attempt. Readers follow the commits, so they see all of a batch or nothing. A batch that
stops before its commit runs again as a new attempt when the stream restarts; one that was committed but
not yet noted in the stream's checkpoint is recognised and left alone. Nothing is ever overwritten, so a
reader that started before a commit is not disturbed either.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import bounded_broadcast

COMMIT = "batch_id bigint, attempt string"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """Rows stored at ``path``; None if nothing was stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def publish(
    spark: SparkSession, root: str, batch_id: int, outputs: dict[str, tuple[DataFrame, list[str]]],
    audit: Callable[[int], None] | None = None,
) -> None:
    """Store a batch's ``outputs`` (dataset name to rows and partition columns) and make them visible.

    ``audit`` is called with the batch's number once everything is written. If it raises, the batch
    stays invisible and the stream stops.
    """
    committed = _stored(spark, f"{root}/commits/{batch_id}", COMMIT)
    if committed is not None and not committed.isEmpty():
        return
    attempt = f"{batch_id}-{uuid.uuid4().hex[:12]}"
    for name, (rows, partitions) in outputs.items():
        if partitions:  # a partition's rows meet in few tasks: else each task writes a small file into every partition
            rows = rows.hint("rebalance", *partitions)
        rows.write.partitionBy(*partitions).parquet(f"{root}/{name}/attempt={attempt}")
    if audit is not None:
        audit(batch_id)
    commit = spark.range(batch_id, batch_id + 1, numPartitions=1).select(F.col("id").alias("batch_id"), F.lit(attempt).alias("attempt"))
    commit.write.mode("append").parquet(f"{root}/commits/{batch_id}")


def published(spark: SparkSession, root: str, name: str, schema: str, commits: DataFrame | None = None) -> DataFrame:
    """Rows of one dataset from all committed batches, or from those in ``commits``, with their ``attempt``."""
    commits = _stored(spark, f"{root}/commits/*", COMMIT) if commits is None else commits
    rows = _stored(spark, f"{root}/{name}", f"{schema}, attempt string")
    if commits is None or rows is None:
        return spark.createDataFrame([], f"{schema}, attempt string")
    return rows.join(bounded_broadcast(commits.select("attempt")), "attempt", "left_semi")


def commit_stream(spark: SparkSession, root: str) -> DataFrame:
    """The commits as a stream, for jobs that follow another stream's batches."""
    return spark.readStream.schema(COMMIT).parquet(f"{root}/commits/*")
