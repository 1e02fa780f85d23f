"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def landed_stream(spark: SparkSession, landing_glob: str, schema: StructType, files_per_trigger: int = 1) -> DataFrame:
    """A stream of landed Parquet files, oldest first, ``files_per_trigger`` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_glob)
    )


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything that has landed."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {err}")


def null_safe(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Join condition: equal in all ``columns``, where nulls are equal too."""
    return reduce(and_, (left[c].eqNullSafe(right[c]) for c in columns))
