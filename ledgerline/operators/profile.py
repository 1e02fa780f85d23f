"""Profiles of a table: column types, missing values, duplicate rows and counts.

Every measure over the data is one aggregate (partial per task, tiny final merge) and the
per-column results are reshaped with ``unpivot`` rather than one job per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def profile_schema(df: DataFrame, table_name: str) -> DataFrame:
    """table_name, position (1-based), column_name and Spark SQL type name, in stored order."""
    rows = [(table_name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string"
    )


def _is_missing(df: DataFrame, name: str):
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def profile_nulls(df: DataFrame, dataset: str) -> DataFrame:
    """dataset, column_name, null_count (NaN counts in float columns; empty text does not).
    An empty table gives 0 for every column."""
    aggs = [F.count_if(_is_missing(df, c)).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    long = wide.unpivot([], df.columns, "column_name", "null_count")
    return long.select(F.lit(dataset).alias("dataset"), "column_name", F.coalesce("null_count", F.lit(0)).cast("long").alias("null_count"))


def row_counts(df: DataFrame, row_key: list[str] | None = None) -> DataFrame:
    """One row: n_rows and duplicate_count (rows minus distinct rows, nulls and NaN equal).

    When the table promises that rows equal in ``row_key`` are full copies, distinct rows are
    counted on that key alone, which shuffles two columns instead of whole rows.
    """
    n = df.agg(F.count(F.lit(1)).alias("n_rows"))
    cols = row_key or df.columns
    distinct = df.select(*cols).distinct().agg(F.count(F.lit(1)).alias("n_distinct"))
    return n.crossJoin(distinct).select(
        "n_rows", (F.col("n_rows") - F.col("n_distinct")).alias("duplicate_count")
    )
