"""Read the landed raw tables with their declared schemas.

Each table is a Parquet dataset ``<data_dir>/<name>.parquet``. Reading with the declared schema
fails fast on a type drift instead of silently inferring, and lets Catalyst prune columns and
push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = schemas.RAW_TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def txn_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_raw")


def click_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_raw")


def csv_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_drops")


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "deliveries")


def rate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rate_responses")
