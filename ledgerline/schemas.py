"""Declared schemas of the raw inputs and of the cleaned outputs."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TXN_RAW = StructType([
    StructField("txn_id", StringType()),
    StructField("user_id", LongType()),
    StructField("amount", DoubleType()),
    StructField("currency", StringType()),
    StructField("txn_time", StringType()),
    StructField("ingest_date", DateType()),
    StructField("src_file", StringType()),
    StructField("src_line", LongType()),
])

CLICK_RAW = StructType([
    StructField("user_id", LongType()),
    StructField("session_id", StringType()),
    StructField("page_url", StringType()),
    StructField("click_time", StringType()),
    StructField("device", StringType()),
    StructField("location", StringType()),
    StructField("ingest_date", DateType()),
    StructField("src_file", StringType()),
    StructField("src_line", LongType()),
])

CSV_DROPS = StructType([
    StructField("file_name", StringType()),
    StructField("dataset", StringType()),
    StructField("ingest_date", DateType()),
    StructField("received_at", TimestampType()),
    StructField("content", StringType()),
])

DELIVERIES = StructType([
    StructField("delivery_id", LongType()),
    StructField("dataset", StringType()),
    StructField("file_name", StringType()),
    StructField("ingest_date", DateType()),
    StructField("expected_rows", LongType()),
    StructField("sent_at", TimestampType()),
])

RATE_RESPONSES = StructType([
    StructField("snapshot_id", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("http_status", IntegerType()),
    StructField("body", StringType()),
])

# Cleaned outputs.
CLEAN_TXN_COLUMNS = ["txn_id", "user_id", "amount", "currency", "txn_time", "amount_in_usd", "ingest_date"]
CLEAN_CLICK_COLUMNS = ["user_id", "session_id", "page_url", "click_time", "device", "location", "ingest_date"]

# The declared (documented) schemas of the two datasets, as a sender must deliver them.
DECLARED = {
    "transactions": StructType([
        StructField("txn_id", StringType()),
        StructField("user_id", LongType()),
        StructField("amount", DoubleType()),
        StructField("currency", StringType()),
        StructField("txn_time", TimestampType()),
    ]),
    "clickstream": StructType([
        StructField("user_id", LongType()),
        StructField("session_id", StringType()),
        StructField("page_url", StringType()),
        StructField("click_time", TimestampType()),
        StructField("device", StringType()),
        StructField("location", StringType()),
    ]),
}

RAW_TABLES = {
    "txn_raw": TXN_RAW,
    "click_raw": CLICK_RAW,
    "csv_drops": CSV_DROPS,
    "deliveries": DELIVERIES,
    "rate_responses": RATE_RESPONSES,
}
