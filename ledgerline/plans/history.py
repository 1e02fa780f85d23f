"""Transaction history: every version of each transaction with the days it was valid.

A stored day keeps, for each transaction, the rows in which something changed since the row before it
on that day. Loading a day therefore neither reads nor rewrites any other day, days can be loaded in any
order, and a day loaded again replaces only itself. Reading the history drops the rows that changed nothing
since the day before and numbers the rest.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.timeparse import parse_utc
from ledgerline.operators.clean import filter_once, nan_to_null
from ledgerline.plans import duck
from ledgerline.session import new_work_path, use_utc
from ledgerline.sources import store, tables

CHANGES = (
    "txn_id string, value struct<user_id: bigint, amount: double, currency: string, txn_time: timestamp>, "
    "src_file string, src_line bigint, ingest_date date"
)


def _changes(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Rows whose value differs from that of the row before, nulls being equal."""
    before: Column = F.lag("value").over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("changed", ~F.col("value").eqNullSafe(before)).where("changed").drop("changed")


def extend_history(txn_raw: DataFrame, path: str) -> None:
    """Add the ingest days in ``txn_raw`` to the history at ``path``, replacing days that it has already.

    Rows with an unparseable time are left out; a NaN amount counts as null.
    """
    parsed = txn_raw.select(
        "txn_id", "user_id", nan_to_null("amount").alias("amount"), "currency", "txn_time",
        parse_utc("txn_time").alias("instant"), "src_file", "src_line", "ingest_date",
    )
    usable = filter_once(parsed, lambda r: r["txn_time"].isNull() | r["instant"].isNotNull())
    value = F.struct("user_id", "amount", "currency", F.col("instant").alias("txn_time")).alias("value")
    rows = usable.select("txn_id", value, "src_file", "src_line", "ingest_date")
    store.write_days(_changes(rows, ["txn_id", "ingest_date"], ["src_file", "src_line"]), path)


def transaction_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions: (txn_id, version_no, values, valid_from, valid_to, is_current).

    A version starts with the first row in which the user, amount, currency or instant changed and is valid
    until the next one starts; the newest has no ``valid_to``. A version replaced on the day it came has
    ``valid_to`` equal to ``valid_from``.
    """
    try:
        rows = spark.read.schema(CHANGES).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], CHANGES)
    order = ["ingest_date", "src_file", "src_line"]
    in_order = Window.partitionBy("txn_id").orderBy(*order)
    following = F.lead("ingest_date").over(in_order)
    return _changes(rows, ["txn_id"], order).select(
        "txn_id", F.row_number().over(in_order).alias("version_no"), "value.*", F.col("ingest_date").alias("valid_from"),
        following.alias("valid_to"), F.lead(F.lit(True)).over(in_order).isNull().alias("is_current"),
    )


def transaction_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history of the earlier half of the ingest days, extend it by the rest, and read it."""
    use_utc(spark)
    path = store.dataset_path(new_work_path(spark, "store"), "transaction_history")
    raw = tables.txn_raw(spark, data_dir)
    first, last = raw.agg(F.min("ingest_date"), F.max("ingest_date")).first()
    if first is not None:
        cut = F.lit(first + (last - first) / 2)
        extend_history(raw.where(F.col("ingest_date") <= cut), path)
        extend_history(raw.where(F.col("ingest_date") > cut), path)
    return transaction_history(spark, path)


# --- DuckDB reference SQL (tests compare the job above with it) -----------------------------

TRANSACTION_HISTORY_SQL = duck.with_ctes(duck.TXN.split("txn_clean AS")[0].strip().rstrip(",")) + """,
r AS (
  SELECT txn_id, user_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, currency, ts AS txn_time,
         ingest_date, src_file, src_line
  FROM txn_parsed WHERE txn_time IS NULL OR ts IS NOT NULL
),
m AS (
  SELECT *, row_number() OVER w = 1 OR user_id IS DISTINCT FROM lag(user_id) OVER w OR amount IS DISTINCT FROM lag(amount) OVER w
         OR currency IS DISTINCT FROM lag(currency) OVER w OR txn_time IS DISTINCT FROM lag(txn_time) OVER w AS starts
  FROM r WINDOW w AS (PARTITION BY txn_id ORDER BY ingest_date, src_file, src_line)
)
SELECT txn_id, CAST(row_number() OVER w AS INTEGER) AS version_no, user_id, amount, currency, txn_time,
       ingest_date AS valid_from, lead(ingest_date) OVER w AS valid_to, lead(txn_id) OVER w IS NULL AS is_current
FROM m WHERE starts WINDOW w AS (PARTITION BY txn_id ORDER BY ingest_date, src_file, src_line)
"""
