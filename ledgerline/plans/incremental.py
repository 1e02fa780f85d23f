"""Incremental loads over the clean store: reloading a day, loading files as they land, and a
current-state table merged by txn_id.

None of these rewrite more than they must: a reload replaces one day's partition, the
file-by-file load and the merge only append.
Every step is idempotent, so a job stopped at any point can simply be run again.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerline import schemas
from ledgerline.functions.timeparse import parse_utc
from ledgerline.operators.clean import nan_to_null
from ledgerline.operators.currency import convert_to_usd
from ledgerline.plans import duck
from ledgerline.plans.etl import converted_transactions, load_transactions
from ledgerline.sources import rates as rate_src
from ledgerline.sources import store, tables
from ledgerline.session import bounded_broadcast, checkpointed, new_work_path, use_utc

log = logging.getLogger("ledgerline.incremental")

# Rows after which a run of the file-by-file load takes no further file.
ROWS_PER_RUN = 50_000_000


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


# --- reload one day -------------------------------------------------------------------------

def reload_ingest_date(spark: SparkSession, data_dir: str, day: dt.date, store_root: str) -> DataFrame:
    """Load ``day`` again over an existing store; only that day's partition is replaced (and
    emptied when the day has no rows any more). Returns the whole store."""
    use_utc(spark)
    rates = rate_src.usable_rates(tables.rate_responses(spark, data_dir))
    load_transactions(tables.txn_raw(spark, data_dir), rates, store_root, day=day)
    return store.stored(spark, store_root, "transactions").select(*schemas.CLEAN_TXN_COLUMNS)


def reload_latest_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store for all days, then reload the newest ingest day over it."""
    use_utc(spark)
    root = new_work_path(spark, "store")
    rates = rate_src.usable_rates(tables.rate_responses(spark, data_dir))
    raw = tables.txn_raw(spark, data_dir)
    load_transactions(raw, rates, root)
    day = raw.agg(F.max("ingest_date")).collect()[0][0]
    if day is None:
        return store.stored(spark, root, "transactions")
    return reload_ingest_date(spark, data_dir, day, root)


# --- files as they land ---------------------------------------------------------------------

def _null_safe_equal(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def landed_files(txn_raw: DataFrame) -> DataFrame:
    """Every landed file with its first and last ingest day and its number of rows."""
    return txn_raw.groupBy("src_file").agg(
        F.min("ingest_date").alias("ingest_date"), F.max("ingest_date").alias("last_date"), F.count(F.lit(1)).alias("n_rows")
    )


def load_new_files(
    txn_raw: DataFrame, rates: DataFrame, store_root: str, max_files: int | None = None,
    max_rows: int | None = None, files: DataFrame | None = None,
) -> int:
    """One run: load the landed files not loaded before, in order of ingest_date, then file name,
    append their new clean rows and record the files as loaded.

    ``max_files`` bounds a run's files; with ``max_rows`` it takes no further file once it has that
    many rows. ``files`` is the result of ``landed_files`` if the caller has it already. Only the
    ingest days of the run's files are read from ``txn_raw`` and from the store.

    Rows equal to rows already stored for the same ingest day are not appended again, so a run
    that stopped after appending but before recording its files repeats nothing when rerun.
    Returns the number of files loaded.
    """
    spark = txn_raw.sparkSession
    data_path = store.dataset_path(store_root, "transactions")
    ledger_path = store.dataset_path(store_root, "_loaded_files")
    pending = landed_files(txn_raw) if files is None else files
    loaded = _read_or_none(spark, ledger_path)
    if loaded is not None:
        pending = pending.join(loaded, _null_safe_equal(pending, loaded, ["src_file"]), "left_anti")
    if max_rows is not None:
        before = Window.orderBy("ingest_date", "src_file").rowsBetween(Window.unboundedPreceding, -1)
        rows_before = F.coalesce(F.sum("n_rows").over(before), F.lit(0))
        pending = pending.withColumn("rows_before", rows_before).where(F.col("rows_before") < max_rows)
    pending = pending.orderBy("ingest_date", "src_file")
    if max_files is not None:
        pending = pending.limit(max_files)
    pending = checkpointed(pending.select("src_file", "ingest_date", "last_date"))
    run = pending.agg(F.count(F.lit(1)).alias("files"), F.min("ingest_date").alias("first"), F.max("last_date").alias("last")).first()
    if run["files"] == 0:
        return 0
    own_days = F.col("ingest_date").isNull() | F.col("ingest_date").between(F.lit(run["first"]), F.lit(run["last"]))
    batch = txn_raw.where(own_days)
    taken = bounded_broadcast(pending.select("src_file"))
    new_rows = converted_transactions(batch.join(taken, _null_safe_equal(batch, taken, ["src_file"]), "left_semi"), rates)
    existing = _read_or_none(spark, data_path)
    if existing is not None:
        existing = existing.where(own_days).select(*schemas.CLEAN_TXN_COLUMNS)
        key = ["txn_id", "user_id", "amount", "currency", "txn_time", "ingest_date"]
        new_rows = new_rows.join(existing, _null_safe_equal(new_rows, existing, key), "left_anti")
    to_append = checkpointed(new_rows)
    to_append.write.mode("append").partitionBy("ingest_date").parquet(data_path)
    pending.select("src_file", "ingest_date").write.mode("append").parquet(ledger_path)
    log.info("loaded %d files", run["files"])
    return run["files"]


def incremental_delivery_load_job(spark: SparkSession, data_dir: str, rows_per_run: int = ROWS_PER_RUN) -> DataFrame:
    """Run the file-by-file load until every landed file is loaded; returns the store."""
    use_utc(spark)
    root = new_work_path(spark, "store")
    rates = rate_src.usable_rates(tables.rate_responses(spark, data_dir))
    raw = tables.txn_raw(spark, data_dir)
    files = checkpointed(landed_files(raw))
    while rates is not None and load_new_files(raw, rates, root, max_rows=rows_per_run, files=files):
        pass
    return store.stored(spark, root, "transactions").select(*schemas.CLEAN_TXN_COLUMNS)


# --- current state keyed by txn_id ----------------------------------------------------------

MERGES = (
    "txn_id string, src_file string, version struct<user_id: bigint, amount: double, currency: string, "
    "txn_time: timestamp, ingest_date: date, src_line: bigint>, n_rows bigint, merge int, complete int"
)


def _versions(deliveries: DataFrame) -> DataFrame:
    """Per txn_id and delivered file: the file's latest usable version and its number of raw rows."""
    ts = parse_utc("txn_time")
    usable = F.col("txn_time").isNull() | ts.isNotNull()
    value = F.struct(
        "user_id", nan_to_null("amount").alias("amount"), "currency", ts.alias("txn_time"), "ingest_date", "src_line",
    )
    return deliveries.groupBy("txn_id", "src_file").agg(
        F.max_by(F.when(usable, value), F.when(usable, F.struct("ingest_date", "src_line"))).alias("version"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def _append(rows: DataFrame, table_path: str, complete: bool) -> None:
    table = _read_or_none(rows.sparkSession, table_path)
    last = 0 if table is None else table.agg(F.max("merge")).first()[0] or 0
    rows = rows.select("txn_id", "src_file", "version", "n_rows", F.lit(last + 1).alias("merge"), F.lit(int(complete)).alias("complete"))
    rows.write.mode("append").partitionBy("merge", "complete").parquet(table_path)


def merge_transactions(deliveries: DataFrame, table_path: str) -> None:
    """Merge deliveries into the current-state table at ``table_path``.

    A merge only appends what its files hold for each transaction, so its cost follows the
    delivery and not the table. A file merged again replaces what it brought before, so merging
    the same deliveries twice changes nothing. A merge that stops before its end leaves no rows.
    """
    _append(_versions(deliveries), table_path, complete=False)


def _merged(spark: SparkSession, table_path: str) -> DataFrame:
    """Per txn_id and file what its last merge brought, read from the last compaction onwards."""
    table = spark.read.schema(MERGES).parquet(table_path)
    start = table.where("complete = 1").agg(F.max("merge")).first()[0] or 0
    last = F.max_by(F.struct("version", "n_rows"), "merge").alias("last")
    return table.where(F.col("merge") >= start).groupBy("txn_id", "src_file").agg(last).select("txn_id", "src_file", "last.*")


def compact_transactions(spark: SparkSession, table_path: str) -> None:
    """Write all merges so far as one, so that readers skip the earlier ones. Run it when the merges
    since the last compaction have grown to a fair share of the table."""
    _append(_merged(spark, table_path), table_path, complete=True)


def current_table(spark: SparkSession, table_path: str, rates: DataFrame) -> DataFrame:
    """The current-state rows: one per txn_id that has a usable version, all in dollars of ``rates``
    however long ago they were merged. The newest version by ingest_date, src_file and src_line wins."""
    order = F.struct("version.ingest_date", "src_file", "version.src_line")
    current = _merged(spark, table_path).groupBy("txn_id").agg(
        F.max_by("version", F.when(F.col("version").isNotNull(), order)).alias("version"), F.sum("n_rows").alias("n_versions")
    ).where(F.col("version").isNotNull())
    return convert_to_usd(current.select("txn_id", "version.*", "n_versions"), rates).select(*schemas.CLEAN_TXN_COLUMNS, "n_versions")


def transactions_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries in two waves (earlier ingest days, then the rest), compact, then merge
    the second wave again to show that repeating a merge changes nothing."""
    use_utc(spark)
    path = store.dataset_path(new_work_path(spark, "store"), "transactions_current")
    raw = tables.txn_raw(spark, data_dir)
    rates = rate_src.latest_rates(tables.rate_responses(spark, data_dir))
    bounds = raw.agg(F.min("ingest_date").alias("lo"), F.max("ingest_date").alias("hi")).collect()[0]
    if bounds["lo"] is None:
        merge_transactions(raw, path)
        return current_table(spark, path, rates)
    cut = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
    first, second = raw.where(F.col("ingest_date") <= F.lit(cut)), raw.where(F.col("ingest_date") > F.lit(cut))
    merge_transactions(first, path)
    merge_transactions(second, path)
    compact_transactions(spark, path)
    merge_transactions(second, path)
    return current_table(spark, path, rates)


# --- store reads ----------------------------------------------------------------------------

def scan_ingest_range_job(spark: SparkSession, data_dir: str,
                          start: dt.date = dt.date(2026, 7, 1), end: dt.date = dt.date(2026, 7, 31)) -> DataFrame:
    """Load the store, then read back only the partitions of the given ingest days."""
    use_utc(spark)
    root = new_work_path(spark, "store")
    rates = rate_src.usable_rates(tables.rate_responses(spark, data_dir))
    load_transactions(tables.txn_raw(spark, data_dir), rates, root)
    return store.read_days(store.stored(spark, root, "transactions"), start, end).select(*schemas.CLEAN_TXN_COLUMNS)


def partition_inventory(spark: SparkSession, store_root: str) -> DataFrame:
    """Rows and event-time range per dataset and ingest day of the stored clean tables."""
    frames = []
    for dataset, time_col in [("transactions", "txn_time"), ("clickstream", "click_time")]:
        df = _read_or_none(spark, store.dataset_path(store_root, dataset))
        if df is None:
            continue
        frames.append(df.groupBy("ingest_date").agg(
            F.count(F.lit(1)).alias("n_rows"), F.min(time_col).alias("min_event"), F.max(time_col).alias("max_event"),
        ).select(F.lit(dataset).alias("dataset"), "ingest_date", "n_rows", "min_event", "max_event"))
    if not frames:
        return spark.createDataFrame(
            [], "dataset string, ingest_date date, n_rows bigint, min_event timestamp, max_event timestamp"
        )
    return frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])


def partition_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both datasets into a fresh store, then inventory it."""
    from ledgerline.plans.etl import load_clickstream

    use_utc(spark)
    root = new_work_path(spark, "store")
    rates = rate_src.usable_rates(tables.rate_responses(spark, data_dir))
    load_transactions(tables.txn_raw(spark, data_dir), rates, root)
    load_clickstream(tables.click_raw(spark, data_dir), root)
    return partition_inventory(spark, root)


# --- DuckDB reference SQL (tests compare the jobs above with these) -------------------------

CLEAN_TRANSACTIONS_SQL = duck.with_ctes(duck.RATES, duck.TXN) + "SELECT * FROM txn_converted"

SCAN_INGEST_RANGE_SQL = CLEAN_TRANSACTIONS_SQL + \
    " WHERE ingest_date BETWEEN DATE '2026-07-01' AND DATE '2026-07-31'"

TRANSACTIONS_UPSERT_SQL = duck.with_ctes(duck.RATES, duck.TXN) + """
SELECT c.txn_id, c.user_id, c.amount, c.currency, c.txn_time, c.amount_in_usd, c.ingest_date,
       (SELECT count(*) FROM txn_raw r WHERE r.txn_id = c.txn_id)::BIGINT AS n_versions
FROM txn_current_usd c
"""

PARTITION_INVENTORY_SQL = duck.with_ctes(duck.RATES, duck.TXN) + f""",
click_parsed AS (SELECT c.*, {duck.parse('c.click_time')} AS ts FROM click_raw c),
click_day_clean AS (
  SELECT DISTINCT user_id, session_id, page_url, ts, device, location, ingest_date
  FROM click_parsed WHERE click_time IS NULL OR ts IS NOT NULL
)
SELECT 'transactions' AS dataset, ingest_date, count(*)::BIGINT AS n_rows, min(txn_time) AS min_event, max(txn_time) AS max_event
FROM txn_converted GROUP BY ingest_date
UNION ALL
SELECT 'clickstream', ingest_date, count(*)::BIGINT, min(ts), max(ts) FROM click_day_clean GROUP BY ingest_date
"""
