"""The loads: clean the landed feeds, convert to US dollars and store by ingest date.

Each load is one Spark plan per dataset: scan (pruned, filtered by day when a day is given),
parse times, drop quarantined rows, deduplicate (one hash shuffle on the row key, pre-aggregated
per task), convert currency by broadcast lookup, and write with dynamic partition overwrite.
Stage counts come from ``DataFrame.observe`` on that same plan, so the run log costs no extra
pass over the data. Every load appends them to the store's load log, also one that fails.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.timeparse import parse_utc
from ledgerline.operators.clean import (
    clean_clicks, clean_transactions, quarantined, usable_clicks, usable_transactions,
)
from ledgerline.operators.currency import convert_to_usd
from ledgerline.plans import duck
from ledgerline.sources import rates as rate_src
from ledgerline.sources import store, tables
from ledgerline.session import new_work_path, use_utc

log = logging.getLogger("ledgerline.etl")

STAGES = ["read", "quarantined", "deduplicated", "written"]
RUN_LOG_SCHEMA = "dataset string, stage string, status string, n_rows bigint"
LOAD_LOG_SCHEMA = RUN_LOG_SCHEMA + ", ingest_date date, started_at timestamp, message string"


@dataclass
class LoadResult:
    dataset: str
    path: str
    counts: dict = field(default_factory=dict)
    status: str = "ok"
    message: str = ""

    def rows(self):
        out = []
        for stage in STAGES:
            status = self.status if stage == "written" or stage not in self.counts else "ok"
            out.append((self.dataset, stage, status, int(self.counts.get(stage, 0))))
        return out


def _observed(obs: Observation, key: str) -> int:
    try:
        value = obs.get.get(key)
    except Py4JJavaError:  # a plan found to be empty reports a row without columns, which has no Python form
        return 0
    return int(value or 0)


@contextmanager
def _recorded(spark: SparkSession, result: LoadResult, store_root: str, day: dt.date | None) -> Iterator[None]:
    """Append the load's stage counts to the load log when it ends; an error is recorded and raised again."""
    started = dt.datetime.now(dt.timezone.utc)
    try:
        yield
    except Exception as e:
        result.status, result.message = "failed", f"{type(e).__name__}: {e}"
        log.error("%s not loaded: %s", result.dataset, result.message)
        raise
    finally:
        rows = [(*row, day, started, result.message) for row in result.rows()]
        spark.createDataFrame(rows, LOAD_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            store.dataset_path(store_root, "load_log")
        )


def load_log(spark: SparkSession, store_root: str) -> DataFrame:
    """Stage counts of every load into the store, one row per load and stage.

    ``ingest_date`` is null for a load of all days. A stage that a failed load did not reach has status
    ``failed`` and 0 rows; ``message`` holds the error.
    """
    return store.read_or_empty(spark, store.dataset_path(store_root, "load_log"), LOAD_LOG_SCHEMA)


def converted_transactions(txn_raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Cleaned transactions with amount_in_usd, in the stored column order."""
    return convert_to_usd(clean_transactions(txn_raw), rates).select(*schemas.CLEAN_TXN_COLUMNS)


def cleaned_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the transactions load stores, as a lazy plan over the raw tables (converted with
    the latest accepted snapshot)."""
    use_utc(spark)
    raw = tables.txn_raw(spark, data_dir)
    rates = rate_src.latest_rates(tables.rate_responses(spark, data_dir))
    return converted_transactions(raw, rates)


def cleaned_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the clickstream load stores, as a lazy plan."""
    use_utc(spark)
    return clean_clicks(tables.click_raw(spark, data_dir), per_ingest_date=True).select(
        *schemas.CLEAN_CLICK_COLUMNS
    )


def _day_filter(df: DataFrame, day: dt.date | None) -> DataFrame:
    return df if day is None else df.where(F.col("ingest_date") == F.lit(day))


def _empty_quarantine(raw: DataFrame, dataset: str, time_column: str, store_root: str, day: dt.date) -> None:
    """Rows that an earlier load of the day set aside must not outlive their correction."""
    aside = quarantined(raw, dataset, time_column).drop("dataset")
    if aside.isEmpty():
        store.empty_days(aside, store.dataset_path(store_root, f"quarantine/{dataset}"), [day])


def load_transactions(
    txn_raw: DataFrame, rates: DataFrame | None, store_root: str, day: dt.date | None = None,
) -> LoadResult:
    """Load transactions (all days, or one ``day``) into ``<store_root>/transactions``.

    Rows with unparseable times go to ``<store_root>/quarantine/transactions`` with the raw text.
    ``rates`` is the snapshot's rate table; None means no usable snapshot, so nothing is written
    and the load is reported as failed.
    """
    result = LoadResult("transactions", store.dataset_path(store_root, "transactions"))
    with _recorded(txn_raw.sparkSession, result, store_root, day):
        _store_transactions(result, txn_raw, rates, store_root, day)
    return result


def _store_transactions(
    result: LoadResult, txn_raw: DataFrame, rates: DataFrame | None, store_root: str, day: dt.date | None,
) -> None:
    raw = _day_filter(txn_raw, day)
    bad = F.col("txn_time").isNotNull() & parse_utc("txn_time").isNull()
    read_obs, dedup_obs, written_obs = Observation("read"), Observation("dedup"), Observation("written")
    raw_o = raw.observe(read_obs, F.count(F.lit(1)).alias("n"), F.count_if(bad).alias("q"))
    keys = ["txn_id", "user_id", "amount", "currency", "txn_time", "ingest_date"]
    cleaned = store.dedupe_by_day(usable_transactions(raw_o), keys, "ingest_date", raw.select("ingest_date"))
    cleaned = cleaned.observe(dedup_obs, F.count(F.lit(1)).alias("n"))
    if rates is None:
        # Validate before writing: count the stages but store nothing.
        row = cleaned.agg(F.count(F.lit(1)).alias("n")).collect()[0]
        result.counts = {"read": _observed(read_obs, "n"), "quarantined": _observed(read_obs, "q"),
                         "deduplicated": int(row["n"]), "written": 0}
        result.status, result.message = "failed", "no accepted rate snapshot"
        log.warning("transactions not loaded: %s", result.message)
        return
    out = convert_to_usd(cleaned, rates).select(*schemas.CLEAN_TXN_COLUMNS)
    out = out.observe(written_obs, F.count(F.lit(1)).alias("n"))
    store.write_days(out, result.path)
    store.write_days(
        quarantined(raw, "transactions", "txn_time").drop("dataset"),
        store.dataset_path(store_root, "quarantine/transactions"),
    )
    result.counts = {
        "read": _observed(read_obs, "n"), "quarantined": _observed(read_obs, "q"),
        "deduplicated": _observed(dedup_obs, "n"), "written": _observed(written_obs, "n"),
    }
    if day is not None and result.counts["written"] == 0 and usable_transactions(raw).isEmpty():
        store.empty_days(out, result.path, [day])
    if day is not None:
        _empty_quarantine(raw, "transactions", "txn_time", store_root, day)
    log.info("transactions loaded: %s", result.counts)


def load_clickstream(click_raw: DataFrame, store_root: str, day: dt.date | None = None) -> LoadResult:
    """Load clicks (all days, or one ``day``) into ``<store_root>/clickstream``."""
    result = LoadResult("clickstream", store.dataset_path(store_root, "clickstream"))
    with _recorded(click_raw.sparkSession, result, store_root, day):
        _store_clickstream(result, click_raw, store_root, day)
    return result


def _store_clickstream(result: LoadResult, click_raw: DataFrame, store_root: str, day: dt.date | None) -> None:
    raw = _day_filter(click_raw, day)
    bad = F.col("click_time").isNotNull() & parse_utc("click_time").isNull()
    read_obs, dedup_obs = Observation("read"), Observation("dedup")
    raw_o = raw.observe(read_obs, F.count(F.lit(1)).alias("n"), F.count_if(bad).alias("q"))
    out = store.dedupe_by_day(
        usable_clicks(raw_o), schemas.CLEAN_CLICK_COLUMNS, "ingest_date", raw.select("ingest_date")
    ).select(*schemas.CLEAN_CLICK_COLUMNS)
    out = out.observe(dedup_obs, F.count(F.lit(1)).alias("n"))
    store.write_days(out, result.path)
    store.write_days(
        quarantined(raw, "clickstream", "click_time").drop("dataset"),
        store.dataset_path(store_root, "quarantine/clickstream"),
    )
    n = _observed(dedup_obs, "n")
    result.counts = {"read": _observed(read_obs, "n"), "quarantined": _observed(read_obs, "q"),
                     "deduplicated": n, "written": n}
    if day is not None and n == 0 and usable_clicks(raw).isEmpty():
        store.empty_days(out, result.path, [day])
    if day is not None:
        _empty_quarantine(raw, "clickstream", "click_time", store_root, day)
    log.info("clickstream loaded: %s", result.counts)


def snapshot_rates(responses: DataFrame, snapshot_id: str | None) -> DataFrame | None:
    """Rates of one snapshot if it exists and is accepted, else None (checked before any write)."""
    if snapshot_id is None:
        return None
    rows = rate_src.accepted_rates(responses).where(F.col("snapshot_id") == snapshot_id)
    if rows.limit(1).count() == 0:
        return None
    return rows.select("currency", "rate")


def daily_etl_run(
    spark: SparkSession, data_dir: str, day: dt.date, snapshot_id: str | None, store_root: str,
) -> DataFrame:
    """Load one ingest day of both datasets, gated on the chosen snapshot; returns the run log."""
    use_utc(spark)
    responses = tables.rate_responses(spark, data_dir)
    rates = snapshot_rates(responses, snapshot_id)
    txn = load_transactions(tables.txn_raw(spark, data_dir), rates, store_root, day)
    clicks = load_clickstream(tables.click_raw(spark, data_dir), store_root, day)
    return spark.createDataFrame(txn.rows() + clicks.rows(), RUN_LOG_SCHEMA)


def latest_ingest_date(spark: SparkSession, data_dir: str) -> dt.date | None:
    """The newest ingest day present in both feeds, else in either (aggregates over the date
    column only, one row per day)."""
    t = tables.txn_raw(spark, data_dir).select("ingest_date").distinct()
    c = tables.click_raw(spark, data_dir).select("ingest_date").distinct()
    row = t.join(c, "ingest_date").agg(F.max("ingest_date").alias("d")).collect()[0]
    if row["d"] is None:
        row = t.unionByName(c).agg(F.max("ingest_date").alias("d")).collect()[0]
    return row["d"]


def snapshot_for_day(responses: DataFrame, day: dt.date) -> str | None:
    """The accepted snapshot with the latest fetched_at on or before the end (UTC) of ``day``."""
    # A date, unlike a datetime, doesn't depend on the time zone of the machine that submits the job.
    end = F.lit(day + dt.timedelta(days=1)).cast("timestamp")
    snaps = rate_src.accepted_snapshots(responses).where(F.col("fetched_at") < end)
    row = snaps.agg(F.max_by("snapshot_id", F.struct("fetched_at", "snapshot_id")).alias("s")).collect()[0]
    return row["s"]


def run_daily_latest(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """The daily run for the newest ingest day present in both feeds, with the accepted snapshot
    in force at the end of that day."""
    use_utc(spark)
    root = store_root or new_work_path(spark, "store")
    day = latest_ingest_date(spark, data_dir)
    if day is None:
        return spark.createDataFrame([], RUN_LOG_SCHEMA)
    snapshot = snapshot_for_day(tables.rate_responses(spark, data_dir), day)
    return daily_etl_run(spark, data_dir, day, snapshot, root)


def transactions_etl(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Load every landed transaction row; returns the stored table."""
    use_utc(spark)
    root = store_root or new_work_path(spark, "store")
    rates = rate_src.usable_rates(tables.rate_responses(spark, data_dir))
    load_transactions(tables.txn_raw(spark, data_dir), rates, root)
    return store.stored(spark, root, "transactions").select(*schemas.CLEAN_TXN_COLUMNS)


def clickstream_etl(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Load every landed click row; returns the stored table."""
    use_utc(spark)
    root = store_root or new_work_path(spark, "store")
    load_clickstream(tables.click_raw(spark, data_dir), root)
    return store.stored(spark, root, "clickstream").select(*schemas.CLEAN_CLICK_COLUMNS)


# --- DuckDB reference SQL (tests compare the jobs above with these) -------------------------

CLICKSTREAM_ETL_SQL = f"""
WITH click_parsed AS (SELECT c.*, {duck.parse('c.click_time')} AS ts FROM click_raw c)
SELECT DISTINCT user_id, session_id, page_url, ts AS click_time, device, location, ingest_date
FROM click_parsed WHERE click_time IS NULL OR ts IS NOT NULL
"""


DAILY_ETL_RUN_SQL = duck.with_ctes(duck.RATES) + f""",
d AS (SELECT max(ingest_date) AS day FROM (SELECT ingest_date FROM txn_raw INTERSECT SELECT ingest_date FROM click_raw)),
snap AS (
  SELECT max(fetched_at) AS f FROM accepted_snaps
  WHERE make_timestamp(epoch_us(fetched_at)) < CAST((SELECT day FROM d) + INTERVAL 1 DAY AS TIMESTAMP)
),
tx AS (SELECT t.*, {duck.parse('t.txn_time')} AS ts FROM txn_raw t WHERE ingest_date = (SELECT day FROM d)),
cl AS (SELECT c.*, {duck.parse('c.click_time')} AS ts FROM click_raw c WHERE ingest_date = (SELECT day FROM d)),
tx_n AS (
  SELECT count(*) AS n_read, count(*) FILTER (WHERE txn_time IS NOT NULL AND ts IS NULL) AS n_q,
         (SELECT count(*) FROM (SELECT DISTINCT txn_id, user_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END,
                 currency, ts FROM tx WHERE txn_time IS NULL OR ts IS NOT NULL)) AS n_d
  FROM tx
),
cl_n AS (
  SELECT count(*) AS n_read, count(*) FILTER (WHERE click_time IS NOT NULL AND ts IS NULL) AS n_q,
         (SELECT count(*) FROM (SELECT DISTINCT user_id, session_id, page_url, ts, device, location
                 FROM cl WHERE click_time IS NULL OR ts IS NOT NULL)) AS n_d
  FROM cl
),
ok AS (SELECT (SELECT f FROM snap) IS NOT NULL AS has_snap)
SELECT 'transactions' AS dataset, 'read' AS stage, 'ok' AS status, n_read::BIGINT AS n_rows FROM tx_n
UNION ALL SELECT 'transactions', 'quarantined', 'ok', n_q::BIGINT FROM tx_n
UNION ALL SELECT 'transactions', 'deduplicated', 'ok', n_d::BIGINT FROM tx_n
UNION ALL SELECT 'transactions', 'written', CASE WHEN has_snap THEN 'ok' ELSE 'failed' END,
                 (CASE WHEN has_snap THEN n_d ELSE 0 END)::BIGINT FROM tx_n, ok
UNION ALL SELECT 'clickstream', 'read', 'ok', n_read::BIGINT FROM cl_n
UNION ALL SELECT 'clickstream', 'quarantined', 'ok', n_q::BIGINT FROM cl_n
UNION ALL SELECT 'clickstream', 'deduplicated', 'ok', n_d::BIGINT FROM cl_n
UNION ALL SELECT 'clickstream', 'written', 'ok', n_d::BIGINT FROM cl_n
"""

RUN_LOG_SQL = duck.with_ctes(duck.RATES) + f""",
days AS (SELECT DISTINCT ingest_date FROM (SELECT ingest_date FROM txn_raw UNION SELECT ingest_date FROM click_raw)),
tx AS (SELECT t.*, {duck.parse('t.txn_time')} AS ts FROM txn_raw t),
cl AS (SELECT c.*, {duck.parse('c.click_time')} AS ts FROM click_raw c),
tx_r AS (SELECT ingest_date, count(*) AS n_read, count(*) FILTER (WHERE txn_time IS NOT NULL AND ts IS NULL) AS n_q FROM tx GROUP BY 1),
tx_d AS (SELECT ingest_date, count(*) AS n_d FROM (
           SELECT DISTINCT txn_id, user_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END, currency, ts, ingest_date
           FROM tx WHERE txn_time IS NULL OR ts IS NOT NULL) GROUP BY 1),
cl_r AS (SELECT ingest_date, count(*) AS n_read, count(*) FILTER (WHERE click_time IS NOT NULL AND ts IS NULL) AS n_q FROM cl GROUP BY 1),
cl_d AS (SELECT ingest_date, count(*) AS n_d FROM (
           SELECT DISTINCT user_id, session_id, page_url, ts, device, location, ingest_date
           FROM cl WHERE click_time IS NULL OR ts IS NOT NULL) GROUP BY 1),
snap AS (
  SELECT days.ingest_date, EXISTS (SELECT 1 FROM accepted_snaps a
         WHERE make_timestamp(epoch_us(a.fetched_at)) < CAST(days.ingest_date + INTERVAL 1 DAY AS TIMESTAMP)) AS has_snap
  FROM days
),
t AS (
  SELECT days.ingest_date, coalesce(n_read, 0) AS n_read, coalesce(n_q, 0) AS n_q, coalesce(n_d, 0) AS n_d, has_snap
  FROM days LEFT JOIN tx_r USING (ingest_date) LEFT JOIN tx_d USING (ingest_date) JOIN snap USING (ingest_date)
),
c AS (
  SELECT days.ingest_date, coalesce(n_read, 0) AS n_read, coalesce(n_q, 0) AS n_q, coalesce(n_d, 0) AS n_d
  FROM days LEFT JOIN cl_r USING (ingest_date) LEFT JOIN cl_d USING (ingest_date)
)
SELECT 'transactions' AS dataset, ingest_date, 'read' AS stage, 'ok' AS status, n_read::BIGINT AS n_rows FROM t
UNION ALL SELECT 'transactions', ingest_date, 'quarantined', 'ok', n_q::BIGINT FROM t
UNION ALL SELECT 'transactions', ingest_date, 'deduplicated', 'ok', n_d::BIGINT FROM t
UNION ALL SELECT 'transactions', ingest_date, 'written', CASE WHEN has_snap THEN 'ok' ELSE 'failed' END,
                 (CASE WHEN has_snap THEN n_d ELSE 0 END)::BIGINT FROM t
UNION ALL SELECT 'clickstream', ingest_date, 'read', 'ok', n_read::BIGINT FROM c
UNION ALL SELECT 'clickstream', ingest_date, 'quarantined', 'ok', n_q::BIGINT FROM c
UNION ALL SELECT 'clickstream', ingest_date, 'deduplicated', 'ok', n_d::BIGINT FROM c
UNION ALL SELECT 'clickstream', ingest_date, 'written', 'ok', n_d::BIGINT FROM c
"""
