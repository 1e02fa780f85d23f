"""Store behaviour: day reloads, file-by-file loads that survive restarts, and idempotent merges."""

import datetime as dt

from pyspark.sql import functions as F
from ledgerline.plans.etl import daily_etl_run, load_transactions
from ledgerline.plans.incremental import (
     partition_inventory,
)
from ledgerline.sources import rates as rate_src
from ledgerline.sources import tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _setup(spark, small_dir):
    raw = tables.txn_raw(spark, small_dir)
    rates = rate_src.latest_rates(tables.rate_responses(spark, small_dir))
    return raw, rates


def test_daily_run_gates_on_snapshot(spark, small_dir, scratch):
    day = tables.txn_raw(spark, small_dir).agg(F.max("ingest_date")).collect()[0][0]
    log = {(r["dataset"], r["stage"]): (r["status"], r["n_rows"])
           for r in daily_etl_run(spark, small_dir, day, "no-such-snapshot", scratch).collect()}
    assert log[("transactions", "written")] == ("failed", 0)
    assert log[("clickstream", "written")] == ("ok", log[("clickstream", "deduplicated")][1])
    inv = {r["dataset"] for r in partition_inventory(spark, scratch).collect()}
    assert "transactions" not in inv
