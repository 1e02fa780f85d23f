"""Corrections of stored rows, over made-up deliveries."""

import datetime as dt
import os

import pytest

from ledgerline.plans import corrections, etl

RAW = "txn_id string, user_id bigint, amount double, currency string, txn_time string, ingest_date date, src_file string, src_line bigint"
D1, D2, D3 = (dt.date(2026, 9, d) for d in (1, 2, 3))
ROWS = [
    ("a", 1, 8.0, "EUR", "2026-08-31T10:00:00", D1, "f1", 2),
    ("a", 1, 8.0, "EUR", "31/08/2026 10:00", D1, "f1", 3),  # already stored
    ("b", 1, 4.0, " eur", "31/08/2026 10:00", D1, "f1", 4),
    ("b", 1, 4.0, " eur", "31/08/2026 10:00", D1, "f1", 4),  # the same line again
    ("b", 1, 4.0, " eur", "31/08/2026 10:00", D1, "f1", 5),  # a copy on another line
    ("c", None, None, None, "31/02/2026 10:00", D1, "f1", 6),  # no such day
    ("d", 2, 3.0, "XXX", "30/08/2026 23:59", D2, "f2", 2),  # the only row of its day
    ("e", 2, 3.0, "USD", "30/08/2026 23:59 ", D3, "f3", 2),  # a space too many
    ("f", 2, 3.0, "USD", None, D3, "f3", 3),
    ("g", 2, None, "XXX", None, D3, "f3", 4),
]


@pytest.fixture()
def loaded(spark, scratch):
    raw = spark.createDataFrame(ROWS, RAW)
    rates = spark.createDataFrame([("USD", 1.0), ("EUR", 0.5)], "currency string, rate double")
    etl.load_transactions(raw, rates, scratch)
    return raw, rates, scratch


def _aside(spark, root):
    return sorted((r.src_file, r.src_line) for r in spark.read.parquet(f"{root}/quarantine/transactions").collect())


BEFORE = [("a", 16.0, D1), ("f", 3.0, D3), ("g", None, D3)]
RESCUED = sorted([*BEFORE, ("b", 4.0, D1), ("d", 3.0, D2)])


def test_nothing_in_quarantine(spark, scratch):
    clicks = spark.createDataFrame([], "user_id bigint, session_id string, page_url string, click_time string, device string, location string, ingest_date date, src_file string, src_line bigint")
    assert corrections.reprocess_quarantine(clicks, "clickstream", scratch).count() == 0
    with pytest.raises(ValueError, match="without rates"):
        corrections.reprocess_quarantine(clicks, "transactions", scratch)
