"""Transaction history over made-up deliveries."""

import datetime as dt

from ledgerline.plans import history

RAW = "txn_id string, user_id bigint, amount double, currency string, txn_time string, ingest_date date, src_file string, src_line bigint"
D1, D2, D3 = (dt.date(2026, 6, d) for d in (1, 2, 3))
T = "2026-06-01 10:00:00"
ROWS = [
    ("a", 1, 5.0, "EUR", T, D1, "f1", 2),
    ("a", 1, 5.0, "EUR", "2026-06-01T12:00:00+02:00", D1, "f1", 3),  # the same instant
    ("a", 1, 6.0, "EUR", T, D1, "f1", 4),  # corrected on the same day
    ("a", 1, 6.0, "EUR", T, D2, "f2", 2),  # sent again
    ("a", 1, 9.0, "EUR", "yesterday", D2, "f2", 3),  # unparseable
    ("a", 1, 5.0, "EUR", T, D3, "f3", 2),  # the first value returns
    ("b", None, float("nan"), None, None, D2, "f2", 4),
    ("b", None, None, None, None, D3, "f3", 3),
]


def _versions(spark, path):
    rows = history.transaction_history(spark, path).collect()
    return sorted((r.txn_id, r.version_no, r.amount, r.valid_from, r.valid_to, r.is_current) for r in rows)


EXPECTED = [
    ("a", 1, 5.0, D1, D1, False), ("a", 2, 6.0, D1, D3, False), ("a", 3, 5.0, D3, None, True), ("b", 1, None, D2, None, True),
]


def test_history_by_day_in_any_order(spark, scratch):
    raw = spark.createDataFrame(ROWS, RAW)
    history.extend_history(raw, f"{scratch}/whole")
    assert _versions(spark, f"{scratch}/whole") == EXPECTED
    for day in (D3, D1, D2, D1):  # a day loaded twice replaces itself
        history.extend_history(raw.where(raw.ingest_date == day), f"{scratch}/days")
    assert _versions(spark, f"{scratch}/days") == EXPECTED
    assert _versions(spark, f"{scratch}/nothing") == []
