import datetime as dt
import math

import pytest

from ledgerline import schemas
from ledgerline.operators.clean import (
    check_missing, clean_transactions, current_transactions, dedupe_rows, normalize_columns,
)
from ledgerline.operators.currency import convert_to_usd

D1, D2 = dt.date(2026, 6, 1), dt.date(2026, 6, 2)


def _raw(spark, rows):
    return spark.createDataFrame(rows, schemas.TXN_RAW)


def _rates(spark):
    return spark.createDataFrame([("USD", 1.0), ("INR", 80.0), ("EUR", 0.8)], "currency string, rate double")


def test_normalize_columns_and_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`Txn ID` int, ` Amount ` int")
    assert normalize_columns(df).columns == ["txn_id", "amount"]
    with pytest.raises(ValueError, match="user_id"):
        normalize_columns(spark.createDataFrame([(1, 2)], "`User ID` int, user_id int"))


def test_convert_to_usd_rules(spark):
    df = spark.createDataFrame(
        [("a", 160.0, "INR"), ("b", 8.0, "EUR"), ("c", -8.0, "EUR"), ("d", 5.0, "USD"), ("e", 7.0, "XXX"),
         ("f", 7.0, "eur"), ("g", 7.0, None), ("h", None, "EUR"), ("i", float("nan"), "EUR")],
        "id string, amount double, currency string",
    )
    got = {r["id"]: (r["rate_used"], r["amount_in_usd"]) for r in convert_to_usd(df, _rates(spark), keep_rate=True).collect()}
    assert got["a"] == (80.0, 2.0) and got["b"] == (0.8, 10.0) and got["c"] == (0.8, -10.0) and got["d"] == (1.0, 5.0)
    assert got["e"] == got["f"] == got["g"] == (1.0, 7.0)
    assert got["h"] == (0.8, None) and got["i"] == (0.8, None)
    no_currency = spark.createDataFrame([(1.0,)], "amount double")
    assert convert_to_usd(no_currency, _rates(spark)).columns == ["amount"]


def test_dedupe_rows_nulls_and_nan(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, float("nan")), (1, float("nan")), (2, 1.0)], "k int, v double")
    got = sorted((r["k"], "null" if r["v"] is None else ("nan" if math.isnan(r["v"]) else str(r["v"])), r["n_copies"])
                 for r in dedupe_rows(df).collect())
    assert got == [(1, "nan", 2), (1, "null", 2), (2, "1.0", 1)]


def test_clean_transactions_merges_spellings_within_a_day(spark):
    # Made-up rows: repeated spellings of one instant, NaN and null amounts, a junk time.
    rows = [
        ("T1", 1, 10.0, "USD", "2026-06-01 10:00:00", D1, "f1", 2),
        ("T1", 1, 10.0, "USD", "2026-06-01T12:00:00+02:00", D1, "f1", 3),
        ("T1", 1, 10.0, "USD", "2026-06-01T10:00:00Z", D2, "f2", 2),
        ("T1", 1, 11.0, "USD", "2026-06-01 10:00:00", D2, "f2", 3),
        ("T2", None, float("nan"), None, None, D1, "f1", 4),
        ("T2", None, None, None, None, D1, "f1", 5),
        ("T3", 2, 5.0, "EUR", "yesterday", D1, "f1", 6),
    ]
    out = clean_transactions(_raw(spark, rows)).collect()
    keys = sorted((r["txn_id"], r["amount"], r["ingest_date"]) for r in out)
    assert keys == [("T1", 10.0, D1), ("T1", 10.0, D2), ("T1", 11.0, D2), ("T2", None, D1)]


def test_current_transactions_latest_usable_version(spark):
    # Made-up versions of two transactions; "junk" is a deliberately unparseable time.
    rows = [
        ("T1", 1, 10.0, "USD", "2026-06-01 10:00:00", D1, "f1", 2),
        ("T1", 1, 12.0, "USD", "2026-06-01 10:00:00", D2, "f2", 2),
        ("T1", 1, 99.0, "USD", "junk", D2, "f3", 2),
        ("T2", 1, 5.0, "USD", "junk", D1, "f1", 3),
    ]
    out = {r["txn_id"]: r for r in current_transactions(_raw(spark, rows), count_versions=True).collect()}
    assert set(out) == {"T1"}
    assert out["T1"]["amount"] == 12.0 and out["T1"]["n_versions"] == 3


def test_check_missing(spark):
    rows = [
        ("T1", 1, 1.0, "USD", "2026-06-01 10:00:00", D1, "f", 2),
        ("T2", None, float("nan"), "", None, D1, "f", 3),
        (" ", None, None, None, None, D1, "f", 4),
    ]
    got = {r["src_line"]: r["missing_columns"] for r in check_missing(_raw(spark, rows)).collect()}
    assert got == {2: "", 3: "user_id,amount,txn_time", 4: "user_id,amount,currency,txn_time"}
