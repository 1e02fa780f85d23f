"""Loads and conversions must refuse doubtful rates and leave nothing stale. All rows are made up."""

import datetime as dt
import json

import pytest

from ledgerline.operators.clean import to_utc
from ledgerline.operators.currency import convert_to_usd
from ledgerline.sources import rates
from ledgerline.sources.csv_files import scan_csv

DAY = dt.date(2026, 7, 4)
TXN = "txn_id string, user_id bigint, amount double, currency string, txn_time string, ingest_date date, src_file string, src_line bigint"


def _replies(spark, *bodies):
    rows = [(f"s{i}", dt.datetime(2026, 7, 1 + i), 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "snapshot_id string, fetched_at timestamp, http_status int, body string")


def _body(text):
    return '{"result":"success","conversion_rates":' + text + "}"


def test_rates_must_be_plain_numbers_given_once(spark):
    bodies = ['{"USD":1,"EUR":0.92}', '{"USD":1,"EUR":null}', '{"USD":1,"EUR":"0.92"}', '{"USD":1,"EUR":0.9,"EUR":0.8}', '{"USD":1,"EUR":0}', '{"USD":1e0}', "[1]"]
    replies = _replies(spark, *map(_body, bodies))
    got = {r.snapshot_id: (r.status, r.n_rates) for r in rates.check_rate_responses(replies).collect()}
    assert got == {"s0": ("ok", 2), "s1": ("malformed", None), "s2": ("malformed", None), "s3": ("malformed", None), "s4": ("bad_rate", 2), "s5": ("ok", 1), "s6": ("malformed", None)}
    valid = {r.snapshot_id: r.n_nonpositive for r in rates.validate_rate_table(replies).collect()}
    assert valid["s0"] == 0 and valid["s1"] == valid["s2"] == valid["s4"] == 1


def test_conversion_needs_one_rate_per_code(spark):
    df = spark.createDataFrame([(10.0, "EUR"), (5.0, "XXX")], "amount double, currency string")
    good = spark.createDataFrame([("EUR", 2.0)], "currency string, rate double")
    assert [r.amount_in_usd for r in convert_to_usd(df, good).collect()] == [5.0, 5.0]
    assert [r.amount_in_usd for r in convert_to_usd(df, good, on_unknown="null").collect()] == [5.0, None]
    with pytest.raises(ValueError, match="XXX"):
        convert_to_usd(df, good, on_unknown="raise")
    for bad in (good.union(good), good.selectExpr("currency", "0D AS rate")):
        with pytest.raises(ValueError, match="EUR"):
            convert_to_usd(df, bad)


def test_times_in_other_formats(spark):
    df = spark.createDataFrame([("31/08/2026 10:00", "1500", "2026-08-03 14:22:05\n")], "a string, b string, txn_time string")
    assert to_utc(df, "a", fmt="dd/MM/yyyy HH:mm").first().a == dt.datetime(2026, 8, 31, 10)
    assert to_utc(df, "b", numeric="ms").first().b == dt.datetime(1970, 1, 1, 0, 0, 1, 500_000)
    assert to_utc(df, on_error="null").first().txn_time is None


def test_spreadsheet_times(spark):
    cells = [("25569",), ("46235.5986689815",), ("61",), ("0.5",), ("1e300",), ("NaN",), ("n/a",), (None,)]
    got = to_utc(spark.createDataFrame(cells, "t string"), "t", on_error="null", numeric="excel").collect()
    assert [r.t for r in got] == [
        dt.datetime(1970, 1, 1), dt.datetime(2026, 8, 1, 14, 22, 5), dt.datetime(1900, 3, 1), None, None, None, None, None,
    ]


def test_csv_files_with_other_headers_are_refused(spark, scratch):
    for name, text in (("a", "txn_id,currency\nT1,JPY\n"), ("b", "currency,txn_id\nJPY,T2\n")):
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write(text)
    with pytest.raises(Exception, match="(?i)header"):
        scan_csv(spark, [f"{scratch}/a.csv", f"{scratch}/b.csv"], [("txn_id", "string")]).collect()
