import datetime as dt

import pytest

from ledgerline.operators.clean import to_utc, union_batches
from ledgerline.sources.csv_files import scan_csv

COLS = [("txn_id", "string"), ("user_id", "bigint"), ("amount", "double"), ("currency", "string"), ("txn_time", "string")]


def test_scan_csv_layouts_tokens_and_quotes(scratch, spark):
    # Made-up landed files: two header layouts, quoted commas and quotes, null tokens, CRLF.
    a = f"{scratch}/a.csv"
    b = f"{scratch}/b.csv"
    with open(a, "w", newline="") as f:
        f.write('Txn ID,User ID,Amount,Currency,Txn Time\r\nT1,1000012345.0,1.5,USD,2026-06-30 10:00:00\r\n'
                'T2,NA,null,"say ""hi"", ok",\r\n')
    with open(b, "w", newline="") as f:
        f.write("Currency, TXN_ID ,Amount\nEUR,T3,2e1\n#N/A,T4,12F\n")
    rows = {r["txn_id"]: r for r in scan_csv(spark, [a, b], COLS, layouts={"one": [a], "two": [b]}).collect()}
    assert rows["T1"]["user_id"] == 1000012345 and rows["T1"]["amount"] == 1.5
    assert rows["T2"]["user_id"] is None and rows["T2"]["amount"] is None and rows["T2"]["currency"] == 'say "hi", ok'
    assert rows["T2"]["txn_time"] is None
    assert rows["T3"]["currency"] == "EUR" and rows["T3"]["amount"] == 20.0 and rows["T3"]["user_id"] is None
    assert rows["T4"]["currency"] is None and rows["T4"]["amount"] is None


def test_to_utc_and_union(spark):
    # Made-up rows; "garbage" is a deliberately unparseable time.
    df = spark.createDataFrame([("2025-09-01 02:15:00+05:30", 1), (None, 2)], "txn_time string, k int")
    out = {r["k"]: r["txn_time"] for r in to_utc(df).collect()}
    assert out == {1: dt.datetime(2025, 8, 31, 20, 45), 2: None}
    bad = spark.createDataFrame([("garbage",)], "click_time string")
    with pytest.raises(ValueError, match="garbage"):
        to_utc(bad)
    assert to_utc(bad, on_error="null").collect()[0][0] is None
    u = union_batches([spark.createDataFrame([(1, 2.0)], "a long, b double"), spark.createDataFrame([(3,)], "a long")])
    assert sorted(tuple(r) for r in u.collect()) == [(1, 2.0), (3, None)]
