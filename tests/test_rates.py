import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators.currency import convert_to_usd
from ledgerline import schemas
from ledgerline.sources import rates as rate_src
from ledgerline.sources.jobs import rate_day_change, rate_history

T0 = dt.datetime(2026, 6, 1, 8, 0)

# Made-up replies of an exchange-rate service, one per failure kind.
GOOD = '{"result":"success","base_code":"USD","conversion_rates":{"USD":1,"INR":80.0,"EUR":0.8,"GBP":0.75,"JPY":150.0}}'
REPLIES = [
    ("good", T0, 200, GOOD),
    ("refused", T0 + dt.timedelta(hours=1), 200, '{"result":"error","error-type":"invalid-key"}'),
    ("down", T0 + dt.timedelta(hours=2), 502, "<html>Bad Gateway</html>"),
    ("cut", T0 + dt.timedelta(hours=3), 200, '{"result":"succ'),
    ("empty", T0 + dt.timedelta(hours=4), 200, None),
    ("zero", T0 + dt.timedelta(hours=5), 200, '{"result":"success","conversion_rates":{"USD":1,"EUR":0}}'),
    ("text", T0 + dt.timedelta(hours=6), 200, '{"result":"success","conversion_rates":{"USD":1,"EUR":"x"}}'),
    ("norates", T0 + dt.timedelta(hours=7), 200, '{"result":"success"}'),
    ("later", T0 + dt.timedelta(days=1), 200, '{"result":"success","conversion_rates":{"USD":1,"EUR":0.9}}'),
    ("notfound", T0 + dt.timedelta(days=2), 404, GOOD),
]


def _responses(spark):
    return spark.createDataFrame(REPLIES, schemas.RATE_RESPONSES)


def test_classification(spark):
    got = {r["snapshot_id"]: (r["status"], r["n_rates"]) for r in rate_src.check_rate_responses(_responses(spark)).collect()}
    assert got == {
        "good": ("ok", 5), "refused": ("api_error", None), "down": ("http_error", None),
        "cut": ("malformed", None), "empty": ("malformed", None), "zero": ("bad_rate", 2),
        "text": ("malformed", None), "norates": ("malformed", None), "later": ("ok", 2),
        "notfound": ("http_error", 5),
    }


def test_latest_rates_use_latest_accepted_snapshot(spark):
    got = {r["currency"]: r["rate"] for r in rate_src.latest_rates(_responses(spark)).collect()}
    assert got == {"USD": 1.0, "EUR": 0.9}


def test_select_rates_reports_absent_codes(spark):
    rows = rate_src.select_rates(_responses(spark)).where(F.col("snapshot_id") == "later").collect()
    got = {r["currency"]: (r["rate"], r["present"]) for r in rows}
    assert got == {"INR": (None, False), "EUR": (0.9, True), "GBP": (None, False), "JPY": (None, False)}


def test_validate_rate_table(spark):
    got = {r["snapshot_id"]: (r["n_rates"], r["n_nonpositive"], r["missing_core"], r["usd_is_one"], r["valid"])
           for r in rate_src.validate_rate_table(_responses(spark)).collect()}
    assert got["good"] == (5, 0, [], True, True)
    assert got["zero"] == (2, 1, ["GBP", "INR", "JPY"], True, False)
    assert got["text"] == (2, 1, ["GBP", "INR", "JPY"], True, False)
    assert got["notfound"] == (5, 0, [], True, True)
    assert "refused" not in got and "norates" not in got


def test_rate_history_and_change(spark):
    hist = rate_history(_responses(spark))
    got = {(r["rate_date"], r["currency"]): r["rate"] for r in hist.collect()}
    assert got[(dt.date(2026, 6, 1), "EUR")] == 0.8
    assert got[(dt.date(2026, 6, 2), "EUR")] == 0.9
    change = {(r["currency"], r["rate_date"]): r["pct_change"] for r in rate_day_change(hist).collect()}
    assert change[("EUR", dt.date(2026, 6, 1))] is None
    assert abs(change[("EUR", dt.date(2026, 6, 2))] - 12.5) < 1e-9


def test_no_rates_give_no_dollars(spark):
    amounts = spark.createDataFrame([(3524.34, "JPY"), (1.0, None)], "amount double, currency string")
    none = spark.createDataFrame([], "currency string, rate double")
    assert [r.amount_in_usd for r in convert_to_usd(amounts, none).collect()] == [None, None]
