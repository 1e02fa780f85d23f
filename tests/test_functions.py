import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions import (
     page_path, parse_utc,
    utm_source,
)

UTC = dt.timezone.utc


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_utc_spellings_of_one_instant(spark):
    got = _one(spark, parse_utc, [
        "2026-08-03 14:22:05", "2026-08-03T14:22:05Z", "2026-08-03T16:22:05+02:00",
        "2026-08-03T09:22:05-05:00", "2026-08-03 14:22:05.000000+00:00",
    ])
    assert set(got) == {dt.datetime(2026, 8, 3, 14, 22, 5)}


def test_parse_utc_offsets_and_fractions(spark):
    got = _one(spark, parse_utc, [
        "2025-09-01 02:15:00+05:30", "2025-09-01 10:00:00.123456789", "2025-09-01 10:00:00.5",
    ])
    assert got == [
        dt.datetime(2025, 8, 31, 20, 45), dt.datetime(2025, 9, 1, 10, 0, 0, 123456),
        dt.datetime(2025, 9, 1, 10, 0, 0, 500000),
    ]


def test_parse_utc_rejects_junk_and_impossible_dates(spark):
    # Deliberately broken time texts, made up for the test.
    got = _one(spark, parse_utc, [
        "garbage", "2026-02-30 00:00:00", "10:00:00", "2026", "31/08/2026 10:00", "", "0",
        "2026-08-03 24:00:00", "2026-08-03 14:22", "N/A", None,
    ])
    assert got == [None] * 11


def test_parse_utc_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2026-08-03 14:22:05",)], "v string")
        micros = df.select(F.unix_micros(parse_utc("v"))).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert micros == int(dt.datetime(2026, 8, 3, 14, 22, 5, tzinfo=UTC).timestamp()) * 1_000_000


def test_page_path(spark):
    got = _one(spark, page_path, [
        "https://shop.example.com/Product/Shoes-1/?utm_source=x#top", "http://m.example.com",
        "https://www.example.com/?q=1", "https://h:8080/cart/", "/checkout", "https://h/a//", None,
    ])
    assert got == ["/product/shoes-1", "/", "/", "/cart", "/checkout", "/a/", None]


def test_utm_source_first_parameter_only(spark):
    got = _one(spark, utm_source, [
        "https://h/p?utm_source=News&utm_medium=cpc", "https://h/p?a=1&utm_source=ads#frag",
        "https://h/p?utm_source=a&utm_source=b", "https://h/p?xutm_source=a", "https://h/p#utm_source=a",
        "https://h/p?utm_source=", "https://h/p",
    ])
    assert got == ["News", "ads", "a", None, None, "", None]
