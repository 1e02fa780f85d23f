"""Marketing jobs over made-up clicks and purchases."""

import datetime as dt

from ledgerline.plans import marketing

CLICK = "user_id bigint, session_id string, page_url string, click_time timestamp"
T = dt.datetime(2026, 6, 1, 12)  # a Monday
DAY = dt.timedelta(days=1)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_related_products_of_long_sessions(spark):
    seen = {"s1": "abc", "s2": "ab", "s3": "a", "s4": "cb"}
    rows = [(None, s, f"https://x.com/Product/{p}/?q=1", None) for s, ps in seen.items() for p in ps for _ in range(2)]
    clicks = spark.createDataFrame(rows + [(1, "s3", "/cart", T)], CLICK)
    a, b, c = "/product/a", "/product/b", "/product/c"
    expected = sorted([(a, 1, b, 2, 2 / 3), (a, 2, c, 1, 1 / 3), (b, 1, a, 2, 2 / 3), (b, 2, c, 2, 2 / 3), (c, 1, b, 2, 1.0), (c, 2, a, 1, 0.5)], key=str)
    assert _rows(marketing.related_products(clicks)) == expected
    assert _rows(marketing.related_products(clicks, at_once=1)) == expected
    assert _rows(marketing.related_products(clicks, k=1)) == [r for r in expected if r[1] == 1]


def test_attribution_goes_back_any_time(spark):
    def click(user, source, time):
        return user, "s", f"/p?utm_source={source}" if source is not None else "/p", time

    clicks = spark.createDataFrame([
        click(1, "old", T), click(1, None, T + 2 * DAY), click(1, "", T + 2 * DAY), click(1, "new", T + 90 * DAY),
        click(1, "newer", T + 90 * DAY), click(2, "mail", T + DAY), click(None, "x", T), click(3, "x", None),
    ], CLICK)
    buys = [(1, T - DAY, 1.0), (1, T, 2.0), (1, T + 60 * DAY, 4.0), (1, T + 90 * DAY, None), (1, T + 90 * DAY, None), (2, T, 8.0), (3, T, 16.0), (None, T, 32.0), (4, None, 64.0)]
    purchases = spark.createDataFrame(buys, "user_id bigint, txn_time timestamp, amount_in_usd double")
    first = T.date()
    assert _rows(marketing.campaign_attribution(clicks, purchases)) == sorted([
        (first - DAY, None, 1, 1, 1.0), (first, "old", 1, 1, 2.0), (first, None, 2, 2, 24.0),
        (first + 60 * DAY, "old", 1, 1, 4.0), (first + 90 * DAY, "newer", 2, 1, None),
    ], key=str)


def test_retention_has_weeks_without_returns(spark):
    visits = {1: [0, 6, 14], 2: [6], 3: [7], None: [30]}
    clicks = spark.createDataFrame([(u, "s", "/", T + d * DAY) for u, days in visits.items() for d in days], CLICK)
    monday = T.date()
    assert _rows(marketing.weekly_retention(clicks)) == [
        (monday, 0, 2, 2, 1.0), (monday, 1, 2, 0, 0.0), (monday, 2, 2, 1, 0.5), (monday + 7 * DAY, 0, 1, 1, 1.0), (monday + 7 * DAY, 1, 1, 0, 0.0),
    ]
