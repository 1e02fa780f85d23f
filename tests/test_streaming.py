"""Streaming jobs over a few landed days, checked against the batch definitions and restarts."""

import datetime as dt
import glob

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators.asof import asof_snapshot_by_day
from ledgerline.operators.clean import clean_clicks_first_arrival, clean_transactions
from ledgerline.operators.sessions import sessionize
from ledgerline.functions.urls import page_path
from ledgerline.sources import rates as rate_src
from ledgerline.sources import tables
from ledgerline.streaming import clicks as sclicks
from ledgerline.streaming import transactions as stx
from ledgerline.streaming.batches import publish, published


def _land(spark, df, root, days):
    for day in days:
        df.where(F.col("ingest_date") == F.lit(day)).coalesce(1).write.parquet(f"{root}/{day.isoformat()}")
    return f"{root}/*/"


def _first_days(df, n):
    return [r[0] for r in df.select("ingest_date").distinct().orderBy("ingest_date").limit(n).collect()]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_click_streams_match_batch(spark, small_dir, scratch):
    raw = tables.click_raw(spark, small_dir)
    days = _first_days(raw, 6)
    raw = raw.where(F.col("ingest_date").isin(days))
    landing = _land(spark, raw, f"{scratch}/landing", days)
    store_path, ck = f"{scratch}/clicks", f"{scratch}/_ck"
    sclicks.ingest_clicks(spark, landing, store_path, f"{scratch}/q", ck)
    sclicks.ingest_clicks(spark, landing, store_path, f"{scratch}/q", ck)  # a restart adds nothing
    stored = sclicks.stored_clicks(spark, store_path)
    expected = clean_clicks_first_arrival(raw)
    assert _rows(stored.select(*expected.columns)) == _rows(expected)

    counts = sclicks.page_counts_tumbling(spark, store_path, f"{scratch}/pc", f"{scratch}/_ck2")
    batch = expected.where(F.col("click_time").isNotNull()).groupBy(
        F.window("click_time", "10 minutes").start.alias("window_start"), page_path("page_url").alias("path")
    ).agg(F.count(F.lit(1)).alias("n_views"))
    assert _rows(counts) == _rows(batch)

    windows = sclicks.session_windows(spark, store_path, f"{scratch}/sw", f"{scratch}/_ck3")
    visits = sessionize(expected).select(
        "user_id", F.col("session_start").alias("window_start"),
        (F.col("session_end") + F.expr("INTERVAL 30 MINUTES")).alias("window_end"), "n_clicks",
    )
    assert _rows(windows) == _rows(visits)


def test_click_batches_of_several_days(spark, scratch):
    # Made-up clicks: one arrives on four days, one on the last two. Within a batch, later days land first.
    def row(url, day):
        values = {"user_id": 1, "session_id": "s", "page_url": url, "click_time": "2026-06-01 10:00:00", "device": None,
                  "location": "x", "ingest_date": dt.date(2026, 6, day), "src_file": f"f{day}", "src_line": 1}
        return tuple(values[f.name] for f in schemas.CLICK_RAW)

    for day, urls in {2: ["/a"], 1: ["/a"], 4: ["/a", "/b"], 3: ["/a", "/b"]}.items():
        spark.createDataFrame([row(u, day) for u in urls], schemas.CLICK_RAW).coalesce(1).write.parquet(f"{scratch}/landing/{day}")
    batches = []
    sclicks.ingest_clicks(
        spark, f"{scratch}/landing/*/", f"{scratch}/c", f"{scratch}/q", f"{scratch}/_ck", audit=batches.append, files_per_trigger=2,
    )
    stored = sclicks.stored_clicks(spark, f"{scratch}/c").select("page_url", "ingest_date")
    assert _rows(stored) == [("/a", dt.date(2026, 6, 1)), ("/b", dt.date(2026, 6, 3))]
    assert batches[:2] == [0, 1]


def test_late_clicks_and_copies(spark, scratch):
    # Made-up clicks: in September come a copy of a click from June and one from June that is new.
    def row(url, time, day):
        values = {"user_id": None, "session_id": "s", "page_url": url, "click_time": time, "device": None,
                  "location": "x", "ingest_date": day, "src_file": f"f{day}", "src_line": 1}
        return tuple(values[f.name] for f in schemas.CLICK_RAW)

    june, august, september = (dt.date(2026, m, 1) for m in (6, 8, 9))
    old, new = "2026-06-01 10:00:00", "2026-08-01 10:00:00"
    for rows in ([row("/a", old, june), row("/n", None, june)], [row("/b", new, august)], [row("/a", old, september), row("/c", old, september), row("/n", None, september)]):
        spark.createDataFrame(rows, schemas.CLICK_RAW).coalesce(1).write.parquet(f"{scratch}/landing/{rows[0][6]}")
    sclicks.ingest_clicks(spark, f"{scratch}/landing/*/", f"{scratch}/c", f"{scratch}/q", f"{scratch}/_ck")
    stored = sclicks.stored_clicks(spark, f"{scratch}/c").select("page_url", "ingest_date")
    assert _rows(stored) == [("/a", june), ("/b", august), ("/c", september), ("/n", june)]


def test_batch_writes_few_files(spark, scratch):
    rows = spark.range(4000).selectExpr("id", "id % 5 AS part").repartition(8)
    publish(spark, scratch, 0, {"rows": (rows, ["part"])})
    assert published(spark, scratch, "rows", "id bigint, part int").count() == 4000
    assert len(glob.glob(f"{scratch}/rows/*/*/*.parquet")) == 5


def test_session_windows_merge_across_batches(spark, scratch):
    # Made-up clicks of one user arriving over three micro-batches.
    t0 = dt.datetime(2026, 6, 1, 10, 0)
    schema = sclicks.CLICK_STORE_SCHEMA
    rows_by_batch = [
        [(1, "s", "/a", t0, "m", "x", dt.date(2026, 6, 1)), (1, "s", "/a", t0 + dt.timedelta(minutes=50), "m", "x", dt.date(2026, 6, 1))],
        [(1, "s", "/b", t0 + dt.timedelta(minutes=25), "m", "x", dt.date(2026, 6, 2))],  # bridges the two visits
        [(1, "s", "/c", t0 + dt.timedelta(minutes=80), "m", "x", dt.date(2026, 6, 3))],  # exactly 30 minutes later
    ]
    table = f"{scratch}/sessions"
    for i, rows in enumerate(rows_by_batch):
        sclicks.merge_session_batch(spark.createDataFrame(rows, schema), i, table, 1800)
    sclicks.merge_session_batch(spark.createDataFrame(rows_by_batch[2], schema), 2, table, 1800)  # replayed batch
    got = [(r["window_start"], r["window_end"], r["n_clicks"]) for r in sclicks.visits(spark, table).collect()]
    assert got == [(t0, t0 + dt.timedelta(minutes=110), 4)]


class Stopped(Exception):
    pass


def _stop(batch_id):
    raise Stopped(batch_id)


def test_session_batch_stopped_before_commit(spark, scratch):
    # Made-up clicks around midnight: the second batch moves the visit's end to the next day.
    t0, table = dt.datetime(2026, 6, 1, 23, 50), f"{scratch}/sessions"
    first, second = (spark.createDataFrame([(1, "s", "/a", t, "m", "x", dt.date(2026, 6, 1))], sclicks.CLICK_STORE_SCHEMA)
                     for t in (t0, t0 + dt.timedelta(minutes=20)))

    def visits():
        return [(r.window_start, r.window_end, r.n_clicks) for r in sclicks.visits(spark, table).collect()]

    sclicks.merge_session_batch(first, 0, table, 1800)
    with pytest.raises(Stopped):
        sclicks.merge_session_batch(second, 1, table, 1800, audit=_stop)
    assert visits() == [(t0, t0 + dt.timedelta(minutes=30), 1)]
    sclicks.merge_session_batch(second, 1, table, 1800)
    assert visits() == [(t0, t0 + dt.timedelta(minutes=50), 2)]


@pytest.mark.parametrize("committed", [False, True])
def test_streams_stopped_in_a_batch(spark, small_dir, scratch, monkeypatch, committed):
    """Both streams stop before or just after their second batch is committed, and go on after a restart."""
    responses = tables.rate_responses(spark, small_dir)
    landing = {}
    for name in ("txn_raw", "click_raw"):
        raw = tables.read_table(spark, small_dir, name)
        landing[name] = _land(spark, raw, f"{scratch}/{name}", _first_days(raw, 3))

    def run(root, **how):
        return [
            lambda: stx.ingest_transactions(spark, landing["txn_raw"], responses, f"{root}/t", f"{root}/_ck", 1, **how),
            lambda: sclicks.ingest_clicks(spark, landing["click_raw"], f"{root}/c", f"{root}/q", f"{root}/_ck", **how),
        ]

    def result(root):
        stored = stx.stored_transactions(spark, f"{root}/t"), sclicks.stored_clicks(spark, f"{root}/c")
        return [_rows(x) for x in (*stored, stx.usd_by_currency(spark, f"{root}/t"), spark.read.parquet(f"{root}/q"))]

    for job in run(f"{scratch}/whole"):
        job()
    for module in (stx, sclicks):
        def stopping(session, root, batch_id, outputs, audit=None, publish=module.publish):
            if committed or batch_id != 1:
                publish(session, root, batch_id, outputs)
            if batch_id == 1:
                if not committed:
                    publish(session, root, batch_id, outputs, _stop)
                _stop(batch_id)

        monkeypatch.setattr(module, "publish", stopping)
    for job in run(f"{scratch}/stopped"):
        with pytest.raises(StreamingQueryException):
            job()
    assert result(f"{scratch}/stopped")[:2] != result(f"{scratch}/whole")[:2]
    monkeypatch.undo()
    for job in run(f"{scratch}/stopped"):
        job()
    assert result(f"{scratch}/stopped") == result(f"{scratch}/whole")


def test_transaction_stream_uses_each_days_snapshot(spark, small_dir, scratch):
    raw = tables.txn_raw(spark, small_dir)
    days = _first_days(raw, 5)
    raw = raw.where(F.col("ingest_date").isin(days))
    landing = _land(spark, raw, f"{scratch}/landing", days)
    responses = tables.rate_responses(spark, small_dir)
    root = f"{scratch}/out"
    stx.ingest_transactions(spark, landing, responses, root, f"{scratch}/_ck", files_per_trigger=2)
    stx.ingest_transactions(spark, landing, responses, root, f"{scratch}/_ck", files_per_trigger=2)
    got = stx.stored_transactions(spark, root)
    cleaned = asof_snapshot_by_day(clean_transactions(raw), "ingest_date", rate_src.accepted_snapshots(responses))
    rates = rate_src.accepted_rates(responses).select(F.col("snapshot_id").alias("sid"), F.col("currency").alias("cur"), "rate")
    j = cleaned.join(rates, (F.col("snapshot_id") == F.col("sid")) & (F.col("currency") == F.col("cur")), "left")
    rate = F.when(F.col("snapshot_id").isNotNull(), F.coalesce("rate", F.lit(1.0)))
    want = j.select("txn_id", "user_id", "amount", "currency", "txn_time", (F.col("amount") / rate).alias("amount_in_usd"), "ingest_date")
    assert _rows(got) == _rows(want)
    totals = {r["currency"]: (r["n_txns"], r["n_amounts"]) for r in stx.usd_by_currency(spark, root).collect()}
    want_totals = {r["currency"]: (r["n"], r["a"]) for r in want.groupBy("currency").agg(
        F.count(F.lit(1)).alias("n"), F.count("amount").alias("a")).collect()}
    assert totals == want_totals
