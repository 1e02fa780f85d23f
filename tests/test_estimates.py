"""Approximate queries checked against their error bounds; page transitions by brute force."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from ledgerline.functions.urls import page_path
from ledgerline.plans.clicks import cleaned_clicks
from ledgerline.plans.etl import cleaned_transactions
from ledgerline.operators.graph import pagerank
from ledgerline.plans import graphs
from ledgerline.plans.graphs import page_rank_transitions, page_transitions
from ledgerline.plans.stats import approx_amount_quantiles, approx_daily_active_users, approx_top_pages


def test_approx_daily_users_within_five_percent(spark, data_root):
    clicks = cleaned_clicks(spark, os.path.join(data_root, "sf0.01"))
    approx = {r[0]: r[1] for r in approx_daily_active_users(clicks).collect()}
    exact = {r[0]: r[1] for r in clicks.where(F.col("user_id").isNotNull() & F.col("click_time").isNotNull())
             .groupBy(F.to_date("click_time")).agg(F.count_distinct("user_id")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_quantiles_rank_error(spark, small_dir):
    cleaned = cleaned_transactions(spark, small_dir)
    values = {}
    for r in cleaned.where(F.col("amount_in_usd").isNotNull()).select("currency", "amount_in_usd").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approx_amount_quantiles(cleaned).collect():
        vals = sorted(values[r["currency"]])
        n = len(vals)
        assert r["n_amounts"] == n
        for name, q in [("p50_usd", 0.5), ("p90_usd", 0.9), ("p99_usd", 0.99)]:
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[name]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_approx_top_pages_bounds(spark, small_dir):
    clicks = cleaned_clicks(spark, small_dir).where(F.col("click_time").isNotNull())
    exact = {r[0]: r[1] for r in clicks.groupBy(page_path("page_url")).count().collect()}
    n = sum(exact.values())
    top = approx_top_pages(clicks).collect()
    assert [r["rank"] for r in top] == list(range(1, min(20, len(exact)) + 1))
    assert all(abs(r["approx_views"] - exact[r["path"]]) <= 0.001 * n for r in top)
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    must = {p for p, c in exact.items() if c > twentieth + 0.002 * n}
    assert must <= {r["path"] for r in top}


def test_page_transitions_match_brute_force(spark):
    rnd = random.Random(9)
    t0 = dt.datetime(2026, 6, 1, 9, 50)
    rows = []
    for s in ["s1", "s2"]:
        t = t0
        for _ in range(80):
            t += dt.timedelta(seconds=rnd.choice([0, 30, 400, 1300]))
            rows.append((s, f"https://h/{rnd.choice('abc')}", t))
    rows.append(("s1", "https://h/z", None))
    df = spark.createDataFrame(rows, "session_id string, page_url string, click_time timestamp")
    got = {(r["src"], r["dst"]): r["weight"] for r in page_transitions(df).collect()}
    want = {}
    for s in ["s1", "s2"]:
        seq = sorted(((t, "/" + u.rsplit("/", 1)[1]) for sid, u, t in rows if sid == s and t is not None))
        for (_, a), (_, b) in zip(seq, seq[1:]):
            if a != b:
                want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


def test_page_ranks_parse_the_clicks_once(spark, monkeypatch):
    # Made-up clicks: two sessions move from /a to /b, one of them comes back, and /c is seen alone.
    t = dt.datetime(2026, 6, 1, 10, 0)
    rows = [("s", t, "/a"), ("s", t + dt.timedelta(minutes=1), "/b"), ("s", t + dt.timedelta(hours=2), "/a"),
            ("u", t, "/a"), ("u", t + dt.timedelta(minutes=1), "/b"), ("v", t, "/c")]
    plans = []
    monkeypatch.setattr(graphs, "pagerank", lambda edges, nodes: plans.extend([edges, nodes]) or pagerank(edges, nodes))
    df = spark.createDataFrame(rows, "session_id string, click_time timestamp, page_url string")
    ranks = {r["path"]: (r["rank"], r["out_weight"]) for r in page_rank_transitions(df).collect()}
    assert {k: v[1] for k, v in ranks.items()} == {"/a": 2, "/b": 1, "/c": 0}
    assert abs(sum(v[0] for v in ranks.values()) - 1) < 1e-9
    for plan in plans:  # nodes and edges come from the counted steps, not from the clicks
        assert "click_time" not in plan._jdf.queryExecution().optimizedPlan().toString()
