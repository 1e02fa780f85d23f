"""Custom operators checked against brute-force versions on small rows built here."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from ledgerline.operators.asof import asof_snapshot
from ledgerline.operators.graph import connected_components, pagerank
from ledgerline.operators.quantiles import exact_percentiles
from ledgerline.operators.sessions import running_total, sessionize
from ledgerline.operators.topk import top_k_per_group

T0 = dt.datetime(2026, 6, 1)


def test_sessionize_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for user in [1, 2, 3]:
        t = T0
        for _ in range(200 if user == 1 else 30):
            t += dt.timedelta(seconds=rnd.choice([10, 60, 1799, 1800, 1801, 7200, 90000]))
            rows.append((user, t))
    rows.append((1, rows[5][1]))          # an exact repeat of a time
    rows.append((None, T0))               # no user: ignored
    rows.append((2, None))                # no time: ignored
    df = spark.createDataFrame(rows, "user_id long, click_time timestamp")
    got = sorted(tuple(r) for r in sessionize(df).collect())
    want = []
    for user in [1, 2, 3]:
        ts = sorted(t for u, t in rows if u == user and t is not None)
        n, start, prev, count = 0, None, None, 0
        for t in ts:
            if prev is None or (t - prev).total_seconds() > 1800:
                if prev is not None:
                    want.append((user, n, start, prev, count))
                n, start, count = n + 1, t, 0
            count += 1
            prev = t
        want.append((user, n, start, prev, count))
    assert got == sorted(want)


def test_top_k_per_group_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [(g, f"p{i}", rnd.randint(1, 5)) for g in range(3) for i in range(60)]
    df = spark.createDataFrame(rows, "g int, path string, n long")
    out = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("path").asc()], 10, ["path"], shards=4)
    got = sorted((r["g"], r["rank"], r["path"]) for r in out.collect())
    want = []
    for g in range(3):
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:10]
        want += [(g, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(want)


def test_exact_percentiles_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = [("HOT", rnd.random() * 100) for _ in range(3000)] + [("a", float(i)) for i in range(1, 8)]
    rows += [(None, 1.0), (None, 2.0), ("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    got = {r["g"]: (r["n"], r["p50"], r["p90"], r["p99"]) for r in exact_percentiles(df, "g", "v", qs).collect()}
    for g in ["HOT", "a", None]:
        vals = sorted(v for k, v in rows if k == g and v is not None)
        want = tuple(vals[max(math.ceil(q * len(vals)), 1) - 1] for q in qs.values())
        assert got[g] == (len(vals),) + want
    assert "b" not in got


def test_running_total_matches_brute_force(spark):
    rows = [(u, f"t{i}", T0 + dt.timedelta(days=i * 7 % 90, seconds=i), float(i) if i % 5 else None)
            for u in [1, 2] for i in range(40)]
    df = spark.createDataFrame(rows, "user_id long, txn_id string, txn_time timestamp, usd double")
    out = running_total(df, "user_id", ["txn_time", "txn_id"], "usd", "run", F.date_trunc("month", "txn_time"))
    got = {r["txn_id"] + str(r["user_id"]): r["run"] for r in out.collect()}
    for u in [1, 2]:
        acc = 0.0
        for _, tid, _, v in sorted([r for r in rows if r[0] == u], key=lambda r: (r[2], r[1])):
            acc += v or 0.0
            assert abs(got[tid + str(u)] - acc) < 1e-9


def test_asof_snapshot_matches_brute_force(spark):
    snaps = [("s1", T0 + dt.timedelta(hours=5)), ("s2", T0 + dt.timedelta(days=2, hours=1)),
             ("s3", T0 + dt.timedelta(days=2, hours=3)), ("s4", T0 + dt.timedelta(days=6))]
    events = [(i, T0 + dt.timedelta(hours=3 * i)) for i in range(70)] + [(99, None)]
    s = spark.createDataFrame(snaps, "snapshot_id string, fetched_at timestamp")
    e = spark.createDataFrame(events, "id int, t timestamp")
    got = {r["id"]: r["snapshot_id"] for r in asof_snapshot(e, "t", s).collect()}
    for i, t in events:
        before = [sid for sid, f in snaps if t is not None and f <= t]
        assert got[i] == (before[-1] if before else None)


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    edges = [(rnd.randint(1, 60), rnd.randint(1, 60)) for _ in range(45)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    assert got == {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2), ("a", "c", 1), ("b", "c", 1), ("c", "a", 1), ("d", "c", 3)]
    nodes = ["a", "b", "c", "d", "e"]
    e = spark.createDataFrame(edges, "src string, dst string, weight long")
    n = spark.createDataFrame([(x,) for x in nodes], "node string")
    got = {r["node"]: r["rank"] for r in pagerank(e, n).collect()}
    rank = {x: 1 / len(nodes) for x in nodes}
    out_w = {}
    for s, _, w in edges:
        out_w[s] = out_w.get(s, 0) + w
    for _ in range(500):
        dangling = sum(rank[x] for x in nodes if x not in out_w)
        new = {x: 0.15 / len(nodes) + 0.85 * dangling / len(nodes) for x in nodes}
        for s, d, w in edges:
            new[d] += 0.85 * rank[s] * w / out_w[s]
        rank = new
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for x in nodes:
        assert abs(got[x] - rank[x]) < 1e-9
