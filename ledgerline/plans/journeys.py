"""Analytics that join clicks with purchases, and per-user spend over time.

Joins between clicks and transactions are keyed by (user, time bucket) rather than by user
alone, so a user who makes a large share of all clicks (automated traffic) is spread over many
tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.asof import asof_snapshot
from ledgerline.operators.clean import current_transactions
from ledgerline.operators.sessions import running_total
from ledgerline.plans import duck
from ledgerline.plans.clicks import cleaned_clicks, fold_device
from ledgerline.plans.money import current_converted
from ledgerline.sources import rates as rate_src
from ledgerline.sources import tables
from ledgerline.session import bounded_broadcast, use_utc

_MICROS = 1_000_000
_HALF_HOUR = 30 * 60 * _MICROS


def daily_active_users(clicks: DataFrame, current: DataFrame) -> DataFrame:
    c = (clicks.where(F.col("user_id").isNotNull() & F.col("click_time").isNotNull())
         .select(F.to_date("click_time").alias("activity_date"), "user_id").distinct()
         .withColumn("c", F.lit(True)))
    b = (current.where(F.col("user_id").isNotNull() & F.col("txn_time").isNotNull())
         .select(F.to_date("txn_time").alias("activity_date"), "user_id").distinct()
         .withColumn("b", F.lit(True)))
    both = c.join(b, ["activity_date", "user_id"], "full")
    return both.groupBy("activity_date").agg(
        F.count("c").alias("click_users"),
        F.count("b").alias("buyer_users"),
        F.count_if(F.col("c") & F.col("b")).alias("both_users"),
    )


def daily_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    cur = current_transactions(tables.txn_raw(spark, data_dir))
    return daily_active_users(cleaned_clicks(spark, data_dir), cur)


def session_conversion(clicks: DataFrame, current: DataFrame) -> DataFrame:
    """Sessions converted by a purchase of one of their users from the first click to 30
    minutes after the last. Session intervals are listed per UTC day they touch and joined to
    purchases on (user, day), then range-filtered."""
    timed = clicks.where(F.col("click_time").isNotNull())
    sessions = timed.groupBy("session_id").agg(
        F.min("click_time").alias("first_click"), F.max("click_time").alias("last_click")
    )
    users = timed.where(F.col("user_id").isNotNull()).select("session_id", "user_id").distinct()
    until = F.timestamp_micros(F.unix_micros("last_click") + F.lit(_HALF_HOUR))
    spans = users.join(sessions, "session_id").withColumn("until", until).withColumn(
        "day", F.explode(F.sequence(F.to_date("first_click"), F.to_date("until")))
    )
    tx = current.where(F.col("user_id").isNotNull() & F.col("txn_time").isNotNull()).select(
        "user_id", "txn_time", "amount_in_usd", F.to_date("txn_time").alias("day")
    )
    matched = spans.join(tx, ["user_id", "day"]).where(
        (F.col("txn_time") >= F.col("first_click")) & (F.col("txn_time") <= F.col("until"))
    )
    per = matched.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_txns"), F.sum("amount_in_usd").alias("usd")
    )
    return sessions.join(per, "session_id", "left").select(
        "session_id", "first_click", "last_click",
        F.coalesce(F.col("n_txns") > 0, F.lit(False)).alias("converted"),
        F.coalesce("n_txns", F.lit(0)).cast("long").alias("n_txns"),
        "usd",
    )


def session_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_conversion(cleaned_clicks(spark, data_dir), current_converted(spark, data_dir))


def conversion_by_device(clicks: DataFrame, conversion: DataFrame) -> DataFrame:
    """Conversion share per device of each session's earliest click (ties: smallest device)."""
    first = (
        clicks.where(F.col("click_time").isNotNull())
        .groupBy("session_id")
        .agg(F.min(F.struct("click_time", fold_device(F.col("device")).alias("device"))).alias("f"))
        .select("session_id", F.col("f.device").alias("device"))
    )
    per = conversion.join(first, "session_id")
    return per.groupBy("device").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count_if("converted").alias("n_converted"),
    ).withColumn("conversion_rate", F.col("n_converted") / F.col("n_sessions"))


def conversion_by_device_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks = cleaned_clicks(spark, data_dir)
    return conversion_by_device(clicks, session_conversion(clicks, current_converted(spark, data_dir)))


def click_to_purchase(clicks: DataFrame, current: DataFrame, window_minutes: int = 30) -> DataFrame:
    """For each purchase, the same user's latest click in the window before it (inclusive);
    ties by greatest session_id, then page_url. Clicks and purchases meet on (user, bucket)
    where the bucket is the window length, so each purchase probes at most two buckets."""
    width = window_minutes * 60 * _MICROS
    cl = clicks.where(F.col("user_id").isNotNull() & F.col("click_time").isNotNull()).select(
        "user_id", "session_id", "page_url", "click_time",
        F.floor(F.unix_micros("click_time") / F.lit(width)).alias("b"),
    )
    tx = current.where(F.col("user_id").isNotNull() & F.col("txn_time").isNotNull()).select(
        "txn_id", "user_id", "txn_time"
    )
    t_us = F.unix_micros("txn_time")
    probes = tx.withColumn(
        "b", F.explode(F.sequence(F.floor((t_us - F.lit(width)) / F.lit(width)), F.floor(t_us / F.lit(width))))
    )
    lo = F.timestamp_micros(F.unix_micros("txn_time") - F.lit(width))
    matched = probes.join(cl, ["user_id", "b"]).where(
        (F.col("click_time") >= lo) & (F.col("click_time") <= F.col("txn_time"))
    )
    best = matched.groupBy("txn_id").agg(F.max(F.struct("click_time", "session_id", "page_url")).alias("m"))
    out = tx.join(best, "txn_id", "left")
    return out.select(
        "txn_id", "user_id", "txn_time",
        F.col("m.session_id").alias("session_id"),
        F.col("m.page_url").alias("page_url"),
        F.col("m.click_time").alias("click_time"),
        ((F.unix_micros("txn_time") - F.unix_micros(F.col("m.click_time"))) / 1e6).alias("seconds_before"),
    )


def click_to_purchase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    cur = current_transactions(tables.txn_raw(spark, data_dir))
    return click_to_purchase(cleaned_clicks(spark, data_dir), cur)


def user_activity_spend(clicks: DataFrame, current: DataFrame) -> DataFrame:
    c = clicks.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_clicks"), F.count_distinct("session_id").alias("n_sessions")
    )
    t = current.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_txns"), F.sum("amount_in_usd").alias("total_usd")
    )
    both = c.join(t, "user_id", "full")
    return both.select(
        "user_id",
        F.coalesce("n_clicks", F.lit(0)).cast("long").alias("n_clicks"),
        F.coalesce("n_sessions", F.lit(0)).cast("long").alias("n_sessions"),
        F.coalesce("n_txns", F.lit(0)).cast("long").alias("n_txns"),
        "total_usd",
    )


def user_activity_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_activity_spend(cleaned_clicks(spark, data_dir), current_converted(spark, data_dir))


def running_user_spend(current: DataFrame) -> DataFrame:
    rows = current.where(F.col("user_id").isNotNull() & F.col("txn_time").isNotNull()).select(
        "user_id", "txn_id", "txn_time", "amount_in_usd"
    )
    out = running_total(
        rows, "user_id", ["txn_time", "txn_id"], "amount_in_usd", "running_usd",
        bucket=F.date_trunc("month", "txn_time"),
    )
    return out.select("user_id", "txn_id", "txn_time", "amount_in_usd", "running_usd")


def running_user_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_user_spend(current_converted(spark, data_dir))


def asof_rate_conversion(current: DataFrame, responses: DataFrame) -> DataFrame:
    """Each current transaction converted with the snapshot in force at its own time."""
    tx = current.where(F.col("txn_time").isNotNull()).select("txn_id", "txn_time", "currency", "amount")
    with_snap = asof_snapshot(tx, "txn_time", rate_src.accepted_snapshots(responses))
    rates = bounded_broadcast(
        rate_src.accepted_rates(responses).select(
            F.col("snapshot_id").alias("_sid"), F.col("currency").alias("_cur"), "rate"
        )
    )
    j = with_snap.join(
        rates, (with_snap["snapshot_id"] == rates["_sid"]) & (with_snap["currency"] == rates["_cur"]), "left"
    )
    rate = F.when(F.col("snapshot_id").isNotNull(), F.coalesce(F.col("rate"), F.lit(1.0)))
    amount = F.nanvl(F.col("amount"), F.lit(None).cast("double"))
    return j.select(
        "txn_id", "txn_time", "currency", "snapshot_id", rate.alias("rate"), (amount / rate).alias("amount_in_usd")
    )


def asof_rate_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    cur = current_transactions(tables.txn_raw(spark, data_dir))
    return asof_rate_conversion(cur, tables.rate_responses(spark, data_dir))


# --- DuckDB reference SQL (tests compare the jobs above with these) -------------------------

DAILY_ACTIVE_USERS_SQL = duck.with_ctes(duck.RATES, duck.TXN, duck.CLICKS) + """,
c AS (SELECT DISTINCT CAST(click_time AS DATE) AS d, user_id FROM clicks WHERE user_id IS NOT NULL AND click_time IS NOT NULL),
b AS (SELECT DISTINCT CAST(txn_time AS DATE) AS d, user_id FROM txn_current WHERE user_id IS NOT NULL AND txn_time IS NOT NULL)
SELECT coalesce(c.d, b.d) AS activity_date, count(c.user_id)::BIGINT AS click_users, count(b.user_id)::BIGINT AS buyer_users,
       count(*) FILTER (WHERE c.user_id IS NOT NULL AND b.user_id IS NOT NULL)::BIGINT AS both_users
FROM c FULL JOIN b ON c.d = b.d AND c.user_id = b.user_id GROUP BY 1
"""

_SESSION_CONVERSION_CTES = duck.with_ctes(duck.RATES, duck.TXN, duck.CLICKS) + """,
s AS (SELECT session_id, min(click_time) AS first_click, max(click_time) AS last_click
      FROM clicks WHERE click_time IS NOT NULL GROUP BY session_id),
su AS (SELECT DISTINCT session_id, user_id FROM clicks WHERE click_time IS NOT NULL AND user_id IS NOT NULL),
m AS (
  SELECT s.session_id, t.amount_in_usd
  FROM s JOIN su USING (session_id) JOIN txn_current_usd t ON t.user_id = su.user_id
  WHERE t.txn_time IS NOT NULL AND t.txn_time >= s.first_click AND t.txn_time <= s.last_click + INTERVAL 30 MINUTE
),
conv AS (
  SELECT s.session_id, s.first_click, s.last_click, count(m.session_id) > 0 AS converted,
         count(m.session_id)::BIGINT AS n_txns, sum(m.amount_in_usd) AS usd
  FROM s LEFT JOIN m USING (session_id) GROUP BY s.session_id, s.first_click, s.last_click
)
"""

SESSION_CONVERSION_SQL = _SESSION_CONVERSION_CTES + "SELECT * FROM conv"

_FOLDED = "coalesce(lower(regexp_replace(device, '^\\s+|\\s+$', '', 'g')), 'unknown')"

CONVERSION_BY_DEVICE_SQL = _SESSION_CONVERSION_CTES + f""",
dev AS (
  SELECT session_id, arg_min({_FOLDED}, (click_time, {_FOLDED})) AS device
  FROM clicks WHERE click_time IS NOT NULL GROUP BY session_id
)
SELECT device, count(*)::BIGINT AS n_sessions, count(*) FILTER (WHERE converted)::BIGINT AS n_converted,
       count(*) FILTER (WHERE converted) / count(*) AS conversion_rate
FROM conv JOIN dev USING (session_id) GROUP BY device
"""

CLICK_TO_PURCHASE_SQL = duck.with_ctes(duck.RATES, duck.TXN, duck.CLICKS) + """,
t AS (SELECT txn_id, user_id, txn_time FROM txn_current WHERE user_id IS NOT NULL AND txn_time IS NOT NULL),
m AS (
  SELECT t.txn_id, arg_max((c.session_id, c.page_url, c.click_time), (c.click_time, c.session_id, c.page_url)) AS best
  FROM t JOIN clicks c ON c.user_id = t.user_id AND c.click_time IS NOT NULL
       AND c.click_time >= t.txn_time - INTERVAL 30 MINUTE AND c.click_time <= t.txn_time
  GROUP BY t.txn_id
)
SELECT t.txn_id, t.user_id, t.txn_time, m.best[1] AS session_id, m.best[2] AS page_url, m.best[3] AS click_time,
       (epoch_us(t.txn_time) - epoch_us(m.best[3])) / 1e6 AS seconds_before
FROM t LEFT JOIN m USING (txn_id)
"""

USER_ACTIVITY_SPEND_SQL = duck.with_ctes(duck.RATES, duck.TXN, duck.CLICKS) + """,
c AS (SELECT user_id, count(*) AS n_clicks, count(DISTINCT session_id) AS n_sessions FROM clicks WHERE user_id IS NOT NULL GROUP BY 1),
t AS (SELECT user_id, count(*) AS n_txns, sum(amount_in_usd) AS total_usd FROM txn_current_usd WHERE user_id IS NOT NULL GROUP BY 1)
SELECT coalesce(c.user_id, t.user_id) AS user_id, coalesce(n_clicks, 0)::BIGINT AS n_clicks,
       coalesce(n_sessions, 0)::BIGINT AS n_sessions, coalesce(n_txns, 0)::BIGINT AS n_txns, total_usd
FROM c FULL JOIN t ON c.user_id = t.user_id
"""

RUNNING_USER_SPEND_SQL = duck.with_ctes(duck.RATES, duck.TXN) + """
SELECT user_id, txn_id, txn_time, amount_in_usd,
       sum(coalesce(amount_in_usd, 0.0)) OVER (PARTITION BY user_id ORDER BY txn_time, txn_id ROWS UNBOUNDED PRECEDING) AS running_usd
FROM txn_current_usd WHERE user_id IS NOT NULL AND txn_time IS NOT NULL
"""

ASOF_RATE_CONVERSION_SQL = duck.with_ctes(duck.RATES, duck.TXN) + """,
t AS (SELECT txn_id, txn_time, currency, amount FROM txn_current WHERE txn_time IS NOT NULL),
pick AS (
  SELECT t.txn_id, arg_max(a.snapshot_id, (a.fetched_at, a.snapshot_id)) AS snapshot_id
  FROM t JOIN accepted_snaps a ON make_timestamp(epoch_us(a.fetched_at)) <= t.txn_time GROUP BY t.txn_id
)
SELECT t.txn_id, t.txn_time, t.currency, p.snapshot_id,
       CASE WHEN p.snapshot_id IS NOT NULL THEN coalesce(r.rate, 1.0) END AS rate,
       t.amount / CASE WHEN p.snapshot_id IS NOT NULL THEN coalesce(r.rate, 1.0) END AS amount_in_usd
FROM t LEFT JOIN pick p USING (txn_id)
LEFT JOIN accepted_rates r ON r.snapshot_id = p.snapshot_id AND r.currency = t.currency
"""
