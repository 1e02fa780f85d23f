"""What brings visitors to the shop, what they look at together, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.urls import page_path, utm_source
from ledgerline.operators.topk import top_k_per_group
from ledgerline.plans import duck
from ledgerline.plans.clicks import cleaned_clicks
from ledgerline.plans.money import current_converted

# Products of one session whose pairs with all its products are formed in one group.
PRODUCTS_AT_ONCE = 500


def related_products(clicks: DataFrame, k: int = 10, at_once: int = PRODUCTS_AT_ONCE) -> DataFrame:
    """For each product page, the ``k`` products most often viewed in the same sessions.

    Counts are exact. A session with many products, such as that of a crawler, is cut into groups that each
    pair ``at_once`` of its products with all others, so that no task forms all its pairs.
    """
    seen = clicks.select("session_id", page_path("page_url").alias("path")).where(F.col("path").startswith("/product/")).distinct()
    groups = seen.groupBy("session_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = groups.select("session_id", F.ceil(F.col("n") / at_once).alias("groups"))
    placed = seen.join(groups, "session_id")
    some = placed.select("session_id", "path", F.pmod(F.xxhash64("path"), "groups").alias("group"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1))
    others = placed.select("session_id", F.col("path").alias("related_path"), every.alias("group"))
    pairs = some.join(others, ["session_id", "group"]).where("path < related_path")
    counted = pairs.groupBy("path", "related_path").agg(F.count(F.lit(1)).alias("n_sessions"))
    both = F.array(F.struct("path", "related_path"), F.struct(F.col("related_path").alias("path"), F.col("path").alias("related_path")))
    counted = counted.select(F.inline(both), "n_sessions")
    top = top_k_per_group(counted, ["path"], [F.desc("n_sessions"), F.asc("related_path")], k, shard_on=["related_path"])
    sessions = seen.groupBy("path").agg(F.count(F.lit(1)).alias("sessions"))
    return top.join(sessions, "path").select(
        "path", "rank", "related_path", "n_sessions", (F.col("n_sessions") / F.col("sessions")).alias("share")
    )


def related_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return related_products(cleaned_clicks(spark, data_dir))


def campaign_attribution(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """Revenue per UTC day and marketing source, each purchase credited to the buyer's last campaign click
    at or before it, however old; the source is null without one.

    Clicks and purchases meet per user and day, so a user with very many clicks is spread over tasks.
    The last campaign click of each day is then carried forward over the user's days, of which there are few.
    """
    campaign = clicks.where(F.col("user_id").isNotNull() & F.col("click_time").isNotNull()).select(
        "user_id", F.col("click_time").alias("time"), utm_source("page_url").alias("utm_source")
    ).where("utm_source != ''")
    bought = purchases.where(F.col("user_id").isNotNull() & F.col("txn_time").isNotNull()).select(
        "user_id", F.col("txn_time").alias("time"), "amount_in_usd", F.lit(True).alias("bought")
    )
    events = campaign.unionByName(bought, allowMissingColumns=True).withColumn("day", F.to_date("time"))
    # Clicks come before purchases of the same instant, and of clicks at one instant the greatest source last.
    so_far = Window.partitionBy("user_id", "day").orderBy("time", F.asc_nulls_first("bought"), "utm_source")
    same_day = F.last("utm_source", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    last_click = F.max(F.when(F.col("utm_source").isNotNull(), F.struct("time", "utm_source")))
    days = events.groupBy("user_id", "day").agg(last_click["utm_source"].alias("last")).select(
        "user_id", "day", F.last("last", ignorenulls=True).over(before).alias("carried")
    )
    credited = events.withColumn("same_day", same_day).where("bought").join(days, ["user_id", "day"]).select(
        F.col("day").alias("txn_date"), F.coalesce("same_day", "carried").alias("utm_source"), "user_id", "amount_in_usd"
    )
    buyers = credited.groupBy("txn_date", "utm_source", "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount_in_usd").alias("usd"))
    return buyers.groupBy("txn_date", "utm_source").agg(
        F.sum("n").alias("n_txns"), F.count(F.lit(1)).alias("n_buyers"), F.sum("usd").alias("total_usd")
    )


def campaign_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_attribution(cleaned_clicks(spark, data_dir), current_converted(spark, data_dir))


def weekly_retention(clicks: DataFrame) -> DataFrame:
    """How many users of each week's newcomers click in each later week, up to the last week with clicks.

    A user's active weeks are merged into one small set before and after the shuffle, so a user with
    very many clicks costs no more than others. Weeks start on Monday, UTC.
    """
    week = F.to_date(F.date_trunc("week", "click_time"))
    active = clicks.where(F.col("user_id").isNotNull() & F.col("click_time").isNotNull())
    users = active.groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    since = F.transform("weeks", lambda w: (F.date_diff(w, F.array_min("weeks")) / 7).cast("int"))
    seen = users.select(F.array_min("weeks").alias("cohort_week"), F.explode(since).alias("weeks_since"))
    counts = seen.groupBy("cohort_week", "weeks_since").agg(F.count(F.lit(1)).alias("n_active"))
    # From here on there is a row for each pair of weeks at most.
    sizes = counts.where("weeks_since = 0").select("cohort_week", F.col("n_active").alias("cohort_size"))
    last = counts.agg(F.max(F.date_add("cohort_week", F.col("weeks_since") * 7)).alias("last_week"))
    weeks = F.sequence(F.lit(0), (F.date_diff("last_week", "cohort_week") / 7).cast("int"))
    grid = sizes.crossJoin(last).select("cohort_week", "cohort_size", F.explode(weeks).alias("weeks_since"))
    returned = F.coalesce("n_active", F.lit(0).cast("long"))
    return grid.join(counts, ["cohort_week", "weeks_since"], "left").select(
        "cohort_week", "weeks_since", "cohort_size", returned.alias("n_active"), (returned / F.col("cohort_size")).alias("retention")
    )


def weekly_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_retention(cleaned_clicks(spark, data_dir))


# --- DuckDB reference SQL (tests compare the jobs above with these) -------------------------

RELATED_PRODUCTS_SQL = duck.with_ctes(duck.CLICKS) + f""",
p AS (SELECT DISTINCT session_id, {duck.path('page_url')} AS path FROM clicks),
s AS (SELECT * FROM p WHERE starts_with(path, '/product/')),
n AS (
  SELECT a.path, b.path AS related_path, count(*)::BIGINT AS n_sessions
  FROM s a JOIN s b ON a.session_id = b.session_id AND a.path <> b.path GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY n_sessions DESC, related_path COLLATE "C") AS rank FROM n)
SELECT path, rank::INTEGER AS rank, related_path, n_sessions, n_sessions / (SELECT count(*) FROM s WHERE s.path = r.path) AS share
FROM r WHERE rank <= 10
"""

CAMPAIGN_ATTRIBUTION_SQL = duck.with_ctes(duck.RATES, duck.TXN, duck.CLICKS) + """,
u AS (
  SELECT user_id, click_time, regexp_extract(page_url, '^[^?#]*\\?(?:[^#]*?&)??utm_source=([^&#]*)', 1) AS utm_source
  FROM clicks WHERE user_id IS NOT NULL AND click_time IS NOT NULL
),
t AS (
  SELECT CAST(txn_time AS DATE) AS txn_date, user_id, amount_in_usd,
         (SELECT max((click_time, utm_source)) FROM u
          WHERE u.user_id = x.user_id AND u.utm_source <> '' AND u.click_time <= x.txn_time) AS c
  FROM txn_current_usd x WHERE user_id IS NOT NULL AND txn_time IS NOT NULL
)
SELECT txn_date, c[2] AS utm_source, count(*)::BIGINT AS n_txns, count(DISTINCT user_id)::BIGINT AS n_buyers,
       sum(amount_in_usd) AS total_usd
FROM t GROUP BY 1, 2
"""

WEEKLY_RETENTION_SQL = duck.with_ctes(duck.CLICKS) + """,
w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', click_time) AS DATE) AS week FROM clicks
      WHERE user_id IS NOT NULL AND click_time IS NOT NULL),
f AS (SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM w),
g AS (
  SELECT cohort_week, count(DISTINCT user_id)::BIGINT AS cohort_size,
         unnest(range(0, (SELECT max(week) FROM w) - cohort_week + 1, 7)) AS days
  FROM f GROUP BY cohort_week
)
SELECT cohort_week, (days // 7)::INTEGER AS weeks_since, cohort_size, n::BIGINT AS n_active, n / cohort_size AS retention
FROM (SELECT g.*, (SELECT count(*) FROM f WHERE f.cohort_week = g.cohort_week AND f.week = g.cohort_week + g.days::INTEGER) AS n FROM g)
"""
