"""Clickstream analytics over cleaned clicks (copies merged over all days)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.urls import page_path, utm_source
from ledgerline.operators.clean import clean_clicks
from ledgerline.plans import duck
from ledgerline.operators.sessions import sessionize
from ledgerline.operators.topk import top_k_per_group
from ledgerline.sources import tables
from ledgerline.session import use_utc


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def fold_device(c: Column) -> Column:
    """Device spellings folded: trimmed, lower-cased, null as 'unknown'."""
    return F.coalesce(F.lower(_trim_ws(c)), F.lit("unknown"))


def cleaned_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return clean_clicks(tables.click_raw(spark, data_dir))


def session_summary(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_clicks"),
        F.count_distinct("user_id").alias("n_users"),
        F.min("click_time").alias("first_click"),
        F.max("click_time").alias("last_click"),
        ((F.unix_micros(F.max("click_time")) - F.unix_micros(F.min("click_time"))) / 1e6).alias("duration_seconds"),
        F.count_distinct(page_path("page_url")).alias("n_paths"),
    )


def session_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_summary(cleaned_clicks(spark, data_dir))


def sessionize_by_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessionize(cleaned_clicks(spark, data_dir))


def page_views_daily(clicks: DataFrame) -> DataFrame:
    return (
        clicks.where(F.col("click_time").isNotNull())
        .groupBy(F.to_date("click_time").alias("view_date"), page_path("page_url").alias("path"))
        .agg(F.count(F.lit(1)).alias("n_views"), F.count_distinct("user_id").alias("n_users"))
    )


def page_views_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_views_daily(cleaned_clicks(spark, data_dir))


def top_pages_daily(views: DataFrame, k: int = 10) -> DataFrame:
    top = top_k_per_group(
        views, ["view_date"], [F.col("n_views").desc(), F.col("path").asc()], k, shard_on=["path"]
    )
    return top.select("view_date", "rank", "path", "n_views")


def top_pages_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_pages_daily(page_views_daily_job(spark, data_dir))


def device_mix(clicks: DataFrame) -> DataFrame:
    return (
        clicks.where(F.col("click_time").isNotNull())
        .groupBy(F.to_date("click_time").alias("view_date"), fold_device(F.col("device")).alias("device"))
        .agg(F.count(F.lit(1)).alias("n_clicks"), F.count_distinct("session_id").alias("n_sessions"))
    )


def device_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_mix(cleaned_clicks(spark, data_dir))


def location_mix(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy(_trim_ws(F.col("location")).alias("location")).agg(
        F.count(F.lit(1)).alias("n_clicks"), F.count_distinct("user_id").alias("n_users")
    )


def location_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_mix(cleaned_clicks(spark, data_dir))


def utm_source_counts(clicks: DataFrame) -> DataFrame:
    src = utm_source("page_url")
    return (
        clicks.select(src.alias("utm_source"), "session_id")
        .where(F.col("utm_source").isNotNull())
        .groupBy("utm_source")
        .agg(F.count(F.lit(1)).alias("n_clicks"), F.count_distinct("session_id").alias("n_sessions"))
    )


def utm_source_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return utm_source_counts(cleaned_clicks(spark, data_dir))


def checkout_funnel(clicks: DataFrame) -> DataFrame:
    """Sessions per day of first click reaching product, then cart at or after the first
    product view, then checkout at or after the first such cart view.

    The clicks are read and shuffled once: each click looks back over its session in time order
    (clicks of the same instant included), and the sessions are then counted where they lie."""
    c = clicks.where(F.col("click_time").isNotNull()).select(
        "session_id", "click_time", page_path("page_url").alias("path")
    )
    so_far = Window.partitionBy("session_id").orderBy("click_time").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    product = F.max(F.col("path").startswith("/product/")).over(so_far)
    cart = F.max((F.col("path") == "/cart") & F.col("product")).over(so_far)
    reached = c.withColumn("product", product).withColumn("cart", cart)
    per_session = reached.groupBy("session_id").agg(
        F.min("click_time").alias("first_click"), F.max("product").alias("product"), F.max("cart").alias("cart"),
        F.max((F.col("path") == "/checkout") & F.col("cart")).alias("checkout"),
    )
    return per_session.groupBy(F.to_date("first_click").alias("session_date")).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count_if("product").alias("n_product"),
        F.count_if("cart").alias("n_cart"),
        F.count_if("checkout").alias("n_checkout"),
    )


def checkout_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkout_funnel(cleaned_clicks(spark, data_dir))


def heavy_clickers(clicks: DataFrame, k: int = 20) -> DataFrame:
    per_minute = (
        clicks.where(F.col("user_id").isNotNull() & F.col("click_time").isNotNull())
        .groupBy("user_id", F.date_trunc("minute", "click_time").alias("minute"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_user = per_minute.groupBy("user_id").agg(
        F.max("n").alias("max_per_minute"), F.sum("n").alias("n_clicks")
    )
    order = [F.col("max_per_minute").desc(), F.col("n_clicks").desc(), F.col("user_id").asc()]
    top = per_user.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "user_id", F.col("max_per_minute").cast("long"), F.col("n_clicks").cast("long"),
    )


def heavy_clickers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_clickers(cleaned_clicks(spark, data_dir))


def automated_traffic_share(clicks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Per UTC day: clicks, clicks by users flagged as automated, their share, and how many
    flagged users clicked that day.

    A user is flagged when they made at least ``min_share`` of all cleaned clicks (with user
    and time). At most 1 / min_share users can pass, so the flagged set is broadcast with a
    size bound that does not depend on the data.
    """
    c = clicks.where(F.col("user_id").isNotNull() & F.col("click_time").isNotNull())
    per_user = c.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    total = per_user.agg(F.sum("n").alias("total"))
    flagged = per_user.crossJoin(F.broadcast(total)).where(F.col("n") >= F.lit(min_share) * F.col("total"))
    flagged = F.broadcast(flagged.select("user_id", F.lit(True).alias("automated")))
    per_day = c.join(flagged, "user_id", "left").groupBy(F.to_date("click_time").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("n_clicks"),
        F.count_if(F.col("automated").isNotNull()).alias("n_automated_clicks"),
        F.count_distinct(F.when(F.col("automated").isNotNull(), F.col("user_id"))).alias("n_automated_users"),
    )
    return per_day.select(
        "activity_date", "n_clicks", "n_automated_clicks",
        (F.col("n_automated_clicks") / F.col("n_clicks")).alias("automated_share"), "n_automated_users",
    )


def automated_traffic_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return automated_traffic_share(cleaned_clicks(spark, data_dir))


# --- DuckDB reference SQL (tests compare the jobs above with these) -------------------------

_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

SESSION_SUMMARY_SQL = duck.with_ctes(duck.CLICKS) + f"""
SELECT session_id, count(*)::BIGINT AS n_clicks, count(DISTINCT user_id)::BIGINT AS n_users,
       min(click_time) AS first_click, max(click_time) AS last_click,
       (epoch_us(max(click_time)) - epoch_us(min(click_time))) / 1e6 AS duration_seconds,
       count(DISTINCT {duck.path('page_url')})::BIGINT AS n_paths
FROM clicks GROUP BY session_id
"""

SESSIONIZE_BY_GAP_SQL = duck.with_ctes(duck.CLICKS) + """,
c AS (SELECT user_id, click_time FROM clicks WHERE user_id IS NOT NULL AND click_time IS NOT NULL),
f AS (
  SELECT *, CASE WHEN lag(click_time) OVER w IS NULL OR click_time - lag(click_time) OVER w > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS nw
  FROM c WINDOW w AS (PARTITION BY user_id ORDER BY click_time)
),
s AS (SELECT *, sum(nw) OVER (PARTITION BY user_id ORDER BY click_time ROWS UNBOUNDED PRECEDING) AS k FROM f)
SELECT user_id, CAST(k AS INTEGER) AS session_no, min(click_time) AS session_start, max(click_time) AS session_end,
       count(*)::BIGINT AS n_clicks
FROM s GROUP BY user_id, k
"""

PAGE_VIEWS_DAILY_SQL = duck.with_ctes(duck.CLICKS) + f"""
SELECT CAST(click_time AS DATE) AS view_date, {duck.path('page_url')} AS path, count(*)::BIGINT AS n_views,
       count(DISTINCT user_id)::BIGINT AS n_users
FROM clicks WHERE click_time IS NOT NULL GROUP BY 1, 2
"""

TOP_PAGES_DAILY_SQL = duck.with_ctes(duck.CLICKS) + f""",
v AS (
  SELECT CAST(click_time AS DATE) AS view_date, {duck.path('page_url')} AS path, count(*)::BIGINT AS n_views
  FROM clicks WHERE click_time IS NOT NULL GROUP BY 1, 2
)
SELECT view_date, rank, path, n_views FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY view_date ORDER BY n_views DESC, path COLLATE "C" ASC) AS INTEGER) AS rank FROM v
) WHERE rank <= 10
"""

DEVICE_MIX_SQL = duck.with_ctes(duck.CLICKS) + f"""
SELECT CAST(click_time AS DATE) AS view_date, coalesce(lower({_TRIM.format(c='device')}), 'unknown') AS device,
       count(*)::BIGINT AS n_clicks, count(DISTINCT session_id)::BIGINT AS n_sessions
FROM clicks WHERE click_time IS NOT NULL GROUP BY 1, 2
"""

LOCATION_MIX_SQL = duck.with_ctes(duck.CLICKS) + f"""
SELECT {_TRIM.format(c='location')} AS location, count(*)::BIGINT AS n_clicks, count(DISTINCT user_id)::BIGINT AS n_users
FROM clicks GROUP BY 1
"""

UTM_SOURCE_COUNTS_SQL = duck.with_ctes(duck.CLICKS) + """,
u AS (SELECT regexp_extract(page_url, '^[^?#]*\\?(?:[^#]*?&)??utm_source=([^&#]*)', 1) AS utm_source, session_id
      FROM clicks WHERE regexp_matches(page_url, '^[^?#]*\\?(?:[^#]*?&)??utm_source='))
SELECT utm_source, count(*)::BIGINT AS n_clicks, count(DISTINCT session_id)::BIGINT AS n_sessions FROM u GROUP BY 1
"""

CHECKOUT_FUNNEL_SQL = duck.with_ctes(duck.CLICKS) + f""",
c AS (SELECT session_id, click_time, {duck.path('page_url')} AS path FROM clicks WHERE click_time IS NOT NULL),
s AS (
  SELECT session_id, min(click_time) AS first_click,
         min(click_time) FILTER (WHERE starts_with(path, '/product/')) AS product_at
  FROM c GROUP BY session_id
),
s2 AS (
  SELECT s.*, (SELECT min(click_time) FROM c WHERE c.session_id = s.session_id AND c.path = '/cart'
               AND c.click_time >= s.product_at) AS cart_at
  FROM s
),
s3 AS (
  SELECT s2.*, EXISTS (SELECT 1 FROM c WHERE c.session_id = s2.session_id AND c.path = '/checkout'
                       AND c.click_time >= s2.cart_at) AS checkout
  FROM s2
)
SELECT CAST(first_click AS DATE) AS session_date, count(*)::BIGINT AS n_sessions, count(product_at)::BIGINT AS n_product,
       count(cart_at)::BIGINT AS n_cart, count(*) FILTER (WHERE checkout)::BIGINT AS n_checkout
FROM s3 GROUP BY 1
"""

HEAVY_CLICKERS_SQL = duck.with_ctes(duck.CLICKS) + """,
m AS (
  SELECT user_id, date_trunc('minute', click_time) AS minute, count(*) AS n
  FROM clicks WHERE user_id IS NOT NULL AND click_time IS NOT NULL GROUP BY 1, 2
),
u AS (SELECT user_id, max(n)::BIGINT AS max_per_minute, sum(n)::BIGINT AS n_clicks FROM m GROUP BY user_id)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY max_per_minute DESC, n_clicks DESC, user_id) AS INTEGER) AS rank,
         user_id, max_per_minute, n_clicks FROM u
) WHERE rank <= 20
"""

AUTOMATED_TRAFFIC_SHARE_SQL = duck.with_ctes(duck.CLICKS) + """,
c AS (SELECT * FROM clicks WHERE user_id IS NOT NULL AND click_time IS NOT NULL),
u AS (SELECT user_id, count(*) AS n FROM c GROUP BY user_id),
f AS (SELECT user_id FROM u WHERE n >= 0.01 * (SELECT sum(n) FROM u))
SELECT CAST(click_time AS DATE) AS activity_date, count(*)::BIGINT AS n_clicks,
       count(f.user_id)::BIGINT AS n_automated_clicks, count(f.user_id) / count(*) AS automated_share,
       count(DISTINCT f.user_id)::BIGINT AS n_automated_users
FROM c LEFT JOIN f USING (user_id) GROUP BY 1
"""
