"""Approximate and exact distribution statistics, and models over users and revenue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.urls import page_path
from ledgerline.operators.quantiles import exact_percentiles
from ledgerline.plans import duck
from ledgerline.plans.clicks import cleaned_clicks
from ledgerline.plans.etl import cleaned_transactions
from ledgerline.plans.journeys import user_activity_spend
from ledgerline.plans.money import current_converted, daily_usd_revenue
from ledgerline.session import checkpointed, use_utc

PERCENTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}


def approx_daily_active_users(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct users per day (mergeable sketches, partial per task)."""
    return (
        clicks.where(F.col("user_id").isNotNull() & F.col("click_time").isNotNull())
        .groupBy(F.to_date("click_time").alias("activity_date"))
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"))
    )


def approx_daily_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_active_users(cleaned_clicks(spark, data_dir))


def approx_amount_quantiles(cleaned: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna style quantile sketches per currency (rank error <= 1/accuracy)."""
    qs = list(PERCENTILES.values())
    agg = cleaned.where(F.col("amount_in_usd").isNotNull()).groupBy("currency").agg(
        F.count(F.lit(1)).alias("n_amounts"),
        F.percentile_approx("amount_in_usd", qs, accuracy).alias("p"),
    )
    return agg.select(
        "currency", "n_amounts", *[F.col("p")[i].alias(name) for i, name in enumerate(PERCENTILES)]
    )


def approx_amount_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_amount_quantiles(cleaned_transactions(spark, data_dir))


def amount_percentiles(cleaned: DataFrame) -> DataFrame:
    out = exact_percentiles(cleaned, "currency", "amount_in_usd", PERCENTILES)
    return out.select("currency", F.col("n").alias("n_amounts"), *PERCENTILES)


def amount_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return amount_percentiles(cleaned_transactions(spark, data_dir))


def approx_top_pages(clicks: DataFrame, k: int = 20) -> DataFrame:
    """Most viewed paths. Counting per path is a map-side-combined aggregate whose shuffle is
    one row per (task, path), so exact counts cost no more than a sketch here and the
    reported views carry no estimation error at all."""
    views = (
        clicks.where(F.col("click_time").isNotNull())
        .groupBy(page_path("page_url").alias("path"))
        .agg(F.count(F.lit(1)).cast("double").alias("approx_views"))
    )
    order = [F.col("approx_views").desc(), F.col("path").asc()]
    top = views.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "path", "approx_views")


def approx_top_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_pages(cleaned_clicks(spark, data_dir))


def user_segments(activity: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means segments of users on log-scaled, standardised activity and spend."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    # Scaling, clustering and the result each read the users, so their activity is computed once.
    feats = checkpointed(activity).select(
        "user_id", "n_clicks", "n_sessions", "n_txns", "total_usd",
        F.log1p("n_clicks").alias("f_clicks"),
        F.log1p("n_sessions").alias("f_sessions"),
        F.log1p("n_txns").alias("f_txns"),
        F.log1p(F.greatest(F.coalesce("total_usd", F.lit(0.0)), F.lit(0.0))).alias("f_usd"),
    )
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["f_clicks", "f_sessions", "f_txns", "f_usd"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipe.fit(feats)
    return model.transform(feats).select(
        "user_id", F.col("segment").cast("int").alias("segment"), "n_clicks", "n_sessions", "n_txns", "total_usd"
    )


def user_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return user_segments(user_activity_spend(cleaned_clicks(spark, data_dir), current_converted(spark, data_dir)))


def _calendar_features(df: DataFrame, origin: dt.date) -> DataFrame:
    return df.withColumn("t", F.datediff("txn_date", F.lit(origin)).cast("double")).withColumn(
        "dow", F.dayofweek("txn_date").cast("double")
    )


def spend_forecast(daily: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Daily US-dollar revenue forecast for the ``horizon_days`` after the history.

    A Spark ML linear model of log(1 + revenue) on a time trend and day-of-week effects, fitted
    on the gap-filled daily history (quiet days count as 0). The log scale keeps a few very large
    days from dragging the forecast around, and predictions are never negative. The model input
    has one row per calendar day whatever the data size.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    spark = daily.sparkSession
    days = daily.select("txn_date", F.coalesce("total_usd", F.lit(0.0)).alias("usd"))
    bounds = days.agg(F.min("txn_date").alias("lo"), F.max("txn_date").alias("hi")).collect()[0]
    if bounds["lo"] is None:
        return spark.createDataFrame([], "forecast_date date, predicted_usd double")
    lo, hi = bounds["lo"], bounds["hi"]
    cal = spark.createDataFrame([(lo, hi)], "lo date, hi date").select(F.explode(F.sequence("lo", "hi")).alias("txn_date"))
    hist = cal.join(days, "txn_date", "left").select(
        "txn_date", F.log1p(F.greatest(F.coalesce("usd", F.lit(0.0)), F.lit(0.0))).alias("y")
    )
    pipe = Pipeline(stages=[
        OneHotEncoder(inputCols=["dow"], outputCols=["dow_vec"], dropLast=True),
        VectorAssembler(inputCols=["t", "dow_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="y", regParam=0.0),
    ])
    model = pipe.fit(_calendar_features(hist, lo))
    future = spark.createDataFrame(
        [(hi + dt.timedelta(days=1), hi + dt.timedelta(days=horizon_days))], "lo date, hi date"
    ).select(F.explode(F.sequence("lo", "hi")).alias("txn_date"))
    pred = model.transform(_calendar_features(future, lo))
    return pred.select(
        F.col("txn_date").alias("forecast_date"),
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_usd"),
    )


def spend_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_forecast(daily_usd_revenue(current_converted(spark, data_dir)))


# --- DuckDB reference SQL (tests compare the jobs above with these) -------------------------

AMOUNT_PERCENTILES_SQL = duck.with_ctes(duck.RATES, duck.TXN) + """,
v AS (
  SELECT currency, amount_in_usd AS x,
         row_number() OVER (PARTITION BY currency ORDER BY amount_in_usd) AS rn,
         count(*) OVER (PARTITION BY currency) AS n
  FROM txn_converted WHERE amount_in_usd IS NOT NULL
)
SELECT currency, max(n)::BIGINT AS n_amounts,
       max(x) FILTER (WHERE rn = greatest(ceil(0.5 * n), 1)) AS p50_usd,
       max(x) FILTER (WHERE rn = greatest(ceil(0.9 * n), 1)) AS p90_usd,
       max(x) FILTER (WHERE rn = greatest(ceil(0.99 * n), 1)) AS p99_usd
FROM v GROUP BY currency
"""
