"""US-dollar reporting over cleaned and current transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.clean import current_transactions
from ledgerline.operators.currency import convert_to_usd
from ledgerline.plans import duck
from ledgerline.plans.etl import cleaned_transactions
from ledgerline.sources import rates as rate_src
from ledgerline.sources import tables
from ledgerline.session import bounded_broadcast, use_utc


def usd_report(cleaned: DataFrame) -> DataFrame:
    """What the cleaned transactions are worth in US dollars, per currency text as delivered
    (exact text, null its own group). A plain grouped aggregate: partial sums per task, one
    small shuffle of (currency, partial) rows."""
    return cleaned.groupBy("currency").agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.count("amount").alias("n_amounts"),
        F.sum("amount_in_usd").alias("total_usd"),
    )


def usd_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return usd_report(cleaned_transactions(spark, data_dir))


def unmatched_currency_report(cleaned: DataFrame, rates: DataFrame) -> DataFrame:
    """Cleaned transactions whose currency text is null or has no rate (taken at rate 1)."""
    codes = bounded_broadcast(rates.select("currency").distinct())
    unmatched = cleaned.join(codes, cleaned["currency"] == codes["currency"], "left_anti")
    return unmatched.groupBy("currency").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("amount").alias("n_amounts"),
        F.sum("amount").alias("total_amount"),
    )


def unmatched_currency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = rate_src.latest_rates(tables.rate_responses(spark, data_dir))
    return unmatched_currency_report(cleaned_transactions(spark, data_dir), rates)


def currency_spellings(txn_raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Distinct raw currency texts with counts, and whether the text (or its trimmed,
    upper-cased form) is a code of the latest accepted snapshot."""
    counts = txn_raw.groupBy("currency").agg(F.count(F.lit(1)).alias("n_rows"))
    codes = rates.select("currency").distinct()
    codes_b = bounded_broadcast(codes)
    canonical = F.upper(F.regexp_replace("currency", r"^\s+|\s+$", ""))
    with_canon = counts.withColumn("canonical", canonical)
    exact = codes_b.select(F.col("currency").alias("_exact"))
    canon = codes_b.select(F.col("currency").alias("_canon"))
    out = with_canon.join(exact, with_canon["currency"] == exact["_exact"], "left").join(
        canon, with_canon["canonical"] == canon["_canon"], "left"
    )
    return out.select(
        "currency", "canonical", "n_rows",
        F.col("_exact").isNotNull().alias("exact_match"),
        F.col("_canon").isNotNull().alias("canonical_match"),
    )


def currency_spellings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    rates = rate_src.latest_rates(tables.rate_responses(spark, data_dir))
    return currency_spellings(tables.txn_raw(spark, data_dir), rates)


def current_converted(spark: SparkSession, data_dir: str, count_versions: bool = False) -> DataFrame:
    """Current transactions (latest version per txn_id) with amount_in_usd at the latest rates."""
    use_utc(spark)
    cur = current_transactions(tables.txn_raw(spark, data_dir), count_versions=count_versions)
    rates = rate_src.latest_rates(tables.rate_responses(spark, data_dir))
    return convert_to_usd(cur, rates)


def daily_usd_revenue(current: DataFrame) -> DataFrame:
    """Per UTC day of txn_time: transactions, refunds and US-dollar total."""
    return (
        current.where(F.col("txn_time").isNotNull())
        .groupBy(F.to_date("txn_time").alias("txn_date"))
        .agg(
            F.count(F.lit(1)).alias("n_txns"),
            F.count_if(F.col("amount") < 0).alias("n_refunds"),
            F.sum("amount_in_usd").alias("total_usd"),
        )
    )


def daily_usd_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_usd_revenue(current_converted(spark, data_dir))


def rolling_7day_usd(daily: DataFrame) -> DataFrame:
    """Seven-day rolling revenue per calendar day, gaps filled with 0.

    The input has one row per day, so the calendar (a generated date sequence) and the
    range-framed window run over a few hundred rows whatever the data size.
    """
    days = daily.select("txn_date", F.coalesce("total_usd", F.lit(0.0)).alias("day_usd"))
    bounds = days.agg(F.min("txn_date").alias("lo"), F.max("txn_date").alias("hi"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("txn_date")
    )
    filled = calendar.join(days, "txn_date", "left").select(
        "txn_date", F.coalesce("day_usd", F.lit(0.0)).alias("day_usd")
    )
    w = Window.orderBy(F.unix_date("txn_date")).rangeBetween(-6, 0)
    return filled.select("txn_date", "day_usd", F.sum("day_usd").over(w).alias("rolling_usd"))


def rolling_7day_usd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_7day_usd(daily_usd_revenue_job(spark, data_dir))


def user_spend_totals(current: DataFrame) -> DataFrame:
    return (
        current.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_txns"),
            F.sum("amount_in_usd").alias("total_usd"),
            F.min("txn_time").alias("first_txn"),
            F.max("txn_time").alias("last_txn"),
        )
    )


def user_spend_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_spend_totals(current_converted(spark, data_dir))


def top_spenders(totals: DataFrame, k: int = 20) -> DataFrame:
    """The k users with the highest spend. orderBy + limit plans as a per-task top-k followed
    by one merge of k rows per task (TakeOrderedAndProject), not a global sort."""
    top = (
        totals.where(F.col("total_usd").isNotNull())
        .orderBy(F.col("total_usd").desc(), F.col("user_id").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("total_usd").desc(), F.col("user_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "user_id", "total_usd", "n_txns"
    )


def top_spenders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_spenders(user_spend_totals_job(spark, data_dir))


# --- DuckDB reference SQL (tests compare the jobs above with these) -------------------------

USD_REPORT_SQL = duck.with_ctes(duck.RATES, duck.TXN) + """
SELECT currency, count(*)::BIGINT AS n_txns, count(amount)::BIGINT AS n_amounts, sum(amount_in_usd) AS total_usd
FROM txn_converted GROUP BY currency
"""

UNMATCHED_CURRENCY_SQL = duck.with_ctes(duck.RATES, duck.TXN) + """
SELECT currency, count(*)::BIGINT AS n_rows, count(amount)::BIGINT AS n_amounts, sum(amount) AS total_amount
FROM txn_converted WHERE currency IS NULL OR currency NOT IN (SELECT currency FROM latest_rates)
GROUP BY currency
"""

CURRENCY_SPELLINGS_SQL = duck.with_ctes(duck.RATES) + """
SELECT currency, upper(trim(currency)) AS canonical, count(*)::BIGINT AS n_rows,
       coalesce(currency IN (SELECT currency FROM latest_rates), false) AS exact_match,
       coalesce(upper(trim(currency)) IN (SELECT currency FROM latest_rates), false) AS canonical_match
FROM txn_raw GROUP BY currency
"""

DAILY_USD_REVENUE_SQL = duck.with_ctes(duck.RATES, duck.TXN) + """
SELECT CAST(txn_time AS DATE) AS txn_date, count(*)::BIGINT AS n_txns,
       count(*) FILTER (WHERE amount < 0)::BIGINT AS n_refunds, sum(amount_in_usd) AS total_usd
FROM txn_current_usd WHERE txn_time IS NOT NULL GROUP BY 1
"""

ROLLING_7DAY_USD_SQL = duck.with_ctes(duck.RATES, duck.TXN) + """,
daily AS (
  SELECT CAST(txn_time AS DATE) AS d, coalesce(sum(amount_in_usd), 0.0) AS usd
  FROM txn_current_usd WHERE txn_time IS NOT NULL GROUP BY 1
),
cal AS (
  SELECT CAST(g AS DATE) AS d
  FROM (SELECT min(d) AS lo, max(d) AS hi FROM daily) b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS s(g)
),
filled AS (SELECT cal.d, coalesce(daily.usd, 0.0) AS usd FROM cal LEFT JOIN daily USING (d))
SELECT d AS txn_date, usd AS day_usd,
       sum(usd) OVER (ORDER BY d RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS rolling_usd
FROM filled
"""

USER_SPEND_TOTALS_SQL = duck.with_ctes(duck.RATES, duck.TXN) + """
SELECT user_id, count(*)::BIGINT AS n_txns, sum(amount_in_usd) AS total_usd,
       min(txn_time) AS first_txn, max(txn_time) AS last_txn
FROM txn_current_usd WHERE user_id IS NOT NULL GROUP BY user_id
"""

TOP_SPENDERS_SQL = duck.with_ctes(duck.RATES, duck.TXN) + """,
totals AS (
  SELECT user_id, count(*)::BIGINT AS n_txns, sum(amount_in_usd) AS total_usd
  FROM txn_current_usd WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_usd DESC, user_id ASC) AS INTEGER) AS rank,
         user_id, total_usd, n_txns
  FROM totals WHERE total_usd IS NOT NULL
) WHERE rank <= 20
"""
