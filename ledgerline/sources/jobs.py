"""Jobs over the saved exchange-rate replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans import duck
from ledgerline.sources import rates as rate_src
from ledgerline.sources import tables
from ledgerline.session import new_work_path, use_utc


def check_rate_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_src.check_rate_responses(tables.rate_responses(spark, data_dir))


def rate_snapshot_load(responses: DataFrame, out_path: str) -> DataFrame:
    """Classify every reply, write the rates of the accepted ones as a new table at
    ``out_path`` (an existing folder is an error, never replaced) and return it."""
    rates = rate_src.accepted_rates(responses)
    rates.write.mode("errorifexists").parquet(out_path)
    return responses.sparkSession.read.parquet(out_path)


def rate_snapshot_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return rate_snapshot_load(tables.rate_responses(spark, data_dir), new_work_path(spark, "rates"))


def select_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_src.select_rates(tables.rate_responses(spark, data_dir))


def validate_rate_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_src.validate_rate_table(tables.rate_responses(spark, data_dir))


def rate_history(responses: DataFrame) -> DataFrame:
    """Per UTC day with an accepted snapshot: each code's rate from that day's last snapshot."""
    snaps = rate_src.accepted_snapshots(responses).withColumn("rate_date", F.to_date("fetched_at"))
    last = snaps.groupBy("rate_date").agg(
        F.max_by("snapshot_id", F.struct("fetched_at", "snapshot_id")).alias("snapshot_id")
    )
    rates = rate_src.accepted_rates(responses).select("snapshot_id", "currency", "rate")
    return last.join(rates, "snapshot_id").select("rate_date", "currency", "rate", "snapshot_id")


def rate_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return rate_history(tables.rate_responses(spark, data_dir))


def rate_day_change(history: DataFrame) -> DataFrame:
    w = Window.partitionBy("currency").orderBy("rate_date")
    prev = F.lag("rate").over(w)
    return history.select(
        "currency", "rate_date", "rate", prev.alias("prev_rate"),
        ((F.col("rate") / prev - 1) * 100).alias("pct_change"),
    )


def rate_day_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_day_change(rate_history_job(spark, data_dir))


# --- DuckDB reference SQL (tests compare the jobs above with these) -------------------------

_BODY_STATS = """
WITH valid AS (
  SELECT snapshot_id, fetched_at, http_status, CASE WHEN json_valid(body) THEN body END AS j FROM rate_responses
),
parsed AS (
  SELECT snapshot_id, fetched_at, http_status, j AS body, coalesce(json_type(j) = 'OBJECT', false) AS is_object
  FROM valid
),
obj AS (
  SELECT snapshot_id, json_extract(CASE WHEN is_object THEN body END, '$.conversion_rates') AS cr FROM parsed
  WHERE json_type(json_extract(CASE WHEN is_object THEN body END, '$.conversion_rates')) = 'OBJECT'
),
kv AS (
  SELECT snapshot_id, json_type(cr, '$."' || k || '"') AS typ,
         TRY_CAST(json_extract_string(cr, '$."' || k || '"') AS DOUBLE) AS rate
  FROM obj, unnest(json_keys(cr)) AS u(k)
),
stats AS (
  SELECT o.snapshot_id, len(json_keys(o.cr)) AS n_keys,
         (SELECT count(*) FROM kv WHERE kv.snapshot_id = o.snapshot_id AND typ NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')) AS n_nonnum,
         (SELECT count(*) FROM kv WHERE kv.snapshot_id = o.snapshot_id
            AND NOT coalesce(typ IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND rate > 0, false)) AS n_nonpos,
         (SELECT count(*) FROM kv WHERE kv.snapshot_id = o.snapshot_id
            AND NOT coalesce(typ IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND rate > 0 AND isfinite(rate), false)) AS n_bad
  FROM obj o
)
"""

CHECK_RATE_RESPONSES_SQL = _BODY_STATS + """
SELECT p.snapshot_id, make_timestamp(epoch_us(p.fetched_at)) AS fetched_at, p.http_status,
  CASE WHEN p.http_status IS NULL OR p.http_status <> 200 THEN 'http_error'
       WHEN NOT p.is_object THEN 'malformed'
       WHEN coalesce(json_extract_string(p.body, '$.result') <> 'success', true) THEN 'api_error'
       WHEN s.snapshot_id IS NULL OR s.n_nonnum > 0 THEN 'malformed'
       WHEN s.n_bad > 0 THEN 'bad_rate'
       ELSE 'ok' END AS status,
  CASE WHEN s.snapshot_id IS NOT NULL AND s.n_nonnum = 0 THEN CAST(s.n_keys AS INTEGER) END AS n_rates
FROM parsed p LEFT JOIN stats s USING (snapshot_id)
"""

VALIDATE_RATE_TABLE_SQL = _BODY_STATS + """
SELECT p.snapshot_id, CAST(s.n_keys AS INTEGER) AS n_rates, CAST(s.n_nonpos AS INTEGER) AS n_nonpositive,
       list_filter(['USD', 'EUR', 'GBP', 'INR', 'JPY'],
                   lambda x: NOT list_contains(json_keys(json_extract(p.body, '$.conversion_rates')), x)) AS missing_core,
       coalesce(json_type(p.body, '$.conversion_rates.USD') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                AND TRY_CAST(json_extract_string(p.body, '$.conversion_rates.USD') AS DOUBLE) = 1.0, false) AS usd_is_one,
       s.n_nonpos = 0 AND len(list_filter(['USD', 'EUR', 'GBP', 'INR', 'JPY'],
                   lambda x: NOT list_contains(json_keys(json_extract(p.body, '$.conversion_rates')), x))) = 0 AS valid
FROM parsed p JOIN stats s USING (snapshot_id)
WHERE p.is_object AND json_extract_string(p.body, '$.result') = 'success'
"""

RATE_SNAPSHOT_LOAD_SQL = duck.with_ctes(duck.RATES) + """
SELECT snapshot_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, currency, rate FROM accepted_rates
"""

SELECT_RATES_SQL = duck.with_ctes(duck.RATES) + """
SELECT a.snapshot_id, c.currency, r.rate, r.rate IS NOT NULL AS present
FROM accepted_snaps a CROSS JOIN (VALUES ('INR'), ('EUR'), ('GBP'), ('JPY')) AS c(currency)
LEFT JOIN accepted_rates r ON r.snapshot_id = a.snapshot_id AND r.currency = c.currency
"""

_RATE_HISTORY_CTES = duck.with_ctes(duck.RATES) + """,
days AS (
  SELECT CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS rate_date,
         arg_max(snapshot_id, (fetched_at, snapshot_id)) AS snapshot_id
  FROM accepted_snaps GROUP BY 1
),
history AS (
  SELECT d.rate_date, r.currency, r.rate, d.snapshot_id FROM days d JOIN accepted_rates r USING (snapshot_id)
)
"""

RATE_HISTORY_SQL = _RATE_HISTORY_CTES + "SELECT * FROM history"

RATE_DAY_CHANGE_SQL = _RATE_HISTORY_CTES + """
SELECT currency, rate_date, rate, lag(rate) OVER w AS prev_rate, (rate / lag(rate) OVER w - 1) * 100 AS pct_change
FROM history WINDOW w AS (PARTITION BY currency ORDER BY rate_date)
"""
