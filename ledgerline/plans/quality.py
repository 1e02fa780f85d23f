"""Profiling, validation and data-quality reports over the raw feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.timeparse import parse_utc
from ledgerline.operators import profile
from ledgerline.plans import duck
from ledgerline.operators.asof import asof_snapshot_by_day
from ledgerline.operators.clean import (
    CLICK_VERSION, TXN_VERSION, check_missing, dedupe_rows, filter_once, nan_to_null, quarantined,
)
from ledgerline.operators.currency import convert_to_usd
from ledgerline.plans.etl import cleaned_clickstream, cleaned_transactions
from ledgerline.sources import rates as rate_src
from ledgerline.sources import tables
from ledgerline.session import bounded_broadcast, checkpointed, use_utc

# The raw feeds and their time columns; rows equal in (src_file, src_line) are copies.
FEEDS = {"transactions": ("txn_raw", "txn_time"), "clickstream": ("click_raw", "click_time")}
COPY_KEY = ["src_file", "src_line"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def profile_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = [
        profile.profile_schema(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"), name)
        for name in ["txn_raw", "click_raw", "csv_drops", "deliveries", "rate_responses"]
    ]
    return _union(frames)


def profile_nulls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([
        profile.profile_nulls(tables.read_table(spark, data_dir, t), ds) for ds, (t, _) in FEEDS.items()
    ])


def profile_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = []
    for ds, (t, _) in FEEDS.items():
        counts = profile.row_counts(tables.read_table(spark, data_dir, t), COPY_KEY)
        frames.append(counts.select(F.lit(ds).alias("dataset"), "n_rows", "duplicate_count"))
    return _union(frames)


def profile_raw_datasets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types, null counts, row and duplicate counts of the raw feeds before cleaning."""
    frames = []
    for ds, (t, _) in FEEDS.items():
        df = tables.read_table(spark, data_dir, t)
        types = profile.profile_schema(df, ds).withColumnRenamed("table_name", "dataset")
        nulls = profile.profile_nulls(df, ds)
        counts = profile.row_counts(df, COPY_KEY)
        frames.append(
            types.join(nulls, ["dataset", "column_name"]).crossJoin(counts).select(
                "dataset", "position", "column_name", "data_type", "null_count", "n_rows", "duplicate_count"
            )
        )
    return _union(frames)


def quarantine_bad_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return _union([
        quarantined(tables.read_table(spark, data_dir, t), ds, col) for ds, (t, col) in FEEDS.items()
    ])


def record_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    frames = []
    clean = {"transactions": cleaned_transactions(spark, data_dir), "clickstream": cleaned_clickstream(spark, data_dir)}
    for ds, (t, col) in FEEDS.items():
        raw = tables.read_table(spark, data_dir, t)
        r = raw.agg(
            F.count(F.lit(1)).alias("n_raw"),
            F.count_if(F.col(col).isNotNull() & parse_utc(col).isNull()).alias("n_quarantined"),
        )
        c = clean[ds].agg(F.count(F.lit(1)).alias("n_clean"))
        frames.append(r.crossJoin(c).select(F.lit(ds).alias("dataset"), "n_raw", "n_quarantined", "n_clean"))
    return _union(frames)


def preview_rows_job(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First rows in landing order. orderBy + limit is a per-task top-n plus one small merge."""
    order = [F.col("ingest_date"), F.col("src_file"), F.col("src_line")]
    raw = tables.txn_raw(spark, data_dir)
    first = raw.orderBy(*order).limit(n)
    return first.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("row_no"), *raw.columns
    )


def late_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    frames = []
    for ds, (t, col) in FEEDS.items():
        raw = tables.read_table(spark, data_dir, t).select("ingest_date", parse_utc(col).alias("ts"))
        frames.append(
            filter_once(raw, lambda r: r["ts"].isNotNull())
            .select(F.lit(ds).alias("dataset"), F.datediff("ingest_date", F.to_date("ts")).cast("int").alias("lag_days"))
            .groupBy("dataset", "lag_days").agg(F.count(F.lit(1)).alias("n_rows"))
        )
    return _union(frames)


def parse_utc_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    texts = tables.txn_raw(spark, data_dir).select(F.col("txn_time").alias("raw_time")).unionByName(
        tables.click_raw(spark, data_dir).select(F.col("click_time").alias("raw_time"))
    ).where(F.col("raw_time").isNotNull()).distinct()
    ts = parse_utc("raw_time")
    return texts.select("raw_time", ts.alias("utc_time"), ts.isNotNull().alias("parsed"))


def check_missing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_missing(tables.txn_raw(spark, data_dir))


def dedupe_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_rows(tables.txn_raw(spark, data_dir))


def convert_to_usd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row, copies included, with the rate used and its US-dollar amount."""
    raw = tables.txn_raw(spark, data_dir)
    rates = rate_src.latest_rates(tables.rate_responses(spark, data_dir))
    out = convert_to_usd(raw, rates, keep_rate=True)
    return out.select("txn_id", "src_file", "src_line", "currency", "amount", "rate_used", "amount_in_usd")


def txn_version_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    raw = tables.txn_raw(spark, data_dir).select(
        "txn_id", "ingest_date", "user_id", nan_to_null("amount").alias("amount"), "currency", "txn_time",
        parse_utc("txn_time").alias("t"),
    )
    usable = filter_once(raw, lambda r: r["txn_time"].isNull() | r["t"].isNotNull())
    rows = usable.select(
        "txn_id", "ingest_date", "amount", F.struct("user_id", "amount", "currency", "t").alias("version"),
    )
    per = rows.groupBy("txn_id").agg(
        F.count_distinct("version").alias("n_versions"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("ingest_date").alias("first_ingest"),
        F.max("ingest_date").alias("last_ingest"),
        F.array_sort(F.collect_set("amount")).alias("amounts"),
    )
    return per.where(F.col("n_versions") > 1)


def quality_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    codes = bounded_broadcast(
        rate_src.latest_rates(tables.rate_responses(spark, data_dir)).select(F.col("currency").alias("_code"))
    )
    frames = []
    for ds, (t, col) in FEEDS.items():
        raw = tables.read_table(spark, data_dir, t)
        if ds == "transactions":
            raw = raw.join(codes, raw["currency"] == codes["_code"], "left")
            unknown = F.count_if(F.col("_code").isNull()).cast("long")
        else:
            unknown = F.lit(None).cast("long")
        frames.append(
            raw.groupBy("ingest_date").agg(
                F.count(F.lit(1)).alias("n_rows"),
                (F.count(F.lit(1)) - F.count_distinct(*COPY_KEY)).alias("n_copies"),
                F.count_if(F.col(col).isNull()).alias("n_null_time"),
                F.count_if(F.col(col).isNotNull() & parse_utc(col).isNull()).alias("n_bad_time"),
                F.count_if(F.col("user_id").isNull()).alias("n_null_user"),
                unknown.alias("n_unknown_currency"),
            ).select(F.lit(ds).alias("dataset"), "*")
        )
    return _union(frames)


def _stage_counts(raw: DataFrame, dataset: str, time_column: str, version: list[str]) -> DataFrame:
    """Per ingest day: rows read, rows with an unparseable time, and rows left once copies are merged."""
    values = [nan_to_null(c).alias(c) if c == "amount" else F.col(c) for c in version if c != time_column]
    rows = raw.select("ingest_date", *values, *_time_and_flag(time_column))
    per_version = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_version.groupBy("ingest_date").agg(
        F.sum("n").alias("read"),
        F.coalesce(F.sum(F.when(F.col("bad_time"), F.col("n"))), F.lit(0)).alias("quarantined"),
        F.count_if(~F.col("bad_time")).alias("deduplicated"),
    ).withColumn("dataset", F.lit(dataset))


def _time_and_flag(time_column: str) -> tuple[Column, Column]:
    parsed = parse_utc(time_column)
    return parsed.alias("parsed_time"), (F.col(time_column).isNotNull() & parsed.isNull()).alias("bad_time")


def run_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage counts of the daily load for every ingest day, with one scan of each feed.

    The counts of both feeds become one row per day, on which the day's rate snapshot is looked
    up. A day without a qualifying snapshot reports transactions as failed with 0 written.
    """
    use_utc(spark)
    counts = _stage_counts(tables.txn_raw(spark, data_dir), "transactions", "txn_time", TXN_VERSION).unionByName(
        _stage_counts(tables.click_raw(spark, data_dir), "clickstream", "click_time", CLICK_VERSION)
    )
    names = [(ds, n) for ds in FEEDS for n in ("read", "quarantined", "deduplicated")]
    days = checkpointed(counts.groupBy("ingest_date").agg(
        *[F.coalesce(F.sum(F.when(F.col("dataset") == ds, F.col(n))), F.lit(0)).alias(f"{ds}_{n}") for ds, n in names]
    ))
    days = asof_snapshot_by_day(days, "ingest_date", rate_src.accepted_snapshots(tables.rate_responses(spark, data_dir)))

    def stage(dataset: str, name: str, n: Column, status: Column) -> Column:
        return F.struct(
            F.lit(dataset).alias("dataset"), F.lit(name).alias("stage"), status.alias("status"),
            n.cast("long").alias("n_rows"),
        )

    ok = F.lit("ok")
    stages = [stage(ds, n, F.col(f"{ds}_{n}"), ok) for ds, n in names]
    rated = F.col("snapshot_id").isNotNull()
    stages.append(stage(
        "transactions", "written", F.when(rated, F.col("transactions_deduplicated")).otherwise(0),
        F.when(rated, "ok").otherwise("failed"),
    ))
    stages.append(stage("clickstream", "written", F.col("clickstream_deduplicated"), ok))
    return days.select("ingest_date", F.inline(F.array(*stages))).select(
        "dataset", "ingest_date", "stage", "status", "n_rows"
    )


def stream_late_row_count_job(spark: SparkSession, data_dir: str, delay_hours: int = 48) -> DataFrame:
    """Rows of each landing day that fall behind an event-time watermark of the newest time
    seen on earlier days minus the delay — what a stream fed one landing day per micro-batch
    would see as late. The running maximum runs over one row per day."""
    use_utc(spark)
    frames = []
    for ds, (t, col) in FEEDS.items():
        raw = tables.read_table(spark, data_dir, t).select("ingest_date", parse_utc(col).alias("ts"))
        per_day = raw.groupBy("ingest_date").agg(F.max("ts").alias("day_max"), F.count(F.lit(1)).alias("n_rows"))
        w = Window.orderBy("ingest_date").rowsBetween(Window.unboundedPreceding, -1)
        marks = per_day.select(
            "ingest_date", "n_rows",
            (F.max("day_max").over(w) - F.expr(f"INTERVAL {delay_hours} HOURS")).alias("watermark"),
        )
        marks_b = bounded_broadcast(marks.select("ingest_date", "watermark").withColumnRenamed("ingest_date", "_d"))
        late = raw.join(marks_b, raw["ingest_date"] == marks_b["_d"]).groupBy("ingest_date").agg(
            F.count_if(F.col("ts") < F.col("watermark")).alias("n_late")
        )
        frames.append(
            marks.join(late, "ingest_date", "left").select(
                F.lit(ds).alias("dataset"), "ingest_date", "n_rows",
                F.coalesce("n_late", F.lit(0)).cast("long").alias("n_late"), "watermark",
            )
        )
    return _union(frames)


# --- DuckDB reference SQL (tests compare the jobs above with these) -------------------------

def _nulls_sql(table: str, dataset: str, cols: list[str], doubles: tuple[str, ...] = ("amount",)) -> str:
    parts = []
    for c in cols:
        cond = f"{c} IS NULL OR isnan({c})" if c in doubles else f"{c} IS NULL"
        parts.append(f"SELECT '{dataset}' AS dataset, '{c}' AS column_name, "
                     f"count(*) FILTER (WHERE {cond})::BIGINT AS null_count FROM {table}")
    return "\nUNION ALL ".join(parts)


PROFILE_NULLS_SQL = _nulls_sql("txn_raw", "transactions", [f.name for f in schemas.TXN_RAW.fields]) + \
    "\nUNION ALL " + _nulls_sql("click_raw", "clickstream", [f.name for f in schemas.CLICK_RAW.fields])

PROFILE_DUPLICATES_SQL = """
SELECT 'transactions' AS dataset, count(*)::BIGINT AS n_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM txn_raw)))::BIGINT AS duplicate_count FROM txn_raw
UNION ALL
SELECT 'clickstream', count(*)::BIGINT, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM click_raw)))::BIGINT
FROM click_raw
"""

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT 'transactions' AS dataset, src_file, src_line, ingest_date, txn_time AS raw_time, 'unparseable_time' AS reason
FROM txn_raw WHERE txn_time IS NOT NULL AND ({duck.parse('txn_time')}) IS NULL
UNION ALL
SELECT 'clickstream', src_file, src_line, ingest_date, click_time, 'unparseable_time'
FROM click_raw WHERE click_time IS NOT NULL AND ({duck.parse('click_time')}) IS NULL
"""

LATE_ARRIVALS_SQL = f"""
SELECT dataset, lag_days, count(*)::BIGINT AS n_rows FROM (
  SELECT 'transactions' AS dataset, CAST(ingest_date - CAST({duck.parse('txn_time')} AS DATE) AS INTEGER) AS lag_days
  FROM txn_raw WHERE ({duck.parse('txn_time')}) IS NOT NULL
  UNION ALL
  SELECT 'clickstream', CAST(ingest_date - CAST({duck.parse('click_time')} AS DATE) AS INTEGER)
  FROM click_raw WHERE ({duck.parse('click_time')}) IS NOT NULL
) GROUP BY dataset, lag_days
"""

PARSE_UTC_TIMES_SQL = f"""
SELECT raw_time, {duck.parse('raw_time')} AS utc_time, ({duck.parse('raw_time')}) IS NOT NULL AS parsed
FROM (SELECT txn_time AS raw_time FROM txn_raw UNION SELECT click_time FROM click_raw) WHERE raw_time IS NOT NULL
"""

CHECK_MISSING_SQL = """
SELECT txn_id, src_file, src_line,
       concat_ws(',', CASE WHEN txn_id IS NULL THEN 'txn_id' END, CASE WHEN user_id IS NULL THEN 'user_id' END,
                 CASE WHEN amount IS NULL OR isnan(amount) THEN 'amount' END,
                 CASE WHEN currency IS NULL THEN 'currency' END, CASE WHEN txn_time IS NULL THEN 'txn_time' END
       ) AS missing_columns
FROM txn_raw
"""

DEDUPE_ROWS_SQL = """
SELECT txn_id, user_id, amount, currency, txn_time, ingest_date, src_file, src_line, count(*)::BIGINT AS n_copies
FROM txn_raw GROUP BY ALL
"""

CONVERT_TO_USD_SQL = duck.with_ctes(duck.RATES) + """
SELECT t.txn_id, t.src_file, t.src_line, t.currency, t.amount, coalesce(r.rate, 1.0) AS rate_used,
       CASE WHEN isnan(t.amount) THEN NULL ELSE t.amount END / coalesce(r.rate, 1.0) AS amount_in_usd
FROM txn_raw t LEFT JOIN latest_rates r ON t.currency = r.currency
"""

TXN_VERSION_CONFLICTS_SQL = duck.with_ctes(duck.TXN.split("txn_clean AS")[0].rstrip().rstrip(",")) + """,
usable AS (
  SELECT txn_id, ingest_date, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt, user_id, currency, ts
  FROM txn_parsed WHERE txn_time IS NULL OR ts IS NOT NULL
)
SELECT txn_id, count(DISTINCT (user_id, amt, currency, ts))::BIGINT AS n_versions, count(*)::BIGINT AS n_rows,
       min(ingest_date) AS first_ingest, max(ingest_date) AS last_ingest,
       coalesce(list_sort(list_distinct(list(amt) FILTER (WHERE amt IS NOT NULL))), []::DOUBLE[]) AS amounts
FROM usable GROUP BY txn_id HAVING count(DISTINCT (user_id, amt, currency, ts)) > 1
"""

QUALITY_SCORECARD_SQL = duck.with_ctes(duck.RATES) + f"""
SELECT 'transactions' AS dataset, ingest_date, count(*)::BIGINT AS n_rows,
       (count(*) - count(DISTINCT (src_file, src_line)))::BIGINT AS n_copies,
       count(*) FILTER (WHERE txn_time IS NULL)::BIGINT AS n_null_time,
       count(*) FILTER (WHERE txn_time IS NOT NULL AND ({duck.parse('txn_time')}) IS NULL)::BIGINT AS n_bad_time,
       count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS n_null_user,
       count(*) FILTER (WHERE currency IS NULL OR currency NOT IN (SELECT currency FROM latest_rates))::BIGINT AS n_unknown_currency
FROM txn_raw GROUP BY ingest_date
UNION ALL
SELECT 'clickstream', ingest_date, count(*)::BIGINT, (count(*) - count(DISTINCT (src_file, src_line)))::BIGINT,
       count(*) FILTER (WHERE click_time IS NULL)::BIGINT,
       count(*) FILTER (WHERE click_time IS NOT NULL AND ({duck.parse('click_time')}) IS NULL)::BIGINT,
       count(*) FILTER (WHERE user_id IS NULL)::BIGINT, NULL::BIGINT
FROM click_raw GROUP BY ingest_date
"""

RECORD_COUNTS_SQL = duck.with_ctes(duck.RATES, duck.TXN) + f""",
click_parsed AS (SELECT c.*, {duck.parse('c.click_time')} AS ts FROM click_raw c),
click_day_clean AS (
  SELECT DISTINCT user_id, session_id, page_url, ts, device, location, ingest_date
  FROM click_parsed WHERE click_time IS NULL OR ts IS NOT NULL
)
SELECT 'transactions' AS dataset, (SELECT count(*) FROM txn_raw)::BIGINT AS n_raw,
       (SELECT count(*) FROM txn_parsed WHERE txn_time IS NOT NULL AND ts IS NULL)::BIGINT AS n_quarantined,
       (SELECT count(*) FROM txn_converted)::BIGINT AS n_clean
UNION ALL
SELECT 'clickstream', (SELECT count(*) FROM click_raw)::BIGINT,
       (SELECT count(*) FROM click_parsed WHERE click_time IS NOT NULL AND ts IS NULL)::BIGINT,
       (SELECT count(*) FROM click_day_clean)::BIGINT
"""

PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ingest_date, src_file, src_line) AS INTEGER) AS row_no, *
FROM (SELECT * FROM txn_raw ORDER BY ingest_date, src_file, src_line LIMIT 5)
"""

STREAM_LATE_ROW_COUNT_SQL = f"""
WITH rows AS (
  SELECT 'transactions' AS dataset, ingest_date, {duck.parse('txn_time')} AS ts FROM txn_raw
  UNION ALL SELECT 'clickstream', ingest_date, {duck.parse('click_time')} FROM click_raw
),
days AS (SELECT dataset, ingest_date, max(ts) AS day_max, count(*) AS n FROM rows GROUP BY ALL),
marks AS (
  SELECT dataset, ingest_date, n,
         max(day_max) OVER (PARTITION BY dataset ORDER BY ingest_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 48 HOUR AS watermark
  FROM days
)
SELECT m.dataset, m.ingest_date, m.n::BIGINT AS n_rows,
       (SELECT count(*) FROM rows r WHERE r.dataset = m.dataset AND r.ingest_date = m.ingest_date AND r.ts < m.watermark)::BIGINT AS n_late,
       m.watermark
FROM marks m
"""


_SPARK_TYPE = """CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
  WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
  WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END"""

PROFILE_SCHEMA_SQL = f"""
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name, {_SPARK_TYPE} AS data_type
FROM information_schema.columns
WHERE table_name IN ('txn_raw', 'click_raw', 'csv_drops', 'deliveries', 'rate_responses')
"""

PROFILE_RAW_DATASETS_SQL = f"""
WITH cols AS (
  SELECT CASE table_name WHEN 'txn_raw' THEN 'transactions' ELSE 'clickstream' END AS dataset,
         CAST(ordinal_position AS INTEGER) AS position, column_name, {_SPARK_TYPE} AS data_type
  FROM information_schema.columns WHERE table_name IN ('txn_raw', 'click_raw')
),
nulls AS ({PROFILE_NULLS_SQL}),
dups AS ({PROFILE_DUPLICATES_SQL})
SELECT c.dataset, c.position, c.column_name, c.data_type, n.null_count, d.n_rows, d.duplicate_count
FROM cols c JOIN nulls n USING (dataset, column_name) JOIN dups d USING (dataset)
"""
