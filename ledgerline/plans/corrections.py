"""Corrections of what is already stored: rescued quarantine rows and restated dollar amounts.

Both jobs may be stopped at any point and run again: what they did before is recognised from the
store itself, so no row is added twice and no amount is corrected twice.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators.clean import CLICK_VERSION, TXN_VERSION, quarantined, usable_clicks, usable_transactions
from ledgerline.operators.currency import checked_rates, convert_to_usd
from ledgerline.plans import duck, etl
from ledgerline.session import new_work_path, use_utc
from ledgerline.sources import rates as rate_src
from ledgerline.sources import store, tables

log = logging.getLogger("ledgerline.corrections")

DAY_FIRST = "dd/MM/yyyy HH:mm"

_FEEDS = {
    "transactions": ("txn_time", TXN_VERSION, usable_transactions, schemas.CLEAN_TXN_COLUMNS),
    "clickstream": ("click_time", CLICK_VERSION, usable_clicks, schemas.CLEAN_CLICK_COLUMNS),
}
_LINE = ["src_file", "src_line"]
RESTATED = (
    "txn_id string, ingest_date date, currency string, matched_code string, amount double, old_usd double, new_usd double"
)
_QUARANTINE = "src_file string, src_line bigint, raw_time string, reason string, ingest_date date"


def read_exactly(text: Column, fmt: str) -> Column:
    """The instant of text that is wholly in the Spark datetime pattern ``fmt``, else null.

    Writing the instant again must give the same text, so nothing may stand before or after it."""
    time = F.try_to_timestamp(text, F.lit(fmt))
    return F.when(F.date_format(time, fmt) == text, time)


def _days(df: DataFrame) -> list:
    """The ingest days in ``df``: at most one value per stored day."""
    return [r[0] for r in df.select("ingest_date").distinct().collect()]


def reprocess_quarantine(
    raw: DataFrame, dataset: str, store_root: str, fmt: str = DAY_FIRST, rates: DataFrame | None = None,
) -> DataFrame:
    """Read the quarantined times of ``dataset`` again as ``fmt`` (in UTC) and store the rescued rows.

    ``raw`` is the feed that the quarantine came from. Rescued rows are cleaned and, for
    transactions, converted with ``rates``; those already stored are not added again. Only then do
    their lines leave the quarantine, so a run that was stopped between the two steps is completed
    by the next. Returns one row per line that was in quarantine: dataset, src_file, src_line,
    ingest_date, raw_time, event_time, and status ``repaired`` or ``still_bad``.
    """
    spark = raw.sparkSession
    use_utc(spark)
    time_column, version, usable, columns = _FEEDS[dataset]
    if dataset == "transactions" and rates is None:
        raise ValueError("transactions cannot be converted without rates")
    aside_path, path = store.dataset_path(store_root, f"quarantine/{dataset}"), store.dataset_path(store_root, dataset)
    aside = store.read_or_empty(spark, aside_path, _QUARANTINE)
    time = read_exactly(F.col("raw_time"), fmt)
    judged = aside.dropDuplicates(_LINE).select(
        F.lit(dataset).alias("dataset"), *_LINE, "ingest_date", "raw_time", time.alias("event_time"),
        F.when(time.isNotNull(), "repaired").otherwise("still_bad").alias("status"),
    )
    # Written before anything changes, since the rows it is made from leave the quarantine.
    report_path = new_work_path(spark, f"reprocessed-{dataset}")
    judged.write.parquet(report_path)
    report = spark.read.schema(judged.schema).parquet(report_path)
    repaired = report.where(F.col("status") == "repaired")
    days = _days(repaired)
    if not days:
        return report

    in_days = F.col("ingest_date").isin(days)
    instant = read_exactly(F.col(time_column), fmt)
    lines = raw.where(in_days & instant.isNotNull()).join(repaired.select(*_LINE), _LINE, "left_semi")
    rescued = usable(lines.withColumn(time_column, F.date_format(instant, "yyyy-MM-dd HH:mm:ss.SSSSSS")))
    held = store.stored(spark, store_root, dataset).where(in_days)
    same = reduce(lambda a, b: a & b, [rescued[c].eqNullSafe(held[c]) for c in [*version, "ingest_date"]])
    added = store.dedupe_by_day(
        rescued.join(held, same, "left_anti"), [*version, "ingest_date"], "ingest_date", repaired
    )
    if rates is not None:
        added = convert_to_usd(added, rates)
    added.select(*columns).write.mode("append").partitionBy("ingest_date").parquet(path)

    left = aside.where(in_days & read_exactly(F.col("raw_time"), fmt).isNull())
    left_days = _days(left)
    store.rewrite_days(left, aside_path)
    store.empty_days(left, aside_path, [d for d in days if d not in set(left_days)])
    log.info("%s: rows rescued from quarantine on %d ingest days", dataset, len(days))
    return report


def quarantine_reprocess_job(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Load both feeds, then rescue quarantined rows whose time is written day first.

    Without an accepted rate snapshot no transaction can be stored: their times are still judged,
    but the rows stay aside."""
    use_utc(spark)
    root = store_root or new_work_path(spark, "store")
    txns, clicks = tables.txn_raw(spark, data_dir), tables.click_raw(spark, data_dir)
    rates = rate_src.usable_rates(tables.rate_responses(spark, data_dir))
    etl.load_clickstream(clicks, root)
    clicks_report = reprocess_quarantine(clicks, "clickstream", root)
    if rates is None:
        time = read_exactly(F.col("raw_time"), DAY_FIRST)
        judged = quarantined(txns, "transactions", "txn_time").dropDuplicates(_LINE)
        return clicks_report.unionByName(judged.select(
            "dataset", *_LINE, "ingest_date", "raw_time", time.alias("event_time"),
            F.when(time.isNotNull(), "repaired").otherwise("still_bad").alias("status"),
        ))
    etl.load_transactions(txns, rates, root)
    return reprocess_quarantine(txns, "transactions", root, rates=rates).unionByName(clicks_report)


def restate_usd(spark: SparkSession, store_root: str, rates: DataFrame) -> DataFrame:
    """Correct the stored dollar amounts of transactions whose currency text is not a rate code.

    Text that is a code once trimmed and upper-cased gets that code's rate; other amounts become
    null, since nobody knows what they are worth. Only ingest days with an amount that changes are
    written again. Returns one row per such transaction: txn_id, ingest_date, currency,
    matched_code, amount, old_usd and new_usd.
    """
    use_utc(spark)
    known = checked_rates(rates)
    if known is None:
        raise ValueError("amounts cannot be restated without rates")
    own = F.broadcast(known.select(F.col("currency").alias("own_code")))
    other = F.broadcast(known.withColumnRenamed("currency", "matched_code"))
    stored = store.stored(spark, store_root, "transactions")
    folded = F.upper(F.regexp_replace("currency", r"^\s+|\s+$", ""))
    judged = stored.join(own, F.col("currency") == F.col("own_code"), "left").join(other, folded == F.col("matched_code"), "left")
    unknown = F.col("own_code").isNull() & F.col("amount").isNotNull()
    new_usd = F.col("amount") / F.col("_rate")
    # Written before any amount changes: it keeps the amounts that reports have used so far.
    report_path = new_work_path(spark, "restated-usd")
    judged.where(unknown).select(
        "txn_id", "ingest_date", "currency", "matched_code", "amount", F.col("amount_in_usd").alias("old_usd"), new_usd.alias("new_usd"),
    ).write.parquet(report_path)
    report = spark.read.parquet(report_path)
    days = _days(report.where(~F.col("old_usd").eqNullSafe(F.col("new_usd"))))
    if days:
        corrected = judged.withColumn("amount_in_usd", F.when(unknown, new_usd).otherwise(F.col("amount_in_usd")))
        store.rewrite_days(
            corrected.where(F.col("ingest_date").isin(days)).select(*schemas.CLEAN_TXN_COLUMNS), store.dataset_path(store_root, "transactions")
        )
    log.info("dollar amounts restated on %d ingest days", len(days))
    return report


def restate_usd_job(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Load all transactions, then correct the amounts that were taken for dollars without a rate."""
    root = store_root or new_work_path(spark, "store")
    rates = rate_src.usable_rates(tables.rate_responses(spark, data_dir))
    if rates is None:  # nothing can have been stored
        return spark.createDataFrame([], RESTATED)
    etl.load_transactions(tables.txn_raw(spark, data_dir), rates, root)
    return restate_usd(spark, root, rates)


# --- DuckDB reference SQL (tests compare the jobs above with these) -------------------------

_DAY_FIRST_SQL = r"""CASE WHEN regexp_full_match(raw_time, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
       THEN try_strptime(raw_time, '%d/%m/%Y %H:%M') END"""

QUARANTINE_REPROCESS_SQL = f"""
WITH aside AS (
  SELECT DISTINCT 'transactions' AS dataset, src_file, src_line, ingest_date, txn_time AS raw_time
  FROM txn_raw WHERE txn_time IS NOT NULL AND {duck.parse('txn_time')} IS NULL
  UNION ALL
  SELECT DISTINCT 'clickstream', src_file, src_line, ingest_date, click_time
  FROM click_raw WHERE click_time IS NOT NULL AND {duck.parse('click_time')} IS NULL
),
judged AS (SELECT *, {_DAY_FIRST_SQL} AS event_time FROM aside)
SELECT *, CASE WHEN event_time IS NULL THEN 'still_bad' ELSE 'repaired' END AS status FROM judged
"""

RESTATE_USD_SQL = duck.with_ctes(duck.RATES, duck.TXN) + r"""
SELECT t.txn_id, t.ingest_date, t.currency, r.currency AS matched_code, t.amount,
       t.amount_in_usd AS old_usd, t.amount / r.rate AS new_usd
FROM txn_converted t LEFT JOIN latest_rates r ON upper(regexp_replace(t.currency, '^\s+|\s+$', '', 'g')) = r.currency
WHERE t.amount IS NOT NULL AND (t.currency IS NULL OR t.currency NOT IN (SELECT currency FROM latest_rates))
"""
