"""Transaction stream: clean and convert each landing batch with the rates known when it landed,
append it to the store, and keep running US-dollar totals per currency.

The work per micro-batch is ordinary batch Spark inside ``foreachBatch``. A batch's rows, quarantined rows
and totals become visible together when it is committed (``batches``), so a restart neither loses nor
repeats rows. Rows already stored for the same ingest day by earlier batches are not written again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.timeparse import parse_utc
from ledgerline.operators.asof import asof_snapshot_by_day, prepared_intervals
from ledgerline.operators.clean import usable_transactions
from ledgerline.sources import rates as rate_src
from ledgerline.session import bounded_broadcast, checkpointed
from ledgerline.sources.store import STORED
from ledgerline.streaming.batches import publish, published
from ledgerline.streaming.common import landed_stream, null_safe, run_until_caught_up

_KEY = ["txn_id", "user_id", "amount", "currency", "txn_time", "ingest_date"]


def ingest_txn_batch(
    batch: DataFrame, batch_id: int, intervals: DataFrame, rates: DataFrame, root: str, audit: Callable[[int], None] | None = None,
) -> None:
    """One micro-batch: quarantine, per-day deduplication (also against rows earlier batches
    stored for the same days), conversion with each day's snapshot, store and totals delta."""
    spark = batch.sparkSession
    parsed = batch.withColumn("parsed_time", parse_utc("txn_time"))
    bad = parsed.where(F.col("txn_time").isNotNull() & F.col("parsed_time").isNull()).select(
        "src_file", "src_line", "ingest_date", F.col("txn_time").alias("raw_time"),
        F.lit("unparseable_time").alias("reason"),
    )
    good = usable_transactions(batch).dropDuplicates()
    days = [r["ingest_date"] for r in batch.select("ingest_date").distinct().collect()]
    earlier = stored_transactions(spark, root).where(F.col("ingest_date").isin(days)).select(*_KEY)
    good = good.join(earlier, null_safe(good, earlier, _KEY), "left_anti")
    with_snap = asof_snapshot_by_day(good, "ingest_date", intervals=intervals)
    j = with_snap.join(
        rates, (F.col("snapshot_id") == F.col("_sid")) & (F.col("currency") == F.col("_cur")), "left"
    )
    rate = F.when(F.col("snapshot_id").isNotNull(), F.coalesce(F.col("_rate"), F.lit(1.0)))
    new = checkpointed(j.select(
        "txn_id", "user_id", "amount", "currency", "txn_time", (F.col("amount") / rate).alias("amount_in_usd"), "ingest_date",
    ))
    deltas = new.groupBy("currency").agg(
        F.count(F.lit(1)).alias("n_txns"), F.count("amount").alias("n_amounts"),
        F.sum("amount_in_usd").alias("total_usd"),
    )
    outputs = {"quarantine": (bad, []), "transactions": (new, ["ingest_date"]), "usd_deltas": (deltas, [])}
    publish(spark, root, batch_id, outputs, audit)


def ingest_transactions(
    spark: SparkSession, landing_glob: str, responses: DataFrame, root: str, checkpoint_root: str,
    files_per_trigger: int = 16, audit: Callable[[int], None] | None = None,
) -> None:
    """Run the transaction stream over everything landed (``availableNow``).

    A restart from the same checkpoint neither loses nor repeats rows, wherever the stream stopped.
    ``audit`` may stop a batch before it becomes visible (see ``batches.publish``).

    Every rule is per ingest day, so a micro-batch may carry several landing days. The rate
    tables (a few rows per fetch) are prepared once for the whole run."""
    intervals = prepared_intervals(checkpointed(rate_src.accepted_snapshots(responses)))
    rates = bounded_broadcast(checkpointed(rate_src.accepted_rates(responses).select(
        F.col("snapshot_id").alias("_sid"), F.col("currency").alias("_cur"), F.col("rate").alias("_rate"))))
    q = (landed_stream(spark, landing_glob, schemas.TXN_RAW, files_per_trigger).writeStream
         .foreachBatch(lambda b, i: ingest_txn_batch(b, i, intervals, rates, root, audit))
         .option("checkpointLocation", f"{checkpoint_root}/transactions").trigger(availableNow=True).start())
    run_until_caught_up(q)


def stored_transactions(spark: SparkSession, root: str) -> DataFrame:
    return published(spark, root, "transactions", STORED["transactions"]).select(*schemas.CLEAN_TXN_COLUMNS)


def usd_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Running totals per currency: the sum of every batch's delta."""
    deltas = published(spark, root, "usd_deltas", "currency string, n_txns bigint, n_amounts bigint, total_usd double")
    return deltas.groupBy("currency").agg(
        F.sum("n_txns").alias("n_txns"), F.sum("n_amounts").alias("n_amounts"), F.sum("total_usd").alias("total_usd"),
    )
