"""Models checked by held-out accuracy and by their invariants."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.plans.journeys import user_activity_spend
from ledgerline.plans.clicks import cleaned_clicks
from ledgerline.plans.money import current_converted, daily_usd_revenue
from ledgerline.plans.stats import spend_forecast, user_segments


def test_forecast_beats_mean_on_held_out_weeks(spark, data_root):
    import os

    daily = daily_usd_revenue(current_converted(spark, os.path.join(data_root, "sf0.01")))
    last = daily.agg(F.max("txn_date")).collect()[0][0]
    cut = last - dt.timedelta(days=14)
    train = daily.where(F.col("txn_date") <= F.lit(cut))
    held = {r["txn_date"]: r["total_usd"] or 0.0 for r in daily.where(F.col("txn_date") > F.lit(cut)).collect()}
    pred = {r["forecast_date"]: r["predicted_usd"] for r in spend_forecast(train, horizon_days=14).collect()}
    assert set(pred) == {cut + dt.timedelta(days=i) for i in range(1, 15)}
    assert all(v >= 0 for v in pred.values())
    mean = train.agg(F.avg(F.coalesce("total_usd", F.lit(0.0)))).collect()[0][0]
    days = [d for d in held if d in pred]
    model_err = sum(abs(pred[d] - held[d]) for d in days) / len(days)
    mean_err = sum(abs(mean - held[d]) for d in days) / len(days)
    assert model_err < mean_err


def test_segments_cover_every_user_once(spark, small_dir):
    activity = user_activity_spend(cleaned_clicks(spark, small_dir), current_converted(spark, small_dir))
    seg = user_segments(activity)
    assert seg.count() == activity.count() == seg.select("user_id").distinct().count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}


def test_segments_compute_the_activity_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    users = spark.range(40).selectExpr("id AS user_id", "id % 7 AS n_clicks", "id % 3 AS n_sessions", "id % 5 AS n_txns", "id * 1.5D AS total_usd")
    assert user_segments(users.mapInArrow(counted, users.schema)).count() == 40
    assert reads.value == 40
