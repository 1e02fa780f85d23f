"""Physical plans: lookups broadcast, filters and pruning reach the scan, no Python in cleaning."""

import contextlib
import datetime as dt
import io

from ledgerline.plans.etl import cleaned_transactions
from ledgerline.plans.money import usd_report


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_conversion_is_a_broadcast_join_without_python(spark, small_dir):
    plan = _plan(cleaned_transactions(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    for python_node in ["BatchEvalPython", "ArrowEvalPython", "PythonUDF"]:
        assert python_node not in plan


def test_report_reads_only_needed_columns(spark, small_dir):
    plan = _plan(usd_report(cleaned_transactions(spark, small_dir)))
    scans = [line for line in plan.splitlines() if "txn_raw.parquet" in line or "ReadSchema" in line]
    assert scans and all("src_file" not in line and "src_line" not in line for line in scans)


def test_funnel_scans_the_clicks_once(spark, small_dir):
    from ledgerline.plans.clicks import checkout_funnel_job

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        checkout_funnel_job(spark, small_dir).explain(mode="simple")
    assert out.getvalue().count("FileScan") == 1


def test_time_is_parsed_once_per_row(spark, small_dir):
    from ledgerline.operators.clean import usable_clicks, usable_transactions
    from ledgerline.sources import tables

    for df in [usable_transactions(tables.txn_raw(spark, small_dir)), usable_clicks(tables.click_raw(spark, small_dir))]:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain(mode="simple")
        assert out.getvalue().count("RLIKE") == 1
