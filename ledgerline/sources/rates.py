"""Saved replies of a USD-based exchange-rate service, turned into rate tables.

A reply is usable (``ok``) when the HTTP status is 200, the body is a JSON object whose
``result`` is ``"success"`` and whose ``conversion_rates`` is an object of positive, finite
numbers (units of the currency per US dollar), each code once. Failures are classified, in this order, as
``http_error``, ``malformed``, ``api_error``, ``malformed`` (rates absent, not numbers, null,
quoted, or a code given twice) and ``bad_rate``.

The reply table does not grow with the data (a few fetches a day), so everything here is small;
the rate tables it yields are joined to the large tables by size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A JSON number as text (JSON allows no leading '+', no bare '.5').
_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# Non-finite spellings the JSON reader accepts as numbers.
_NON_FINITE = ["NaN", "Infinity", "+Infinity", "-Infinity", "+INF", "-INF", "INF"]

_BODY_SCHEMA = "result string, conversion_rates map<string,string>"


def _all_numbers(rates: Column) -> Column:
    values = F.map_values(rates)
    once = F.size(F.map_keys(rates)) == F.size(F.array_distinct(F.map_keys(rates)))
    return once & F.forall(values, lambda v: F.coalesce(F.regexp_like(v, F.lit(_JSON_NUMBER)) | v.isin(_NON_FINITE), F.lit(False)))


def _without_quoted(rates: Column, typed: Column) -> Column:
    """The number texts, with null for a value that is no JSON number, such as a quoted one."""
    kinds = F.filter(F.map_entries(typed), lambda e: F.coalesce(F.schema_of_variant(e["value"]).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.lit(False)))
    numeric = F.transform(kinds, lambda e: e["key"])
    return F.transform_values(rates, lambda k, v: F.when(F.array_contains(numeric, k), v))


def _all_positive_finite(rates: Column) -> Column:
    values = F.map_values(rates)
    return F.forall(
        values,
        lambda v: F.regexp_like(v, F.lit(_JSON_NUMBER))
        & (v.try_cast("double") > 0)
        & (v.try_cast("double") < float("inf")),
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Adds ``is_object``, ``result``, ``rates_text`` (map of code to number text) and
    ``status`` / ``n_rates`` as described in the module docstring."""
    body = F.col("body")
    parsed = F.from_json(body, _BODY_SCHEMA)
    typed = F.from_json(body, "conversion_rates map<string,variant>").getField("conversion_rates")
    df = responses.select(
        "*",
        F.json_object_keys(body).isNotNull().alias("is_object"),
        parsed.getField("result").alias("result"),
        _without_quoted(parsed.getField("conversion_rates"), typed).alias("rates_text"),
    )
    numbers = F.col("rates_text").isNotNull() & _all_numbers(F.col("rates_text"))
    status = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), "http_error")
        .when(~F.coalesce(F.col("is_object"), F.lit(False)), "malformed")
        .when(F.coalesce(F.col("result") != "success", F.lit(True)), "api_error")
        .when(~numbers, "malformed")
        .when(~_all_positive_finite(F.col("rates_text")), "bad_rate")
        .otherwise("ok")
    )
    return df.withColumn("status", status).withColumn(
        "n_rates", F.when(numbers, F.size("rates_text")).cast("int")
    )


def check_rate_responses(responses: DataFrame) -> DataFrame:
    """One row per reply with its status and number of rates."""
    return parse_responses(responses).select(
        "snapshot_id", "fetched_at", "http_status", "status", "n_rates"
    )


def accepted_rates(responses: DataFrame) -> DataFrame:
    """One row per (accepted snapshot, currency code): snapshot_id, fetched_at, currency, rate."""
    ok = parse_responses(responses).where(F.col("status") == "ok")
    return ok.select(
        "snapshot_id", "fetched_at", F.explode("rates_text").alias("currency", "rate_text")
    ).select("snapshot_id", "fetched_at", "currency", F.col("rate_text").cast("double").alias("rate"))


def accepted_snapshots(responses: DataFrame) -> DataFrame:
    """snapshot_id and fetched_at of every accepted reply."""
    return parse_responses(responses).where(F.col("status") == "ok").select("snapshot_id", "fetched_at")


def latest_snapshot(responses: DataFrame) -> DataFrame:
    """One row: the accepted snapshot with the latest fetched_at (none when nothing is accepted)."""
    snaps = accepted_snapshots(responses)
    return snaps.agg(
        F.max_by("snapshot_id", F.struct("fetched_at", "snapshot_id")).alias("snapshot_id")
    ).where(F.col("snapshot_id").isNotNull())


def latest_rates(responses: DataFrame) -> DataFrame:
    """currency, rate of the accepted snapshot with the latest fetched_at."""
    rates = accepted_rates(responses)
    return rates.join(latest_snapshot(responses), "snapshot_id").select("currency", "rate")


def usable_rates(responses: DataFrame) -> DataFrame | None:
    """The latest rates, or None if no snapshot is accepted: then nothing may be converted or stored."""
    rates = latest_rates(responses)
    return None if rates.isEmpty() else rates


def select_rates(responses: DataFrame, currencies=("INR", "EUR", "GBP", "JPY")) -> DataFrame:
    """Looks up the named codes in every accepted snapshot; absent codes give a null rate."""
    spark = responses.sparkSession
    wanted = spark.createDataFrame([(c,) for c in currencies], "currency string")
    snaps = accepted_snapshots(responses).select("snapshot_id")
    grid = snaps.crossJoin(F.broadcast(wanted))
    rates = accepted_rates(responses).select("snapshot_id", "currency", "rate")
    return grid.join(rates, ["snapshot_id", "currency"], "left").select(
        "snapshot_id", "currency", "rate", F.col("rate").isNotNull().alias("present")
    )


# Codes a conversion needs, in report order.
CORE_CODES = ["USD", "EUR", "GBP", "INR", "JPY"]


def validate_rate_table(responses: DataFrame) -> DataFrame:
    """Per snapshot with a successful, parsed rates object (any HTTP status): rate count,
    non-positive count, missing core codes, whether USD is exactly 1, and overall validity."""
    p = parse_responses(responses).where(
        F.col("is_object") & (F.col("result") == "success") & F.col("rates_text").isNotNull()
    )
    values = F.map_values("rates_text")
    nonpositive = F.size(
        F.filter(
            values,
            lambda v: ~F.coalesce(F.regexp_like(v, F.lit(_JSON_NUMBER)), F.lit(False))
            | F.coalesce(v.try_cast("double") <= 0, F.lit(True)),
        )
    )
    core = F.array(*[F.lit(c) for c in CORE_CODES])
    missing = F.filter(core, lambda c: ~F.array_contains(F.map_keys("rates_text"), c))
    usd = F.try_element_at("rates_text", F.lit("USD"))
    return p.select(
        "snapshot_id",
        F.size("rates_text").cast("int").alias("n_rates"),
        nonpositive.cast("int").alias("n_nonpositive"),
        missing.alias("missing_core"),
        F.coalesce(
            F.regexp_like(usd, F.lit(_JSON_NUMBER)) & (usd.try_cast("double") == 1.0), F.lit(False)
        ).alias("usd_is_one"),
    ).withColumn("valid", (F.col("n_nonpositive") == 0) & (F.size("missing_core") == 0))
