"""Cleaning of the raw feeds: time parsing, quarantine, missing-value tags and deduplication.

Order matters and follows the load: parse the time first, so that two spellings of one instant
are duplicates, then deduplicate, then convert currency (the lookup then runs on fewer rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.names import normalize_name
from ledgerline.functions.timeparse import parse_utc

TXN_VERSION = ["txn_id", "user_id", "amount", "currency", "txn_time"]
CLICK_VERSION = ["user_id", "session_id", "page_url", "click_time", "device", "location"]

# Spreadsheet days (1900 system): 1970-01-01, then the first day after the 29 February 1900 that
# the system counts though it never existed, and the day after 9999-12-31.
SERIAL_OF_1970, FIRST_SERIAL, END_SERIAL = 25_569, 61, 2_958_466


def filter_once(df: DataFrame, keep) -> DataFrame:
    """Rows of ``df`` for which ``keep(row)`` holds, where ``row`` is the row as a struct.

    A plain ``where`` on a computed column is pushed below the projection that computes it, with
    the expression copied into the filter, so an expensive column such as a parsed time would be
    computed twice per kept row. Filtering a one-element array of the row and expanding it with
    ``inline`` keeps every column computed once; the generator stays inside whole-stage codegen.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.select(F.inline(F.filter(F.array(row), keep)))


def nan_to_null(c: str) -> Column:
    return F.nanvl(F.col(c), F.lit(None).cast("double"))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim, lower-case and underscore every column name; two names that collide are an error."""
    new = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, name in zip(df.columns, new):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {old!r} both normalise to {name!r}")
        seen[name] = old
    return df.toDF(*new)


def with_parsed_time(df: DataFrame, column: str, parsed: str = "parsed_time") -> DataFrame:
    """Adds the UTC instant of ``column`` and a flag for non-null text that does not parse."""
    return df.withColumn(parsed, parse_utc(column)).withColumn(
        "bad_time", F.col(column).isNotNull() & F.col(parsed).isNull()
    )


def _instant(column: str, fmt: str | None, numeric: str | None) -> Column:
    if numeric == "excel":
        serial = F.col(column).try_cast("double")
        millis = F.round((serial - SERIAL_OF_1970) * 86_400_000).cast("long")
        return F.when((serial >= FIRST_SERIAL) & (serial < END_SERIAL), F.timestamp_millis(millis))
    if numeric:
        per_second = {"s": 1, "ms": 1_000, "us": 1_000_000, "ns": 1_000_000_000}[numeric]
        value = F.col(column).try_cast("decimal(38,9)")
        return F.timestamp_micros(F.floor(value * 1_000_000 / per_second).cast("long"))
    return F.try_to_timestamp(column, F.lit(fmt)) if fmt else parse_utc(column)


def to_utc(
    df: DataFrame, column: str | None = None, on_error: str = "raise", fmt: str | None = None, numeric: str | None = None
) -> DataFrame:
    """Replace the time column (``txn_time`` if present, else ``click_time``, or ``column``) by
    its UTC instant. Unparseable non-null text raises with ``on_error="raise"`` (checked with
    one small aggregate) or becomes null with ``on_error="null"``.

    ``fmt`` names a Spark datetime pattern for text in another format, read in the session's time
    zone (UTC in all jobs). ``numeric`` reads numbers since 1970 in ``s``, ``ms``, ``us`` or ``ns``,
    or with ``excel`` a spreadsheet's day numbers, to the millisecond. Numbers below 61 (times without
    a date, and January and February 1900) are unparseable."""
    col = column or ("txn_time" if "txn_time" in df.columns else "click_time" if "click_time" in df.columns else None)
    if col is None or col not in df.columns:
        raise ValueError("no time column: expected txn_time or click_time")
    if on_error == "raise":
        bad = df.where(F.col(col).isNotNull() & _instant(col, fmt, numeric).isNull()).select(col).limit(1).collect()
        if bad:
            raise ValueError(f"unparseable {col}: {bad[0][0]!r}")
    return df.withColumn(col, _instant(col, fmt, numeric))


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL of batches aligned by column name; a column missing from a batch is null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def quarantined(df: DataFrame, dataset: str, time_column: str) -> DataFrame:
    """Rows whose time text is present but unparseable, with origin and reason."""
    return (
        df.where(F.col(time_column).isNotNull() & parse_utc(time_column).isNull())
        .select(
            F.lit(dataset).alias("dataset"),
            "src_file",
            "src_line",
            "ingest_date",
            F.col(time_column).alias("raw_time"),
            F.lit("unparseable_time").alias("reason"),
        )
    )


def clean_transactions(txn_raw: DataFrame) -> DataFrame:
    """Cleaned transactions, before currency conversion.

    Rows with a null or parseable txn_time, kept once per ingest_date among rows equal in
    txn_id, user_id, amount, currency and parsed instant (nulls equal, NaN as null). The time
    becomes a timestamp and a NaN amount becomes null; other values are as delivered.
    """
    return usable_transactions(txn_raw).dropDuplicates()


def usable_transactions(txn_raw: DataFrame) -> DataFrame:
    """Rows with a null or parseable txn_time, time parsed and NaN amount as null, before
    deduplication."""
    parsed = txn_raw.select(
        "txn_id", "user_id", nan_to_null("amount").alias("amount"), "currency",
        "txn_time", parse_utc("txn_time").alias("parsed_time"), "ingest_date",
    )
    kept = filter_once(parsed, lambda r: r["txn_time"].isNull() | r["parsed_time"].isNotNull())
    return kept.select(
        "txn_id", "user_id", "amount", "currency", F.col("parsed_time").alias("txn_time"), "ingest_date"
    )


def usable_clicks(click_raw: DataFrame) -> DataFrame:
    """Click rows with a null or parseable click_time, time parsed, with ingest_date, before
    deduplication."""
    cols = ["user_id", "session_id", "page_url", "click_time", "device", "location"]
    parsed = click_raw.select(*cols, parse_utc("click_time").alias("parsed_time"), "ingest_date")
    kept = filter_once(parsed, lambda r: r["click_time"].isNull() | r["parsed_time"].isNotNull())
    out = [c if c != "click_time" else F.col("parsed_time").alias("click_time") for c in cols]
    return kept.select(*out, "ingest_date")


def clean_clicks(click_raw: DataFrame, per_ingest_date: bool = False) -> DataFrame:
    """Cleaned clicks: null or parseable click_time, kept once among rows equal in user_id,
    session_id, page_url, parsed instant, device and location (nulls equal).

    Over all days by default. With ``per_ingest_date`` the copies are only merged within one
    ingest day and ingest_date is kept; otherwise the output has no ingest_date.
    """
    usable = usable_clicks(click_raw)
    if per_ingest_date:
        return usable.dropDuplicates()
    return usable.drop("ingest_date").dropDuplicates()


def clean_clicks_first_arrival(click_raw: DataFrame) -> DataFrame:
    """Cleaned clicks over all days, each with the ingest_date of its first arrival."""
    return usable_clicks(click_raw).groupBy(*CLICK_VERSION).agg(F.min("ingest_date").alias("ingest_date"))


def current_transactions(txn_raw: DataFrame, count_versions: bool = False) -> DataFrame:
    """Per txn_id, the row with the latest (ingest_date, src_file, src_line), skipping rows whose
    txn_time is unparseable; time parsed and NaN amount as null.

    ``max_by`` is a declarative aggregate, so each task pre-aggregates before the shuffle on
    txn_id and no per-id sort is needed. With ``count_versions``, n_versions counts every raw
    row of the id, copies and unparseable rows included.
    """
    parsed = txn_raw.select(
        "txn_id", "user_id", nan_to_null("amount").alias("amount"), "currency",
        parse_utc("txn_time").alias("parsed_time"), "txn_time", "ingest_date", "src_file", "src_line",
    )
    usable = F.col("txn_time").isNull() | F.col("parsed_time").isNotNull()
    order = F.struct("ingest_date", "src_file", "src_line")
    value = F.struct(
        "user_id", "amount", "currency", F.col("parsed_time").alias("txn_time"), "ingest_date"
    )
    aggs = [F.max_by(F.when(usable, value), F.when(usable, order)).alias("cur")]
    if count_versions:
        aggs.append(F.count(F.lit(1)).alias("n_versions"))
    grouped = parsed.groupBy("txn_id").agg(*aggs).where(F.col("cur").isNotNull())
    cols = ["txn_id"] + [F.col(f"cur.{c}").alias(c) for c in
                         ["user_id", "amount", "currency", "txn_time", "ingest_date"]]
    if count_versions:
        cols.append("n_versions")
    return grouped.select(*cols)


def check_missing(txn_raw: DataFrame) -> DataFrame:
    """Tags each row with the comma-joined names of required fields that are null (a NaN
    amount counts as missing; empty text does not). Drops no rows."""
    missing = [
        F.when(F.col(c).isNull() if c != "amount" else nan_to_null(c).isNull(), F.lit(c))
        for c in TXN_VERSION
    ]
    return txn_raw.select("txn_id", "src_file", "src_line", F.concat_ws(",", *missing).alias("missing_columns"))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per set of fully equal rows, with ``n_copies``. Nulls are equal and NaN equals
    NaN (Spark normalises NaN in grouping keys). Pre-aggregated before the shuffle."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n_copies"))
