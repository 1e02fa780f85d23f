"""Building blocks of the DuckDB reference SQL that tests compare the Spark jobs with.

The raw tables are DuckDB views under their own names. Instants are compared and returned as
plain UTC timestamps built from epoch microseconds, so the results do not depend on DuckDB's
session time zone.
"""

TIME_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def parse(c: str) -> str:
    """SQL expression: UTC timestamp of time text ``c``, null when unparseable."""
    return (
        f"CASE WHEN regexp_matches({c}, '{TIME_TEXT}') THEN make_timestamp(epoch_us(try_strptime("
        f"substr({c}, 1, 10) || ' ' || substr({c}, 12, 8) || '.' || "
        f"rpad(substr(regexp_extract({c}, '^.{{19}}\\.(\\d+)', 1), 1, 6), 6, '0') || "
        f"coalesce(nullif(regexp_extract({c}, '([+-]\\d{{2}}:\\d{{2}})$', 1), ''), '+00:00'), "
        f"'%Y-%m-%d %H:%M:%S.%f%z'))) END"
    )


def path(url: str) -> str:
    """SQL expression: page path of ``url``."""
    raw = f"lower(regexp_extract({url}, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*)?([^?#]*)', 1))"
    rooted = f"(CASE WHEN {raw} = '' THEN '/' ELSE {raw} END)"
    return f"(CASE WHEN length({rooted}) > 1 AND ends_with({rooted}, '/') THEN left({rooted}, length({rooted}) - 1) ELSE {rooted} END)"


def ts_date(ts: str) -> str:
    return f"CAST({ts} AS DATE)"


RATES = """
valid_resp AS (
  SELECT snapshot_id, fetched_at, http_status, CASE WHEN json_valid(body) THEN body END AS j FROM rate_responses
),
ok_resp AS (
  SELECT snapshot_id, fetched_at, json_extract(j, '$.conversion_rates') AS cr
  FROM valid_resp
  WHERE http_status = 200 AND json_type(j) = 'OBJECT'
    AND json_extract_string(j, '$.result') = 'success'
    AND json_type(j, '$.conversion_rates') = 'OBJECT'
),
kv AS (
  SELECT snapshot_id, fetched_at, k AS currency,
         json_type(cr, '$."' || k || '"') AS typ,
         TRY_CAST(json_extract_string(cr, '$."' || k || '"') AS DOUBLE) AS rate
  FROM ok_resp, unnest(json_keys(cr)) AS u(k)
),
accepted_snaps AS (
  SELECT snapshot_id, fetched_at FROM ok_resp o
  WHERE NOT EXISTS (
    SELECT 1 FROM kv WHERE kv.snapshot_id = o.snapshot_id
      AND NOT coalesce(typ IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND rate > 0 AND isfinite(rate), false))
),
accepted_rates AS (
  SELECT kv.snapshot_id, kv.fetched_at, kv.currency, kv.rate
  FROM kv JOIN accepted_snaps USING (snapshot_id)
),
latest AS (SELECT snapshot_id FROM accepted_snaps ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1),
latest_rates AS (SELECT currency, rate FROM accepted_rates WHERE snapshot_id IN (SELECT snapshot_id FROM latest))
"""

TXN = f"""
txn_parsed AS (SELECT t.*, {parse('t.txn_time')} AS ts FROM txn_raw t),
txn_clean AS (
  SELECT DISTINCT txn_id, user_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
         currency, ts AS txn_time, ingest_date
  FROM txn_parsed WHERE txn_time IS NULL OR ts IS NOT NULL
),
txn_converted AS (
  SELECT c.txn_id, c.user_id, c.amount, c.currency, c.txn_time,
         c.amount / coalesce(r.rate, 1.0) AS amount_in_usd, c.ingest_date
  FROM txn_clean c LEFT JOIN latest_rates r ON c.currency = r.currency
),
txn_current AS (
  SELECT txn_id, user_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, currency,
         ts AS txn_time, ingest_date
  FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingest_date DESC, src_file DESC, src_line DESC) AS rn
        FROM txn_parsed WHERE txn_time IS NULL OR ts IS NOT NULL) WHERE rn = 1
),
txn_current_usd AS (
  SELECT c.*, c.amount / coalesce(r.rate, 1.0) AS amount_in_usd
  FROM txn_current c LEFT JOIN latest_rates r ON c.currency = r.currency
)
"""

CLICKS = f"""
click_parsed AS (SELECT c.*, {parse('c.click_time')} AS ts FROM click_raw c),
clicks AS (
  SELECT DISTINCT user_id, session_id, page_url, ts AS click_time, device, location
  FROM click_parsed WHERE click_time IS NULL OR ts IS NOT NULL
)
"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(p.strip() for p in parts) + "\n"
