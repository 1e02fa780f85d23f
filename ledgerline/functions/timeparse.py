"""Strict ISO-8601-like time text to a UTC instant.

Accepted text: ``yyyy-MM-dd``, a space or ``T``, ``HH:mm:ss``, an optional fraction (cut,
not rounded, to microseconds) and an optional ``Z`` or ``+HH:MM`` / ``-HH:MM`` offset. Text
without a zone is UTC. Anything else (a time alone, ``31/08/2026 10:00``, ``2026-02-30 ...``)
is unparseable and gives null.

The text is rewritten into one canonical spelling with an explicit offset and handed to
Spark's strict formatter, so the result never depends on the session time zone and impossible
dates are rejected by the formatter rather than rolled over.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC_TEXT = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?\z"

_CANONICAL_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(text: str | Column) -> Column:
    """Timestamp column for ``text``; null when the text is null or unparseable.

    One regular expression validates the grammar; the rest is fixed-position string work: date
    and time are the first 19 characters, a zone is a trailing ``Z`` or six-character offset,
    and what lies between (after the dot) is the fraction.
    """
    t = _col(text)
    n = F.length(t)
    zone_len = F.when(t.endswith("Z"), 1).when(F.substring(t, -6, 1).isin("+", "-"), 6).otherwise(0)
    zone = F.when(zone_len == 6, F.substring(t, -6, 6)).otherwise(F.lit("+00:00"))
    fraction = F.substring(t, 21, F.greatest(n - zone_len - 20, F.lit(0)))
    canonical = F.concat(
        F.substring(t, 1, 10), F.lit(" "), F.substring(t, 12, 8), F.lit("."),
        F.rpad(F.substring(fraction, 1, 6), 6, "0"), zone,
    )
    return F.when(
        F.regexp_like(t, F.lit(UTC_TEXT)), F.try_to_timestamp(canonical, F.lit(_CANONICAL_FORMAT))
    )


def is_unparseable(text: str | Column) -> Column:
    """True for non-null text that does not parse; null text is not unparseable."""
    t = _col(text)
    return t.isNotNull() & parse_utc(t).isNull()
