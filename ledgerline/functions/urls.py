"""Page paths and marketing parameters taken from clicked URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional "scheme://authority", then the path up to the query or fragment.
_PATH_OF_URL = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)"
# The first utm_source parameter of the query string (the part after the first '?',
# before any '#'); its value runs to the next '&' or '#'.
_UTM_SOURCE = r"^[^?#]*\?(?:[^#]*?&)??utm_source=([^&#]*)"


def page_path(url: str | Column) -> Column:
    """URL without scheme, host, port, query and fragment; lower-cased; a trailing '/' is
    dropped except for the root '/'; an empty path is the root. Null stays null."""
    u = F.col(url) if isinstance(url, str) else url
    raw = F.lower(F.regexp_extract(u, _PATH_OF_URL, 1))
    rooted = F.when(raw == "", F.lit("/")).otherwise(raw)
    return F.when(u.isNotNull(), F.regexp_replace(rooted, r"(?<=.)/$", ""))


def has_utm_source(url: str | Column) -> Column:
    u = F.col(url) if isinstance(url, str) else url
    return F.regexp_like(u, F.lit(_UTM_SOURCE))


def utm_source(url: str | Column) -> Column:
    """Value of the first utm_source parameter as written (not decoded); null when absent."""
    u = F.col(url) if isinstance(url, str) else url
    return F.when(has_utm_source(u), F.regexp_extract(u, _UTM_SOURCE, 1))
