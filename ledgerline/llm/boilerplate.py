"""Drop lines that a web site repeats on a large share of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHARE = 0.1  # of a host's pages
LEAST = 3  # pages

_HIDDEN = "(?is)<(script|style)\\b.*?</\\1\\s*>|<!--.*?-->"
_BREAKS = "(?i)</?(address|article|aside|blockquote|body|br|dd|div|dl|dt|figure|footer|form|h[1-6]|head|header|hr|html|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\\b[^>]*>"


def host_of(url: Column) -> Column:
    """Lower-cased host of a URL without port and user; null if it has none."""
    host = F.lower(F.regexp_extract(url, "^[A-Za-z][^:/?#]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def lines_of(html: Column) -> Column:
    """Visible text of a page, one line per block element, trimmed, without empty lines."""
    text = F.regexp_replace(F.regexp_replace(html, _HIDDEN, "\n"), _BREAKS, "\n")
    lines = F.split(F.regexp_replace(text, "<[^>]*>", ""), "\\s*\n\\s*")
    return F.filter(F.transform(lines, lambda x: F.trim(x)), lambda x: x != "")


def drop_site_lines(
    pages: DataFrame, id_col: str, host_col: str, lines_col: str, share: float = SHARE, least: int = LEAST
) -> DataFrame:
    """Pages without their site's boilerplate: (``id_col``, host, n_lines, n_dropped, text).

    A line is dropped from all pages of a host when more than ``share`` of them hold it, and at
    least ``least`` do. A host can have no more such lines than its mean number of lines per page
    divided by ``share``, so they travel as one row per host. Pages without a host keep all lines;
    a page without lines has an empty text. One row per input row; repeated rows count each.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.coalesce(lines_col, F.array().cast("array<string>")).alias("lines"))
    known = rows.where(F.col("host").isNotNull())
    held = known.select("host", F.explode(F.array_distinct("lines")).alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
    totals = known.groupBy("host").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= least)
    common = held.where(F.col("n") >= least).join(totals, "host").where(F.col("n") > share * F.col("pages"))
    common = common.groupBy("host").agg(F.collect_list("line").alias("common"))
    kept = F.filter("lines", lambda x: ~F.array_contains(F.coalesce("common", F.array().cast("array<string>")), x))
    out = rows.join(common, "host", "left").withColumn("kept", kept)
    return out.select(
        F.col("id").alias(id_col), "host", F.size("lines").alias("n_lines"), (F.size("lines") - F.size("kept")).alias("n_dropped"),
        F.array_join("kept", "\n").alias("text"),
    )


def drop_site_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every web page without the lines its site repeats on over a tenth of its pages."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", host_of(F.col("url")).alias("host"), lines_of(F.col("html")).alias("lines"))
    return drop_site_lines(pages, "page_id", "host", "lines")
