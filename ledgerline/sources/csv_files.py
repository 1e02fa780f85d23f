"""CSV files read with Spark's CSV source, then typed with the same rules as dropped files.

Every file is read as text columns with its header row (``escape='"'`` so that doubled quotes
inside quoted fields work), names are normalised, the usual missing-value tokens become null,
and values are typed with column expressions. Files with different column orders are read one
layout at a time (Spark matches CSV columns by position within one read) and combined by name,
so values are never swapped between columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.csvtext import null_token
from ledgerline.operators.clean import normalize_columns
from ledgerline.sources.csv_drops import decimal_text, integer_text


def _read_one_layout(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Text columns named by the first file's header; a file with another header is an error."""
    options = {"header": True, "escape": '"', "mode": "FAILFAST", "enforceSchema": False}
    first = spark.read.options(**options).csv(paths[0])
    return spark.read.options(**options).schema(first.schema).csv(paths)


def scan_csv(
    spark: SparkSession, paths: list[str], columns: list[tuple[str, str]], layouts: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Typed rows of CSV files with a header row.

    ``columns`` lists (name, type) with types ``string``, ``bigint`` (also ``12.0``) and
    ``double``; columns absent from a file are null. ``layouts`` optionally groups the paths by
    header layout (for example from ``header_drift``); without it all paths are read together and
    must share one header, else Spark raises an error.
    """
    groups = list(layouts.values()) if layouts else [paths]
    frames = []
    for group in groups:
        df = normalize_columns(_read_one_layout(spark, group))
        cols = []
        for name, type_name in columns:
            c = null_token(F.col(f"`{name}`")) if name in df.columns else F.lit(None).cast("string")
            if type_name == "bigint":
                c = integer_text(c)
            elif type_name == "double":
                c = decimal_text(c)
            cols.append(c.alias(name))
        frames.append(df.select(F.input_file_name().alias("file_name"), *cols))
    return reduce(lambda a, b: a.unionByName(b), frames)
