"""Joins of wide rows with a list of keys that shuffle few of the wide rows.

A join by shuffle would move every row to find a small share of them. Here the listed keys are broadcast while
they are few. Beyond that, a bitmap of their hashes is: it has a fixed size, never misses a listed key, and only
the rows that it lets through are shuffled for the exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import BROADCAST_ROW_LIMIT

BITS = 1 << 28  # 32 MB


def _with_bit(rows: DataFrame, key: str, keys: DataFrame, bits: int) -> DataFrame:
    """Add ``_bit``: whether the hash of a row's key is that of a listed key. False for null keys."""
    def place(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(bits)) + 1

    own = place(F.col(key))
    maps = keys.select(place(F.col(key)).alias("_at")).groupBy(F.bitmap_bucket_number("_at").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_at")).alias("_map")
    )
    at = F.bitmap_bit_position(own)
    byte = F.conv(F.hex(F.substring("_map", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = F.expr("shiftright(_byte, _shift) & 1") == 1
    joined = rows.withColumn("_bucket", F.when(F.col(key).isNotNull(), F.bitmap_bucket_number(own))).join(F.broadcast(maps), "_bucket", "left")
    return joined.withColumns({"_byte": byte, "_shift": (at % 8).cast("int")}).withColumn(
        "_bit", F.coalesce(known, F.lit(False))
    ).drop("_bucket", "_map", "_byte", "_shift")


def with_keys(rows: DataFrame, key: str, keys: DataFrame, few: int = BROADCAST_ROW_LIMIT, bits: int = BITS) -> DataFrame:
    """Rows that may have one of ``keys`` (a frame with the column ``key``, in the type of the rows').

    All rows that have one are kept. Others may be, so join with the keys afterwards.
    """
    keys = keys.select(key).distinct()
    if keys.count() <= few:
        return rows.join(F.broadcast(keys), key, "left_semi").select(rows.columns)
    return _with_bit(rows, key, keys, bits).where("_bit").select(rows.columns)


def without_keys(rows: DataFrame, key: str, keys: DataFrame, few: int = BROADCAST_ROW_LIMIT, bits: int = BITS) -> DataFrame:
    """Rows that have none of ``keys``. Rows with a null key stay."""
    keys = keys.select(key).distinct()
    if keys.count() <= few:
        return rows.join(F.broadcast(keys), key, "left_anti").select(rows.columns)
    marked = _with_bit(rows, key, keys, bits)
    doubtful = marked.where("_bit").join(keys.hint("shuffle_hash"), key, "left_anti")
    return marked.where("NOT _bit").select(rows.columns).unionByName(doubtful.select(rows.columns))
