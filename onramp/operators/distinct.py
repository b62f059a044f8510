"""Exact distinct counts that can be rolled up.

Distinct counts of weeks or markets can't be added up, but the sets behind them can:
ids are kept as bitmaps of 32,768 bits, one row per group and range of ids, and a
coarser group is the union of its parts' bitmaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_bitmaps(rows: DataFrame, keys: Sequence[str | Column], id_column: str,
               sums: Sequence[str] = ()) -> DataFrame:
    """Per group and range of ids (``id_range``): the ids as a bitmap (``ids``), the number
    of ``rows`` and the ``sums``.  NULL ids only count as rows."""
    return (rows.groupBy(*keys, F.bitmap_bucket_number(id_column).alias("id_range"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(id_column)).alias("ids"),
                 F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(c) for c in sums]))


def merge_bitmaps(bitmaps: DataFrame, keys: Sequence[str | Column], sums: Sequence[str] = ()) -> DataFrame:
    """The bitmaps of coarser groups."""
    return (bitmaps.groupBy(*keys, "id_range")
            .agg(F.bitmap_or_agg("ids").alias("ids"), *[F.sum(c).alias(c) for c in ["rows", *sums]]))


def count_ids(bitmaps: DataFrame, keys: Sequence[str | Column], sums: Sequence[str] = ()) -> DataFrame:
    """Per group: distinct ``ids``, ``rows`` and ``sums``."""
    return (bitmaps.groupBy(*keys)
            .agg(F.sum(F.bitmap_count("ids")).alias("ids"), *[F.sum(c).alias(c) for c in ["rows", *sums]]))
