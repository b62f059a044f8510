"""Attaching one-row results (global bounds, means, a chosen target) to a frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add every column of the one-row frame ``one_row`` to each row of ``df``.

    The row is read through a single scalar subquery (a struct of all its
    columns) that Spark evaluates once and inlines as a constant: no join, no
    shuffle of ``df``.  More than one row is an error rather than a silent
    duplication; an empty ``one_row`` gives NULLs.
    """
    cols = one_row.columns
    packed = one_row.select(F.struct(*cols).alias("_row")).scalar()
    return df.withColumns({c: packed.getField(c) for c in cols})
