"""Exact percentiles of continuous values, whatever the number of rows.

Spark's ``percentile`` keeps a counter per distinct value of a group in one task,
which grows with the rows when values are continuous.  Here values are counted in
coarse bins first; only the bins that hold a wanted place are counted value by
value.  State is bounded by the range of the values and the width of a bin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onramp.operators.relational import with_total

BIN_BITS = 20


def _counted(rows: DataFrame, keys: list[str], place: Column, total: tuple[str, object] | None
             ) -> DataFrame:
    """Rows per group and ``place``, with the pooled group if there is one."""
    counts = rows.groupBy(*keys, place.alias("place")).agg(F.count(F.lit(1)).alias("rows"))
    return with_total(counts, *total, ["rows"]) if total else counts


def exact_percentiles(rows: DataFrame, value: str, by: Sequence[str], shares: Sequence[float],
                      total: tuple[str, object] | None = None, bin_bits: int = BIN_BITS) -> DataFrame:
    """Per group ``by``: ``n`` and ``percentiles``, one double per share.

    ``value`` is a whole number (such as microseconds), NULL values don't count.  Of n
    sorted values, numbered from 0, share p is the one at p * (n - 1), on a straight
    line between its neighbours if that isn't whole.  ``total`` (column, value) adds the
    group in which that column is pooled.  Bins are 2 ** ``bin_bits`` wide.  The bins
    sought, at most two per share and group, are broadcast, so the groups should be
    thousands rather than millions.
    """
    by = list(by)
    rows = rows.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("long").alias("value"))
    coarse = F.shiftright("value", bin_bits)
    upto = Window.partitionBy(*by).orderBy("place")
    bins = _counted(rows, by, coarse, total).withColumns({
        "last": F.sum("rows").over(upto) - 1, "n": F.sum("rows").over(Window.partitionBy(*by))})
    places = F.array(*[F.struct(F.lit(i).alias("i"), (F.lit(p) * (F.col("n") - 1)).alias("at"))
                       for i, p in enumerate(shares)])

    def spots(first: Column, last: Column) -> Column:
        """Wanted places, whole numbers, from ``first`` to ``last``."""
        both = F.flatten(F.transform(places, lambda p: F.array(
            F.struct(p.i, p.at, F.floor(p.at).alias("spot")),
            F.struct(p.i, p.at, F.ceil(p.at).alias("spot")))))
        return F.filter(F.array_distinct(both), lambda s: s.spot.between(first, last))

    wanted = (bins.withColumn("spots", spots(F.col("last") - F.col("rows") + 1, F.col("last")))
              .where(F.size("spots") > 0)
              .select(*by, F.col("place").alias("bin"), "n", "spots",
                      (F.col("last") - F.col("rows") + 1).alias("before")))
    # A pooled group takes its values from the rows of every group, so a bin that any
    # group wants is counted for all; there are at most two bins per share and group.
    shared = [k for k in by if not total or k != total[0]]
    needed = wanted.select(*shared, "bin").distinct()
    inside = rows.withColumn("bin", coarse).join(F.broadcast(needed), [*shared, "bin"], "left_semi")
    values = _counted(inside, by, F.col("value"), total).withColumn("bin", F.shiftright("place", bin_bits))
    in_bin = Window.partitionBy(*by, "bin").orderBy("place")
    found = (values.join(wanted, [*by, "bin"])
             .withColumn("last", F.col("before") + F.sum("rows").over(in_bin) - 1)
             .withColumn("spot", F.explode(F.filter("spots", lambda s: s.spot.between(
                 F.col("last") - F.col("rows") + 1, F.col("last")))))
             .select(*by, "n", "spot.*", "place"))
    part = F.col("at") - F.floor("at")
    weight = F.when(F.col("spot") == F.floor("at"), 1 - part).otherwise(part)
    each = (found.groupBy(*by, "n", "i")
            .agg(F.sum(weight * F.col("place")).alias("percentile")))
    return (each.groupBy(*by, "n")
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "percentile"))),
                             lambda s: s.percentile).alias("percentiles")))
