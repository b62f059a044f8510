"""Running sums over groups too large for one task.

A plain window puts a whole group into one task.  Here time is cut into cells:
the sums of each cell are added up over the earlier cells first (one row per
group and cell, however many rows a cell holds), and every cell starts from what
the ones before it carried in.  Each cell is then a task's work of its own, so a
market with a third of all rows is shared by as many tasks as it has cells.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums(rows: DataFrame, cell: Column, order: Sequence[str], sums: Sequence[str],
                 scopes: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add ``<scope>_<sum>`` for every scope: the sum of ``sum`` over the rows up to
    and including this one in ``order``, within the scope's group columns (none: all
    rows).

    ``cell`` must not fall as ``order`` rises.  Rows equal in ``order`` count in each
    other's sums; NULL values count as 0.  All scopes share one shuffle of the rows,
    by cell; the carried sums travel along as rows that sort first in their cell.
    """
    rows = rows.withColumn("_cell", cell)
    both = rows.withColumn("_scope", F.lit(None).cast("string"))
    for scope, keys in scopes.items():
        cells = rows.groupBy(*keys, "_cell").agg(*[F.sum(c).alias(c) for c in sums])
        group = [F.col(k) for k in keys] or [F.lit(1)]
        earlier = (Window.partitionBy(*group).orderBy("_cell")
                   .rowsBetween(Window.unboundedPreceding, -1))
        carried = cells.select(*keys, "_cell", F.lit(scope).alias("_scope"),
                               *[F.sum(c).over(earlier).alias(c) for c in sums])
        both = both.unionByName(carried, allowMissingColumns=True)
    both = both.repartition("_cell")
    running = {}
    for scope, keys in scopes.items():
        so_far = (Window.partitionBy("_cell", *keys)
                  .orderBy(*[F.col(c).asc_nulls_first() for c in order])
                  .rangeBetween(Window.unboundedPreceding, Window.currentRow))
        counts = F.col("_scope").isNull() | (F.col("_scope") == scope)
        running |= {f"{scope}_{c}": F.coalesce(F.sum(F.when(counts, F.col(c))).over(so_far), F.lit(0))
                    for c in sums}
    return both.withColumns(running).where("_scope is null").drop("_cell", "_scope")
