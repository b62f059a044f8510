"""Join helpers that keep hot or NULL keys from piling into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_nullable(left: DataFrame, right: DataFrame, key: str, spread_by: str) -> DataFrame:
    """``left LEFT JOIN right USING (key)`` where many left keys may be NULL.

    A plain shuffle join hashes every NULL key to the same partition, so a
    column that is NULL for a third of the rows (applicants without a worker
    id, applicants without a phone) lands in one task.  Here the join key is
    ``(key, salt)``: NULL-key rows get the hash of ``spread_by`` as salt and
    spread over all partitions, other rows use salt 0 on both sides.
    NULL keys never match, so the result is exactly the plain left join.

    The right side computes its 0 from the key: the optimizer would turn a
    constant into a filter on the left rows and shuffle by ``key`` alone.
    """
    salt = "__salt"
    l = left.withColumn(
        salt,
        F.when(F.col(key).isNull(), F.xxhash64(F.col(spread_by))).otherwise(F.lit(0).cast("long")))
    r = right.withColumn(salt, F.pmod(F.hash(F.col(key)), F.lit(1)).cast("long"))
    return l.join(r, [key, salt], "left").drop(salt)
