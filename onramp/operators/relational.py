"""General table operators used across the analyses.

Each is a few DataFrame calls with one fixed meaning, so the analyses say what
they do (``streak_columns``, ``quantile_bins``, ``with_total``) instead of
repeating the window and aggregate plumbing.  All run inside Spark: windows
are partitioned by the caller's group keys, and aggregates have a map-side
partial phase.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from onramp.functions.columns import finite, safe_div


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


# ---------------------------------------------------------------------------
# column housekeeping


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double (other columns unchanged)."""
    return df.withColumns({f.name: F.col(f.name).cast("double") for f in df.schema.fields
                           if isinstance(f.dataType, T.DecimalType)})


def normalize_columns(df: DataFrame, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Lower-case column names with runs of blanks as underscores, then rename."""
    clean = {c: "_".join(c.strip().lower().split()) for c in df.columns}
    df = df.withColumnsRenamed({k: v for k, v in clean.items() if k != v})
    return df.withColumnsRenamed(dict(renames or {})) if renames else df


def drop_missing(df: DataFrame, cols: str | Sequence[str], require_finite: bool = False
                 ) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL (and, optionally, NaN or infinite)."""
    cond = F.lit(True)
    for c in _cols(cols):
        cond = cond & F.col(c).isNotNull()
        if require_finite:
            cond = cond & finite(F.col(c))
    return df.where(cond)


def split_explode(df: DataFrame, col: str, sep: str = ",", name: str | None = None
                  ) -> DataFrame:
    """One row per trimmed, non-blank token of the delimited string ``col``."""
    out = name or col
    token = F.explode(F.split(F.col(col), sep)).alias(out)
    rest = [c for c in df.columns if c != col]
    exploded = df.select(*rest, token).withColumn(out, F.trim(F.col(out)))
    return exploded.where(F.col(out) != "")


# ---------------------------------------------------------------------------
# aggregates


def weighted_mean(value: str | Column, weight: str | Column) -> Column:
    """Aggregate ``sum(value * weight) / sum(weight)``; a NULL value still counts
    its weight in the divisor."""
    v = F.col(value) if isinstance(value, str) else value
    w = F.col(weight) if isinstance(weight, str) else weight
    return safe_div(F.sum(v * w), F.sum(w))


def with_total(df: DataFrame, key: str, total_key, sums: Sequence[str]) -> DataFrame:
    """Append, per remaining group, one row with ``key = total_key`` adding up ``sums``.

    For additive measures only; distinct counts must be recounted over the
    pooled rows instead (explode each row to its own key and the total key
    before aggregating).
    """
    sums = list(sums)
    others = [c for c in df.columns if c != key and c not in sums]
    pooled = (df.groupBy(*others).agg(*[F.sum(c).alias(c) for c in sums])
              .withColumn(key, F.lit(total_key).cast(df.schema[key].dataType)))
    return df.unionByName(pooled.select(df.columns))


# ---------------------------------------------------------------------------
# ranking and windows


def average_rank_share(df: DataFrame, col: str, by: Sequence[str], name: str = "rank_share"
                       ) -> DataFrame:
    """Rank of ``col`` within ``by`` as a share of the group's rows, tied rows
    sharing their mean rank: ``(rank + (ties - 1) / 2) / rows``."""
    group = Window.partitionBy(*by)
    ties = Window.partitionBy(*by, col)
    share = ((F.rank().over(group.orderBy(col)) + (F.count(F.lit(1)).over(ties) - 1) / 2.0)
             / F.count(F.lit(1)).over(group))
    return df.withColumn(name, share)


def quantile_bins(df: DataFrame, col: str, bins: int, by: Sequence[str], name: str = "bin"
                  ) -> DataFrame:
    """0-based quantile bin of ``col`` per group: right-closed bins between
    interpolated quantile edges, duplicate edges merged.

    The edges are one small aggregate per group, joined back on the group keys.
    """
    qs = [i / bins for i in range(bins + 1)]
    edges = (df.groupBy(*by)
             .agg(F.percentile(col, F.array(*[F.lit(q) for q in qs])).alias("_edges"))
             .withColumn("_edges", F.array_sort(F.array_distinct("_edges")))
             .withColumn("_inner", F.slice("_edges", 2,
                                           F.greatest(F.size("_edges") - 2, F.lit(0)))))
    j = df.join(edges, list(by))
    return j.withColumn(name, F.size(F.filter("_inner", lambda e: e < F.col(col))).cast("int")
                        ).drop("_edges", "_inner")


def pct_change(col: str, periods: int, by: Sequence[str], order: str) -> Column:
    """``col`` over its value ``periods`` rows earlier in ``order``, minus one
    (rows, not calendar periods); NULL when that value is missing or 0."""
    prev = F.lag(col, periods).over(Window.partitionBy(*by).orderBy(order))
    return F.when(prev != 0, safe_div(F.col(col), prev) - 1.0)


def keep_first_zero_rest(col: str, by: Sequence[str], order: Sequence[str]) -> Column:
    """``col`` on the first row of each group in ``order``, 0 on the others, so a
    value fanned out over several rows is counted once."""
    rn = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return F.when(rn == 1, F.col(col)).otherwise(F.lit(0))


def streak_columns(df: DataFrame, flag: str, by: Sequence[str], order: str, value: str
                   ) -> DataFrame:
    """Gaps and islands over rows flagged ``flag``.

    Each unflagged row opens a group (``streak_group`` = running count of
    unflagged rows); ``streak`` is the row's position in its group, 0 on the
    opening row, and ``base`` the opening row's ``value``.
    """
    w = Window.partitionBy(*by).orderBy(order)
    df = df.withColumn("streak_group", F.sum(F.when(~F.col(flag), 1).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    in_group = Window.partitionBy(*by, "streak_group").orderBy(order)
    return df.withColumns({
        "streak": (F.row_number().over(in_group) - 1).cast("int"),
        "base": F.first(value).over(in_group.rowsBetween(Window.unboundedPreceding, 0)),
    })
