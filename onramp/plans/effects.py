"""Regression with several large groups of fixed effects, exact and without dummy columns.

One effect may have any number of levels (``absorbed``, such as every store); the others
(``levels``, such as markets and weeks) have at most some hundreds together.  Rows are first
summed per combination of levels.  Within one absorbed level those sums give the moments of
all columns around its mean, so that effect drops out exactly; the few hundred other levels
are then solved on the driver from a square matrix of their moments.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onramp.functions.columns import week_start
from onramp.plans.deliveries import MICROS_PER_MINUTE, is_carried, micros_between, supply_load_frame
from onramp.plans.regression import normal_p
from onramp.sources.sinks import materialize
from onramp.sources.tables import Tables

CAP_MINUTES = 120.0
BOUND_ERRORS = 1.959964
# A share of a column's own variation below which it counts as a combination of others.
NO_VARIATION = 1e-9


@dataclass
class Cells:
    """Sums of one batch of absorbed levels: a row per combination of levels."""

    group: np.ndarray      # number of the absorbed level in the batch
    groups: int
    columns: np.ndarray    # place of each cell's levels among all levels, one column per effect
    rows: np.ndarray       # rows of the cell
    sums: np.ndarray       # sum of each variable
    products: np.ndarray   # sum of each product of two variables

    def per_group(self, values: np.ndarray) -> np.ndarray:
        out = np.zeros((self.groups, *values.shape[1:]))
        np.add.at(out, self.group, values)
        return out


def _cells(batch: pa.RecordBatch, levels: list[np.ndarray], variables: int) -> Cells:
    lists = batch.column(0)
    sizes = np.diff(lists.offsets.to_numpy())
    fields = lists.flatten().flatten()
    at, columns = 0, []
    for i, known in enumerate(levels):
        columns.append(at + np.searchsorted(known, fields[i].to_numpy(zero_copy_only=False)))
        at += len(known)
    numbers = [f.to_numpy(zero_copy_only=False).astype(float) for f in fields[len(levels):]]
    products = np.zeros((len(numbers[0]), variables, variables))
    for place, (i, j) in enumerate(zip(*np.triu_indices(variables))):
        products[:, i, j] = products[:, j, i] = numbers[1 + variables + place]
    return Cells(np.repeat(np.arange(len(sizes)), sizes), len(sizes), np.stack(columns, axis=1),
                 numbers[0], np.stack(numbers[1:1 + variables], axis=1), products)


def _moments(cells: Cells, width: int) -> np.ndarray:
    """Moments of all level columns and variables around the mean of each absorbed level."""
    variables = cells.sums.shape[1]
    joint = np.zeros((width + variables, width + variables))
    totals = np.zeros((cells.groups, width + variables))
    for i in range(cells.columns.shape[1]):
        np.add.at(totals, (cells.group, cells.columns[:, i]), cells.rows)
        for j in range(cells.columns.shape[1]):
            np.add.at(joint, (cells.columns[:, i], cells.columns[:, j]), cells.rows)
        for v in range(variables):
            np.add.at(joint[:, width + v], cells.columns[:, i], cells.sums[:, v])
            np.add.at(joint[width + v], cells.columns[:, i], cells.sums[:, v])
    joint[width:, width:] = cells.products.sum(axis=0)
    totals[:, width:] = cells.per_group(cells.sums)
    return joint - totals.T @ (totals / cells.per_group(cells.rows)[:, None])


def _pseudo_inverse(square: np.ndarray) -> tuple[np.ndarray, int]:
    """Pseudo-inverse and rank of a matrix of moments, with its columns scaled alike."""
    scale = np.sqrt(np.maximum(np.diag(square), 0.0))
    scale = np.where(scale > 0, scale, 1.0)
    values, vectors = np.linalg.eigh(square / np.outer(scale, scale))
    kept = values > NO_VARIATION * max(len(values), 1)
    inverse = (vectors[:, kept] / values[kept]) @ vectors[:, kept].T
    return inverse / np.outer(scale, scale), int(kept.sum())


def regress_with_effects(rows: DataFrame, response: str, terms: Sequence[str], absorbed: str,
                         levels: Sequence[str], cluster: str) -> DataFrame:
    """Least squares of ``response`` on ``terms`` with an effect for every value of ``absorbed``
    and of each column of ``levels``; errors are clustered by ``cluster``, one of the levels.

    Levels must be whole numbers.  Returns ``term``, ``coef``, ``se``, ``z``, ``p``, ``ci_low``,
    ``ci_high`` and ``n``; a term that the effects and the other terms explain has only ``n``.
    """
    spark, terms, levels = rows.sparkSession, list(terms), list(levels)
    names = [response, *terms]
    count = len(names)
    pairs = list(zip(*np.triu_indices(count)))
    sums = [F.count(F.lit(1)).alias("rows"), *[F.sum(F.col(v).cast("double")).alias(f"sum_{v}") for v in names],
            *[F.sum(F.col(names[i]).cast("double") * F.col(names[j])).alias(f"product_{i}_{j}") for i, j in pairs]]
    cells = rows.groupBy(absorbed, *levels).agg(*sums)
    per_group = materialize(cells.groupBy(absorbed).agg(F.collect_list(F.struct(
        *[F.col(c).cast("long").alias(c) for c in levels], "rows", *[f"sum_{v}" for v in names],
        *[f"product_{i}_{j}" for i, j in pairs])).alias("cells")), "effect-cells")
    groups = per_group.count()
    found = per_group.select(F.inline("cells")).agg(F.sum("rows").alias("n"), *[
        F.array_sort(F.collect_set(c)).alias(c) for c in levels]).first()
    empty = spark.createDataFrame([(t, None, None, None, None, None, None, found["n"] or 0) for t in terms],
                                  "term string, coef double, se double, z double, p double, ci_low double, "
                                  "ci_high double, n long")
    if groups == 0:
        return empty
    known = [np.array(found[c], dtype=np.int64) for c in levels]
    width = sum(map(len, known))

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + count, width + count))
        for batch in batches:
            total += _moments(_cells(batch, known, count), width)
        i, j = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "value"])

    square = np.zeros((width + count, width + count))
    summed = per_group.select("cells").mapInArrow(moments, "i long, j long, value double")
    for row in summed.groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        square[row["i"], row["j"]] = row["value"]
    inverse, rank = _pseudo_inverse(square[:width, :width])
    effects = inverse @ square[:width, width:]
    left = square[width:, width:] - square[:width, width:].T @ effects

    # Terms without variation of their own left drop out before the others are solved.
    own = np.diag(left)[1:] > NO_VARIATION * np.maximum(np.diag(square[width:, width:])[1:], 1e-300)
    varying = np.flatnonzero(own) + 1
    solved, free = _pseudo_inverse(left[np.ix_(varying, varying)])
    if free < len(varying):
        return empty
    coefs = np.zeros(count)
    coefs[varying] = solved @ left[varying, 0]

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum of each term's residual times the regression's, per cluster."""
        at, size = sum(map(len, known[:levels.index(cluster)])), len(known[levels.index(cluster)])
        total = np.zeros((size, count))
        for batch in batches:
            c = _cells(batch, known, count)
            fitted = effects[c.columns].sum(axis=1)
            means = c.per_group(c.sums - c.rows[:, None] * fitted) / c.per_group(c.rows)[:, None]
            fitted += means[c.group]
            cross = fitted[:, :, None] * c.sums[:, None, :]
            inner = (c.products - cross - cross.transpose(0, 2, 1)
                     + c.rows[:, None, None] * fitted[:, :, None] * fitted[:, None, :])
            np.add.at(total, c.columns[:, levels.index(cluster)] - at, inner[:, :, 0] - inner @ coefs)
        place, term = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(term), pa.array(total[place, term])],
                                         ["cluster", "term", "score"])

    clusters = len(known[levels.index(cluster)])
    by_cluster = np.zeros((clusters, count))
    summed = per_group.select("cells").mapInArrow(scores, "cluster long, term long, score double")
    for row in summed.groupBy("cluster", "term").agg(F.sum("score").alias("score")).collect():
        by_cluster[row["cluster"], row["term"]] = row["score"]
    n, parameters = found["n"], groups + rank + free
    errors: dict[int, float] = {}
    if clusters > 1 and n > parameters:
        factor = clusters / (clusters - 1) * (n - 1) / (n - parameters)
        picked = by_cluster[:, varying] @ solved
        errors = dict(zip(varying, np.sqrt(factor * (picked * picked).sum(axis=0))))
    out = []
    for i, term in enumerate(terms, start=1):
        coef = float(coefs[i]) if i in varying else None
        se = float(errors[i]) if i in errors else None
        z = coef / se if se else None
        bounds = [coef - BOUND_ERRORS * se, coef + BOUND_ERRORS * se] if se is not None else [None, None]
        out.append((term, coef, se, z, normal_p(z), *bounds, n))
    return spark.createDataFrame(out, empty.schema)


def supply_delay_regression(spark: SparkSession, root: str) -> DataFrame:
    """How many minutes one more worker on shift, or one more open delivery, adds to a delivery,
    with an effect for every market, store and week and errors clustered by market."""
    t = Tables(spark, root)
    minutes = F.least(micros_between("created_at", "delivered_at") / MICROS_PER_MINUTE, F.lit(CAP_MINUTES))
    timed = t.deliveries.withColumns({
        "week": F.unix_date(week_start("active_date")),
        "minutes": F.when(is_carried() & F.col("delivered_at").isNotNull(), minutes)})
    rows = supply_load_frame(timed, t.shifts, ("store_id", "week", "minutes")).where("minutes is not null")
    return regress_with_effects(rows, "minutes", ["workers", "open_deliveries"], "store_id",
                                ["market_id", "week"], "market_id")
