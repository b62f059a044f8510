"""Moments and factors of tall matrices whose rows are spread over many tasks.

Each task reduces its rows to one small square matrix, so only those, whose size depends on the
number of columns alone, are shuffled and reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks that merge the factors of all others before the driver merges theirs.
MERGE_TASKS = 16


def batch_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Columns of a batch of doubles side by side; NULL becomes NaN."""
    if batch.num_rows == 0:
        return np.zeros((0, batch.num_columns))
    return np.stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns], axis=1)


def sum_over_rows(df: DataFrame, cols: Sequence[str], of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the small matrices that ``of`` makes from each batch of rows."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = of(batch_matrix(batch))
            total = part if total is None else total + part
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())],
                                             ["i", "j", "value"])

    parts = df.select(*[F.col(c).cast("double") for c in cols]).mapInArrow(partial, "i long, j long, value double")
    out = np.zeros(of(np.zeros((0, len(cols)))).shape)
    for row in parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        out[row["i"], row["j"]] = row["value"]
    return out


def gram(df: DataFrame, cols: Sequence[str]) -> tuple[int, np.ndarray]:
    """Number of rows, and the sum of products of every two columns."""
    joint = sum_over_rows(df, cols, lambda x: (m := np.column_stack([np.ones(len(x)), x])).T @ m)
    return int(round(joint[0, 0])), joint[1:, 1:]


def triangular_factor(df: DataFrame, cols: Sequence[str], merge_tasks: int = MERGE_TASKS) -> np.ndarray:
    """R of the QR factorisation of the columns: upper triangular, with R'R = X'X.

    Tasks factor their own rows and the factors are merged in a tree.  X'X itself is never
    formed, which would square the condition number and lose half of the digits.
    """
    cols = list(cols)

    def factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, len(cols)))
        for batch in batches:
            r = np.linalg.qr(np.vstack([r, batch_matrix(batch)]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in r.T], cols)

    schema = ", ".join(f"`{c}` double" for c in cols)
    factors = df.select(*[F.col(c).cast("double") for c in cols]).mapInArrow(factor, schema)
    merged = factors.repartition(merge_tasks).mapInArrow(factor, schema).collect()
    stacked = np.array([tuple(r) for r in merged]).reshape(-1, len(cols))
    r = np.linalg.qr(stacked, mode="r")
    return np.vstack([r, np.zeros((len(cols) - len(r), len(cols)))])
