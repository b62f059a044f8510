"""A fixed-size filter that keeps rows out of a join they cannot take part in."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onramp.llm import bytes_np as text_np
from onramp.llm.phases import text_batches

BITS = 1 << 26


class PossibleIds:
    """Bitmap of hashed 64-bit ids: true for every id in it and for few others."""

    def __init__(self, bitmap: np.ndarray):
        self.bitmap = bitmap

    def holds(self, ids: np.ndarray) -> np.ndarray:
        at = (text_np.mix(ids.view(np.uint64)) % np.uint64(64 * len(self.bitmap))).astype(np.int64)
        return (self.bitmap[at >> 6] >> (at & 63)) & 1 == 1

    def __call__(self, ids: Column) -> Column:
        """The same test for a column; a null id does not pass."""
        @F.arrow_udf("boolean")
        def test(column: pa.Array) -> pa.Array:
            known = column.is_valid().to_numpy(zero_copy_only=False)
            return pa.array(known & self.holds(column.fill_null(0).to_numpy()))

        return test(ids)


def possible_ids(ids: DataFrame, column: str, bits: int = BITS) -> PossibleIds:
    """Filter over the long ids in ``column``.

    It takes ``bits`` bits (8 MB by default) whatever the number of ids; the more
    there are, the more others pass, so an exact join must follow.
    """
    def place(batches):
        for batch in batches:
            at = text_np.mix(batch.column(0).drop_null().to_numpy().view(np.uint64)) % np.uint64(bits)
            at = np.unique(at).astype(np.int64)
            word = at >> 6
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1])[:len(word)])
            if len(first):
                mask = np.bitwise_or.reduceat(np.int64(1) << (at & 63), first)
                yield pa.RecordBatch.from_arrays([pa.array(word[first]), pa.array(mask)], ["word", "mask"])

    with text_batches(ids.sparkSession):  # the ids may come straight from texts
        words = (ids.select(column).mapInArrow(place, "word long, mask long")
                 .groupBy("word").agg(F.expr("bit_or(mask)").alias("mask")).toArrow())
    bitmap = np.zeros(bits // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["mask"].to_numpy()
    return PossibleIds(bitmap)
