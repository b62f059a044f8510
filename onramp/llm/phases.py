"""Written intermediates of long jobs, and the memory and disk that their phases take."""

from __future__ import annotations

import gc
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from onramp.sources import sinks

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Texts of a few kilobytes each: a batch then takes some megabytes on both sides.
TEXT_BATCH = 1000


def use_text_batches(spark: SparkSession) -> str:
    """Hand texts to Python in small batches from now on; returns the setting before.

    A batch lies in the executor's memory twice and in its Python worker's once, and Spark's
    default of 10,000 rows suits numbers, not whole documents.
    """
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(min(int(before), TEXT_BATCH) if int(before) > 0 else TEXT_BATCH))
    return before


@contextmanager
def text_batches(spark: SparkSession) -> Iterator[None]:
    """:func:`use_text_batches` while a phase runs."""
    before = use_text_batches(spark)
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def release_shuffles(spark: SparkSession) -> None:
    """Have the files of shuffles deleted that nothing refers to any more.

    Spark deletes them once its driver has collected garbage, which may be long after
    the last use, so it is asked for where the phase that needed them ends.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back."""
    with text_batches(df.sparkSession):
        written = sinks.materialize(df, name)
    release_shuffles(df.sparkSession)
    return written


class Successive:
    """Writes the states of a loop, each built on the one before, and keeps the files of the last.

    A state can be read until the next one is written or :meth:`clear` is called.
    """

    def __init__(self, name: str):
        self.name = name
        self._folder: str | None = None

    def write(self, df: DataFrame) -> DataFrame:
        spark, folder = df.sparkSession, sinks.scratch_path(df.sparkSession, self.name)
        with text_batches(spark):
            df.write.parquet(folder)
        release_shuffles(spark)
        self.clear()
        self._folder = folder
        return spark.read.parquet(folder)

    def clear(self) -> None:
        """Delete the last state's files."""
        if self._folder is not None:
            fs, path = sinks.hadoop_fs(SparkSession.active(), self._folder)
            fs.delete(path, True)
            self._folder = None
