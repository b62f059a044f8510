"""How long documents are in tokens, and what every context limit costs.

Documents are counted by exact encoded length.  The histogram has one row per
distinct length, so it stays small however many documents there are; suffix
sums over it answer, for any context limit, how many documents are longer and
how many tokens survive truncation, without another pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onramp.llm.bpe import default_tokenizer, load_encoder
from onramp.sources.sinks import materialize

BLOCK = 1024


def length_histogram(docs: DataFrame, tokenizer: str | None = None,
                     text: str = "text") -> DataFrame:
    """Documents per exact encoded length: ``n_tokens``, ``documents``.

    Every row of ``docs`` counts, repeated ones too; a null text counts as an
    empty one, of length 0.  No rows give no rows.
    """
    path = tokenizer or default_tokenizer()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(path).encode
        for batch in batches:
            sizes = np.fromiter((len(encode(t.as_py() or "")) for t in batch.column(0)),
                                np.int64, batch.num_rows)
            found, times = np.unique(sizes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times.astype(np.int64))],
                                             ["n_tokens", "documents"])

    return (docs.select(F.col(text).alias("text"))
            .mapInArrow(count, "n_tokens long, documents long")
            .groupBy("n_tokens").agg(F.sum("documents").alias("documents")))


def limit_costs(histogram: DataFrame) -> DataFrame:
    """For every length in the histogram, what a context limit of that length does.

    Adds ``tokens`` (in documents of this length), ``documents_longer``,
    ``tokens_longer``, ``tokens_kept`` (each document cut at this length),
    ``tokens_cut`` and ``share_within`` (documents not longer than this: the
    quantile that this length is).  Sums run within blocks of lengths first, so
    no task gathers all rows.
    """
    block = F.floor(F.col("n_tokens") / BLOCK)
    rows = (histogram.withColumn("tokens", F.col("n_tokens") * F.col("documents"))
            .withColumn("block", block))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = (rows.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
              .select("block",
                      F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_documents"),
                      F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
                      F.sum("d").over(everything).alias("all_documents"),
                      F.sum("t").over(everything).alias("all_tokens")))
    longer = (Window.partitionBy("block").orderBy(F.desc("n_tokens"))
              .rowsBetween(Window.unboundedPreceding, -1))

    def suffix(name: str):
        inside = F.coalesce(F.sum(name).over(longer), F.lit(0))
        return (inside + F.col(f"later_{name}")).alias(f"{name}_longer")

    kept = F.col("all_tokens") - F.col("tokens_longer") + F.col("n_tokens") * F.col("documents_longer")
    return (rows.join(blocks, "block")
            .select("n_tokens", "documents", "tokens", suffix("documents"), suffix("tokens"),
                    "all_documents", "all_tokens")
            .select("n_tokens", "documents", "tokens", "documents_longer", "tokens_longer",
                    kept.alias("tokens_kept"), (F.col("all_tokens") - kept).alias("tokens_cut"),
                    (1 - F.col("documents_longer") / F.col("all_documents")).alias("share_within")))


def costs_at(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """The same figures for given context limits, whether or not a document has that length."""
    spark = histogram.sparkSession
    asked = spark.createDataFrame([(int(x),) for x in limits], "context_limit long")
    over = F.col("n_tokens") > F.col("context_limit")
    return (asked.join(F.broadcast(histogram), F.lit(True), "left").groupBy("context_limit")
            .agg(F.coalesce(F.sum("documents"), F.lit(0)).alias("documents"),
                 F.coalesce(F.sum(F.when(over, F.col("documents"))), F.lit(0)).alias("documents_longer"),
                 F.coalesce(F.sum(F.least("n_tokens", "context_limit") * F.col("documents")),
                            F.lit(0)).alias("tokens_kept")))


def length_quantiles(histogram: DataFrame, shares: Sequence[float]) -> DataFrame:
    """The smallest length that at least each given share of documents does not exceed."""
    costs = limit_costs(histogram)
    return costs.agg(*[F.min(F.when(F.col("share_within") >= share, F.col("n_tokens")))
                       .alias(f"q{share:g}") for share in shares])


def document_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Length histogram of all documents with the cost of every context limit."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return limit_costs(materialize(length_histogram(docs), "token-lengths"))
