"""Select documents like a target set by importance resampling.

Two generative models over hashed n-grams are estimated: one from known good
documents (the target), one from all documents (the raw text).  A document's
importance weight is the ratio of its probabilities under the two.  Gumbel noise
added to the log weights turns "take the k largest" into sampling k documents
without replacement in proportion to their weights.

N-grams are single tokens and pairs of neighbours.  A token is a run of letters
and digits or a run of other marks, and a token that repeats the one before it
counts as "again", so stuttering and symbol noise weigh the same in any language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onramp.llm import bytes_np as text_np
from onramp.llm.phases import materialize

BUCKETS = 1 << 14
TARGET_ROWS = 20_000
SMOOTHING = 10.0
REFERENCE_LENGTH = 100
LEAST_LOG_WEIGHT = -35.0

_MARK = np.full(256, 2, np.uint8)
_MARK[[9, 10, 11, 12, 13, 32]] = 0
_MARK[48:58] = _MARK[65:91] = _MARK[97:123] = _MARK[128:] = 1
_AGAIN = np.uint64(0x5851F42D4C957F2D)


def ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram of the texts, and the text it belongs to."""
    if len(data) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = _MARK[data]
    edge = np.ones(len(data), dtype=bool)
    edge[1:] = kind[1:] != kind[:-1]
    edge[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(edge)
    ends = np.append(starts[1:], len(data))
    solid = kind[starts] > 0
    starts, ends = starts[solid], ends[solid]
    tokens = text_np.word_hashes(text_np.lower(data), starts, ends)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    follows = owner[1:] == owner[:-1]
    same = np.flatnonzero(follows & (tokens[1:] == tokens[:-1])) + 1
    tokens[same] = _AGAIN
    pairs = text_np.mix(tokens[:-1] * np.uint64(3) + tokens[1:])[follows]
    grams = np.concatenate([tokens, pairs]) % np.uint64(BUCKETS)
    return grams.astype(np.int64), np.concatenate([owner, owner[1:][follows]])


def ngram_counts(docs: DataFrame, target: Column, text: str = "text") -> DataFrame:
    """``bucket``, ``target`` and ``raw``: n-grams in the target documents and in all."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            data, offsets = text_np.text_buffer(batch.column(0))
            chosen = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for lo, hi, part, cuts in text_np.slices(data, offsets):
                grams, owner = ngram_buckets(part, cuts)
                raw += np.bincount(grams, minlength=BUCKETS)
                good += np.bincount(grams[chosen[lo:hi][owner]], minlength=BUCKETS)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(good[seen]), pa.array(raw[seen])],
                                         ["bucket", "target", "raw"])

    return (docs.select(F.col(text).alias("text"), F.coalesce(target, F.lit(False)).alias("chosen"))
            .mapInArrow(count, "bucket long, target long, raw long")
            .groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw")))


def fit_ratio(counts: DataFrame) -> np.ndarray:
    """Log ratio of each bucket's probability in the target and in the raw text.

    Both are drawn towards each other by ``SMOOTHING`` n-grams, so a bucket that
    the target documents are too few to have seen says nothing against a text.
    """
    sums = np.zeros((2, BUCKETS))
    for row in counts.collect():  # one row per bucket, however large the corpus
        sums[:, row["bucket"]] = row["target"], row["raw"]
    target, raw = sums
    expected = raw * (target.sum() / max(raw.sum(), 1.0))
    return np.log((target + SMOOTHING) / (expected + SMOOTHING))


def log_weight(ratio: np.ndarray, text: Column) -> Column:
    """A text's log importance weight, as if it were ``REFERENCE_LENGTH`` n-grams long.

    Without that, length alone would decide between documents.  It is 0 for a
    null text or one without tokens.
    """
    @F.arrow_udf("double")
    def weigh(column: pa.Array) -> pa.Array:
        data, offsets = text_np.text_buffer(column)
        out = np.zeros(len(column))
        for lo, hi, part, cuts in text_np.slices(data, offsets):
            grams, owner = ngram_buckets(part, cuts)
            total = np.bincount(owner, ratio[grams], minlength=hi - lo)
            length = np.bincount(owner, minlength=hi - lo)
            out[lo:hi] = REFERENCE_LENGTH * total / np.maximum(length, 1)
        return pa.array(out)

    return weigh(text)


def gumbel(key: Column, seed: int = 0) -> Column:
    """Standard Gumbel noise that depends on the key and the seed only."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def kth_largest(scores: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The ``k``-th largest value of a written column, by counting ever finer ranges.

    Values closer to it than the column's range divided by ``bins ** 3`` count as
    ties and the least of them is returned.
    """
    low, high = scores.agg(F.min(column), F.max(column)).first()
    inside, wanted = scores, k
    for _ in range(3):
        width = (high - low) / bins
        if low + width == low:
            break
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        counts = dict(inside.groupBy(place.alias("bin")).count().collect())
        for at in sorted(counts, reverse=True):
            if counts[at] >= wanted:
                break
            wanted -= counts[at]
        inside = inside.where(place == at)
        low, high = low + at * width, low + (at + 1) * width
    return inside.agg(F.min(column)).first()[0]


def resample(docs: DataFrame, target_ids: DataFrame, k: int | None = None, seed: int = 0,
             noise: float = 1.0, id_column: str = "doc_id", text: str = "text",
             target_rows: int = TARGET_ROWS) -> DataFrame:
    """Sample ``k`` rows of ``docs`` that read like the target documents.

    ``target_ids`` holds the ids of known good documents; at most about
    ``target_rows`` of them, chosen by a hash of the id, fit the target model.
    The raw model counts every document.  By default ``k`` is the number of
    documents whose log weight is at least ``LEAST_LOG_WEIGHT``: those that the
    raw model does not explain far better than the target model.  Returns the sampled rows with their columns and ``log_weight``.
    Null and empty texts weigh 1 (log 0), repeated rows are weighed and kept
    alike, and ties at the last place all stay.
    """
    ids = target_ids.select(F.col(id_column).alias("target_id")).where("target_id is not null").distinct()
    share = min(1.0, target_rows / max(ids.count(), 1))
    chosen = (ids.where(F.pmod(F.xxhash64("target_id"), F.lit(1_000_000)) < int(share * 1_000_000))
              .withColumn("is_target", F.lit(True)))
    slim = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    marked = slim.join(F.broadcast(chosen), F.col("id") == F.col("target_id"), "left")
    ratio = fit_ratio(ngram_counts(marked, F.col("is_target")))
    weighed = slim.select("id", log_weight(ratio, F.col("text")).alias("log_weight"))
    scores = materialize(weighed.withColumn("rank_key", F.col("log_weight") + noise * gumbel(F.col("id"), seed)),
                         "importance-weights")
    if k is None:
        k = scores.where(F.col("log_weight") >= LEAST_LOG_WEIGHT).count()
    if k == 0:
        return docs.withColumn("log_weight", F.lit(0.0)).limit(0)
    least = kth_largest(scores, "rank_key", k)
    weight = log_weight(ratio, F.col(text))
    return (docs.withColumn("log_weight", weight)
            .where(F.col("log_weight") + noise * gumbel(F.col(id_column), seed) >= least))


def good_ids(spark: SparkSession, root: str) -> DataFrame:
    """Documents labelled as good."""
    return spark.read.parquet(f"{root}/labels.parquet").where("quality = 1").select("doc_id")


def sampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that importance resampling keeps, with their log weights."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return resample(docs, good_ids(spark, root)).select("doc_id", "lang", "source", "log_weight")
