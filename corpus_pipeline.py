"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns those it keeps,
with the same columns; the last returns where every piece of every document goes.
The stages leave the session handing texts to Python in small batches, because
their results are computed only when they are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onramp.llm import decontamination, near_duplicates, packing, repeated_text, resampling
from onramp.llm.id_filter import possible_ids
from onramp.llm.phases import materialize, use_text_batches


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that importance resampling does not draw.

    Null and empty texts stay, and so do repeated rows, which are weighed alike.
    """
    use_text_batches(spark)
    return resampling.resample(docs, resampling.good_ids(spark, sf_dir)).select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id.

    Documents without an id come last in their group.  Of rows with equal ids one stays.  Null
    and empty texts are no duplicates of anything.
    """
    use_text_batches(spark)
    # A document without an id goes by a large number made from its text.
    row_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 60)))
    rows = docs.select(row_id.alias("row_id"), F.col("text").alias("body"), F.struct("*").alias("document"))
    groups = near_duplicates.near_duplicates(rows, id_column="row_id", text="body")
    # At most one row for each id that does not simply stay.
    doubtful = materialize(groups.groupBy("row_id").agg(F.min("component_id").alias("first"), F.count("*").alias("rows"))
                           .where("first <> row_id or rows > 1"), "near-copies")
    rows = rows.withColumn("doubtful", possible_ids(doubtful, "row_id")(F.col("row_id")))
    order = Window.partitionBy("row_id").orderBy(F.xxhash64("body"), "body")
    judged = (rows.where("doubtful").join(doubtful.where("first <> row_id"), "row_id", "left_anti")
              .withColumn("place", F.row_number().over(order)).where("place = 1"))
    return rows.where("not doubtful").select("document.*").unionByName(judged.select("document.*"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out text that an earlier document holds.

    Every row stays, even if nothing is left of its text; a null text stays null.
    """
    use_text_batches(spark)
    left = repeated_text.remove_repeats(docs)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that contain a benchmark item; null and empty texts contain none."""
    use_text_batches(spark)
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in sequences of 2048 tokens; a null text counts as empty."""
    use_text_batches(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_distinct),
    ("suffix-array dedup", cut_repeats),
    ("benchmark decontamination", keep_uncontaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return docs
