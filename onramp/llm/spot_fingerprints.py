"""Document fingerprints from spot signatures, in DataFrame functions only.

A spot is a chain of two content words that follows a common word such as "the"
or "und".  Templates and lists hardly have such places, running text has them
everywhere, so the set of a text's spots tells what it says and survives edits
around it.  Where a text goes without common words for a while, every content
word starts a chain.

A fingerprint holds the number of distinct spots and all their hashes.  Two
fingerprints are compared by the exact Jaccard similarity of their sets; sets
whose lengths alone keep them below a wanted similarity are not compared.  The
search for similar documents deals them by set length, so that a document only
meets those of its own and the next shorter range of lengths.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onramp.llm.phases import materialize


REACH = 4
ALIKE = 0.44

# Frequent function words of English, French, German and Spanish.
COMMON_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "from", "had", "has", "have", "he",
    "her", "his", "in", "is", "it", "not", "of", "on", "or", "she", "that", "the", "they", "this", "to",
    "was", "we", "were", "with", "you",
    "au", "aux", "dans", "des", "du", "elle", "en", "est", "et", "il", "je", "le", "les", "par", "pas",
    "pour", "que", "qui", "sur", "un", "une",
    "als", "auf", "das", "dem", "den", "der", "die", "ein", "eine", "er", "ich", "im", "ist", "mit",
    "nicht", "sich", "sie", "und", "von", "zu",
    "al", "como", "con", "de", "del", "el", "es", "la", "las", "lo", "los", "no", "para", "por", "se",
    "su", "una", "y")


def _let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def spots(text: Column) -> Column:
    """Sorted hashes of a text's distinct spots.

    A text with words but without content words has one spot, made of all its
    words; a text without words has none.
    """
    common = lambda word: F.coalesce(word.isin(*COMMON_WORDS), F.lit(False))

    def chains(words: Column) -> Column:
        def begins(i: Column) -> Column:
            recent = [common(F.get(words, i - back)) for back in range(2, REACH + 1)]
            lately = recent[0]
            for one in recent[1:]:
                lately = lately | one
            return common(F.get(words, i - 1)) | ~lately

        content = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), begins(i).alias("begins"))),
                           lambda x: ~common(x["word"]))
        found = _let(content, lambda c: F.filter(F.transform(
            c, lambda x, i: F.when(x["begins"] | (i == 0), F.hash(x["word"], F.get(c, i + 1)["word"]))),
            lambda h: h.isNotNull()))
        return F.when((F.size(words) > 0) & F.forall(words, common), F.array(F.hash(words))).otherwise(found)

    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.sort_array(F.array_distinct(_let(words, chains)))


def fingerprint(found: Column) -> Column:
    """Spots as text: their number, then each hash as eight hexadecimal digits."""
    digits = F.transform(found, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))
    return F.concat(F.array_size(found).cast("string"), F.lit(":"), F.array_join(digits, ""))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two sets of spots.

    The shorter length over the longer bounds it; a pair bounded below ``least``
    is 0 without a comparison.  Two empty sets are alike, an empty one is unlike
    any other.
    """
    n, m = F.array_size(a), F.array_size(b)
    shorter, longer = F.least(n, m), F.greatest(n, m)
    both = _let(F.array_size(F.array_intersect(a, b)), lambda common: common / (n + m - common))
    return (F.when(longer == 0, 1.0).when((shorter == 0) | (shorter < least * longer - 1e-9), 0.0).otherwise(both))


def similar_documents(docs: DataFrame, least: float = ALIKE, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Pairs ``a``, ``b`` of documents whose ``likeness`` is at least ``least`` (above 0, below 1).

    Documents with equal sets of spots are compared with others once, under
    their smallest id ``a``, to which each of them is linked.  Documents without
    spots or without an id are not compared.

    Two sets that are alike enough share one of their rarest spots: all but
    ``least`` of a set, and one more.  Only those are looked up, among sets whose
    length can reach ``least``.
    """
    rows = (docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), spots(F.coalesce(F.col(text), F.lit("")))
            .alias("spots")).where(F.array_size("spots") > 0))
    rows = materialize(rows, "spots")
    sets = materialize(rows.groupBy("spots").agg(F.min("id").alias("id")), "spot-sets")
    each = sets.select("id", F.array_size("spots").alias("length"), F.explode("spots").alias("spot"))
    common = each.groupBy("spot").agg(F.count("*").alias("n"))
    # Slightly wider than needed, so that rounding never puts a range between two sets.
    ranges = F.floor(F.log("length") / math.log(1.001 / least)).cast("int")
    kept = F.col("length") - F.ceil(least * F.col("length") - 1e-9) + 1
    rare = (each.join(common, "spot").groupBy("id", "length").agg(F.sort_array(F.collect_list(F.struct("n", "spot"))).alias("by_count"))
            .select("id", "length", ranges.alias("range"), F.explode(F.slice("by_count", F.lit(1), kept.cast("int"))["spot"]).alias("spot")))
    rare = materialize(rare, "rare-spots")
    probes = rare.select(F.col("id").alias("b"), F.col("length").alias("longer"), "spot",
                         F.explode(F.array(F.col("range"), F.col("range") - 1)).alias("range"))
    met = (rare.withColumnRenamed("id", "a").join(probes, ["spot", "range"])
           .where((F.col("length") >= least * F.col("longer") - 1e-9)
                  & ((F.col("length") < F.col("longer")) | (F.col("length") == F.col("longer")) & (F.col("a") < F.col("b"))))
           .select("a", "b").distinct())
    pairs = (met.join(sets.select(F.col("id").alias("a"), F.col("spots").alias("spots_a")), "a")
             .join(sets.select(F.col("id").alias("b"), F.col("spots").alias("spots_b")), "b")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                     likeness(F.col("spots_a"), F.col("spots_b"), least).alias("likeness"))
             .where(F.col("likeness") >= least))
    copies = (rows.join(sets.withColumnRenamed("id", "a"), "spots").where("id <> a")
              .select("a", F.col("id").alias("b"), F.lit(1.0).alias("likeness")).distinct())
    return pairs.unionByName(copies)


def following(ids: DataFrame) -> DataFrame:
    """For each ``id`` the next smaller one as ``next_id``; after the smallest comes the largest.

    Ids are sorted over all tasks; only a count per task is gathered.
    """
    parts = materialize(ids.repartitionByRange(F.desc("id")).withColumn("part", F.spark_partition_id()), "sorted-ids")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (parts.groupBy("part").agg(F.count("*").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
                     F.sum("n").over(Window.partitionBy()).alias("total")))
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("id"))) + F.col("earlier")
    ranked = parts.join(F.broadcast(sizes), "part").select(*ids.columns, place.alias("place"), "total")
    after = ranked.select(F.col("id").alias("next_id"), F.col("place").alias("next_place"))
    return (ranked.join(after, F.col("next_place") == F.col("place") % F.col("total") + 1)
            .select(*ids.columns, "next_id"))


def edit_survival(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text and an edited version of it, and compare them.

    The edit replaces the last third of the characters by the beginning of the
    next document in descending order of id.  Gives ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next`` (likeness to the next document).  A null text is empty.
    Rows that repeat an id are reported each, and stand in for it as a next
    document by the smallest text.  A row without an id has no next document.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Both joins read the same rows by id, so Spark moves the texts once.
    named = rows.where("id is not null")
    third = lambda n: F.floor(n / 3).cast("int")
    ids = named.groupBy("id").agg(F.max(F.length("text")).alias("chars"))
    wanted = materialize(following(ids), "next-documents").select(
        F.col("next_id").alias("id"), F.col("id").alias("for_id"), third(F.col("chars")).alias("chars"))
    heads = (named.join(wanted.hint("merge"), "id")
             .select("for_id", F.struct(F.substring("text", F.lit(1), F.col("chars")).alias("head"),
                                        spots(F.col("text")).alias("spots")).alias("next"))
             .groupBy("for_id").agg(F.min("next").alias("next")))
    taken = third(F.length("text"))
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - taken),
                      F.coalesce(F.substring(F.col("next.head"), F.lit(1), taken), F.lit("")))
    nameless = rows.where("id is null").select("id", "text", F.lit(None).cast(heads.schema["next"].dataType).alias("next"))
    paired = named.join(heads.hint("merge"), F.col("id") == F.col("for_id")).select("id", "text", "next")
    return (paired.unionByName(nameless)
            .select("id", F.length("text").cast("long").alias("n_chars"), spots(F.col("text")).alias("own"),
                    edited.alias("edited"), F.col("next.spots").alias("next"))
            .select("id", "n_chars", F.sha2(F.encode("edited", "utf-8"), 256).alias("edited_sha256"), "own",
                    spots(F.col("edited")).alias("changed"), "next")
            .select(F.col("id").alias(id_column), "n_chars", "edited_sha256",
                    fingerprint(F.col("own")).alias("fingerprint"),
                    fingerprint(F.col("changed")).alias("edited_fingerprint"),
                    likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                    likeness(F.col("own"), F.col("next")).alias("near_next")))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and how they survive an edit."""
    return edit_survival(spark.read.parquet(f"{root}/documents.parquet"))
