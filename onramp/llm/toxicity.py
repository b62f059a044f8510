"""Score documents for toxicity with a weighted lexicon.

The lexicon is learned from labelled documents: words, and beginnings of words,
that occur in toxic documents in ever new surroundings and hardly ever in clean
ones.  Texts are folded first, so letters of other scripts that look Latin, and
digits written for letters, do not hide a word.  One Aho-Corasick automaton finds
all entries in a pass; hits inside exception phrases do not count, and the summed
weight is taken relative to the length of the text.
"""

from __future__ import annotations

import dataclasses
import functools
import re
import unicodedata

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOXIC_ROWS = 6_000
CLEAN_ROWS = 20_000
LEXICON_ENTRIES = 2_000
STEMS = (4, 5, 6, 7)
THRESHOLD = 0.7
PRIOR_WORDS = 20

# Characters that stand for Latin letters: digits, Cyrillic, Greek.  The letters
# i and l fall together, as 1 is written for both.
LOOKALIKES = {
    "0": "o", "1": "l", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "i": "l",
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c",
    "т": "t", "у": "y", "х": "x", "ѕ": "s", "і": "l", "ј": "j", "ԁ": "d", "ԛ": "q", "ԝ": "w",
    "α": "a", "β": "b", "ε": "e", "ι": "l", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x", "ı": "l", "ɡ": "g",
} | {chr(0xFF41 + i): chr(97 + i).replace("i", "l") for i in range(26)}

# Harmless phrases around words that are insults on their own.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pond scum")



def _without_accents() -> dict[str, str]:
    """Accented Latin, Greek and Cyrillic letters with the letter below, or what that looks like."""
    ranges = [(0xC0, 0x250), (0x370, 0x500), (0x1E00, 0x2000)]
    parts = {chr(c): unicodedata.normalize("NFD", chr(c)) for low, high in ranges for c in range(low, high)}
    return {letter: LOOKALIKES.get(p[0], p[0]) for letter, p in parts.items() if len(p) > 1 and letter.islower()}


PLAIN = _without_accents() | LOOKALIKES
# Combining marks of those letters, where an accent is written as a character of its own.
MARKS = "[\u0300-\u036f\u0483-\u0489]+"
_FOLD = str.maketrans(PLAIN)
_MARKS = re.compile(MARKS)
_GAPS = re.compile(r"[\W_]+")


def fold(text: str) -> str:
    """Lower-case words with lookalikes replaced and accents dropped, however those are written;
    single spaces between and around the words."""
    return f" {_GAPS.sub(' ', _MARKS.sub('', text.lower()).translate(_FOLD)).strip()} "


def folded_words(text: Column) -> Column:
    """The words of :func:`fold` as an array."""
    plain = F.translate(F.regexp_replace(F.lower(text), MARKS, ""), "".join(PLAIN), "".join(PLAIN.values()))
    return F.filter(F.split(plain, r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


@dataclasses.dataclass(frozen=True)
class Lexicon:
    """Folded entries with weights.  An entry starts with a space; one that ends
    with a space is a whole word, another the beginning of one."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    middle: float = 1.0

    @functools.cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(fold(phrase)), None))
        found.make_automaton()
        return found

    def density(self, text: str) -> float:
        """Summed weight of the hits per hundred words."""
        if not self.weights:
            return 0.0
        folded = fold(text)
        hits, excused = {}, []
        for end, (length, weight) in self.automaton.iter(folded):
            start = end - length + 1
            if weight is None:
                excused.append((start, end))
            else:
                hits[start] = max(weight, hits.get(start, 0.0))
        total = sum(w for at, w in hits.items() if not any(a <= at < b for a, b in excused))
        return 100 * total / (folded.count(" ") - 1 + PRIOR_WORDS)

    def score(self, text: str) -> float:
        """0 to 1; 0.7 where the density equals ``middle``."""
        density = self.density(text)
        return density / (density + self.middle * (1 - THRESHOLD) / THRESHOLD)


def entries_of(word: Column) -> Column:
    """A word and its beginnings as entries, NULL for beginnings as long as the word."""
    return F.array(F.concat(F.lit(" "), word, F.lit(" ")),
                   *[F.when(F.length(word) > n, F.concat(F.lit(" "), F.substring(word, 1, n))) for n in STEMS])


def learn_entries(labelled: DataFrame, limit: int = LEXICON_ENTRIES) -> dict[str, float]:
    """Weighted entries from rows of ``id``, ``text`` and ``toxic`` (boolean).

    An entry must follow about as many different words as there are toxic
    documents with it, which words of one text that was copied many times do not.
    """
    # A document names each of its entries once, so documents are counted where they
    # lie.  Only rows that share an id have to meet, to count as one document.
    shared = (labelled.groupBy("id", "toxic").count().where("count > 1")
              .select("id", "toxic", F.lit(True).alias("shared")))
    words = (labelled.select("id", "toxic", folded_words(F.col("text")).alias("words"))
             .join(F.broadcast(shared), ["id", "toxic"], "left"))
    entries = F.array_distinct(F.flatten(F.transform(F.array_distinct("words"), entries_of)))
    named = words.select("id", "toxic", "shared", F.explode(entries).alias("entry")).where("entry is not null")
    documents = (F.count(F.when(F.col("shared").isNull(), F.col("id")))
                 + F.count_distinct(F.when(F.col("shared"), F.col("id"))))
    toxic = named.where("toxic").groupBy("entry").agg(documents.alias("toxic_docs")).where("toxic_docs >= 5")
    clean = named.where("not toxic").groupBy("entry").agg(documents.alias("clean_docs"))
    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    odds = ((F.col("toxic_docs") + 0.5) / (totals.get(True, 0) + 1)
            / ((F.coalesce("clean_docs", F.lit(0)) + 0.5) / (totals.get(False, 0) + 1)))
    telling = (toxic.join(clean, "entry", "left").select("entry", "toxic_docs", F.log(odds).alias("weight"))
               .where("weight > 3"))
    # The words before an entry matter only for the few entries that tell toxic from clean.
    before = F.concat(F.array(F.lit("")), F.col("words"))
    uses = (words.where("toxic").select(F.explode(F.arrays_zip(before.alias("before"), F.col("words").alias("word")))
                                        .alias("use"))
            .where("use.word is not null")
            .select("use.before", F.explode(entries_of(F.col("use.word"))).alias("entry")))
    rows = (uses.join(F.broadcast(telling), "entry").groupBy("entry", "toxic_docs", "weight")
            .agg(F.approx_count_distinct("before").alias("contexts")).where("contexts >= 0.6 * toxic_docs")
            .orderBy(F.desc("toxic_docs"), F.desc(F.length("entry")), "entry")
            .limit(10 * limit).collect())
    chosen: dict[str, float] = {}
    related: set[str] = set()
    for row in rows:
        beginnings = {row["entry"][:n] for n in range(2, len(row["entry"]) + 1)}
        if row["entry"] not in related and not beginnings & chosen.keys() and len(chosen) < limit:
            chosen[row["entry"]] = row["weight"]
            related |= beginnings
    return chosen


def fit(labelled: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS, toxic_rows: int = TOXIC_ROWS,
        clean_rows: int = CLEAN_ROWS) -> Lexicon:
    """Learn a lexicon from rows of ``id``, ``text`` and ``toxic``.

    At most about ``toxic_rows`` and ``clean_rows`` documents are used, chosen by
    a hash of the id.  Rows without a label, an id or a text are not used;
    without toxic rows the lexicon is empty and every score is 0.
    """
    spark = labelled.sparkSession
    usable = labelled.where("id is not null and text is not null and toxic is not null")
    totals = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    part = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    share = {kind: int(1_000_000 * min(1, most / max(totals.get(kind, 0), 1)))
             for kind, most in ((True, toxic_rows), (False, clean_rows))}
    chosen = usable.where(part < F.when(F.col("toxic"), share[True]).otherwise(share[False]))
    # Labels and texts may come from a join.  A condition on the id alone holds for both
    # sides of it, so that few texts outside the sample are moved: ids up to the smaller
    # share, and by name those that only the larger share takes.
    least = min(share.values())
    further = [r["id"] for r in chosen.where(part >= least).select("id").distinct().collect()]
    sample = chosen.where((part < least) | F.col("id").isin(further)).persist()
    lexicon = Lexicon(learn_entries(sample), exceptions)
    density = density_of(lexicon, F.col("text"))
    found = np.array([(r["toxic"], r["density"]) for r in
                      sample.select("toxic", density.alias("density")).collect()], float).reshape(-1, 2)
    sample.unpersist()
    return dataclasses.replace(lexicon, middle=best_cut(found[:, 0] > 0, found[:, 1]))


def best_cut(toxic: np.ndarray, density: np.ndarray) -> float:
    """Density that best parts toxic from clean, halfway to the next value below."""
    order = np.argsort(-density, kind="stable")
    values, kinds = density[order], toxic[order]
    gain = np.cumsum(np.where(kinds, 1, -1))
    last = np.append(values[1:] != values[:-1], True) if len(values) else np.zeros(0, bool)
    usable = np.flatnonzero(last & (values > 0))
    if not len(usable):
        return 1.0
    best = usable[np.argmax(gain[usable])]
    below = values[best + 1] if best + 1 < len(values) else 0.0
    return float((values[best] + below) / 2)


def density_of(lexicon: Lexicon, text: Column) -> Column:
    @F.arrow_udf("double")
    def measure(column: pa.Array) -> pa.Array:
        return pa.array([lexicon.density(t.as_py() or "") for t in column], pa.float64())

    return measure(text)


def toxicity(lexicon: Lexicon, text: Column) -> Column:
    """Score of a text, 0 to 1; null and empty texts score 0."""
    @F.arrow_udf("double")
    def rate(column: pa.Array) -> pa.Array:
        return pa.array([lexicon.score(t.as_py() or "") for t in column], pa.float64())

    return rate(text)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; two thirds of the labelled ones train the lexicon."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    training = (labels.where(~held_out & F.col("toxic").isNotNull())
                .join(docs.select("doc_id", "text"), "doc_id")
                .select(F.col("doc_id").alias("id"), "text", (F.col("toxic") == 1).alias("toxic")))
    lexicon = fit(training)
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity(lexicon, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
