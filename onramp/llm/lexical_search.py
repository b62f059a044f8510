"""Exact ranked lexical search with sparse ball trees.

A document's score for an item is an inner product: a weight for each of the item's terms
times how strongly the document uses it, both whole numbers.  Each task builds ball trees over
its documents.  With the centre and radius of a ball no document in it can score more than
(item x centre) + (length of the item's vector) x radius.  A best-first queue opens balls by
that bound, and leaves are scored exactly; bounds are rounded up, so nothing is missed.

Terms are runs of ASCII letters and digits and of any other character beyond ASCII, with A-Z
lower-cased.  They are compared by a 64-bit hash.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onramp.llm import bytes_np as text_np
from onramp.sources.sinks import materialize

LEAF_DOCUMENTS = 64
# Items searched at once: their terms and results travel with the tasks.
ITEM_BLOCK = 256
UNIT = 1_000_000_000
NONE = np.iinfo(np.int64).min

_TERM = np.full(256, 32, np.uint8)
_TERM[48:58] = np.arange(48, 58)
_TERM[97:123] = _TERM[65:91] = np.arange(97, 123)
_TERM[128:] = np.arange(128, 256)


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term, and how many terms precede each text."""
    folded = _TERM[data]
    starts, ends, first = text_np.words(folded, offsets)
    return text_np.word_hashes(folded, starts, ends), first


def count_terms(documents: DataFrame, vocabulary: np.ndarray, id_column: str, text: str) -> DataFrame:
    """``id``, ``n`` (terms with repeats), and the ``terms`` of the sorted vocabulary that occur,
    as places in it, with their ``counts``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_np.text_buffer(batch.column(1))
            for lo, hi, part, cuts in text_np.slices(data, offsets):
                hashes, first = term_hashes(part, cuts)
                owner = np.repeat(np.arange(hi - lo), np.diff(first))
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[place] == hashes
                pairs, counts = np.unique(owner[known] * len(vocabulary) + place[known], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(hi - lo + 1) * len(vocabulary)).astype(np.int32)
                terms = pa.array((pairs % len(vocabulary)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(np.diff(first)),
                     pa.ListArray.from_arrays(ends, terms),
                     pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int64)))],
                    ["id", "n", "terms", "counts"])

    return (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
            .mapInArrow(count, "id long, n long, terms array<int>, counts array<long>"))


@dataclass
class Rows:
    """Sparse rows, none of them empty: terms and values of row i start at ``starts[i]``."""

    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def pick(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(np.append(self.starts, len(self.terms)))[rows]
        starts = np.cumsum(sizes) - sizes
        at = np.repeat(self.starts[rows] - starts, sizes) + np.arange(sizes.sum())
        return Rows(starts, self.terms[at], self.values[at])

    def dot(self, vector: np.ndarray) -> np.ndarray:
        return np.add.reduceat(vector[self.terms] * self.values, self.starts)

    def dense(self, row: int, width: int) -> np.ndarray:
        end = self.starts[row + 1] if row + 1 < len(self.starts) else len(self.terms)
        out = np.zeros(width)
        out[self.terms[self.starts[row]:end]] = self.values[self.starts[row]:end]
        return out


@dataclass
class BallTree:
    """Balls in pre-order; an inner ball's children are ``left`` and ``right``, a leaf has rows."""

    centres: np.ndarray
    radii: np.ndarray
    children: list[tuple[int, int] | None]
    members: list[np.ndarray | None]


def build_tree(rows: Rows, width: int) -> BallTree:
    """Halve the rows between two that lie far apart until a ball holds few enough."""
    centres, radii, children, members = [], [], [], []
    norms = np.add.reduceat(rows.values ** 2, rows.starts)
    todo: list[tuple[np.ndarray, int, int]] = [(np.arange(len(rows.starts)), -1, 0)]
    while todo:
        inside, parent, side = todo.pop()
        node = len(centres)
        if parent >= 0:
            pair = list(children[parent])
            pair[side] = node
            children[parent] = tuple(pair)
        own = rows.pick(inside)
        centre = np.bincount(own.terms, own.values, minlength=width) / len(inside)
        length = norms[inside]
        squared = length - 2 * own.dot(centre) + centre @ centre
        # Differences of large squares lose digits; the radius grows by more than they can lose.
        slack = 1e-12 * (length + centre @ centre)
        centres.append(centre)
        radii.append(math.sqrt(max(float((squared + slack).max()), 0.0)))
        if len(inside) <= LEAF_DOCUMENTS:
            children.append(None)
            members.append(inside)
            continue
        far = int(np.argmax(squared))
        from_far = length + length[far] - 2 * own.dot(own.dense(far, width))
        other = int(np.argmax(from_far))
        from_other = length + length[other] - 2 * own.dot(own.dense(other, width))
        order = np.argsort(from_far - from_other, kind="stable")
        children.append((-1, -1))
        members.append(None)
        todo += [(inside[order[:len(order) // 2]], node, 0), (inside[order[len(order) // 2:]], node, 1)]
    return BallTree(np.array(centres), np.array(radii), children, members)


class Ranking:
    """The best documents of every item so far; higher scores first, then smaller ids."""

    def __init__(self, weights: np.ndarray, k: int) -> None:
        self.weights = weights                      # items x vocabulary, whole numbers
        self.roots = np.sqrt(weights.max(axis=0, initial=0).astype(np.float64))
        self.queries = np.where(weights > 0, self.roots, 0.0)
        self.lengths = np.sqrt((self.queries ** 2).sum(axis=1))
        self.scores = np.full((len(weights), k), NONE)
        self.ids = np.full((len(weights), k), NONE)

    def search(self, ids: np.ndarray, rows: Rows) -> None:
        """Take documents into account, given the strength of each of their terms."""
        tree = build_tree(Rows(rows.starts, rows.terms, rows.values * self.roots[rows.terms]), self.weights.shape[1])
        leaves = [None if m is None else (ids[m], rows.pick(m)) for m in tree.members]
        bounds = (self.queries @ tree.centres.T + np.outer(self.lengths, tree.radii)) * (1 + 1e-9) + 1
        for item in range(len(self.weights)):
            self._best_first(item, tree, leaves, bounds[item])

    def _best_first(self, item: int, tree: BallTree, leaves: list, bounds: np.ndarray) -> None:
        least = max(int(self.scores[item, -1]), 1)
        queue = [(-bounds[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            if -bound < least:
                break
            if leaves[node] is None:
                for child in tree.children[node]:
                    if bounds[child] >= least:
                        heapq.heappush(queue, (-bounds[child], child))
                continue
            ids, rows = leaves[node]
            scores = rows.dot(self.weights[item])
            good = np.flatnonzero(scores >= least)
            if len(good):
                both = np.concatenate([self.scores[item], scores[good]])
                names = np.concatenate([self.ids[item], ids[good]])
                best = np.lexsort((names, -np.maximum(both, NONE + 1)))[:self.scores.shape[1]]
                self.scores[item], self.ids[item] = both[best], names[best]
                least = max(int(self.scores[item, -1]), 1)


def _search_block(documents: DataFrame, items: dict[int, np.ndarray], k: int, id_column: str, text: str) -> DataFrame:
    """Rank all documents for a block of items, given the hashes of each item's terms."""
    vocabulary = np.unique(np.concatenate(list(items.values())))
    counted = materialize(count_terms(documents, vocabulary, id_column, text), "term-counts")
    total = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
    documents_with_terms, all_terms = total["documents"], max(total["terms"] or 0, 1)
    holding = np.zeros(len(vocabulary), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * documents_with_terms + 2) / (2 * int(df) + 1)))
                       for df in holding], np.int64)
    names = np.array(list(items), np.int64)
    places = [np.searchsorted(vocabulary, terms) for terms in items.values()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((len(names), len(vocabulary)), np.int64)
        for item, terms in enumerate(places):
            weights[item, terms] = weight[terms]
        ranking = Ranking(weights, k)
        for batch in batches:
            ids, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            sizes = batch.column(2).value_lengths().to_numpy()
            terms, counts = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy()
            length = 50 + (50 * n * documents_with_terms) // all_terms
            strength = (UNIT * counts) // (1000 * counts + 20 * np.repeat(length, sizes))
            if len(ids):
                ranking.search(ids, Rows(np.cumsum(sizes) - sizes, terms, strength))
        item, place = np.nonzero(ranking.scores != NONE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names[item]), pa.array(ranking.ids[item, place]), pa.array(ranking.scores[item, place])],
            ["item_id", "doc_id", "score"])

    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (counted.where((F.col("id").isNotNull()) & (F.size("terms") > 0))
            .mapInArrow(search, "item_id long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def search_documents(documents: DataFrame, items: DataFrame, k: int = 50, id_column: str = "doc_id",
                     text: str = "text", item_id: str = "item_id", item_text: str = "text",
                     block: int = ITEM_BLOCK) -> DataFrame:
    """The ``k`` highest-scoring documents of each item with a score above 0.

    Rare terms weigh more, repeats of a term count ever less, and long documents need more of
    them.  Equal scores rank by ascending id.  Null and empty texts have no terms and are
    never found; documents without an id count in the statistics but are not returned; repeated
    rows take a place each.  Items with equal ids are one item with the terms of all; items
    without an id or terms find nothing.  Items are searched ``block`` at a time, each block
    against all documents.  Returns ``item_id``, ``rank``, ``doc_id`` and ``score``.
    """
    asked = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text")).where(
        "item_id is not null")
    blocks = -(-asked.agg(F.count_distinct("item_id")).first()[0] // block)
    result = None
    for i in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).toArrow()
        data, offsets = text_np.text_buffer(rows.column("text"))
        hashes, first = term_hashes(data, offsets)
        terms: dict[int, np.ndarray] = {}
        for at, name in enumerate(rows.column("item_id").to_pylist()):
            own = np.unique(np.append(hashes[first[at]:first[at + 1]], terms.get(name, hashes[:0])))
            if len(own):
                terms[name] = own
        if terms:
            part = _search_block(documents, terms, k, id_column, text)
            result = part if result is None else result.unionByName(part)
    if result is None:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return result


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return search_documents(spark.read.parquet(f"{root}/documents.parquet"),
                            spark.read.parquet(f"{root}/benchmark.parquet"))
