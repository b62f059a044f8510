"""Hard negatives for contrastive training, found with packed R-trees.

For every anchor and each of its nearest rows of the same label, the hard negatives are the
best rows of other labels whose inner product lies in a window below the positive's.

Each task packs its rows into trees by sort-tile-recursion: rows are sorted along one
coordinate, cut into slabs, and each slab is sorted along the next, until a slab fills a
leaf.  A box of smallest and largest coordinates bounds the inner product of an anchor with
everything inside.  A best-first queue opens the boxes with the highest bound and drops those
that miss the window or stay below the worst result kept.  All arithmetic is on whole numbers.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onramp.sources.sinks import materialize

LEAF_ROWS = 128
FANOUT = 8
# Anchors searched at once: their vectors and results travel with the tasks.
ANCHOR_BLOCK = 16_384
NONE = np.iinfo(np.int64).min
_EXACT = float(1 << 53)


def whole_vectors(rows: DataFrame, id_column: str, vector: str, label: str, scale: int) -> DataFrame:
    """``id``, ``label`` and ``vector`` with each component as floor(scale * x).

    Rows with a null id, label or vector, or a null or non-finite component, take no part.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            sound = bad[ends.astype(np.int64)] == bad[starts]
            whole = np.floor(scale * np.where(np.isfinite(values), values, 0.0)).astype(np.int64)
            vectors = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(whole))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), vectors], ["id", "label", "vector"]).filter(pa.array(sound))

    return (rows.select(F.col(id_column).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                        F.col(vector).cast("array<double>").alias("vector"))
            .where("id is not null and label is not null and vector is not null")
            .mapInArrow(convert, "id long, label long, vector array<long>"))


@dataclass
class PackedTree:
    """Rows of one label in packed order, with the boxes of leaves and of groups of leaves."""

    label: int
    ids: np.ndarray
    vectors: np.ndarray
    low: list[np.ndarray]     # per level from the leaves up: smallest coordinates of each box
    high: list[np.ndarray]


def packed_order(vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> np.ndarray:
    """Row order that fills leaves by sort-tile-recursion, widest coordinates first."""
    slabs = [np.arange(len(vectors))]
    for axis in np.argsort(-vectors.std(axis=0), kind="stable"):
        if max(map(len, slabs)) <= leaf_rows:
            break
        halves = []
        for slab in slabs:
            leaves = -(-len(slab) // leaf_rows)
            cut = -(-leaves // 2) * leaf_rows if leaves > 1 else len(slab)
            slab = slab[np.argsort(vectors[slab, axis], kind="stable")]
            halves += [part for part in (slab[:cut], slab[cut:]) if len(part)]
        slabs = halves
    return np.concatenate(slabs)


def pack(label: int, ids: np.ndarray, vectors: np.ndarray) -> PackedTree:
    order = packed_order(vectors)
    ids, vectors = ids[order], vectors[order]
    low = [np.minimum.reduceat(vectors, np.arange(0, len(vectors), LEAF_ROWS))]
    high = [np.maximum.reduceat(vectors, np.arange(0, len(vectors), LEAF_ROWS))]
    while len(low[-1]) > FANOUT:
        groups = np.arange(0, len(low[-1]), FANOUT)
        low.append(np.minimum.reduceat(low[-1], groups))
        high.append(np.maximum.reduceat(high[-1], groups))
    return PackedTree(label, ids, vectors, low, high)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows; in doubles where those are exact too."""
    largest = (float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[-1])
    if largest < _EXACT:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


@dataclass
class Wanted:
    """Anchors with the score windows they search and the best rows found in each so far."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    least: np.ndarray         # anchors x windows, inclusive
    most: np.ndarray
    same_label: bool
    k: int

    def __post_init__(self) -> None:
        self.scores = np.full((*self.least.shape, self.k), NONE)
        self.found = np.full((*self.least.shape, self.k), NONE)

    def search(self, tree: PackedTree) -> None:
        """Take every row of the tree into account for every anchor."""
        who = np.flatnonzero((self.labels == tree.label) == self.same_label)
        if len(who) == 0:
            return
        up, down = np.maximum(self.vectors[who], 0), np.minimum(self.vectors[who], 0)
        above = [products(up, high) + products(down, low) for low, high in zip(tree.low, tree.high)]
        below = [products(up, low) + products(down, high) for low, high in zip(tree.low, tree.high)]
        for place, anchor in enumerate(who):
            self._best_first(tree, anchor, [a[place] for a in above], [b[place] for b in below])

    def _best_first(self, tree: PackedTree, anchor: int, above: list[np.ndarray], below: list[np.ndarray]) -> None:
        least, most = self.least[anchor], self.most[anchor]
        floor = np.maximum(least, self.scores[anchor, :, -1])
        open_windows = floor <= most
        if not open_windows.any():
            return
        lowest, highest = int(floor[open_windows].min()), int(most[open_windows].max())
        top = len(above) - 1
        queue = [(-int(bound), top, node) for node, bound in enumerate(above[top])
                 if bound >= lowest and below[top][node] <= highest]
        heapq.heapify(queue)
        while queue:
            bound, level, node = heapq.heappop(queue)
            if -bound < lowest:
                break
            if level:
                for child in range(node * FANOUT, min((node + 1) * FANOUT, len(above[level - 1]))):
                    if above[level - 1][child] >= lowest and below[level - 1][child] <= highest:
                        heapq.heappush(queue, (-int(above[level - 1][child]), level - 1, child))
                continue
            rows = slice(node * LEAF_ROWS, (node + 1) * LEAF_ROWS)
            scores = products(tree.vectors[rows], self.vectors[anchor])
            near = np.flatnonzero((scores >= lowest) & (scores <= highest))
            if len(near) and self._keep(anchor, scores[near], tree.ids[rows][near]):
                floor = np.maximum(least, self.scores[anchor, :, -1])
                lowest = int(floor[open_windows].min())

    def _keep(self, anchor: int, scores: np.ndarray, ids: np.ndarray) -> bool:
        """Merge rows into the anchor's results; true if any window took one."""
        other = ids != self.ids[anchor]
        scores, ids = scores[other], ids[other]
        changed = False
        for window in range(self.least.shape[1]):
            fits = ((scores >= max(self.least[anchor, window], self.scores[anchor, window, -1]))
                    & (scores <= self.most[anchor, window]))
            if fits.any():
                both = np.concatenate([self.scores[anchor, window], scores[fits]])
                names = np.concatenate([self.found[anchor, window], ids[fits]])
                best = np.lexsort((names, -np.maximum(both, NONE + 1)))[:self.k]
                self.scores[anchor, window], self.found[anchor, window] = both[best], names[best]
                changed = True
        return changed


def _searched(rows: DataFrame, wanted: Callable[[], Wanted]) -> DataFrame:
    """Best rows per anchor and window: searched per task, then the best of all tasks."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        want = wanted()
        width = want.vectors.shape[1]
        for batch in batches:
            fits = batch.column(2).value_lengths().to_numpy(zero_copy_only=False) == width
            batch = batch.filter(pa.array(fits))
            ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            vectors = batch.column(2).flatten().to_numpy().reshape(-1, width)
            for label in np.unique(labels):
                own = labels == label
                want.search(pack(int(label), ids[own], vectors[own]))
        anchor, window, place = np.nonzero(want.scores != NONE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor), pa.array(window), pa.array(want.found[anchor, window, place]),
             pa.array(want.scores[anchor, window, place])], ["anchor", "window", "id", "score"])

    k = wanted().k
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return (rows.mapInArrow(search, "anchor long, window long, id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def _negatives_of(rows: DataFrame, anchors: DataFrame, positives: int, negatives: int,
                  window: tuple[int, int]) -> DataFrame | None:
    """Hard negatives of one block of anchors."""
    taken = {r["id"]: r for r in anchors.orderBy(F.desc("id"), F.desc("label"), F.desc("vector")).collect()}
    width = max((len(r["vector"]) for r in taken.values()), default=0)
    block = [r for r in taken.values() if len(r["vector"]) == width]
    if not block:
        return None
    ids, labels = np.array([r["id"] for r in block]), np.array([r["label"] for r in block])
    vectors = np.array([r["vector"] for r in block], dtype=np.int64).reshape(len(block), width)
    everything = np.full((len(block), 1), NONE + 1)

    nearest = _searched(rows, lambda: Wanted(ids, labels, vectors, everything, -everything, True, positives)).collect()
    scores = np.full((len(block), positives), NONE)
    names = np.zeros((len(block), positives), np.int64)
    for r in nearest:
        scores[r["anchor"], r["rank"] - 1], names[r["anchor"], r["rank"] - 1] = r["score"], r["id"]
    there = scores != NONE
    known = np.where(there, scores, 0)
    # The window in whole numbers: window[0] * positive <= 100 * negative <= window[1] * positive.
    least = np.where(there, -((-window[0] * known) // 100), 1)
    most = np.where(there, (window[1] * known) // 100, 0)
    found = _searched(rows, lambda: Wanted(ids, labels, vectors, least, most, False, negatives))

    @F.arrow_udf("struct<anchor_id: long, positive_id: long, positive_score: long>")
    def named(anchor: pa.Array, place: pa.Array) -> pa.Array:
        a, p = anchor.to_numpy(zero_copy_only=False), place.to_numpy(zero_copy_only=False)
        return pa.StructArray.from_arrays([pa.array(ids[a]), pa.array(names[a, p]), pa.array(scores[a, p])],
                                          ["anchor_id", "positive_id", "positive_score"])

    return found.withColumn("pair", named("anchor", "window")).select(
        "pair.anchor_id", "pair.positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"),
        "pair.positive_score", F.col("score").alias("negative_score"))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90), scale: int = 256, id_column: str = "vec_id",
                        vector: str = "embedding", label: str = "label", block: int = ANCHOR_BLOCK) -> DataFrame:
    """The best ``negatives`` rows of other labels for each anchor and each of its ``positives``
    nearest rows of the same label, within ``window`` percent of the positive's score.

    Scores are inner products of the components floor(``scale`` * x); higher ones come first,
    ties go to the smaller id.  ``is_anchor`` is a condition on ``id``.  Anchors are searched
    ``block`` at a time, each block against all rows.  Rows without an id, label or complete
    finite vector, or with a vector of another length than the anchors', take no part.  Of
    anchors with equal ids one is searched, and rows with the anchor's id are never its
    results; other repeated rows take a place each.  Returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    whole = materialize(whole_vectors(rows, id_column, vector, label, scale), "whole-vectors")
    anchors = whole.where(is_anchor)
    blocks = -(-anchors.count() // block)
    parts = [_negatives_of(whole, anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i), positives, negatives,
                           window) for i in range(blocks)]
    parts = [part for part in parts if part is not None]
    if not parts:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                     "positive_score long, negative_score long")
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
