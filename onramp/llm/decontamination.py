"""Find benchmark items inside training documents.

A test item is short and a document may be long, so their Jaccard similarity is
tiny even where the document holds the whole item.  Items are therefore grouped
by the size of their shingle sets, and for each group every document is cut into
overlapping windows of that size.  An item and a window that holds it agree in
many of their MinHash values; any agreement makes a candidate, which is then
verified by the exact share of the item's shingles that the document contains.

Shingles are five lower-case words.  The items of one pass are sent to all tasks
and their number is bounded; more items take more passes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onramp.llm import bytes_np as text_np

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
HASHES = 64
LEAST_SIZE = 8
ITEMS_PER_PASS = 20_000

_MULTIPLIERS = text_np.mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_TAGS = text_np.mix(np.arange(1001, HASHES + 1001, dtype=np.uint64))[:, None]
_FILTER_BITS = 20


def text_shingles(data: np.ndarray, offsets: np.ndarray,
                  size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of the texts in order, and where each text's begin."""
    folded = text_np.lower(data)
    starts, ends, first = text_np.words(folded, offsets)
    hashes, owner = text_np.shingles(text_np.word_hashes(folded, starts, ends), first, size)
    return hashes, np.searchsorted(owner, np.arange(len(offsets)))


def _pieces(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut each text's rows ``first[i]:first[i + 1]`` into runs of ``size``: where each
    run starts, and where each text's runs begin."""
    counts = -(-np.diff(first) // size)
    runs = np.concatenate([[0], np.cumsum(counts)])
    inside = np.arange(runs[-1]) - np.repeat(runs[:-1], counts)
    return np.repeat(first[:-1], counts) + size * inside, runs


class ItemIndex:
    """MinHash index of up to ``ITEMS_PER_PASS`` items, partitioned by set size."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        data, offsets = text_np.text_buffer(pa.array(texts, pa.string()))
        hashes, first = text_shingles(data, offsets)
        self.ids, self.sets = [], []
        for i, key in enumerate(ids):
            found = np.unique(hashes[first[i]:first[i + 1]])
            if len(found):
                self.ids.append(key)
                self.sets.append(found)
        sizes = np.array([max(len(s), LEAST_SIZE) for s in self.sets], np.int64)
        width = 1 << np.ceil(np.log2(sizes)).astype(np.int64) if len(sizes) else sizes
        self.partitions = []
        for size in np.unique(width):
            members = np.flatnonzero(width == size)
            keys = np.concatenate([
                (self.sets[m][None, :] * _MULTIPLIERS[:, None]).min(axis=1) ^ _TAGS[:, 0] for m in members])
            owner = np.repeat(members, HASHES)
            order = np.argsort(keys, kind="stable")
            known = np.zeros(1 << _FILTER_BITS, dtype=bool)
            known[keys & np.uint64(len(known) - 1)] = True
            self.partitions.append((int(size), keys[order], owner[order], known))

    def candidates(self, hashes: np.ndarray, first: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of text and item that agree in a MinHash value of some window."""
        found: set[tuple[int, int]] = set()
        if len(hashes) == 0 or not self.partitions:
            return found
        size = LEAST_SIZE
        starts, runs = _pieces(first, size)
        mins = np.stack([np.minimum.reduceat(hashes * m, starts) for m in _MULTIPLIERS])
        for width, keys, owner, known in self.partitions:
            while size < width:
                starts, runs = _pieces(runs, 2)
                mins = np.minimum.reduceat(mins, starts, axis=1)
                size *= 2
            windows = mins.copy()
            last = np.zeros(windows.shape[1], dtype=bool)
            last[runs[1:][np.diff(runs) > 0] - 1] = True
            np.minimum(mins[:, :-1], mins[:, 1:], out=windows[:, :-1], where=~last[:-1])
            windows ^= _TAGS
            function, window = np.nonzero(known[windows & np.uint64(len(known) - 1)])
            values = windows[function, window]
            low, high = np.searchsorted(keys, values, "left"), np.searchsorted(keys, values, "right")
            text = np.searchsorted(runs, window, side="right") - 1
            for t, a, b in zip(text[high > low], low[high > low], high[high > low]):
                found.update((int(t), int(o)) for o in owner[a:b])
        return found

    def matches(self, column: pa.Array, least: float) -> list[list[dict]]:
        """Items of which each text contains at least the share ``least``."""
        out: list[list[dict]] = [[] for _ in range(len(column))]
        data, offsets = text_np.text_buffer(column)
        for lo, _, part, cuts in text_np.slices(data, offsets):
            hashes, first = text_shingles(part, cuts)
            for text, item in sorted(self.candidates(hashes, first)):
                held = np.isin(self.sets[item], hashes[first[text]:first[text + 1]]).mean()
                if held >= least:
                    out[lo + text].append({"item_id": self.ids[item], "containment": float(held)})
        return out


def contained_items(index: ItemIndex, text: Column, least: float = CONTAINMENT) -> Column:
    """Array of the indexed items that a text contains, with the exact share of each."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))

    @F.arrow_udf("array<struct<item_id: bigint, containment: double>>")
    def search(column: pa.Array) -> pa.Array:
        return pa.array(index.matches(column, least), kind)

    return search(text)


def item_indexes(items: DataFrame, id_column: str = "item_id", text: str = "text",
                 per_pass: int = ITEMS_PER_PASS) -> list[ItemIndex]:
    """The items in as many indexes as keep each within ``per_pass`` items, or nearly so."""
    rows = items.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    passes = max(1, math.ceil(rows.count() / per_pass))
    block = F.pmod(F.xxhash64("id", "text"), F.lit(passes))
    indexes = []
    for at in range(passes):
        found = rows.where(block == at).distinct().collect()
        indexes.append(ItemIndex([r["id"] for r in found], [r["text"] for r in found]))
    return indexes


def find_items(docs: DataFrame, items: DataFrame, least: float = CONTAINMENT,
               id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_column``, ``item_id`` and ``containment`` for every item inside a document.

    Null and empty texts, of documents or items, are inside nothing and hold
    nothing.  An item of fewer than five words is found only in a document of
    exactly these words.  Repeated rows of ``docs`` give repeated matches.
    """
    parts = [docs.select(F.col(id_column), contained_items(index, F.col(text), least).alias("found"))
             .select(id_column, F.inline("found")) for index in item_indexes(items)]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def remove_contaminated(docs: DataFrame, items: DataFrame, least: float = CONTAINMENT,
                        text: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain none of the items."""
    for index in item_indexes(items):
        docs = docs.where(F.size(contained_items(index, F.col(text), least)) == 0)
    return docs


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents that contain a benchmark item, with the items."""
    return find_items(spark.read.parquet(f"{root}/documents.parquet"),
                      spark.read.parquet(f"{root}/benchmark.parquet"))
