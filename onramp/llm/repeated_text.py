"""Remove text that an earlier document already holds, to the byte.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts in a
document with a smaller id.  Comparing every such window of a corpus would move
many times its size, so each window is represented by an anchor: the 20-byte
gram in it whose hash is smallest.  Equal windows have equal anchors, neighbours
mostly share one, and only anchors that occur in several documents matter.

1. Count in which documents each anchor hash occurs; keep a fixed-size filter of
   the repeated ones.
2. Gather the distinct surroundings of each repeated anchor.  Where there are
   several, sort the suffixes that start in them: a merge sort that finds the
   common extension of two suffixes by binary search over prefix polynomial
   hashes.  Equal neighbours are verified byte by byte, and every window learns
   the smallest document that has it.  An anchor with very many surroundings does
   not fit one task; its runs are cut into parts of a few windows, whose anchor is all
   the bytes that these share, and which are mostly the same or alone.  Where even
   those have very many surroundings, windows are dealt by their own bytes.
3. Tell each document which of its windows an earlier one has, and cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onramp.llm import bytes_np as text_np
from onramp.llm.id_filter import possible_ids
from onramp.llm.phases import materialize

LENGTH = 50
GRAM = 20
FILTER_BITS = 1 << 27
PARTED_BITS = 1 << 22
FREQUENT = 2048
PART = 4
LAST = (1 << 63) - 1
SURROUNDINGS = "anchor long, around long, least long, most long, lead long, bytes binary"
HOLDERS = "anchor long, around long, windows long, holder long, mask long"


def anchors(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor.

    Gives per run its text, first window, number of windows, bytes from there to
    the anchor, the anchor's hash and the hash of all bytes that the run covers.
    """
    span = length - GRAM + 1
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),) * 2
    prefix = text_np.prefix_hashes(data)
    # Unmixed, as only the chosen grams need a hash that is good in all its bits.
    value = (prefix[GRAM:] - prefix[:-GRAM]) * text_np.inverse_powers(len(prefix) - GRAM)
    # Half a hash above the position: the minimum is the leftmost smallest gram.
    low, width = value & np.uint64(0xFFFFFFFF << 32) | np.arange(len(value), dtype=np.uint64), 1
    while width < span:
        step = min(width, span - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    # A run ends where the anchor changes, a text begins or its last window has begun.
    ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    cut = np.ones(len(low) + 1, dtype=bool)
    np.not_equal(low[1:], low[:-1], out=cut[1:-1])
    for places in (offsets, ends):
        cut[places[places < len(cut)]] = True
    edges = np.flatnonzero(cut)
    start, count = edges[:-1], np.diff(edges)
    owner = np.searchsorted(offsets, start, side="right") - 1
    inside = start < ends[owner]
    owner, start, count = owner[inside], start[inside], count[inside]
    where = (low[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return (owner, start, count, where - start, text_np.mix(value[where]),
            text_np.span_hashes(prefix, start, start + count + length - 1))


def parts(data: np.ndarray, start: np.ndarray, count: np.ndarray, lead: np.ndarray,
          length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """The same windows in runs of at most ``PART``, whose anchor is all that their windows share.

    Gives per part its run, and then what :func:`anchors` gives.  Windows are parted by their
    distance to the old anchor, so equal ones still have equal anchors at the same place.
    """
    high, low = lead // PART, (lead - count + 1) // PART
    n = high - low + 1
    run = np.repeat(np.arange(len(start)), n)
    nearest = (high[run] - np.arange(len(run)) + np.repeat(np.cumsum(n) - n, n)) * PART
    first = np.minimum(lead[run], nearest + PART - 1)
    windows = first - np.maximum((lead - count + 1)[run], nearest) + 1
    place = (start + lead)[run]
    prefix, begin = text_np.prefix_hashes(data), place - first
    return (run, begin, windows, first - nearest,
            text_np.span_hashes(prefix, place - nearest, place - nearest - PART + 1 + length),
            text_np.span_hashes(prefix, begin, begin + windows + length - 1))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def repeated_anchors(texts: DataFrame, length: int, frequent: int = FREQUENT) -> DataFrame:
    """``anchor`` hashes that occur in more than one row of ``key``, ``doc``, ``text``.

    One that occurs more than ``frequent`` times is followed by its complement.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_np.text_buffer(batch.column("text"))
            for _, _, part, cuts in text_np.slices(data, offsets):
                owner, _, _, _, anchor, _ = anchors(part, cuts, length)
                order = np.argsort(anchor, kind="stable")  # owners rise already
                anchor, owner = anchor[order], owner[order]
                first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[:len(anchor)])
                last = np.append(first[1:], len(anchor)) - 1
                if len(first):
                    yield pa.RecordBatch.from_arrays(
                        [_signed(anchor[first]), pa.array((owner[first] != owner[last]).astype(np.int32) + 1),
                         pa.array((last - first + 1).astype(np.int32))], ["anchor", "texts", "places"])

    return (texts.mapInArrow(count, "anchor long, texts int, places int").groupBy("anchor")
            .agg(F.sum("texts").alias("texts"), F.sum("places").alias("places")).where("texts > 1")
            .select(F.explode(F.when(F.col("places") > frequent, F.array("anchor", F.bitwise_not("anchor")))
                              .otherwise(F.array("anchor"))).alias("anchor")))


def _extension(prefix: np.ndarray, inverse: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Common bytes, up to ``length``, of the suffixes at ``a`` and ``b``."""
    low, step = np.zeros(len(a), np.int64), 1 << (length.bit_length() - 1)
    before_a, before_b, scale_a, scale_b = prefix[a], prefix[b], inverse[a], inverse[b]
    while step:
        more = np.minimum(low + step, length)
        same = (prefix[a + more] - before_a) * scale_a == (prefix[b + more] - before_b) * scale_b
        low = np.where(same, more, low)
        step >>= 1
    return low


def sort_suffixes(data: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Order of the suffixes within each consecutive ``group`` by their first ``length`` bytes.

    A stable merge sort over all groups at once: in every round the suffixes of
    each left run find their places in the right one by binary search.
    """
    prefix, inverse = text_np.prefix_hashes(data), text_np.inverse_powers(len(data))
    n = len(starts)
    begin = np.flatnonzero(np.append(True, group[1:] != group[:-1])[:n])
    sizes = np.diff(np.append(begin, n))
    begin, end = np.repeat(begin, sizes), np.repeat(begin + sizes, sizes)
    order, width = np.arange(n), 1
    while n and width < sizes.max():
        left = ((np.arange(n) - begin) // width) % 2 == 0
        place = np.flatnonzero(left)
        low = np.minimum(begin[place] + ((place - begin[place]) // width + 1) * width, end[place])
        high, sibling = np.minimum(low + width, end[place]), low.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            a, b = starts[order[place[open_]]], starts[order[middle]]
            same = _extension(prefix, inverse, a, b, length)
            step = np.where(same < length, same, 0)
            after = (same < length) & (data[b + step] < data[a + step])
            low[open_] = np.where(after, middle + 1, low[open_])
            high[open_] = np.where(after, high[open_], middle)
        target = place + low - sibling
        free = np.ones(n, dtype=bool)
        free[target] = False
        merged = np.empty_like(order)
        merged[target], merged[free] = order[place], order[~left]  # right runs fill the gaps in order
        order, width = merged, 2 * width
    return order


def earliest_windows(data: np.ndarray, starts: np.ndarray, group: np.ndarray, doc: np.ndarray,
                     length: int = LENGTH) -> np.ndarray:
    """For each window the smallest ``doc`` of the windows in its group with the same bytes."""
    order = sort_suffixes(data, starts, group, length)
    at, of = starts[order], group[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = of[1:] != of[:-1]
    for lo in range(1, len(order), 1 << 16):  # the bytes themselves decide, not their hashes
        text = np.lib.stride_tricks.sliding_window_view(data, length)[at[lo - 1:lo + (1 << 16)]]
        new[lo:lo + (1 << 16)] |= (text[1:] != text[:-1]).any(axis=1)
    out = np.empty(len(order), np.int64)
    if len(order):
        first = np.flatnonzero(new)
        least = np.minimum.reduceat(doc[order], first)
        out[order] = np.repeat(least, np.diff(np.append(first, len(order))))
    return out


def whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Re-cut sorted batches so that rows with equal ``key`` are never parted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or held[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks().to_batches()[0]
            held = []
        elif cut:
            yield batch.slice(0, cut)
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def masks(anchor: np.ndarray, around: np.ndarray, cuts: np.ndarray, holders: np.ndarray,
          most: np.ndarray) -> pa.RecordBatch:
    """``HOLDERS`` of runs whose windows lie between ``cuts``.

    A row says which windows (bits of ``mask``, the last window's is bit 0) a ``holder`` has.
    Holders that are not before the run's last document (``most``) are left out.
    """
    windows = np.diff(cuts)
    item = np.repeat(np.arange(len(anchor)), windows)
    bit = np.int64(1) << (cuts[1:][item] - 1 - np.arange(len(item)))
    early = np.flatnonzero(holders < most[item])
    item, holders, bit = item[early], holders[early], bit[early]
    first = np.flatnonzero(np.append(True, (item[1:] != item[:-1]) | (holders[1:] != holders[:-1]))[:len(item)])
    run = item[first]
    mask = np.add.reduceat(bit, first) if len(first) else bit
    return pa.RecordBatch.from_arrays(
        [pa.array(c) for c in (anchor[run], around[run], windows[run], holders[first], mask)],
        ["anchor", "around", "windows", "holder", "mask"])


def earlier_holders(surroundings: DataFrame, length: int) -> DataFrame:
    """``HOLDERS``: the smallest document that has each window of an ``anchor`` and ``around``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_runs(batches, "anchor"):
            anchor, around = batch.column("anchor").to_numpy(), batch.column("around").to_numpy()
            first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (around[1:] != around[:-1])))
            least = np.minimum.reduceat(batch.column("least").to_numpy(), first)
            most = np.maximum.reduceat(batch.column("most").to_numpy(), first)
            bytes_ = batch.column("bytes").take(pa.array(first)).cast(pa.large_binary()).view(pa.large_string())
            data, offsets = text_np.text_buffer(bytes_)
            anchor, around = anchor[first], around[first]
            windows = np.diff(offsets) - length + 1
            item = np.repeat(np.arange(len(first)), windows)
            cuts = np.concatenate([[0], np.cumsum(windows)])
            holders = least[item]
            step = np.arange(len(item)) - cuts[:-1][item]
            several = np.zeros(len(first), dtype=bool)
            several[1:] = anchor[1:] == anchor[:-1]
            several[:-1] |= several[1:]
            # Equal windows have their anchor at the same place, so only those are compared.
            lead = batch.column("lead").to_numpy()[first]
            of = np.cumsum(np.append(True, anchor[1:] != anchor[:-1])[:len(anchor)])
            group = of[item] * 2 * length + step - lead[item]
            mixed = np.flatnonzero(several[item])
            mixed = mixed[np.argsort(group[mixed], kind="stable")]
            starts = offsets[:-1][item] + step
            holders[mixed] = earliest_windows(data, starts[mixed], group[mixed], holders[mixed], length)
            yield masks(anchor, around, cuts, holders, most)

    return (surroundings.repartition("anchor").sortWithinPartitions("anchor", "around")
            .mapInArrow(compare, HOLDERS))


def surroundings_batch(data: np.ndarray, start: np.ndarray, count: np.ndarray, lead: np.ndarray, anchor: np.ndarray,
                       around: np.ndarray, least: np.ndarray, most: np.ndarray, length: int) -> pa.RecordBatch:
    """``SURROUNDINGS`` of the runs, each ``anchor`` and ``around`` once."""
    order = np.lexsort((around, anchor))
    anchor, around = anchor[order], around[order]
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (around[1:] != around[:-1])))
    one, raw = order[first], data.tobytes()
    return pa.RecordBatch.from_arrays(
        [_signed(anchor[first]), _signed(around[first]), pa.array(np.minimum.reduceat(least[order], first)),
         pa.array(np.maximum.reduceat(most[order], first)), pa.array(lead[one]),
         pa.array([raw[a:b] for a, b in zip(start[one], start[one] + count[one] + length - 1)], pa.binary())],
        ["anchor", "around", "least", "most", "lead", "bytes"])


def parted_surroundings(surroundings: DataFrame, length: int) -> DataFrame:
    """The surroundings of the :func:`parts` of each run."""
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            data, offsets = text_np.text_buffer(batch.column("bytes").cast(pa.large_binary()).view(pa.large_string()))
            run, start, count, lead, anchor, around = parts(
                data, offsets[:-1], np.diff(offsets) - length + 1, batch.column("lead").to_numpy(), length)
            least, most = (batch.column(c).to_numpy()[run] for c in ("least", "most"))
            yield surroundings_batch(data, start, count, lead, anchor, around, least, most, length)

    return distinct_surroundings(surroundings.select("least", "most", "lead", "bytes").mapInArrow(part, SURROUNDINGS))


def distinct_surroundings(surroundings: DataFrame) -> DataFrame:
    """One row per ``anchor`` and ``around``, merged before anything is shuffled."""
    return (surroundings.groupBy("anchor", "around")
            .agg(F.min("least").alias("least"), F.max("most").alias("most"), F.min("lead").alias("lead"),
                 F.min("bytes").alias("bytes")))


def earlier_holders_by_window(surroundings: DataFrame, length: int) -> DataFrame:
    """Per ``anchor`` and ``around`` the smallest document that has each window (``holders``).

    For distinct surroundings of anchors that have any number of them.
    Every window is a row, known by 128 bits of hash, and equal ones find their smallest
    document, so no task needs all surroundings of an anchor.  Only windows that several
    documents have are told of it; the others get ``LAST``, which is before no document.
    """
    starts = F.sequence(F.lit(1), F.octet_length("bytes") - length + 1)

    def known(at: Column) -> Column:
        window = F.substring("bytes", at, F.lit(length))
        return F.struct(F.xxhash64(window).alias("a"), F.xxhash64(F.lit(1), window).alias("b"))

    windows = surroundings.select("anchor", "around", "least", "most", F.size(starts).alias("width"),
                                  F.posexplode(F.transform(starts, known)).alias("step", "window"))
    shared = (windows.groupBy("window").agg(F.min("least").alias("holder"), F.max("most").alias("last"))
              .where("holder < last").drop("last"))
    found = (windows.join(shared, "window").groupBy("anchor", "around")
             .agg(F.max("most").alias("most"), F.max("width").alias("width"),
                  F.map_from_entries(F.collect_list(F.struct("step", "holder"))).alias("found")))
    holders = F.transform(F.sequence(F.lit(0), F.col("width") - 1),
                          lambda step: F.coalesce(F.try_element_at("found", step), F.lit(LAST)))
    return found.select("anchor", "around", "most", holders.alias("holders")).where(
        F.array_min("holders") < F.col("most")).drop("most")


def masks_of(holders: DataFrame) -> DataFrame:
    """``HOLDERS`` of the rows of :func:`earlier_holders_by_window`."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("holders")
            cuts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int64)
            yield masks(batch.column("anchor").to_numpy(), batch.column("around").to_numpy(), cuts,
                        lists.flatten().to_numpy(), np.full(batch.num_rows, LAST))

    return holders.mapInArrow(convert, HOLDERS)


def repeated_windows(texts: DataFrame, length: int = LENGTH, frequent: int = FREQUENT) -> DataFrame:
    """``key`` and ``marks``: runs of windows (``start``, bits of ``mask``) that an earlier row has.

    ``texts`` has ``key``, ``doc`` and ``text``; bit 0 of a mask is the last window of its run.
    """
    repeated = possible_ids(repeated_anchors(texts, length, frequent), "anchor", FILTER_BITS)

    def contexts(many: bool) -> DataFrame:
        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                data, offsets = text_np.text_buffer(batch.column("text"))
                docs = batch.column("doc").to_numpy()
                for lo, _, part, cuts in text_np.slices(data, offsets):
                    owner, start, count, lead, anchor, around = anchors(part, cuts, length)
                    known = anchor.view(np.int64)
                    seen = np.flatnonzero(repeated.holds(known) & (repeated.holds(~known) == many))
                    if len(seen):
                        doc = docs[lo + owner[seen]]
                        yield surroundings_batch(part, *(c[seen] for c in (start, count, lead, anchor, around)),
                                                 doc, doc, length)

        return texts.mapInArrow(gather, SURROUNDINGS)

    def crowded(surroundings: DataFrame) -> DataFrame:
        return surroundings.groupBy("anchor").count().where(F.col("count") > frequent).select("anchor")

    # Most frequent anchors stand in boilerplate and have few distinct surroundings; only those
    # with truly many are parted, and only parts with truly many are dealt by window.
    often = materialize(distinct_surroundings(contexts(True)), "frequent-surroundings")
    parted = possible_ids(crowded(often), "anchor", PARTED_BITS)
    pieces = materialize(parted_surroundings(often.join(crowded(often), "anchor", "left_semi"), length), "parts")
    few = (often.join(crowded(often), "anchor", "left_anti").unionByName(contexts(False))
           .unionByName(pieces.join(crowded(pieces), "anchor", "left_anti")))
    many = pieces.join(crowded(pieces), "anchor", "left_semi")
    holders = materialize(masks_of(earlier_holders_by_window(many, length)), "crowded-holders").unionByName(
        materialize(earlier_holders(few, length), "holders"))
    held = possible_ids(holders, "around", FILTER_BITS)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_np.text_buffer(batch.column("text"))
            keys, docs = batch.column("key").to_numpy(), batch.column("doc").to_numpy()
            for lo, _, part, cuts in text_np.slices(data, offsets):
                owner, start, count, lead, anchor, around = anchors(part, cuts, length)
                often = np.flatnonzero(parted.holds(anchor.view(np.int64)))
                if len(often):
                    run, *more = parts(part, start[often], count[often], lead[often], length)
                    owner, start, anchor, around = (np.concatenate(both) for both in zip(
                        (owner, start, anchor, around), (owner[often][run], more[0], more[3], more[4])))
                seen = np.flatnonzero(held.holds(around.view(np.int64)))
                owner, start = owner[seen], start[seen]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[lo + owner]), pa.array(docs[lo + owner]), pa.array(start - cuts[owner]),
                     _signed(anchor[seen]), _signed(around[seen])],
                    ["key", "doc", "start", "anchor", "around"])

    return (texts.mapInArrow(places, "key long, doc long, start long, anchor long, around long")
            .join(holders, ["anchor", "around"]).where("holder < doc")
            .select("key", F.struct("start", "windows", "mask").alias("mark"))
            .groupBy("key").agg(F.collect_list("mark").alias("marks")))


def covered(offsets: np.ndarray, marks: pa.Array, length: int = LENGTH) -> np.ndarray:
    """Which bytes of the texts that lie at ``offsets`` their marked windows cover."""
    counts = np.nan_to_num(marks.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    mark = marks.flatten()
    start, windows, mask = (mark.field(name).to_numpy().astype(np.int64) for name in ("start", "windows", "mask"))
    start = start + np.repeat(offsets[:-1], counts)
    change = np.zeros(offsets[-1] + 1, np.int32)
    for back in range(int(windows.max()) if len(windows) else 0):  # from each run's last window to its first
        at = start[(mask >> back) & 1 == 1] + windows[(mask >> back) & 1 == 1] - 1 - back
        np.add.at(change, at, 1)
        np.add.at(change, at + length, -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id",
                   text: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """``docs`` with repeated text cut out, and what was cut.

    Replaces ``text`` by what is left, without the characters that a cut parts,
    and adds ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` (of the
    exact bytes left).  A null text stays null and counts as empty.  Rows with
    the same id do not count as earlier than each other; rows without an id come
    last.
    """
    doc = F.coalesce(F.col(id_column).cast("long"), F.lit(LAST))
    key = F.xxhash64(F.col(id_column), F.col(text))
    marks = materialize(repeated_windows(
        docs.select(key.alias("key"), doc.alias("doc"), F.col(text).alias("text")), length, frequent), "repeats")

    @F.arrow_udf("struct<text: string, n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept_sha256: string>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        data, offsets = text_np.text_buffer(texts)
        kept, digest, removed, spans = [], [], [], []
        for lo, hi, part, cuts in text_np.slices(data, offsets):
            gone = covered(cuts, found.slice(lo, hi - lo), length)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = cuts[1:-1][cuts[1:-1] < len(part)]
            begins[inner] = gone[inner]
            for total, flags in ((removed, gone), (spans, begins)):
                total.append(np.diff(np.concatenate([[0], np.cumsum(flags)])[cuts]))
            left, ends = part[~gone].tobytes(), cuts - np.concatenate([[0], np.cumsum(gone)])[cuts]
            for a, b in zip(ends[:-1], ends[1:]):
                kept.append(left[a:b].decode(errors="ignore"))
                digest.append(hashlib.sha256(left[a:b]).hexdigest())
        join = lambda parts: pa.array(np.concatenate([np.zeros(0, np.int64), *parts]))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string(), mask=~texts.is_valid().to_numpy(zero_copy_only=False)),
             pa.array(np.diff(offsets)), join(removed), join(spans), pa.array(digest, pa.string())],
            ["text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    touched = possible_ids(marks, "key")
    names = [c for c in docs.columns if c not in ("n_bytes", "n_removed", "n_spans", "kept_sha256")]
    rows = docs.select(F.struct(*[F.col(c) for c in names]).alias("row"), key.alias("key"),
                       F.col(text).alias("body"))
    rows = rows.withColumn("touched", touched(F.col("key")))
    whole = rows.where("not touched").withColumn("marks", F.lit(None).cast(marks.schema["marks"].dataType))
    parted = rows.where("touched").join(marks, "key", "left")
    both = whole.select("row", "body", "marks").unionByName(parted.select("row", "body", "marks"))
    return both.withColumn("cut", cut("body", "marks")).select(
        *[F.col("cut.text").alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in names],
        "cut.n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept_sha256")


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """What repeated text every document loses."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
