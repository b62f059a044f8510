"""Score texts with a hierarchical Pitman-Yor language model.

Every word has a restaurant for the words that follow it.  A customer is one
occurrence, a table serves one word, and opening a table sends a customer to the
parent restaurant that all contexts share, whose own parent is uniform over the
training words and one symbol for unknown ones.  The number of tables is
resampled by Gibbs sweeps, and the seatings after the first ones are averaged.

All counts stay distributed.  Pairs lie in blocks and words in shards, both cut
from the range of their hashes, so their number follows the texts' size.  A word
that follows another once has one table there: such pairs are only added up per
word, and repeated ones are seated anew.  In a sweep each block is told the state
of the words in it, and the shards are told the tables that the blocks opened.
Random numbers follow from the pair and the sweep, so the result does not depend
on how the blocks are cut.

Blocks, shards and what they tell each other are rows that hold whole arrays.
Texts look up frequent words and pairs in place and ask the blocks for the rest.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onramp.llm import bytes_np as text_np
from onramp.llm.id_filter import possible_ids
from onramp.llm.phases import Successive, materialize, release_shuffles

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
LOCAL_WORDS = 1 << 20
LOCAL_PAIRS = 1 << 20
BLOCK_BYTES = 1 << 22
LEAST_SHARDS = 16
FILTER_BITS = 1 << 27
BITS_PER_KEY = 16
COUNT_BYTES = 1 << 22
ASK_AT_ONCE = 1 << 20
NEIGHBOURS = 16
SWEEPS = 12
BURN_IN = 4
STRENGTH = 1.0
END = np.uint64(0x2545F4914F6CDD1D)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and where each text's tokens begin."""
    folded = text_np.lower(data)
    starts, ends, first = text_np.words(folded, offsets)
    hashes = text_np.word_hashes(folded, starts, ends) if len(starts) else np.zeros(0, np.uint64)
    return np.insert(hashes, first[1:], END), first + np.arange(len(first))


def pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One key per pair of word hashes; :func:`pair_key` gives the same for columns."""
    return context ^ (word << np.uint64(1) | word >> np.uint64(63))


def pair_key() -> Column:
    return F.col("context").bitwiseXOR(F.shiftleft("word", 1).bitwiseOR(F.shiftrightunsigned("word", 63)))


def key_pairs(key: np.ndarray, context: np.ndarray) -> np.ndarray:
    """The second words of pairs, from their keys and first words."""
    turned = (key ^ context).view(np.uint64)
    return (turned >> np.uint64(1) | turned << np.uint64(63)).view(np.int64)


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` equal ranges of the 64-bit numbers each key lies in."""
    return ((keys >> 32) + (1 << 31)) * parts >> 32


def ranges(keys: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """The parts that ascending ``keys`` fall in, and where each one's keys stand."""
    part = part_of(keys, parts)
    cut = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)])
    for lo, hi in zip(cut, np.append(cut[1:], len(part))):
        yield int(part[lo]), slice(lo, hi)


def pack(*rows: np.ndarray) -> bytes:
    """Arrays of 64-bit numbers as one value; :func:`unpack` gives them back.

    First bytes lie with first bytes and so on: those that small numbers leave zero
    then take no room in compressed files.
    """
    numbers = np.stack([r.view(np.int64) for r in rows]).view(np.uint8).reshape(len(rows), -1, 8)
    parts = np.empty((len(rows), 8, numbers.shape[1]), np.uint8)
    for i in range(8):
        parts[:, i] = numbers[:, :, i]
    return parts.tobytes()


def unpack(value: pa.Scalar, rows: int) -> np.ndarray:
    parts = np.frombuffer(value.as_buffer(), np.uint8).reshape(rows, 8, -1)
    return np.ascontiguousarray(parts.transpose(0, 2, 1)).view(np.int64)[..., 0]


def joined(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    """The packed values of a column side by side; nulls hold nothing."""
    return np.concatenate([np.zeros((rows, 0), np.int64), *[unpack(v, rows) for v in column if v.is_valid]], axis=1)


def sums_of(at: np.ndarray, values: np.ndarray | None, size: int) -> np.ndarray:
    return np.bincount(at, values, minlength=size).astype(np.int64)


def batch_of(rows: list[tuple], **types: pa.DataType) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in types]
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types.values())], list(types))


def blocks_for(texts: DataFrame) -> int:
    """Number of blocks for the pairs of ``texts``, each the share of some megabytes of text."""
    return 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES


def count_blocks(texts: DataFrame, blocks: int, training: Column | None = None) -> DataFrame:
    """How often each word follows each, a row per block; a first word follows an end.

    ``names`` holds the words of the repeated pairs, ``pairs`` the places of both
    words there, the count and a zero, in the order of the pairs' keys.  ``asked``
    holds the pairs seen once that other texts have too, ``single`` how often each
    word comes second and first in pairs seen once, and ``once`` and ``twice`` are
    the numbers of pairs seen so often.  With ``training`` only the rows where it
    holds are counted and the rest are the other texts; without it every pair
    counts as asked for.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_np.text_buffer(batch.column("text"))
            learned = batch.column("learned").to_numpy(zero_copy_only=False)
            for lo, hi, part, cuts in text_np.slices(data, offsets, COUNT_BYTES):
                words, sizes = zip(*[(w, np.diff(f)) for w, f in (tokens(*few[2:]) for few in text_np.slices(part, cuts))])
                word = np.concatenate(words)
                context = np.append(END, word[:-1])
                key = pair_keys(context, word).view(np.int64)
                order = np.argsort(key)
                key, counted = key[order], np.repeat(learned[lo:hi], np.concatenate(sizes))[order]
                start = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
                n = np.add.reduceat(counted.astype(np.int64), start)
                other = n < np.diff(np.append(start, len(key)))
                key, context, seen = key[start], context[order[start]], 2 * n + other
                # Steps between ascending keys are smaller numbers than the keys.
                yield batch_of([(block, pack(np.diff(key[at], prepend=0), context[at], seen[at])) for block, at in ranges(key, blocks)],
                               block=pa.int64(), seen=pa.binary())

    def merge(parts: pa.Table) -> pa.Table:
        key, context, seen = (np.concatenate(c) for c in zip(*[
            (np.cumsum(steps), *others) for steps, *others in (unpack(v, 3) for v in parts["seen"])]))
        order = np.argsort(key)
        key, seen = key[order], seen[order]
        start = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        n, asked = np.add.reduceat(seen >> 1, start), np.bitwise_or.reduceat(seen & 1, start) == 1
        context = context[order[start]]
        word = key_pairs(key[start], context)
        several, once = np.flatnonzero(n > 1), np.flatnonzero(n == 1)
        names, at = np.unique(np.concatenate([context[several], word[several]]), return_inverse=True)
        lone, place = np.unique(np.concatenate([context[once], word[once]]), return_inverse=True)
        wanted = once if every else once[asked[once]]
        return pa.Table.from_batches([batch_of(
            [(parts["block"][0].as_py(), pack(names), pack(at[:len(several)], at[len(several):], n[several], 0 * several),
              pack(context[wanted], word[wanted]),
              pack(lone, sums_of(place[len(once):], None, len(lone)), sums_of(place[:len(once)], None, len(lone))),
              len(once), int((n == 2).sum()))],
            block=pa.int64(), names=pa.binary(), pairs=pa.binary(), asked=pa.binary(), single=pa.binary(),
            once=pa.int64(), twice=pa.int64())])

    every = training is None
    learned = F.lit(True) if every else F.coalesce(training, F.lit(False))
    return (texts.select("text", learned.alias("learned")).mapInArrow(count, "block long, seen binary")
            .groupBy("block").applyInArrow(merge, "block long, names binary, pairs binary, asked binary, single binary, "
                                                  "once long, twice long"))


def pair_counts(texts: DataFrame) -> DataFrame:
    """``context``, ``word`` and ``n``: how often each word follows each; a first word follows an end."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, pairs, asked in zip(*(batch.column(c) for c in ("names", "pairs", "asked"))):
                name, (u, w, n, _), (context, word) = unpack(names, 1)[0], unpack(pairs, 4), unpack(asked, 2)
                for columns in ((name[u], name[w], n), (context, word, np.ones(len(word), np.int64))):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["context", "word", "n"])

    return count_blocks(texts, blocks_for(texts)).mapInArrow(rows, "context long, word long, n long")


def most_frequent(counts: DataFrame, most: int) -> tuple[pa.Table, DataFrame]:
    """The rows above the least ``n`` that at most ``most`` rows reach, and the others."""
    levels = sorted(counts.groupBy("n").agg(F.count("*").alias("rows")).toArrow().to_pylist(), key=lambda r: -r["n"])
    total, least = 0, None
    for level in levels:
        total += level["rows"]
        if total > most:
            break
        least = level["n"]
    if least is None:
        return counts.limit(0).toArrow(), counts
    return counts.where(F.col("n") >= least).toArrow(), counts.where(F.col("n") < least)


@dataclasses.dataclass(frozen=True)
class Lookup:
    """Values of 64-bit keys, in the order of the keys."""

    key: np.ndarray
    values: dict[str, np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, key: str) -> Lookup:
        keys = table[key].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        return cls(keys[order], {c: table[c].to_numpy()[order] for c in table.column_names if c != key})

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key, or -1."""
        if not len(self.key):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.key, keys), len(self.key) - 1)
        return np.where(self.key[at] == keys, at, -1)

    def get(self, name: str, places: np.ndarray) -> np.ndarray:
        """The value at each place, NaN at -1."""
        out = np.full(len(places), np.nan)
        out[places >= 0] = self.values[name][places[places >= 0]]
        return out


def binomial(n: np.ndarray, chance: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    """Binomial draws by inversion of ``uniform``; ``n * chance`` is small."""
    out = np.zeros(len(n), np.int64)
    mass = (1 - chance) ** n
    left = uniform - mass
    more = np.flatnonzero((left >= 0) & (n > 0))
    while len(more):
        out[more] += 1
        k = out[more]
        mass[more] *= (n[more] - k + 1) / k * chance[more] / (1 - chance[more])
        left[more] -= mass[more]
        more = more[(left[more] >= 0) & (k < n[more])]
    return out


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, key: np.ndarray, sweep: int) -> np.ndarray:
    """Tables after seating ``customers`` one after another.

    ``opening`` is the weight of a new table for the dish, ``key`` names the
    dish in its restaurant.  Later customers come in groups of an eighth of those
    seated, so the work grows with the logarithm of the count.
    """
    tables = np.ones(len(customers), np.int64)
    seated = np.ones(len(customers), np.int64)
    active = np.flatnonzero(customers > 1)
    state = text_np.mix(key.view(np.uint64) + np.uint64(sweep + 1))
    while len(active):
        new = opening[active] / (opening[active] + seated[active] - discount * tables[active])
        group = np.minimum(np.maximum(seated[active] // 8, 1), customers[active] - seated[active])
        group = np.minimum(group, np.ceil(32 / new).astype(np.int64))
        state[active] = text_np.mix(state[active] + END)
        tables[active] += binomial(group, new, (state[active] >> np.uint64(11)) * 2.0 ** -53)
        seated[active] += group
        active = active[seated[active] < customers[active]]
    return tables


def discount_from(once: int, twice: int) -> float:
    """Discount estimated from the numbers of dishes served once and twice."""
    return min(max(once / (once + 2 * twice), 0.05), 0.95) if once else 0.05


@dataclasses.dataclass(frozen=True)
class Model:
    """``words`` (``word``, ``n``, ``back``, ``share``) and ``pairs`` (``pair``, ``n``, ``mass``).

    A word follows a context seen ``n`` times with probability
    ``mass / (STRENGTH + n) + back * share``: the pair's mass, the context's
    weight of the parent restaurant and the word's share of that.  ``once`` is
    the mass of every pair seen once, ``rare_back`` and ``rare_share`` are those of
    every word seen once, ``unknown`` is the share of unknown words.  Pairs seen once
    that only the texts learned from have are left out.  ``masses`` holds the pairs
    packed, in one or two rows for each of ``blocks`` ranges of their keys.
    """

    words: DataFrame
    masses: DataFrame
    blocks: int
    once: float
    rare_back: float
    rare_share: float
    unknown: float
    all_tokens: int
    all_words: int

    @property
    def pairs(self) -> DataFrame:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for value in batch.column("pairs"):
                    pair, n, mass = unpack(value, 3)
                    yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n), pa.array(mass.view(np.float64))],
                                                     ["pair", "n", "mass"])

        return self.masses.select("pairs").mapInArrow(rows, "pair long, n long, mass double")


SHARD = "shard long, block long, state binary, once long, twice long, arrived long, above long"


def shard_rows(shard: int, state: np.ndarray, news: list[tuple[int, bytes]] = ()) -> list[tuple]:
    """A shard's row, with the sums that all shards need, and one for each block that is told about it."""
    arrived, above = state[5:7]
    return [(shard, None, pack(*state), int((arrived == 1).sum()), int((arrived == 2).sum()), int(arrived.sum()), int(above.sum())),
            *[(shard, block, value, None, None, None, None) for block, value in news]]


def shard_table(rows: list[tuple]) -> pa.Table:
    long, binary = pa.int64(), pa.binary()
    return pa.Table.from_batches([batch_of(rows, shard=long, block=long, state=binary, once=long, twice=long,
                                           arrived=long, above=long)])


@contextmanager
def light_batches(spark: SparkSession) -> Iterator[None]:
    """Hand packed rows, of up to some megabytes each, to Python a few at a time."""
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, f"{COUNT_BYTES}b")
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES, before)


def learn(texts: DataFrame, training: Column | None = None, sweeps: int = SWEEPS, burn_in: int = BURN_IN) -> Model:
    """The model of the rows of ``text``, or of those where ``training`` holds."""
    with light_batches(texts.sparkSession):
        return _learn(texts, training, sweeps, burn_in)


def _learn(texts: DataFrame, training: Column | None, sweeps: int, burn_in: int) -> Model:
    parts = blocks_for(texts)
    shards = max(min(parts, LEAST_SHARDS), parts // 8)
    counted = materialize(count_blocks(texts, parts, training), "pair-counts")
    discount = discount_from(*counted.agg(F.coalesce(F.sum("once"), F.lit(0)), F.coalesce(F.sum("twice"), F.lit(0))).first())

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, pairs, single in zip(*(batch.column(c) for c in ("names", "pairs", "single"))):
                several, (u, w, n, _), (lone, second, first) = unpack(names, 1)[0], unpack(pairs, 4), unpack(single, 3)
                # Per word: occurrences, single pairs it ends and begins, and all pairs it begins and ends.
                sums = np.concatenate([
                    np.stack([lone, second, second, first, first, second]),
                    np.stack([several, sums_of(w, n, len(several)), *np.zeros((2, len(several)), np.int64),
                              sums_of(u, None, len(several)), sums_of(w, None, len(several))])], axis=1)
                sums = sums[:, np.argsort(sums[0])]
                yield batch_of([(shard, pack(*sums[:, at])) for shard, at in ranges(sums[0], shards)],
                               shard=pa.int64(), sums=pa.binary())

    def open_shard(told: pa.Table) -> pa.Table:
        sums = joined(told["sums"], 6)
        sums = sums[:, np.argsort(sums[0])]
        start = np.flatnonzero(np.append(True, sums[0][1:] != sums[0][:-1]))
        word, sums = sums[0][start], np.add.reduceat(sums[1:], start, axis=1)
        several = sums[0] > 1
        # Besides: tables in the parent restaurant, and the sums of the kept sweeps.
        state = np.concatenate([[word], sums, np.ones((1, len(word)), np.int64), np.zeros((2, len(word)), np.int64)])[:, several]
        rows = shard_table(shard_rows(told["shard"][0].as_py(), state))
        return (rows.append_column("rare", pa.array([pack(word[~several])], pa.binary()))
                .append_column("tokens", pa.array([int(sums[0].sum())])).append_column("words", pa.array([len(word)])))

    # A word seen once has one table in every restaurant; its state never changes.
    words = materialize(
        counted.select("names", "pairs", "single").mapInArrow(tell, "shard long, sums binary").groupBy("shard")
        .applyInArrow(open_shard, SHARD + ", rare binary, tokens long, words long"), "words")
    all_tokens, all_words, lone = words.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in (
        F.col("tokens"), F.col("words"), F.length("rare") / 8)]).first()
    size, lone = all_words + 1, int(lone)

    def totals(now: DataFrame) -> tuple[float, int, int]:
        one, two, arrived, above = now.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("once", "twice", "arrived", "above")]).first()
        return discount_from(one + lone, two), arrived + lone, above + lone

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, names, opened in zip(*(batch.column(c) for c in ("block", "names", "opened"))):
                name = unpack(names, 1)[0]
                out = unpack(opened, 2) if opened.is_valid else np.zeros((2, len(name)), np.int64)
                yield batch_of([(shard, block.as_py(), pack(name[at], *out[:, at])) for shard, at in ranges(name, shards)],
                               shard=pa.int64(), block=pa.int64(), opened=pa.binary())

    def share_of(arrived: np.ndarray, above: np.ndarray, parent: tuple[float, float, float] | None) -> np.ndarray:
        """Each word's share of the parent restaurant; before the first sweep all have the same."""
        if parent is None:
            return np.full(len(arrived), 1.0 / size)
        seated_with, base, customers = parent
        return (arrived - seated_with * above + base) / customers

    def seat_blocks(sweep: int, parent: tuple[float, float, float] | None):
        def draw(block: pa.Table, news: pa.Table) -> pa.Table:
            name, (u, w, n, total) = joined(block["names"], 1)[0], joined(block["pairs"], 4)
            occupied, arrived, above = joined(news.sort_by("shard")["state"], 3)
            tables = seat(n, (STRENGTH + discount * occupied[u]) * share_of(arrived, above, parent)[w], discount,
                          pair_keys(name[u].view(np.uint64), name[w].view(np.uint64)), sweep)
            return pa.Table.from_batches([batch_of(
                [(block["block"][0].as_py(), block["names"][0].as_py(), pack(u, w, n, total + tables),
                  pack(sums_of(u, tables, len(name)), sums_of(w, tables, len(name))))],
                block=pa.int64(), names=pa.binary(), pairs=pa.binary(), opened=pa.binary())])
        return draw

    def keep(state: np.ndarray, parent: tuple[float, float, float]) -> None:
        """Add the state that a kept sweep left to the sums."""
        state[7] += state[4]
        state[8] = (state[8].view(np.float64) + share_of(state[5], state[6], parent)).view(np.int64)

    def seat_shards(sweep: int | None, upper: float = 0.0, parent: tuple[float, float, float] | None = None):
        """Seat the customers that the blocks sent, and tell each block the new state of its words."""
        def draw(shard: pa.Table, sent: pa.Table) -> pa.Table:
            state = joined(shard["state"], 9)
            told = [(block.as_py(), *unpack(opened, 3)) for block, opened in zip(sent["block"], sent["opened"])]
            places = [np.searchsorted(state[0], name) for _, name, _, _ in told]
            if sweep is not None:
                if sweep > burn_in:
                    keep(state, parent)
                state[4], state[5] = state[3], state[2]
                for at, (_, _, first, second) in zip(places, told):
                    state[4][at] += first
                    state[5][at] += second
                weight = (STRENGTH + upper * all_words) / size
                state[6] = seat(state[5], np.full(len(state[5]), weight), upper, state[0], sweep)
            return shard_table(shard_rows(shard["shard"][0].as_py(), state, [
                (block, pack(*state[4:7, at])) for at, (block, *_) in zip(places, told)]))
        return draw

    def exchange(state: DataFrame, blocks: DataFrame, *step) -> DataFrame:
        sent = blocks.select("block", "names", "opened").mapInArrow(send, "shard long, block long, opened binary")
        return (state.where("block is null").select("shard", "state").groupBy("shard").cogroup(sent.groupBy("shard"))
                .applyInArrow(seat_shards(*step), SHARD))

    blocks = counted.select("block", "names", "pairs")
    upper, arrived, above = totals(words)
    state = exchange(words, blocks.withColumn("opened", F.lit(None).cast("binary")), None)
    parent, rare_share, unknown = None, 0.0, 0.0
    # Each sweep needs only what the one before it left: its state and the tables summed so far.
    states, seatings = Successive("restaurants"), Successive("seated")
    for sweep in range(sweeps):
        news = state.where("block is not null").select("block", "shard", "state")
        # Written first, as two Python steps in one task would take twice the workers' memory.
        seated = seatings.write(blocks.groupBy("block").cogroup(news.groupBy("block")).applyInArrow(
            seat_blocks(sweep, parent), "block long, names binary, pairs binary, opened binary"))
        if sweep >= burn_in:
            blocks = seated.select("block", "names", "pairs")
        state = states.write(exchange(state if sweep else words, seated, sweep, upper, parent))
        seated_with = upper
        upper, arrived, above = totals(state)
        base = (STRENGTH + seated_with * above) / size
        parent = seated_with, base, STRENGTH + arrived
        if sweep >= burn_in:
            rare_share += (1 - seated_with + base) / (STRENGTH + arrived) / (sweeps - burn_in)
            unknown += base / (STRENGTH + arrived) / (sweeps - burn_in)

    kept = sweeps - burn_in

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, names, pairs in zip(*(batch.column(c) for c in ("block", "names", "pairs"))):
                name, (u, w, n, total) = unpack(names, 1)[0].view(np.uint64), unpack(pairs, 4)
                yield batch_of([(block.as_py(), pack(pair_keys(name[u], name[w]), n, n - discount * (total / kept)))],
                               block=pa.int64(), pairs=pa.binary())

    def weigh_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, asked in zip(batch.column("block"), batch.column("asked")):
                context, word = unpack(asked, 2).view(np.uint64)
                yield batch_of([(block.as_py(), pack(pair_keys(context, word), np.ones(len(word), np.int64),
                                                     np.full(len(word), 1 - discount)))], block=pa.int64(), pairs=pa.binary())

    def back(occupied: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (STRENGTH + discount * occupied) / (STRENGTH + n)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column("state"):
                state = unpack(value, 9).copy()
                keep(state, parent)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (state[0], state[1], back(state[7] / kept, state[1]), state[8].view(np.float64) / kept)],
                    ["word", "n", "back", "share"])

    def describe_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column("rare"):
                word = unpack(value, 1)[0]
                n = np.ones(len(word), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (word, n, back(n, n), np.full(len(word), rare_share))],
                                                 ["word", "n", "back", "share"])

    masses = materialize(blocks.mapInArrow(weigh, "block long, pairs binary"), "pair-masses")
    row = "word long, n long, back double, share double"
    known = materialize(state.where("block is null").select("state").mapInArrow(describe, row)
                        .unionByName(words.select("rare").mapInArrow(describe_rare, row)), "known-words")
    for spent in (states, seatings):
        spent.clear()
    once = counted.select("block", "asked").mapInArrow(weigh_once, "block long, pairs binary")
    return Model(known, masses.unionByName(once), parts, 1 - discount, (STRENGTH + discount) / (STRENGTH + 1), rare_share,
                 unknown if all_words else 1.0, all_tokens, all_words)


@dataclasses.dataclass(frozen=True)
class PairFilter:
    """Bitmap over the range of the pairs' keys: true for every pair in it and for few others."""

    bitmap: np.ndarray

    def holds(self, keys: np.ndarray) -> np.ndarray:
        at = part_of(keys, 8 * len(self.bitmap))
        return (self.bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def pair_filters(model: Model) -> tuple[PairFilter, PairFilter]:
    """Filters of the repeated pairs and of all; every block makes its own stretch of them."""
    pairs = model.masses.agg(F.sum(F.length("pairs"))).first()[0] or 0
    stretch = 1 + min(FILTER_BITS, pairs // 24 * BITS_PER_KEY) // model.blocks // 8
    bits = 8 * stretch * model.blocks

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, value in zip(batch.column("block").to_pylist(), batch.column("pairs")):
                pair, n, _ = unpack(value, 3)
                held = np.zeros(8 * stretch, bool)
                held[part_of(pair, bits) - 8 * stretch * block] = True
                yield batch_of([(block, bool(len(n) and n[0] > 1), np.packbits(held, bitorder="little").tobytes())],
                               block=pa.int64(), several=pa.bool_(), bits=pa.binary())

    repeated, present = np.zeros((2, model.blocks, stretch), np.uint8)
    for row in model.masses.mapInArrow(place, "block long, several boolean, bits binary").toArrow().to_pylist():
        for bitmap in (repeated, present) if row["several"] else (present,):
            bitmap[row["block"]] |= np.frombuffer(row["bits"], np.uint8)
    return PairFilter(repeated.ravel()), PairFilter(present.ravel())


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text: str = "text",
                local_words: int = LOCAL_WORDS, local_pairs: int = LOCAL_PAIRS) -> DataFrame:
    """Learn from the rows where ``training`` holds and score every row of ``docs``.

    Gives ``n_tokens`` (with one end each), ``n_known``, ``train_tokens``,
    ``base_score`` (smoothed single words) and ``score``: log10 probabilities of
    the whole text, over the training words and one symbol for unknown ones.  A
    null text is empty and consists of its end.  Repeated rows count as often as
    they occur.  The most frequent words and pairs are looked up in place.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                        F.coalesce(training, F.lit(False)).alias("training"))
    model = learn(texts, F.col("training"))
    frequent, seldom = most_frequent(model.words, local_words)
    words = Lookup.of(frequent, "word")
    with light_batches(docs.sparkSession):
        several, _ = most_frequent(model.pairs.where("n > 1"), local_pairs)
    pairs = Lookup.of(several.drop(["n"]), "pair")
    # Only what the frequent ones leave open is looked for elsewhere.  Every Python worker's host
    # keeps a copy of the filters, so they are no larger than their keys need.
    with light_batches(docs.sparkSession):
        repeated, present = pair_filters(model)
    again, known = (possible_ids(rows, "word", 64 + min(FILTER_BITS, rows.count() * BITS_PER_KEY) // 64 * 64)
                    for rows in (seldom.where("n > 1"), seldom))
    release_shuffles(docs.sparkSession)
    base_total = model.all_tokens + 0.5 * (model.all_words + 1)
    blocks, once, rare, new = model.blocks, model.once, (1, model.rare_back, model.rare_share), (0, 1.0, model.unknown)

    def questions(pair: np.ndarray, row: np.ndarray, odds: np.ndarray, start: int, schema: pa.Schema) -> pa.RecordBatch:
        """A row for each block that is asked for pairs: their keys, and in one number text and odds."""
        order = np.argsort(pair)
        pair, about = pair[order], (row << 32 | odds.view(np.uint32))[order]
        asked = batch_of([(start, block, pack(pair[at], about[at])) for block, at in ranges(pair, blocks)],
                         row=pa.int64(), block=pa.int64(), asked=pa.binary())
        return pa.RecordBatch.from_arrays([asked.column(f.name) if f.name in asked.schema.names else pa.nulls(len(asked), f.type)
                                           for f in schema], schema=schema)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, done, waiting, held = TaskContext.get().partitionId() << 32, 0, 0, []
        for batch in batches:
            data, offsets = text_np.text_buffer(batch.column("text"))
            training_rows = batch.column("training").to_numpy(zero_copy_only=False)
            for lo, hi, part, cuts in text_np.slices(data, offsets):
                word, first = tokens(part, cuts)
                learned = np.repeat(training_rows[lo:hi], np.diff(first))
                # Every word, after the end that precedes the first.
                line, trained = np.append(END, word), np.append(learned[:1], learned)
                place = words.find(line)
                n, back, share = (words.get(c, place) for c in ("n", "back", "share"))
                # What a training text holds and no filter knows occurs once; elsewhere it is new.
                away = np.flatnonzero(place < 0)
                name, mine = line[away].view(np.int64), trained[away]
                for rows, values in ((away[mine & ~again.holds(name)], rare), (away[~mine & ~known.holds(name)], new)):
                    n[rows], back[rows], share[rows] = values
                key = pair_keys(line[:-1], word)
                mass = pairs.get("mass", pairs.find(key))
                away = np.flatnonzero(np.isnan(mass))
                name, mine = key[away].view(np.int64), learned[away]
                mass[away[mine & ~repeated.holds(name)]] = once
                mass[away[~mine & ~present.holds(name)]] = 0
                served, back, n, share = n[:-1], back[:-1], n[1:], share[1:]
                rest = back * share
                score = np.log10(np.nan_to_num(mass) / (STRENGTH + served) + rest)
                base = np.log10((n + 0.5) / base_total)
                near = ~np.isnan(rest)
                open_, far = np.flatnonzero(near & np.isnan(mass)), np.flatnonzero(~near)
                at = first[:-1]

                def lists(rows: np.ndarray, **columns: np.ndarray) -> pa.Array:
                    arrays = [pa.array(c[rows], from_pandas=True) for c in columns.values()]
                    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, first), pa.int32()),
                                                    pa.StructArray.from_arrays(arrays, list(columns)))

                # A pair of a training text has negative odds.
                odds = np.where(learned[open_], -1, 1) / ((STRENGTH + served) * rest)[open_]
                held.append((key[open_].view(np.int64), done + np.searchsorted(first, open_, side="right") - 1, odds.astype(np.float32)))
                # A word found here gets the pair's key, which spreads its rows over the tasks of a join.
                rated = pa.RecordBatch.from_arrays(
                    [pa.array(start + done + np.arange(hi - lo)), batch.column("id").slice(lo, hi - lo), pa.array(np.diff(first)),
                     pa.array(np.add.reduceat((n > 0).astype(np.int64), at)),
                     pa.array(np.add.reduceat(np.nan_to_num(base), at)), pa.array(np.add.reduceat(np.nan_to_num(score), at)),
                     lists(far, pair=key.view(np.int64), learned=learned, context=np.where(np.isnan(back), line[:-1], key).view(np.int64),
                           word=np.where(np.isnan(share), word, key).view(np.int64), served=served.astype(np.float32),
                           back=back.astype(np.float32), share=share, mass=mass.astype(np.float32)),
                     pa.nulls(hi - lo, pa.int64()), pa.nulls(hi - lo, pa.binary())],
                    ["row", "id", "n_tokens", "known_here", "base_here", "score_here", "far", "block", "asked"])
                yield rated
                done, waiting = done + hi - lo, waiting + len(open_)
                if waiting >= ASK_AT_ONCE:
                    yield questions(*map(np.concatenate, zip(*held)), start, rated.schema)
                    waiting, held = 0, []
        if waiting:
            yield questions(*map(np.concatenate, zip(*held)), start, rated.schema)

    key = docs.schema[id_column].dataType.simpleString()
    rated = materialize(texts.mapInArrow(
        rate, f"row long, id {key}, n_tokens long, known_here long, base_here double, score_here double, "
              "far array<struct<pair: bigint, learned: boolean, context: bigint, word: bigint, served: float, back: float, "
              "share: double, mass: float>>, block long, asked binary"), "scores")

    contexts = seldom.select(F.col("word").alias("context"), F.col("n").alias("context_n"),
                             F.col("back").alias("context_back"))
    followers = seldom.select("word", F.col("n").alias("word_n"), F.col("share").alias("word_share"))
    away = F.col("share").isNull()
    served = STRENGTH + F.coalesce("served", "context_n", F.lit(0.0))
    rest = (F.coalesce("back", "context_back", F.lit(1.0))
            * F.coalesce("share", "word_share", F.lit(float(model.unknown))))
    block = F.shiftright((F.shiftright("pair", 32) + F.lit(1 << 31)) * F.lit(blocks), 32)
    far = (rated.select("row", F.inline("far")).join(contexts, "context", "left").join(followers, "word", "left")
           .select("row", block.alias("block"), "pair",
                   F.when(F.col("mass").isNull(), F.when(F.col("learned"), -1).otherwise(1) / (served * rest)).cast("float").alias("odds"),
                   F.log10(F.coalesce("mass", F.lit(0.0)) / served + rest).alias("plain"),
                   (away & F.col("word_n").isNotNull()).cast("double").alias("known"),
                   F.when(away, F.log10((F.coalesce("word_n", F.lit(0)) + 0.5) / base_total)).otherwise(0.0).alias("base")))

    def answer(block: pa.Table, asked: pa.Table) -> pa.Table:
        """Per text, what the pairs of one block add to its sums; texts lie in groups of neighbours."""
        pair, _, mass = joined(block["pairs"], 3)
        masses = Lookup.of(pa.table({"pair": pair, "mass": mass.view(np.float64)}), "pair")
        near, far = asked.filter(pc.field("asked").is_valid()), asked.filter(pc.field("pair").is_valid())
        pair, about = joined(near["asked"], 2)
        start = np.repeat(near["row"].to_numpy(), pc.binary_length(near["asked"]).to_numpy() // 16)
        row = np.concatenate([start + (about >> 32), far["row"].to_numpy()])
        odds = np.concatenate([about.astype(np.uint32).view(np.float32), far["odds"].to_numpy()]).astype(np.float64)
        found = masses.get("mass", masses.find(np.concatenate([pair, far["pair"].to_numpy()]).view(np.uint64)))
        # The pair's mass multiplies the probability without it; one that a training text has and
        # that is not found occurs once.
        found = np.where(np.isnan(found), np.where(odds < 0, once, 0.0), found)
        more = np.nan_to_num(np.log10(1 + found * np.abs(odds)))
        more[len(pair):] += far["plain"].to_numpy()
        row, at = np.unique(row, return_inverse=True)
        sums = [np.bincount(at, more, len(row)), *(np.bincount(at[len(pair):], far[c].to_numpy(), len(row)) for c in ("known", "base"))]
        group = row >> NEIGHBOURS
        cut = np.flatnonzero(np.append(True, group[1:] != group[:-1])[:len(group)])
        return pa.Table.from_batches([batch_of(
            [(int(group[lo]), pack(row[lo:hi], *(s[lo:hi] for s in sums))) for lo, hi in zip(cut, np.append(cut[1:], len(row)))],
            group=pa.int64(), sums=pa.binary())])

    def add(answers: pa.Table) -> pa.Table:
        row, *sums = joined(answers["sums"], 4)
        row, at = np.unique(row, return_inverse=True)
        return pa.table({"row": row, **{c: np.bincount(at, s.view(np.float64), len(row)) for c, s in zip(
            ("score_away", "known_away", "base_away"), sums)}})

    near = rated.where("block is not null").select("block", "row", "asked")
    rest = (model.masses.groupBy("block").cogroup(near.unionByName(far, allowMissingColumns=True).groupBy("block"))
            .applyInArrow(answer, "group long, sums binary").groupBy("group")
            .applyInArrow(add, "row long, score_away double, known_away double, base_away double"))
    zero = lambda c: F.coalesce(c, F.lit(0.0))
    return (rated.where("block is null").drop("far", "block", "asked").join(rest, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens", (F.col("known_here") + zero("known_away")).cast("long").alias("n_known"),
        F.lit(model.all_tokens).cast("long").alias("train_tokens"),
        (F.col("base_here") + zero("base_away")).alias("base_score"),
        (F.col("score_here") + zero("score_away")).alias("score")))


def perplexity(scores: DataFrame) -> DataFrame:
    """Perplexity per token under the model and under single words."""
    return scores.agg(*[F.pow(10.0, -F.sum(c) / F.sum("n_tokens")).alias(name)
                        for c, name in (("score", "model"), ("base_score", "single_words"))])


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a fifth of them are held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_texts(docs, ~held_out).withColumn("held_out", held_out)
