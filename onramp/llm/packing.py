"""Pack documents into training sequences of a fixed number of tokens.

Texts are encoded once and only their lengths travel.  Each task then packs its
pieces online: a piece goes to the open sequence with the least room that still
holds it.  A fixed number of sequences is open at a time, found through one
integer whose bit ``f`` says that a sequence with ``f`` free tokens is open; when
there are too many, the fullest closes first.  Pieces arrive longest first, which
leaves the short ones to fill the gaps.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onramp.llm.bpe import default_tokenizer, load_encoder
from onramp.sources.sinks import materialize

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 65_536
PIECES_PER_TASK = 100_000
SEPARATOR = 0


class BestFit:
    """Bounded-space online best-fit over sequences of ``capacity`` tokens."""

    def __init__(self, capacity: int, open_limit: int):
        self.capacity, self.open_limit = capacity, open_limit
        self.levels = 0
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.opened = self.open = 0

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset for a piece of 1 to ``capacity`` tokens."""
        fitting = self.levels >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.capacity, self.opened
            self.opened += 1
        left = free - length
        if left:
            if self.open == self.open_limit:
                self._take((self.levels & -self.levels).bit_length() - 1)
            self.by_free[left].append(number)
            self.levels |= 1 << left
            self.open += 1
        return number, self.capacity - free

    def _take(self, free: int) -> int:
        bins = self.by_free[free]
        number = bins.pop()
        if not bins:
            self.levels &= ~(1 << free)
        self.open -= 1
        return number


def pack_lengths(lengths: Iterable[int], capacity: int = SEQUENCE_TOKENS,
                 open_limit: int = OPEN_SEQUENCES) -> list[tuple[int, int]]:
    """Sequence number and offset of each length, in the order given."""
    bins = BestFit(capacity, open_limit)
    return [bins.place(n) for n in lengths]


def encoded_pieces(docs: DataFrame, tokenizer: str | None = None,
                   capacity: int = SEQUENCE_TOKENS, id_column: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Every document's token ids followed by the separator, cut where longer than a sequence.

    Of a cut document all pieces but the first are full.  Returns ``id_column``,
    ``piece``, ``start``, ``length`` and ``ids_crc32`` (of the ids as
    little-endian 32-bit integers).
    """
    path = tokenizer or default_tokenizer()
    key = docs.schema[id_column].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(path).encode
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for at, value in enumerate(batch.column(1)):
                ids = encode(value.as_py() or "")
                ids.append(SEPARATOR)
                raw = memoryview(np.array(ids, "<u4")).cast("B")
                start, end, piece = 0, (len(ids) - 1) % capacity + 1, 0
                while start < len(ids):
                    rows.append((at, piece, start, end - start, zlib.crc32(raw[4 * start:4 * end])))
                    start, end, piece = end, end + capacity, piece + 1
            at, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), pa.array(piece.astype(np.int32)),
                 pa.array(start), pa.array(length), pa.array(crc)],
                ["key", "piece", "start", "length", "ids_crc32"])

    out = docs.select(F.col(id_column).alias("key"), F.col(text).alias("text")).mapInArrow(
        cut, f"key {key}, piece int, start long, length long, ids_crc32 long")
    return out.withColumnRenamed("key", id_column)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS,
         open_limit: int = OPEN_SEQUENCES, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    ``pieces`` must be a written table: it is counted first.  Rows are dealt by
    a hash of their values and packed longest first, in a repeatable order, so a
    task that runs again places them alike.  Sequences never span tasks; at most
    the open ones of each task stay partly empty.
    """
    tasks = max(1, math.ceil(pieces.count() / pieces_per_task))
    order = F.xxhash64(*pieces.columns)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = BestFit(capacity, open_limit)
        base = TaskContext.get().partitionId() << 32
        for batch in batches:
            spots = [bins.place(n) for n in batch.column("length").to_pylist()]
            sequence, offset = np.array(spots, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(base + sequence), pa.array(offset)],
                [*batch.schema.names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.repartition(tasks, order)
            .sortWithinPartitions(F.desc("length"), order, *pieces.columns)
            .mapInArrow(place, f"{schema}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None,
                   capacity: int = SEQUENCE_TOKENS, open_limit: int = OPEN_SEQUENCES,
                   id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    One row per piece, with its place.  A null text counts as empty and still
    takes one separator.  Rows that repeat an id, or have none, are packed like
    any other.  Other columns of ``docs`` are ignored; no rows give no rows.
    """
    pieces = materialize(encoded_pieces(docs, tokenizer, capacity, id_column, text), "pieces")
    return pack(pieces, capacity, open_limit)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
