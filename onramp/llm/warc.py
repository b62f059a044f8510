"""Write web pages as WARC archives, read them back and merge their capture index.

Archives are gzipped text files that Spark writes: a record ends with two line
breaks, which is the separator between rows.  A payload that occurs several
times is stored once; its other captures are revisit records that refer to it.

Reading an archive gives one run of its captures, sorted by URL key and time.
The runs are merged by range: every task receives the slice of each run that
falls into its range and merges these k sorted slices with a loser tree, so the
merged index is ordered across the whole table.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import math
import re
import zlib
from collections.abc import Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onramp.sources.sinks import scratch_path, materialize

END = "\r\n\r\n"
CAPTURES_PER_TASK = 200_000
CHUNK = 1 << 20
EPOCH = dt.datetime(2000, 1, 1)

CAPTURE_SCHEMA = ("page_id long, url string, url_key string, captured_at string, "
                  "record_type string, refers_to long, payload_bytes long, "
                  "payload_digest string, intact boolean, run string, place long")


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1, from groups of five hexadecimal digits (20 bits)."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the top level down, then path and query.

    Scheme, a leading ``www``, port, fragment and letter case do not count.
    """
    rest = re.sub(r"^[a-z][a-z0-9+.-]*://", "", url.strip().lower()).partition("#")[0]
    host, slash, path = rest.partition("/")
    host = re.sub(r"^www\d*\.", "", host.rpartition("@")[2].partition(":")[0])
    return ",".join(reversed(host.split("."))) + ")" + (slash + path or "/")


def records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
            captured_at: str | None = None, revisit_bytes: int = 0) -> DataFrame:
    """One WARC record per page as text, without its closing line breaks.

    Of the pages with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the smallest id is stored, the others are revisits.  A null payload is
    empty, a null URL is written as empty.  Without a time column every capture
    has the same date.
    """
    when = F.col(captured_at).cast("timestamp_ntz") if captured_at else F.lit(EPOCH).cast("timestamp_ntz")
    body = F.coalesce(F.col(html).cast("string"), F.lit(""))
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"),
                        F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\r\n]", "").alias("url"),
                        body.alias("body"), F.octet_length(body).alias("bytes"),
                        base32_sha1(F.encode(body, "utf-8")).alias("digest"),
                        F.date_format(F.coalesce(when, F.lit(EPOCH).cast("timestamp_ntz")),
                                      "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"))
    repeated = (rows.where(F.col("bytes") >= revisit_bytes).groupBy("digest")
                .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
                .where("n > 1").select("digest", "first_id"))
    rows = rows.join(repeated, "digest", "left")
    again = (F.col("first_id") != F.col("page_id")) & (F.col("bytes") >= revisit_bytes)
    uri = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    head = [("WARC-Type", F.when(again, "revisit").otherwise("response")),
            ("WARC-Record-ID", uri(F.col("page_id"))), ("WARC-Target-URI", F.col("url")),
            ("WARC-Date", F.col("date")),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
            ("WARC-Payload-Length", F.col("bytes").cast("string")),
            ("WARC-Refers-To", F.when(again, uri(F.col("first_id")))),
            ("Content-Type", F.lit("text/html; charset=utf-8")),
            ("Content-Length", F.when(again, "0").otherwise(F.col("bytes").cast("string")))]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in head]
    return rows.select(F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(END),
                                F.when(again, "").otherwise(F.col("body"))).alias("value"))


def write_archives(pages: DataFrame, path: str, **columns: Any) -> None:
    """Write the pages' records as gzipped WARC files into the new folder ``path``."""
    records(pages, **columns).write.option("lineSep", END).option("compression", "gzip").text(path)


class _Reader:
    """Sequential reads from gzipped bytes, unpacking a chunk at a time."""

    def __init__(self, packed: memoryview):
        self.packed, self.at, self.ready = packed, 0, bytearray()
        self.gzip = zlib.decompressobj(31)

    def _more(self) -> bool:
        if self.gzip.eof:
            if self.at - len(self.gzip.unused_data) >= len(self.packed):
                return False
            self.at -= len(self.gzip.unused_data)
            self.gzip = zlib.decompressobj(31)
        if self.at >= len(self.packed):
            return False
        self.ready += self.gzip.decompress(self.packed[self.at:self.at + CHUNK])
        self.at += CHUNK
        self.at = min(self.at, len(self.packed))
        return True

    def until(self, mark: bytes) -> bytes:
        """Bytes up to and with ``mark``; what is left if it does not come."""
        seen = 0
        while (found := self.ready.find(mark, seen)) < 0:
            seen = max(0, len(self.ready) - len(mark))
            if not self._more():
                return self.take(len(self.ready))
        return self.take(found + len(mark))

    def take(self, n: int) -> bytes:
        while len(self.ready) < n and self._more():
            pass
        out = bytes(self.ready[:n])
        del self.ready[:n]
        return out


def parse_archive(packed: memoryview) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record, found by their stated lengths."""
    reader = _Reader(packed)
    while head := reader.until(END.encode()):
        lines = head.decode().strip("\r\n").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record where one is expected: {lines[0][:60]!r}")
        fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "")
                      for line in lines[1:])
        block = reader.take(int(fields["Content-Length"]))
        if reader.take(len(END)) != END.encode():
            raise ValueError(f"record {fields.get('WARC-Record-ID')} is cut off")
        yield fields, block


def _number(uri: str | None) -> int | None:
    digits = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Captures of every archive under ``path``: one sorted run per file.

    ``place`` is the position in the run.  ``intact`` says that the payload read
    has the digest and length its record states.
    """
    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("url_key", pa.string()),
                            ("captured_at", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("intact", pa.bool_()),
                            ("run", pa.string()), ("place", pa.int64())])
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                found = []
                for fields, block in parse_archive(memoryview(content.as_buffer())):
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    size = int(fields["WARC-Payload-Length"])
                    stored = fields["WARC-Type"] == "response"
                    found.append((url_key(fields["WARC-Target-URI"]), fields["WARC-Date"],
                                  _number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"],
                                  fields["WARC-Type"], _number(fields.get("WARC-Refers-To")), size, digest,
                                  not stored or size == len(block) and digest
                                  == base64.b32encode(hashlib.sha1(block).digest()).decode()))
                found.sort(key=_order)
                columns = list(zip(*found)) or [[]] * 9
                key, date, page, *rest = columns
                url, *rest = rest
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, f.type) for v, f in zip(
                        [page, url, key, date, *rest, [name.as_py()] * len(found), range(len(found))],
                        schema)], schema=schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(captures, CAPTURE_SCHEMA)


def _order(capture: Sequence[Any]) -> tuple:
    """URL key, time and page id; a missing id comes first."""
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0


def merge_runs(runs: Sequence[Sequence[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each row out costs one comparison per level.

    Leaves are the runs' next rows; an inner node holds the run that lost there,
    and the overall winner stands at the top.
    """
    k = len(runs)
    heads = [0] * k
    tree = [-1] * max(k, 1)

    def before(a: int, b: int) -> bool:
        if heads[a] >= len(runs[a]):
            return False
        return heads[b] >= len(runs[b]) or (runs[a][heads[a]], a) < (runs[b][heads[b]], b)

    def replay(run: int) -> int:
        node = (run + k) // 2
        while node:
            if tree[node] == -1:
                tree[node] = run
                return -1
            if before(tree[node], run):
                tree[node], run = run, tree[node]
            node //= 2
        return run

    winner = -1
    for run in range(k):
        winner = max(winner, replay(run))
    while k and heads[winner] < len(runs[winner]):
        yield runs[winner][heads[winner]]
        heads[winner] += 1
        winner = replay(winner)


def merge_index(captures: DataFrame, captures_per_task: int = CAPTURES_PER_TASK) -> DataFrame:
    """Merge the sorted runs of a written capture table into one ordered index.

    Tasks take ranges of (URL key, time, page id), so even the captures of one
    URL are spread.  Within the result, rows of lower partitions sort first.
    """
    tasks = max(1, math.ceil(captures.count() / captures_per_task))
    names = captures.columns
    key = [names.index(c) for c in ("url_key", "captured_at", "page_id", "run", "place")]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[str, list[tuple]] = {}
        parts, seen = [], 0
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in key]
            for at, (url, when, page, run, place) in enumerate(zip(*columns), seen):
                slices.setdefault(run, []).append((place, _order((url, when, page)), at))
            seen += batch.num_rows
            parts.append(batch)
        if not parts:
            return
        runs = [[row[1:] for row in sorted(rows)] for _, rows in sorted(slices.items())]
        order = pa.array([at for _, at in merge_runs(runs)], pa.int64())
        merged = pa.Table.from_batches(parts).take(order)
        yield from merged.combine_chunks().to_batches(max_chunksize=10_000)

    return (captures.repartitionByRange(tasks, "url_key", "captured_at", "page_id")
            .mapInArrow(merge, captures.schema))


def capture_history(pages: DataFrame, path: str | None = None, **columns: Any) -> DataFrame:
    """Write ``pages`` as archives, read them back and return the merged index.

    ``path`` is a new folder for the archives; without it they go to the shared
    folder.  One row per input row, also for repeated or null ids and URLs; no
    pages give no rows.
    """
    spark = pages.sparkSession
    path = path or scratch_path(spark, "warc")
    write_archives(pages, path, **columns)
    return merge_index(materialize(read_runs(spark, path), "captures"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's record in the archives, with its payload's size and digest."""
    merged = capture_history(spark.read.parquet(f"{root}/pages.parquet"))
    return merged.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                         "url", "url_key", "captured_at", "intact", "run")
