"""Vectorised text primitives on UTF-8 bytes, for use inside Arrow batches.

A batch of texts is one byte array plus offsets, as Arrow stores it.  Words are
maximal runs of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return; these six bytes never occur inside a multi-byte character,
so no decoding is needed.  Hashes are polynomials modulo 2**64 finished by a
bit mixer, computed for all words at once from one prefix sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for the next call.

    The longer tables that very long texts need are not kept.
    """
    have = _powers.get(base)
    if have is None or len(have) < n:
        with np.errstate(over="ignore"):
            steps = np.full(max(n, 1), base, dtype=np.uint64)
            steps[0] = 1
            have = np.multiply.accumulate(steps)
        if n <= 8 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and ``len(column) + 1`` offsets of a string column; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    n = len(column)
    buffers = column.buffers()
    if n == 0 or buffers[1] is None:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset:column.offset + n + 1]
    data = (np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None
            else np.zeros(0, np.uint8))
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(data: np.ndarray, offsets: np.ndarray,
           limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of whole texts of about ``limit`` bytes.

    Yields first text, last text (exclusive), their bytes and their offsets, so
    the working memory follows the slice (or one very long text), not the batch.
    """
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = int(np.searchsorted(offsets, offsets[lo] + limit, side="right")) - 1
        hi = min(max(hi, lo + 1), n)
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def lower(data: np.ndarray) -> np.ndarray:
    """Fold A-Z to a-z, leaving every other byte alone."""
    return _LOWER[data]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and how many words precede each text
    (``len(offsets)`` entries, so text ``i`` has words ``first[i]:first[i + 1]``)."""
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    solid = ~_SPACE[data]
    cut = np.zeros(n + 1, dtype=bool)
    cut[offsets] = True
    starts = solid.copy()
    starts[1:] &= ~solid[:-1] | cut[1:n]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | cut[1:n]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums of ``byte * base ** position``; see :func:`span_hashes`."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans, equal for equal bytes wherever they stand."""
    return mix((prefix[ends] - prefix[starts]) * powers(_BASE_INVERSE, len(prefix))[starts])


def inverse_powers(n: int) -> np.ndarray:
    """Factors that make differences of :func:`prefix_hashes` comparable between positions."""
    return powers(_BASE_INVERSE, n)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hashes(prefix_hashes(data), starts, ends)


def shingles(hashes: np.ndarray, first: np.ndarray,
             size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size``-word shingle of each text, and their text.

    A text with fewer words, but at least one, has its whole word sequence as
    its only shingle; a text without words has none.  Shingles keep text order
    and repeat as the text does.
    """
    counts = np.diff(first)
    n = len(hashes)
    steps = powers(0xD6E8FEB86659FD93, size)
    total = np.zeros(max(n - size + 1, 0), dtype=np.uint64)
    for j in range(size):
        total += hashes[j:n - size + 1 + j] * steps[j] if len(total) else np.uint64(0)
    doc = np.repeat(np.arange(len(counts)), counts)
    inside = doc[:len(total)] == doc[size - 1:] if len(total) else np.zeros(0, bool)
    out, owner = mix(total[inside]), doc[:len(total)][inside]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = np.zeros(len(short), dtype=np.uint64)
        for j in range(size - 1):
            has = counts[short] > j
            whole[has] += hashes[first[short[has]] + j] * steps[j]
        whole = mix(whole ^ mix(counts[short].astype(np.uint64)))
        out, owner = np.concatenate([out, whole]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        out, owner = out[order], owner[order]
    return out, owner
