"""Bytes, words and word hashes of whole string columns, with numpy.

A word is a run of bytes other than space and 0x09 to 0x0D.  Words are hashed
straight from the Arrow buffer, so no Python string is made per word, and in
blocks, so the working memory does not grow with a text's length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at a time; a single longer word still makes one block.
BLOCK = 1 << 17

# Bytes of text that a task works on at a time; some arrays take ten times as much.
TEXT_AT_ONCE = 1 << 19

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15


def _byte_codes(lower: bool) -> np.ndarray:
    codes = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
    if lower:
        codes[65:91] = codes[97:123]
    return codes


_CODES = {lower: _byte_codes(lower) for lower in (False, True)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2**64, and their inverses."""
    inverse = pow(_BASE, -1, 2**64)
    out = []
    for base in (_BASE, inverse):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


_POWERS = _powers(BLOCK + 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its rows' bounds; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the first word of each row (one more at the end)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    inside = ~SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = bounds[:-1][np.diff(bounds) > 0]
    first[filled] = inside[filled]
    closing = bounds[1:][np.diff(bounds) > 0] - 1
    last[closing] = inside[closing]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                lower: bool = True) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order, without overlap.

    With ``lower``, A to Z count as a to z.
    """
    out = np.empty(len(starts), np.uint64)
    codes, at = _CODES[lower], 0
    while at < len(starts):
        origin = starts[at]
        to = max(int(np.searchsorted(ends, origin + BLOCK, side="right")), at + 1)
        size = int(ends[to - 1] - origin)
        powers, inverses = _POWERS if size <= BLOCK else _powers(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[origin:origin + size]] * powers[:size], out=sums[1:])
        begin, end = starts[at:to] - origin, ends[at:to] - origin
        out[at:to] = (sums[end] - sums[begin]) * inverses[begin]
        at = to
    return mix(out)


def small_batches(batches, column: str, limit: int = TEXT_AT_ONCE):
    """Cut Arrow batches so that a part holds ``limit`` bytes of ``column``, or one row."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        at = 0
        while at < len(batch):
            to = int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1
            to = min(max(to, at + 1), len(batch))
            yield batch.slice(at, to - at)
            at = to


def shingle_sets(column: pa.Array, width: int = 5) -> list[np.ndarray]:
    """Each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    Letters A to Z count as lower case.  A text of fewer words is one shingle
    of all its words; a text without words, or null, has none.
    """
    data, bounds = text_bytes(column)
    starts, ends, rows = word_spans(data, bounds)
    words = span_hashes(data, starts, ends)
    joined = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        joined = joined * np.uint64(_BASE) + words[k:k + len(joined)]
    joined = mix(joined)
    out = []
    for a, b in zip(rows[:-1], rows[1:]):
        if b - a >= width:
            out.append(np.unique(joined[a:b - width + 1]))
        elif b > a:
            short = np.uint64(b - a)
            for word in words[a:b]:
                short = mix(short[None] * np.uint64(_BASE) + word)[0]
            out.append(np.array([short], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
