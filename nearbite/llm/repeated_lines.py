"""Removing lines that repeat across documents, without moving the text.

Only hashes of lines are sorted: range-partitioned by hash, then document
(largest first) and position.  Each range is read in order with constant
memory.  The first document of a line keeps it; once a third document shows
up, the line is dropped from all others.  A very common line fills several
ranges; what such ranges cannot decide by themselves, at most their first and
last line, is settled by a small table.  The result is a compressed bitmap of
kept lines per document, which is then laid over the text.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored, unused_name
from .texts import small_batches, span_hashes, text_bytes, word_spans

# Shorter lines, counted in characters without outer white space, always stay.
MIN_CHARS = 20

# Documents that must hold a line before it is dropped.
MIN_DOCS = 3

_LINE = "key bigint, doc_id bigint, text_key bigint, line int"


def _keyed(docs: DataFrame) -> DataFrame:
    """doc_id, text and a hash of the text, which tells apart rows that repeat a doc_id."""
    return docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), "text")


def line_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(key, doc_id, text_key, line) for each line that is long enough.

    The key hashes the line without outer white space, A to Z in lower case.
    """

    def run(batches):
        for batch in small_batches(batches, "text"):
            data, bounds = text_bytes(batch.column("text"))
            starts, ends, _ = word_spans(data, bounds)
            breaks = np.flatnonzero(data == 10)
            # A line ends at each break and at each row's end.
            stops = np.concatenate([breaks, bounds[1:]])
            rows = np.concatenate([np.searchsorted(bounds, breaks, side="right") - 1,
                                   np.arange(len(bounds) - 1)])
            order = np.lexsort([np.arange(len(stops)) >= len(breaks), stops, rows])
            stops, rows = stops[order], rows[order]
            number = np.arange(len(rows)) - np.searchsorted(rows, rows)
            opens = np.where(number == 0, bounds[rows], np.append(0, stops[:-1] + 1))
            first, last = np.searchsorted(starts, opens), np.searchsorted(starts, stops) - 1
            full = np.flatnonzero(first <= last)
            begin, end = starts[first[full]], ends[last[full]]
            chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            long = chars[end] - chars[begin] >= min_chars
            full, begin, end = full[long], begin[long], end[long]
            at = pa.array(rows[full])
            yield pa.RecordBatch.from_arrays([
                pa.array(span_hashes(data, begin, end).view(np.int64)),
                batch.column("doc_id").take(at), batch.column("text_key").take(at),
                pa.array(number[full].astype(np.int32))], names=["key", "doc_id", "text_key", "line"])

    return _keyed(docs).mapInArrow(run, _LINE)


def _decide(batches, min_docs: int):
    """Read one sorted range; yield dropped lines, and lines left open at its edges.

    ``verdict``: 2 drops the line; 0 leaves it open; 1 too, where enough
    documents hold the key already.
    """
    key = doc = None
    seen, held, opening = 0, [], True
    for batch in batches:
        out = []
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[0] != key:
                if key is not None:
                    opening = False
                key, doc, seen, held = row[0], row[1], 1, []
                is_first = opening
            elif row[1] != doc:
                doc, seen = row[1], seen + 1
            if is_first:
                out.append((*row, 0))
            elif seen < min_docs:
                held.append((row, seen))
            else:
                out += [(*r, 2) for r, n in held if n > 1]
                held = [(r, n) for r, n in held if n == 1]
                out.append((*row, 2))
        yield out
    yield [(*row, int(seen >= min_docs)) for row, _ in held]


def dropped_lines(lines: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """The rows of ``lines`` that go: their key is in enough documents, and in a larger one."""
    order = ["key", F.desc("doc_id"), "text_key", "line"]
    ranged = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    names = ["key", "doc_id", "text_key", "line", "verdict"]

    def run(batches):
        for rows in _decide(batches, min_docs):
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names=names)

    read = stored(ranged.mapInArrow(run, _LINE + ", verdict int"), "lines")
    undecided = read.where("verdict < 2")
    # At most two keys per range, so this table is small however large the input.
    edges = (undecided.groupBy("key").agg(
        F.max("doc_id").alias("largest"), F.max("verdict").alias("many"),
        (F.count_distinct("doc_id") + F.max(F.col("doc_id").isNull().cast("int"))).alias("docs"))
        .where((F.col("many") == 1) | (F.col("docs") >= min_docs)).select("key", "largest"))
    late = (undecided.join(F.broadcast(edges), "key")
            .where("not (doc_id <=> largest)"))
    return read.where("verdict = 2").drop("verdict").unionByName(late.select("key", "doc_id", "text_key", "line"))


def pack_bits(lines: list[int]) -> bytes:
    """A compressed bitmap, 1 for kept, up to the last dropped line; later lines are kept."""
    keep = np.ones((max(lines) // 8 + 1) * 8, bool)
    keep[lines] = False
    return zlib.compress(np.packbits(keep).tobytes())


def kept_lines(text: str | None, bitmap: bytes | None) -> tuple[list[str], int]:
    """The lines that stay, and how many go."""
    lines = (text or "").split("\n")
    if bitmap is None:
        return lines, 0
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8)).tolist()
    keep = keep[:len(lines)] + [1] * (len(lines) - len(keep))
    kept = [line for line, stays in zip(lines, keep) if stays]
    return kept, len(lines) - len(kept)


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """(doc_id, text_key, bitmap) for each document that loses lines.

    A null or empty text is one empty line, which stays.  Rows without doc_id
    count as one document below all others.  Rows that repeat a doc_id count
    as one document too.  Other columns are ignored.
    """
    bits = F.udf(pack_bits, "binary")
    return (dropped_lines(line_keys(docs, min_chars), min_docs).groupBy("doc_id", "text_key")
            .agg(F.collect_list("line").alias("lines"))
            .select("doc_id", "text_key", bits("lines").alias("bitmap")))


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame, name: str = "bitmap") -> DataFrame:
    """``docs`` with the bitmap of each row, null where all lines stay."""
    b = bitmaps.toDF("_doc", "_text", name)
    on = docs["doc_id"].eqNullSafe(b["_doc"]) & (F.xxhash64(docs["text"]) == b["_text"])
    return docs.join(b, on, "left").select(*[docs[c] for c in docs.columns], b[name])


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                           min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with the kept lines as text; all columns and rows stay."""
    name = unused_name(docs, "bitmap")
    marked = with_bitmaps(docs, keep_bitmaps(docs, min_chars, min_docs), name)

    @F.udf("string")
    def shorten(text, bitmap):
        return text if bitmap is None else "\n".join(kept_lines(text, bitmap)[0])

    return marked.select(*[shorten("text", name).alias(c) if c == "text" else F.col(c)
                           for c in docs.columns])


def line_report(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Per row: doc_id, n_lines, n_dropped and the SHA-256 of the kept lines."""
    marked = with_bitmaps(docs.select(F.col("doc_id").cast("bigint"), "text"),
                          keep_bitmaps(docs, min_chars, min_docs))

    def run(batches):
        from hashlib import sha256
        for batch in small_batches(batches, "text"):
            rows = [kept_lines(t, b) for t, b in
                    zip(batch.column("text").to_pylist(), batch.column("bitmap").to_pylist())]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([len(kept) + gone for kept, gone in rows], pa.int64()),
                pa.array([gone for _, gone in rows], pa.int64()),
                pa.array([sha256("\n".join(kept).encode()).hexdigest() for kept, _ in rows], pa.string()),
            ], names=["doc_id", "n_lines", "n_dropped", "kept_sha256"])

    return marked.mapInArrow(run, "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string")
