"""Exact duplicates by composable fingerprints and a chunkwise comparison.

A text's fingerprint is a polynomial over its bytes, byte k times base**k, modulo
a prime, for two bases.  The fingerprint of a text is the sum of its chunks'
fingerprints, each shifted by the power of the base at which the chunk starts.
So chunks of a huge text are hashed in different tasks, and their sum does not
depend on how the text was cut.

Texts of equal fingerprint and length are then compared byte by byte.  Each is
compared with the first of its group, in blocks of bounded size that each get a
copy of that first text; texts pass through a task chunk by chunk.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .texts import small_batches, text_bytes

PRIME = (1 << 31) - 1

# Drawn once at random; any two different numbers below the prime would do.
BASES = (1_104_930_467, 1_893_221_509)

# Bytes of a chunk.  Longer texts are hashed in several tasks.
CHUNK = 1 << 20

# A block of equal texts holds at most so many texts, and about so many bytes.
BLOCK_TEXTS, BLOCK_BYTES = 512, 1 << 25

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_GROUP = ["fingerprint", "n_bytes"]
_ROW = ["doc_id", "text_hash"]


def powers(base: int, count: int) -> np.ndarray:
    """base**0 to base**(count - 1) modulo the prime."""
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), PRIME)) % np.uint64(PRIME)])
    return out[:count]


def chunk_sums(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray,
               table: np.ndarray, base: int) -> np.ndarray:
    """Each chunk's share of its text's fingerprint.

    Chunk k holds ``data[bounds[k]:bounds[k + 1]]``, at most ``CHUNK`` bytes,
    and begins ``starts[k]`` bytes into its text.  ``table`` holds the powers.
    """
    out = np.zeros(len(starts), np.uint64)
    for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        # A term has 39 bits at most, so a chunk's sum fits into 64.
        part = int((table[:b - a] * data[a:b]).sum()) % PRIME
        out[k] = part * pow(base, int(starts[k]), PRIME) % PRIME if starts[k] else part
    return out


def _joined(sums: list[np.ndarray]) -> pa.Array:
    """Two sums of 31 bits in one signed number."""
    return pa.array((sums[0] << np.uint64(31) | sums[1]).astype(np.int64))


def _key() -> Column:
    """Tells rows that share a doc_id apart by their texts."""
    return F.xxhash64("text").alias("text_hash")


def fingerprints(docs: DataFrame, bases: tuple[int, int] = BASES, chunk: int = CHUNK) -> DataFrame:
    """doc_id, text_hash, n_bytes, text_sha256 and fingerprint of every row's lower-cased text."""
    schema = ("doc_id bigint, text_hash bigint, row bigint, n_bytes bigint, text_sha256 string, "
              "fingerprint bigint, start bigint, piece binary")

    def run(batches):
        tables = [powers(base, chunk) for base in bases]
        for batch in small_batches(batches, "text", chunk):
            data, bounds = text_bytes(batch.column("text"))
            data, sizes = _LOWER[data], np.diff(bounds)
            digests = [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(bounds[:-1], bounds[1:])]
            fixed = [*batch.columns[:3], pa.array(sizes), pa.array(digests)]
            if len(batch) > 1 or sizes[0] <= chunk:
                sums = [chunk_sums(data, bounds, np.zeros(len(batch), np.int64), t, b)
                        for t, b in zip(tables, bases)]
                rest = [_joined(sums), pa.nulls(len(batch), pa.int64()), pa.nulls(len(batch), pa.binary())]
                yield pa.RecordBatch.from_arrays(fixed + rest, names=names)
                continue
            for at in range(0, len(data), chunk):
                rest = [pa.nulls(1, pa.int64()), pa.array([at]), pa.array([data[at:at + chunk].tobytes()])]
                yield pa.RecordBatch.from_arrays(fixed + rest, names=names)

    def hash_pieces(batches):
        tables = [powers(base, chunk) for base in bases]
        for batch in batches:
            starts = batch.column("start").to_numpy()
            sums = [[], []]
            for start, piece in zip(starts, batch.column("piece")):
                data = np.frombuffer(piece.as_buffer(), np.uint8)
                for own, table, base in zip(sums, tables, bases):
                    own.append(chunk_sums(data, np.array([0, len(data)]), [start], table, base)[0])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], *[pa.array(np.array(s, np.int64)) for s in sums]],
                names=[*names[:5], "one", "other"])

    names = [part.split()[0] for part in schema.split(", ")]
    rows = docs.select(F.col("doc_id").cast("bigint"), _key(),
                       F.monotonically_increasing_id().alias("row"), "text")
    cut = stored(rows.mapInArrow(run, schema), "text-prints")
    hashed = (cut.where("piece is not null").repartition("row", "start")
              .mapInArrow(hash_pieces, schema.split(", fingerprint")[0] + ", one bigint, other bigint"))
    total = lambda name: F.pmod(F.sum(name), F.lit(PRIME))
    long_texts = (hashed.groupBy(*names[:5])
                  .agg(F.shiftleft(total("one"), 31).bitwiseOR(total("other")).alias("fingerprint")))
    return (cut.where("piece is null").select(*names[:6]).unionByName(long_texts).drop("row"))


def unlike_first(docs: DataFrame, rows: DataFrame, groups: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """The rows whose text differs from the first text of their group.

    ``rows`` has doc_id, text_hash, fingerprint and n_bytes; ``groups`` has one
    row per fingerprint and length that several rows share, with their number n
    and the first of them.
    """
    texts_in_block = F.greatest(F.lit(1), F.least(F.lit(BLOCK_TEXTS), F.lit(BLOCK_BYTES) / F.greatest("n_bytes", F.lit(1))))
    parts = F.ceil(F.col("n") / texts_in_block).cast("int")
    is_first = F.struct(*_ROW).eqNullSafe(F.col("first"))
    blocks = (rows.join(groups.where("n_bytes > 0").withColumn("parts", parts), _GROUP)
              .select(*_ROW, *_GROUP, F.when(is_first, 0).otherwise(1).alias("place"), F.explode(
                  F.when(is_first, F.sequence(F.lit(0), F.col("parts") - 1))
                  .otherwise(F.array(F.pmod(F.xxhash64(*_ROW), "parts").cast("int")))).alias("block"))
              .distinct().toDF("id", "hash", *_GROUP, "place", "block"))
    texts = (docs.select(F.col("doc_id").cast("bigint"), _key(), "text")
             .join(blocks, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
             .select(*_GROUP, "block", "place", *_ROW, "text"))

    def cut(batches):
        for batch in small_batches(batches, "text", chunk):
            data, bounds = text_bytes(batch.column("text"))
            data = _LOWER[data]
            rows, starts, pieces = [], [], []
            for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                for at in range(a, b, chunk):
                    rows.append(k)
                    starts.append(at - a)
                    pieces.append(data[at:min(at + chunk, b)].tobytes())
            taken = batch.select(batch.schema.names[:-1]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(starts, pa.int64()), pa.array(pieces, pa.binary())],
                names=[*taken.schema.names, "start", "piece"])

    schema = ("fingerprint bigint, n_bytes bigint, block int, place int, doc_id bigint, text_hash bigint, "
              "start bigint, piece binary")
    pieces = (texts.mapInArrow(cut, schema).repartition(*_GROUP, "block")
              .sortWithinPartitions(*_GROUP, "block", "start", "place"))

    def compare(batches):
        key = first = None
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in (*_GROUP, "block", "start")))
            unlike = []
            for k, (own, place, piece) in enumerate(zip(keys, batch.column("place").to_pylist(),
                                                        batch.column("piece"))):
                if own != key:
                    # The first text sorts before the others of its block.
                    key, first = own, piece.as_py()
                elif place and piece.as_buffer() != pa.py_buffer(first):
                    unlike.append(k)
            yield batch.select(_ROW).take(pa.array(unlike, pa.int64()))

    return pieces.mapInArrow(compare, "doc_id bigint, text_hash bigint").distinct()


def equal_texts(docs: DataFrame, bases: tuple[int, int] = BASES, chunk: int = CHUNK) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are identical once A to Z are lower-cased; a null
    text counts as empty.  ``keep_id`` is the largest doc_id of the group,
    ``kept`` marks the row that has it, and ``group_size`` counts rows.
    ``text_sha256`` is the digest of the lower-cased text, for comparing with
    other tables.  Rows that repeat a doc_id with an equal text are kept or
    dropped together.  A null doc_id sorts below all others; where a group has
    no other, ``keep_id`` is null and its rows are kept.  Other columns are
    ignored.
    """
    prints = stored(fingerprints(docs, bases, chunk), "fingerprints")
    rows, unlike = prints, []
    while True:
        groups = stored(rows.groupBy(*_GROUP).agg(F.count("*").alias("n"), F.max(F.struct(*_ROW)).alias("first"))
                        .where("n > 1"), "shared-fingerprints")
        found = stored(unlike_first(docs, rows, groups, chunk), "unlike-texts")
        if found.isEmpty():
            break
        # Different texts with one fingerprint: those unlike the first are grouped anew.
        unlike.append(found)
        same = [rows[c].eqNullSafe(found[c]) for c in _ROW]
        rows = rows.join(found, same, "left_semi")
    grouped = prints.withColumn("turn", F.lit(0))
    for found in unlike:
        named = found.toDF("id", "hash").withColumn("later", F.lit(1))
        grouped = (grouped.join(named, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")),
                                "left")
                   .withColumn("turn", F.col("turn") + F.coalesce("later", F.lit(0))).drop("id", "hash", "later"))
    group = [*_GROUP, "turn"]
    # Only texts that occur more than once need their group's figures.
    shared = stored(grouped.groupBy(*group).agg(F.count("*").alias("n"), F.max("doc_id").alias("last"))
                    .where("n > 1"), "equal-texts")
    return (grouped.join(shared, group, "left")
            .select("doc_id", F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("last")).alias("keep_id"),
                    F.coalesce("n", F.lit(1)).cast("bigint").alias("group_size"), "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))
