"""Packing tokenised documents into sequences of one length, with little padding.

A document longer than a sequence is cut into full sequences and a rest.
Rests fall into length classes; a cutting-stock plan over the histogram of
classes says which classes share a sequence and how often.  Every piece gets
its rank within its class, and the plan maps (class, rank) to a sequence, so
neither the driver nor a task ever sees more than the histogram.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .cutting_stock import plan_bins
from .ranges import running_totals
from .storage import stored
from .texts import small_batches
from .tokens import WordEncoder, tokenizer_json

SEQUENCE = 2048

# The id that ends each document.
END_ID = 1

# Lengths are rounded up to this many tokens when sequences are planned.
CLASS_WIDTH = 16

# Texts that a task holds at a time.
TEXTS_AT_ONCE = 500

_FIELDS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]


def pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int,
           with_ids: bool = False) -> DataFrame:
    """Every document's ids and ``end_id``, cut into pieces of at most ``length``."""
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
              + ", ids array<int>" * with_ids)

    def run(batches):
        encoder = WordEncoder(content.value)
        for batch in small_batches(batches, "text"):
            rows, ids = [], []
            found = encoder.encode(batch.column("text").to_pylist())
            for doc_id, tokens in zip(batch.column("doc_id").to_pylist(), found):
                tokens = np.append(tokens, end_id).astype("<u4")
                for at in range(0, len(tokens), length):
                    part = tokens[at:at + length]
                    rows.append((doc_id, at, len(part), zlib.crc32(part), len(tokens)))
                    ids.append(part.astype(np.int32))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            if with_ids:
                bounds = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(bounds, np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays(columns, names=_FIELDS + ["ids"] * with_ids)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def slots(plan: list[tuple[int, dict[int, int]]]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each class: first rank, first sequence and pieces per sequence of each run of bins."""
    runs: dict[int, list] = {}
    given: dict[int, int] = {}
    first = 0
    for count, pattern in plan:
        for size, each in pattern.items():
            rank = given.get(size, 0)
            runs.setdefault(size, []).append((rank, first, each))
            given[size] = rank + count * each
        first += count
    return {size: tuple(np.array(c, np.int64) for c in zip(*rows)) for size, rows in runs.items()}


def pack(docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE,
         end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """One row per piece, with its place: sequence_id and offset.

    Columns: doc_id, start (ids of the document before the piece), length,
    ids_crc32 (of the ids as little-endian unsigned 32-bit numbers),
    doc_tokens (with the end id), sequence_id, offset, and with ``with_ids``
    the ids.  ``tokenizer`` is the content of a byte-level BPE file.  A null or
    empty text is one end id.  Repeated rows are packed as often as they
    occur, and a null doc_id is kept.  Other columns are ignored.
    """
    cut = (pieces(docs, tokenizer or tokenizer_json(), length, end_id, with_ids)
           .withColumn("size", F.ceil(F.col("length") / CLASS_WIDTH).cast("int"))
           .withColumn("one", F.lit(1)))
    if with_ids:
        # Pieces are placed without their ids, which are joined once at the end.
        cut = cut.withColumn("piece", F.monotonically_increasing_id())
    cut = stored(cut, "pieces", TEXTS_AT_ONCE)
    demand = {r["size"]: r["n"] for r in cut.groupBy("size").agg(F.count("*").alias("n")).collect()}
    places = slots(plan_bins(demand, length // CLASS_WIDTH))
    order = ["doc_id", "start", "length", "ids_crc32"]
    ranked = running_totals(cut.drop("ids"), "size", order, "one", "rank")

    @F.pandas_udf("bigint")
    def sequence(size, rank):
        out = np.zeros(len(size), np.int64)
        for one, rows in size.groupby(size).groups.items():
            ranks = rank.loc[rows].to_numpy()
            begins, firsts, each = places[one]
            run = np.searchsorted(begins, ranks, side="right") - 1
            out[size.index.get_indexer(rows)] = firsts[run] + (ranks - begins[run]) // each[run]
        return type(size)(out)

    before = (Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (ranked.withColumn("sequence_id", sequence("size", "rank"))
              .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))))
    if with_ids:
        placed = placed.join(cut.select("piece", "ids"), "piece")
    return placed.select(*_FIELDS, "sequence_id", "offset", *["ids"] * with_ids)
