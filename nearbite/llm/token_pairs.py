"""Cross-tokenizer alignment: which tokens of two tokenizers stand for the same bytes.

A first pass aligns all documents and counts, per task, how many of them link a
pair of ids.  The distinct pairs get a minimal perfect hash, so counts become
dense vectors without keys; tasks' vectors are summed in a tree.  The pair at
each place is kept beside its count and verifies every lookup.  A second pass
aligns the documents again and looks the counts up.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .perfect_hash import PerfectHash
from .storage import stored
from .texts import small_batches
from .tokens import tokenizer_json
from .word_alignment import shared_aligner

# Pairs in one table of counts, which every task of the second pass holds.
# More pairs are looked up in several tables, one pass over the documents each.
TABLE_PAIRS = 1 << 22

# Counts in one slice of a vector, and vectors that one task of the tree adds.
SLICE, BRANCHES = 1 << 16, 16

# Pairs gathered in a task before they are counted.
_GATHERED = 1 << 22


def piece_model(path: str | None = None) -> bytes:
    """The piece model's content; by default ``piece_bpe_32k.model`` in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@dataclass
class PairCounts:
    """How many documents link each pair, for the pairs of some ids of A."""

    place: PerfectHash
    pairs: np.ndarray
    counts: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(cls, place: PerfectHash, pairs: np.ndarray, counts: np.ndarray, width: int) -> PairCounts:
        """``highest`` marks the pairs that no pair with the same id of A exceeds."""
        first = (pairs // np.uint64(width)).astype(np.int64)
        top = np.zeros(first.max(initial=0) + 1, np.int64)
        np.maximum.at(top, first, counts)
        return cls(place, pairs, counts, counts == top[first])

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's count, and whether it is its id's highest; a pair of another table has 0."""
        if not len(self.pairs):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        at = self.place(pairs)
        known = self.pairs[at] == pairs
        return np.where(known, self.counts[at], 0), known & self.highest[at]


def linked_pairs(docs: DataFrame, models) -> DataFrame:
    """(pair, n): documents per linked pair of ids, one row per pair and part of a task."""

    def run(batches):
        def flush():
            pairs, where = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
            counts = np.bincount(where, np.concatenate([n for _, n in held])).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(counts)], names=["pair", "n"])
        aligner = shared_aligner(*models.value)
        held, size = [], 0
        for batch in small_batches(batches, "text"):
            numbers, bounds = aligner.read(batch.column("text").to_pylist())
            words = np.uint64(max(len(aligner.shown), 1))
            doc = np.repeat(np.arange(len(batch), dtype=np.uint64), np.diff(bounds))
            once = np.unique(doc * words + numbers.astype(np.uint64))
            pairs, sizes = aligner.links_of((once % words).astype(np.int64))
            # A document's number is below 2**21 and a pair below 2**42.
            in_doc = np.unique(np.repeat(once // words, sizes) << np.uint64(42) | pairs)
            held.append(np.unique(in_doc & np.uint64((1 << 42) - 1), return_counts=True))
            size += len(held[-1][0])
            if size > _GATHERED:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    return docs.select("text").mapInArrow(run, "pair bigint, n bigint")


def summed(partial: DataFrame, place, size: int) -> np.ndarray:
    """The dense vector of all counts in ``partial``, summed over tasks in a tree."""

    def fill(batches):
        vector = np.zeros(size, np.int64)
        for batch in batches:
            pairs, counts = (c.to_numpy() for c in batch.columns)
            np.add.at(vector, place.value(pairs.view(np.uint64)), counts)
        parts = [vector[at:at + SLICE].tobytes() for at in range(0, size, SLICE)]
        branch = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(parts)), pa.int32()), pa.array([branch] * len(parts), pa.int64()), pa.array(parts)],
            names=["slice", "branch", "counts"])

    def add(table):
        total = sum(np.frombuffer(v.as_buffer(), np.int64) for v in table.column("counts"))
        return pa.table([table.column("slice")[:1], table.column("branch")[:1], pa.array([total.tobytes()])],
                        names=["slice", "branch", "counts"])

    schema = "slice int, branch bigint, counts binary"
    vectors = stored(partial.select("pair", "n").mapInArrow(fill, schema), "count-vectors")
    while vectors.agg(F.max("branch")).first()[0]:
        vectors = stored(vectors.withColumn("branch", F.floor(F.col("branch") / BRANCHES))
                         .groupBy("slice", "branch").applyInArrow(add, schema), "count-vectors")
    parts = vectors.orderBy("slice").select("counts").collect()
    return np.concatenate([np.frombuffer(r[0], np.int64) for r in parts])


def tables(partial: DataFrame, width: int, table_pairs: int):
    """Tables of counts, each for a range of ids of A and with about ``table_pairs`` pairs at most."""
    spark = partial.sparkSession
    pairs = stored(partial.select("pair").distinct(), "pairs")
    first = F.floor(F.col("pair") / width)
    # One row per id of A, so no more than its vocabulary.
    sizes = sorted((r[0], r[1]) for r in pairs.groupBy(first).count().collect())
    ranges, held = [], table_pairs
    for i, n in sizes:
        if held + n > table_pairs:
            ranges.append([i, i])
            held = 0
        ranges[-1][1] = i
        held += n
    for low, high in ranges:
        own = pairs.where(first.between(low, high)).toArrow().column("pair").to_numpy().view(np.uint64)
        place = PerfectHash(own)
        counts = summed(partial.where(first.between(low, high)), spark.sparkContext.broadcast(place), len(own))
        ordered = np.zeros(len(own), np.uint64)
        ordered[place(own)] = own
        yield PairCounts.of(place, ordered, counts, width)
    if not ranges:
        yield PairCounts.of(PerfectHash(np.zeros(0, np.uint64)), np.zeros(0, np.uint64), np.zeros(0, np.int64), width)


def with_counts(rows: DataFrame, models, table: PairCounts, last: bool) -> DataFrame:
    """``rows`` (doc_id, text, n_best, count_sum) with the links that ``table`` knows added.

    The last table's pass gives the alignment in place of the text.
    """
    sent = rows.sparkSession.sparkContext.broadcast(table)
    figures = ["n_a", "n_b", "n_groups", "n_links"]
    schema = "doc_id bigint, n_best bigint, count_sum bigint, " + (
        ", ".join(f"{f} bigint" for f in figures) + ", groups string" if last else "text string")

    def run(batches):
        aligner = shared_aligner(*models.value)
        for batch in small_batches(batches, "text"):
            numbers, bounds = aligner.read(batch.column("text").to_pylist())
            words, where = np.unique(numbers, return_inverse=True)
            pairs, sizes = aligner.links_of(words)
            counts, best = sent.value.look_up(pairs)
            of_word = lambda values: np.diff(np.append(0, np.cumsum(values))[np.append(0, np.cumsum(sizes))])
            in_text = lambda values: np.diff(np.append(0, np.cumsum(values))[bounds])
            added = [in_text(of_word(v)[where]) for v in (best.astype(np.int64), counts)]
            columns = [batch.column("doc_id"), *[pa.array(batch.column(c).to_numpy() + v)
                                                 for c, v in zip(("n_best", "count_sum"), added)]]
            if last:
                columns += [pa.array(in_text(aligner.figures[numbers, k])) for k in range(4)]
                shown, of = aligner.shown, numbers.tolist()
                columns.append(pa.array([";".join([shown[k] for k in of[a:b]])
                                         for a, b in zip(bounds[:-1], bounds[1:])], pa.string()))
            else:
                columns.append(batch.column("text"))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_best", "count_sum",
                                                             *(figures + ["groups"] if last else ["text"])])

    return rows.mapInArrow(run, schema)


def aligned(docs: DataFrame, bpe: str | None = None, pieces: bytes | None = None,
            table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """One row per row of ``docs``: how its tokens under A and B stand to each other.

    ``bpe`` is the content of a byte-level BPE file (A), which gets the text
    after a space; ``pieces`` of a piece model (B), which adds that space
    itself.  Names of special tokens inside a text are plain text.

    Columns: doc_id; n_a and n_b, the tokens; n_groups, the parts between the
    places where both cut; n_links, the pairs of tokens that share bytes;
    n_best, the links whose pair of ids is linked in as many documents as any
    pair with the same id of A; count_sum, those numbers of documents added up
    over all links; groups, the ids as ``a1,a2|b1;a3|b2,b3``.

    A null or empty text has no tokens, and neither has one whose bytes either
    tokenizer does not give back: its figures are 0 and its groups empty.
    Repeated rows count as often as they occur.  Other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    bpe, pieces = bpe or tokenizer_json(), pieces or piece_model()
    models, width = context.broadcast((bpe, pieces)), shared_aligner(bpe, pieces).width
    partial = stored(linked_pairs(docs, models), "linked-pairs")
    zero = F.lit(0).cast("bigint")
    rows = docs.select(F.col("doc_id").cast("bigint"), "text", zero.alias("n_best"), zero.alias("count_sum"))
    waiting = None
    for table in tables(partial, width, table_pairs):
        if waiting:
            rows = stored(with_counts(rows, models, waiting, last=False), "counted-links")
        waiting = table
    return (with_counts(rows, models, waiting, last=True)
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"))
