"""Near-duplicate vectors by p-stable hashing and exact cosines.

Vectors are scaled to length one, where a cosine is a Euclidean distance.
Normally distributed projections, shifted and cut into steps, give a cell in
each of several tables; near vectors share a cell in some table with a high
probability.  Within a cell all cosines are computed exactly, in double
precision and in blocks, and only counts and one link per vector leave the
task.  A pair that meets in several tables counts in the first one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components, first_reachable
from .storage import stored
from .texts import mix

COSINE = 0.95

# A pair at the threshold shares no cell with a probability of 0.0002.
TABLES, PROJECTIONS, STEP = 80, 16, 1.9

# A cell is compared in blocks of about so many vectors.
BLOCK = 1024

_USABLE = ("vec_id is not null and embedding is not null and exists(embedding, x -> x <> 0) and "
           "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaling by the largest part first avoids overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cells(vectors: np.ndarray, tables: int, projections: int, step: float) -> np.ndarray:
    """The cell of each unit vector in each table, as signed 64-bit numbers."""
    rng = np.random.default_rng(vectors.shape[1])
    lines = rng.normal(0, 1, (vectors.shape[1], tables * projections))
    shifts = rng.uniform(0, step, tables * projections)
    steps = np.floor((vectors @ lines + shifts) / step).astype(np.int64).view(np.uint64)
    joined = np.tile(mix(np.arange(tables, dtype=np.uint64) + np.uint64(vectors.shape[1] << 20)), (len(vectors), 1))
    for part in steps.reshape(len(vectors), tables, projections).transpose(2, 0, 1):
        joined = mix(joined * np.uint64(31) + part)
    return joined.view(np.int64)


def linked_in_block(cell: int, vectors: np.ndarray, all_cells: np.ndarray, copies: np.ndarray,
                    side: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector: linked copies that no earlier table shows, and the first vector it hangs with.

    ``side`` is 0 or 1 where two blocks of a cell meet, and 2 within a block.
    """
    near = np.triu(vectors @ vectors.T >= cosine, 1)
    near &= (side[:, None] != side[None, :]) | (side[:, None] == 2)
    one, other = np.nonzero(near)
    first = np.empty(len(one), bool)
    for at in range(0, len(one), 1 << 16):
        a, b = all_cells[one[at:at + (1 << 16)]], all_cells[other[at:at + (1 << 16)]]
        first[at:at + len(a)] = a[np.arange(len(a)), (a == b).argmax(axis=1)] == cell
    one, other = one[first], other[first]
    counts = np.bincount(one, copies[other], len(vectors)) + np.bincount(other, copies[one], len(vectors))
    root = first_reachable(len(vectors), one, other)
    return counts.astype(np.int64), root


def near_vectors(rows: DataFrame, cosine: float = COSINE, tables: int = TABLES,
                 projections: int = PROJECTIONS, step: float = STEP) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    ``n_links`` counts the other vectors with at least this cosine;
    ``component_id`` is the smallest vec_id reachable over links, and ``kept``
    marks the vector with that id.  A vector that is null, zero or holds a
    null or non-finite part links with nothing, and so does one without
    vec_id, whose component is null.  Vectors of different length never link.
    Rows that repeat a vec_id count one by one.
    Other columns are ignored.
    """
    rows = rows.select(F.col("vec_id").cast("bigint"), "embedding")
    classes = stored(rows.where(_USABLE).groupBy("embedding")
                     .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")

    def place(batches):
        for batch in batches:
            vectors, found = batch.column("embedding").to_pylist(), [None] * len(batch)
            sizes = np.array([len(v) for v in vectors])
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                own = cells(unit(np.array([vectors[k] for k in at], float)), tables, projections, step)
                for k, c in zip(at, own):
                    found[k] = c
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(pa.int64()))],
                                             names=["id", "cells"])

    placed = stored(classes.select("id", "embedding").mapInArrow(place, "id bigint, cells array<bigint>"), "cells")
    single = placed.select("id", F.explode("cells").alias("cell"))
    parts = stored(single.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
                   .select("cell", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts")), "full-cells")
    own = F.pmod(F.xxhash64("id"), "parts").cast("int")
    blocks = (single.join(parts, "cell").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("id", "cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                      F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") > F.col("other")).cast("int"))
                      .alias("side")))
    # The block that meets itself holds pairs within it; two different blocks, pairs between them.
    content = classes.join(placed, "id")
    dealt = (blocks.join(content, "id").repartition("cell", "low", "high")
             .sortWithinPartitions("cell", "low", "high", "id")
             .select("cell", "low", "high", "side", "id", "copies", "embedding", "cells"))

    def compare(batches):
        def flush():
            vectors = unit(np.array([r[6] for r in held], float))
            side = np.array([r[3] for r in held])
            counts, root = linked_in_block(key[0], vectors, np.array([r[7] for r in held]),
                                           np.array([r[5] for r in held], float), side, cosine)
            ids = np.array([r[4] for r in held], np.int64)
            linked = counts > 0
            return pa.RecordBatch.from_arrays(
                [pa.array(ids[linked]), pa.array(counts[linked]), pa.array(ids[root[linked]])],
                names=["id", "links", "root"])
        key, held = None, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[:3] != key:
                    if len(held) > 1:
                        yield flush()
                    key, held = row[:3], []
                held.append(row)
        if len(held) > 1:
            yield flush()

    found = stored(dealt.mapInArrow(compare, "id bigint, links bigint, root bigint"), "links")
    grouped = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    totals = found.groupBy(F.col("id").alias("linked")).agg(F.sum("links").alias("links"))
    named = stored(classes.join(totals, F.col("id") == F.col("linked"), "left")
                   .join(grouped, F.col("id") == F.col("node"), "left")
                   .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                           F.coalesce("component", "id").alias("component"), F.lit(True).alias("usable")), "named")
    usable = rows.where(_USABLE).join(named, "embedding").select(
        "vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"))
    rest = rows.where(f"not coalesce({_USABLE}, false)").select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return usable.unionByName(rest).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
