"""Near-duplicate documents by fast similarity sketching, banding and an exact check.

A document is the set of its distinct five-word shingles.  Its sketch has a
fixed number of coordinates.  In every round each shingle is hashed to one
coordinate, and a coordinate that is still empty keeps the smallest hash that
it gets; after as many rounds as there are coordinates, each further round
sends all shingles to one coordinate, so every coordinate fills whatever the
set's size.  Two sets agree in a coordinate with a probability equal to their
Jaccard similarity, and short documents need no more than long ones.

Equal sets are merged first.  Coordinates are hashed in bands, and documents
that share a band are candidates.  Candidates form families, which are confirmed on
full sets, in blocks of a bounded number of documents and shingles.  A pair is
compared unless links already hold it together, so a large group of copies of
one text costs little more than one comparison per copy.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .storage import stored
from .texts import mix, shingle_sets, small_batches

# A pair at the threshold of 0.75 misses all bands with a probability of 0.0002.
BANDS, ROWS = 32, 5

# Documents and shingles of a family that one side of a comparison holds, about.
BLOCK, BLOCK_SHINGLES = 512, 1 << 21

_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def similarity_sketch(items: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates of a non-empty set of 64-bit hashes."""
    out = np.zeros(size, np.uint64)
    empty = np.ones(size, bool)
    for turn in range(2 * size):
        hashes = mix(items ^ mix(np.array([turn + 1], np.uint64)))
        if turn < size:
            bins = ((hashes >> _HALF) * np.uint64(size)) >> _HALF
            placed = np.sort((bins << _HALF) | (hashes & _LOW))
            bins = (placed >> _HALF).astype(np.int64)
            first = np.ones(len(bins), bool)
            first[1:] = bins[1:] != bins[:-1]
            first &= empty[bins]
            bins, least = bins[first], placed[first] & _LOW
        elif empty[turn - size]:
            bins, least = np.array([turn - size]), (hashes & _LOW).min()
        else:
            continue
        out[bins] = least | np.uint64(turn << 32)
        empty[bins] = False
        if not empty.any():
            break
    return out


def band_hashes(sketch: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One signed 64-bit hash per band of a sketch; different bands never meet."""
    joined = np.arange(1, bands + 1, dtype=np.uint64)
    for column in sketch.reshape(bands, rows).T:
        joined = mix(joined * np.uint64(31) + column)
    return joined.view(np.int64)


def sketched(docs: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands); an empty set has no bands."""
    schema = "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>"

    def run(batches):
        for batch in small_batches(batches, "text"):
            sets = shingle_sets(batch.column("text"))
            found = [band_hashes(similarity_sketch(s, bands * rows), bands, rows)
                     if len(s) else [] for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest()
                          for s in sets], pa.binary()),
                pa.array(found, pa.list_(pa.int64())),
            ], names=["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def links_in_block(sets: list[np.ndarray], sides: np.ndarray, percent: int,
                   root: np.ndarray) -> np.ndarray:
    """For each set, the first one it hangs together with by links of full sets.

    Sets link if 100 * intersection >= percent * union.  Where ``sides`` has
    two values, only sets of different sides are compared.  ``root`` says the
    same from what is known before.  Sets that already hang together are not
    compared, which changes no result.
    """
    sizes = np.array([len(s) for s in sets])
    known, items = np.unique(np.concatenate(sets), return_inverse=True)
    items = np.split(items, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(known), np.int64)
    root = root.copy()
    both = sides[0] != sides[-1]
    for k in range(len(sets) - 1):
        open_ = root != root[k]
        open_[:k + 1] = False
        if both:
            open_ &= sides != sides[k]
        # The smaller set must hold enough for the larger one.
        open_ &= 100 * np.minimum(sizes, sizes[k]) >= percent * np.maximum(sizes, sizes[k])
        others = np.flatnonzero(open_)
        if not len(others):
            continue
        marked[items[k]] = 1
        shared = np.array([marked[items[j]].sum() for j in others])
        marked[items[k]] = 0
        linked = others[100 * shared >= percent * (sizes[k] + sizes[others] - shared)]
        if len(linked):
            merged = np.append(root[linked], root[k])
            root[np.isin(root, merged)] = merged.min()
    return root


def _compared(dealt: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) found within each block of ``dealt``.

    Its columns are block (a struct), side, id, the group that an id is
    already known to belong to, and text.
    """
    texts = (dealt.select("block", "side", "id", "known", "text").repartition("block")
             .sortWithinPartitions("block", "side", "id"))

    def run(batches):
        def flush():
            side, ids, known, sets = zip(*held)
            ids = np.array(ids, np.int64)
            _, first, place = np.unique(known, return_index=True, return_inverse=True)
            root = links_in_block(list(sets), np.array(side), percent, first[place])
            linked = root != first[place]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids[linked]), pa.array(ids[root[linked]])], names=["a", "b"])
        key, held = None, []
        for batch in small_batches(batches, "text"):
            columns = [batch.column(c).to_pylist() for c in ("block", "side", "id", "known")]
            for block, *row, items in zip(*columns, shingle_sets(batch.column("text"))):
                if block != key:
                    if len(held) > 1:
                        yield flush()
                    key, held = block, []
                if len(items):
                    held.append((*row, items))
        if len(held) > 1:
            yield flush()

    return texts.mapInArrow(run, "a bigint, b bigint")


def _blocks(members: DataFrame, name: str) -> DataFrame:
    """(family, ``name``): the blocks that a family's documents (id, n_shingles) need."""
    return members.groupBy("family").agg(F.greatest(
        F.ceil(F.count("*") / F.lit(BLOCK)), F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)))
        .cast("int").alias(name))


def confirmed(docs: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that hold the documents of each family together.

    ``families`` has the columns id, n_shingles and family, the smallest id of
    the family.  A family of several blocks is first compared block by block,
    each with the family's first document.  Documents that this leaves apart
    from the first one are then compared with all blocks.
    """
    part = lambda count: F.pmod(F.xxhash64("id"), count).cast("int")
    block = lambda one, other: F.struct(F.col("family"), one.alias("one"), other.alias("other"))
    sizes = stored(_blocks(families, "parts"), "family-sizes")
    members = stored(families.join(sizes, "family"), "families")
    # Most documents have no family.  Spark derives a Bloom filter only from a
    # table with a condition, and this one holds for every member.
    texts = stored(docs.select(F.col("doc_id").alias("id"), "text")
                   .join(members.where("n_shingles > 0"), "id"), "family-texts", prefilter_joins=True)
    own = F.array(part(F.col("parts")))
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    within = texts.withColumn("at", F.explode(F.when(F.col("id") == F.col("family"), everywhere).otherwise(own)))
    links = stored(_compared(within.select(
        block(F.col("at"), F.lit(-1)).alias("block"), F.lit(0).alias("side"), "id",
        F.col("id").alias("known"), "text"), percent), "block-links")
    large = members.where("parts > 1")
    if large.isEmpty():
        return links
    named = components(links)
    large = stored(large.join(named, F.col("id") == F.col("node"), "left")
                   .select("id", "family", "n_shingles", "parts", F.coalesce("component", "id").alias("known")), "large")
    # The first document is in every block, so its component is named after it.
    apart = large.where("known <> family")
    counts = stored(_blocks(apart, "others"), "apart-sizes")
    left = (apart.join(counts, "family").withColumn("one", part(F.col("others")))
            .withColumn("other", F.explode(everywhere)).withColumn("side", F.lit(0)))
    right = (large.join(counts, "family").withColumn("other", part(F.col("parts")))
             .withColumn("one", F.explode(F.sequence(F.lit(0), F.col("others") - 1))).withColumn("side", F.lit(1)))
    sides = [d.select(block(F.col("one"), F.col("other")).alias("block"), "side", "id", "known") for d in (left, right)]
    dealt = sides[0].unionByName(sides[1]).join(texts.where("parts > 1").select("id", "text"), "id")
    return links.unionByName(_compared(dealt, percent))


def near_copies(docs: DataFrame, percent: int = 75, bands: int = BANDS,
                rows: int = ROWS) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id reachable over links, and ``kept``
    marks the document with that id.  A null or wordless text has no shingles
    and links with nothing.  Rows that repeat a doc_id count as one document
    and share its component.  A row without doc_id cannot be named: it stands
    alone, with a null component, and is kept.  Other columns are ignored.
    """
    sketches = stored(sketched(docs, bands, rows), "sketches")
    classes = stored(
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"),
             F.first("bands").alias("bands")), "sets")
    every = stored(classes.select("id", F.explode("bands").alias("bucket")), "buckets")
    shared = (every.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last"))
              .where("first < last").select("bucket", "first"))
    candidates = every.join(shared, "bucket").select(F.col("first").alias("a"), F.col("id").alias("b"))
    families = (components(candidates).join(classes.select("id", "n_shingles"), F.col("node") == F.col("id"))
                .select("id", "n_shingles", F.col("component").alias("family")))
    links = confirmed(docs, families, percent)
    # Rows that repeat a doc_id with another text tie their sets together.
    repeated = (sketches.where("n_shingles > 0").select("doc_id", "set_key")
                .join(classes.select("set_key", "id"), "set_key").where("doc_id <> id")
                .join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
                .select(F.col("id").alias("a"), F.col("doc_id").alias("b")))
    named = components(links.unionByName(repeated))
    of_set = classes.join(named, classes["id"] == named["node"], "left").select(
        "set_key", F.coalesce("component", "id").alias("component"))
    return (sketches.join(of_set, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
