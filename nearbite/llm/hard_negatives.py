"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a positive.

All rows are dealt to trees of bounded size, by label and position, and every
anchor is sent to the trees.  Each tree gives its best rows, and the best of all
trees stay.  Scores are inner products of whole numbers, so ties are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .box_tree import EVERY_SCORE, BoxTree
from .storage import stored

POSITIVES, NEGATIVES = 5, 3

# A negative scores at least and at most so many hundredths of the positive's score.
LEAST, MOST = 50, 95

# Components are multiplied by this and rounded down.
SCALE = 256

# Rows of a tree, and anchors that one task looks up in it.
TREE_ROWS, ANCHORS = 4096, 4096

_USABLE = ("vec_id is not null and label is not null and embedding is not null and "
           "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")


def whole_numbers(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, label and the vector in whole numbers, one row per vec_id, of all usable rows."""
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return (rows.where(_USABLE).select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"),
                                       vector.alias("vector"))
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))


def best_rows(trees: DataFrame, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """(anchor_id, positive_id, id, score, rank): the ``k`` best rows per anchor and window.

    ``trees`` has tree, vec_id, label and vector.  ``anchors`` has tree, to
    which the row goes, part, vec_id, label, vector and windows (positive_id,
    least, most); without windows every score counts.
    """
    window = "array<struct<positive_id: bigint, least: bigint, most: bigint>>"
    parts = anchors.select("tree", "part").distinct()
    rows = (trees.join(parts, "tree").select("tree", "part", F.lit(0).alias("kind"), "vec_id", "label", "vector",
                                             F.lit(None).cast(window).alias("windows"))
            .unionByName(anchors.select("tree", "part", F.lit(1).alias("kind"), "vec_id", "label", "vector", "windows"))
            .repartition("tree", "part").sortWithinPartitions("tree", "part", "kind", "vec_id"))

    def run(batches):
        key, held, built = None, [], {}
        for batch in batches:
            found = []
            for tree, part, kind, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if (tree, part) != key:
                    key, held, built = (tree, part), [], {}
                if not kind:
                    held.append(row)
                    continue
                if held:
                    for size in {len(r[2]) for r in held}:
                        own = [r for r in held if len(r[2]) == size]
                        built[size] = BoxTree(np.array([r[0] for r in own]), np.array([r[1] for r in own]),
                                              np.array([r[2] for r in own], np.int64).reshape(len(own), size))
                    held = []
                anchor, label, vector, windows = row
                if len(vector) not in built:
                    continue
                query, tree_of_size = np.array(vector, np.int64), built[len(vector)]
                bounds = tuple(b[0] for b in tree_of_size.intervals(query[None, :]))
                spans = [(w["least"], w["most"]) for w in windows] if windows else [EVERY_SCORE]
                best = tree_of_size.search(query, bounds, anchor, label, same, spans, k)
                for w, rows in zip(windows or [{"positive_id": None}], best):
                    found += [(anchor, w["positive_id"], i, -s) for s, i in rows]
            columns = list(zip(*found)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=["anchor_id", "positive_id", "id", "score"])

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return (rows.mapInArrow(run, "anchor_id bigint, positive_id bigint, id bigint, score bigint")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least: int = LEAST, most: int = MOST, scale: int = SCALE, tree_rows: int = TREE_ROWS) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    An anchor is a row that ``anchors`` (a condition on vec_id) holds for.  Its
    positives are the best ``positives`` other rows of its label.  For each, the
    best ``negatives`` rows of other labels are returned whose score lies between
    ``least`` and ``most`` hundredths of the positive's, best first; ties go to
    the smaller vec_id.  Fewer come back where there are fewer.

    Rows without vec_id or label, and vectors that are null or hold a null or
    non-finite part, take no part.  Of rows that repeat a vec_id, the one with
    the smallest label and vector counts.  Vectors of different length have no
    score.  Scores must fit into 64 bits.  Other columns are ignored.
    """
    usable = stored(whole_numbers(rows, scale), "whole-vectors")
    count = max(-(-usable.count() // tree_rows), 1)
    trees = stored(usable.repartitionByRange(count, F.size("vector"), "label", "vector", "vec_id")
                   .withColumn("tree", F.spark_partition_id()), "trees")
    chosen = usable.where(anchors)
    parts = max(-(-chosen.count() // ANCHORS), 1)
    chosen = chosen.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    # Positives are only in trees that hold the anchor's label.
    of_label = trees.select("tree", "label").distinct()
    nearest = stored(best_rows(trees, chosen.join(of_label, "label").withColumn("windows", F.lit(None)), True, positives)
                     .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
                     "positives")
    # In whole numbers: least * positive <= 100 * negative <= most * positive.
    bounds = nearest.select(
        "anchor_id", F.struct("positive_id", F.expr(f"cast(-floor(-{least} * positive_score / 100.0BD) as bigint)").alias("least"),
                              F.expr(f"cast(floor({most} * positive_score / 100.0BD) as bigint)").alias("most")).alias("window"))
    windows = (bounds.where("window.least <= window.most").groupBy("anchor_id")
               .agg(F.collect_list("window").alias("windows")))
    sent = (chosen.join(windows, F.col("vec_id") == F.col("anchor_id"))
            .withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(count - 1)))))
    found = best_rows(trees, sent, False, negatives).withColumnRenamed("id", "negative_id")
    return (found.join(nearest, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                    F.col("score").alias("negative_score")))
