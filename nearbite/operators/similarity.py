"""Neighbourhood user-to-user similarity.

For an anchor ``a`` the items are the (restaurant_id, menu_id) pairs of the
restaurants near ``a``.  Each varied rater ``u`` of that area (local ratings
not all equal) has a mean ``m(u)``, deviations ``d(u,i) = r(u,i) - m(u)`` and
a norm over all of its local items.  Filling unrated cells with the rater's
mean centres them to zero, so the Pearson correlation of the mean-filled
matrix reduces to a sparse sum over co-rated items::

    similarity(a, v) = 100 * sum_i d(a,i) d(v,i) / (|d(a)| |d(v)|)

Means, norms and sums are taken inside groups of anchors who live close together
(see ``neighbourhoods``), so only the similarities leave them.  Results are
rounded to 6 decimals with negative zero written as zero, so the ``> 0`` test
downstream is stable against summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .neighbourhoods import varied_neighbours


def varied_local_raters(neighbours: DataFrame) -> DataFrame:
    return neighbours.select("anchor_id", "user_id", "n_items", "mean_rating")


def similarity_frame(neighbours: DataFrame) -> DataFrame:
    """One row per (anchor, varied rater) of self-varied anchors.

    Columns: user_id (anchor), target_user_id, similarity, shared_items,
    anchor_items, target_items.
    """
    return neighbours.where(F.col("anchor_items").isNotNull()).select(
        F.col("anchor_id").alias("user_id"),
        F.col("user_id").alias("target_user_id"),
        (F.round("similarity", 6) + 0.0).alias("similarity"),
        "shared_items", "anchor_items", F.col("n_items").alias("target_items"))


def user_similarity(near: DataFrame, ratings: DataFrame) -> DataFrame:
    return similarity_frame(varied_neighbours(near, ratings)).select(
        "user_id", "target_user_id", "similarity")


def positive_edges(edges: DataFrame) -> DataFrame:
    """Edges whose (rounded) similarity is strictly positive."""
    return edges.where(F.col("similarity").isNotNull()
                       & (F.col("similarity") > 0)
                       & ~F.isnan("similarity"))


def similarity_asymmetry(edges: DataFrame) -> DataFrame:
    """Pairs present in both directions, with both values and their gap."""
    fwd = edges.where(F.col("user_id") < F.col("target_user_id")).select(
        "user_id", "target_user_id", F.col("similarity").alias("forward"))
    bwd = edges.where(F.col("user_id") > F.col("target_user_id")).select(
        F.col("target_user_id").alias("user_id"),
        F.col("user_id").alias("target_user_id"),
        F.col("similarity").alias("backward"))
    return (fwd.join(bwd, ["user_id", "target_user_id"])
            .withColumn("gap", F.abs(F.col("forward") - F.col("backward"))))


def edge_changes(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Count new, changed, unchanged and kept-stale edges of an upsert."""
    keys = ["user_id", "target_user_id"]
    b = batch.select(*keys, F.col("similarity").alias("b"), F.lit(True).alias("in_b"))
    s = stored.select(*keys, F.col("similarity").alias("s"), F.lit(True).alias("in_s"))
    same = (F.round("b", 6) == F.round("s", 6)) | (F.col("b").isNull() & F.col("s").isNull())
    status = (F.when(F.col("in_s").isNull(), "new")
              .when(F.col("in_b").isNull(), "kept_stale")
              .when(F.coalesce(same, F.lit(False)), "unchanged")
              .otherwise("changed"))
    counts = (b.join(s, keys, "full").groupBy(status.alias("status"))
              .agg(F.count(F.lit(1)).alias("edges")))
    statuses = batch.sparkSession.createDataFrame(
        [("new",), ("changed",), ("unchanged",), ("kept_stale",)], "status string")
    return (statuses.join(counts, "status", "left")
            .select("status", F.coalesce("edges", F.lit(0).cast("bigint")).alias("edges")))
