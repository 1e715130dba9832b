"""Collaborative-filtering scores from similarity-weighted neighbours.

Per anchor and nearby menu, the score is the weighted mean of the raw (not
centred) menu ratings of the raters the anchor weighs positively; the anchor's
own edge (100) counts too.  A restaurant's score is the plain mean of its menu
scores.  Both steps are grouped aggregations with map-side partial sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .neighbourhoods import weighted_ratings, weighted_sums
from .similarity import positive_edges


def _weights(edges: DataFrame | None) -> DataFrame | None:
    return None if edges is None else positive_edges(edges).select(
        F.col("user_id").alias("anchor_id"), F.col("target_user_id").alias("user_id"),
        F.col("similarity").alias("weight"))


def weighted_neighbour_ratings(near: DataFrame, ratings: DataFrame,
                               edges: DataFrame | None = None) -> DataFrame:
    """Menu ratings near each anchor by its positively weighted raters.

    Without ``edges`` raters are weighed by ``user_similarity`` of the same ratings.
    """
    return weighted_ratings(near, ratings, _weights(edges))


def cf_menu_scores(near: DataFrame, ratings: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """sum(rating * weight) / sum(weight) per (anchor, restaurant, menu).

    Without ``edges`` raters are weighed by ``user_similarity`` of the same
    ratings.  The sums are formed where the ratings are, and only they are
    shuffled, by user, so that later steps per user need no further shuffle.
    """
    return (weighted_sums(near, ratings, _weights(edges))
            .withColumnRenamed("anchor_id", "user_id").repartition("user_id")
            .groupBy("user_id", "restaurant_id", "menu_id")
            .agg(F.try_divide(F.sum("weighted"), F.sum("weight")).alias("predict")))


def restaurant_rollup(menu_scores: DataFrame) -> DataFrame:
    """Unweighted mean of menu scores per (user_id, restaurant_id)."""
    return (menu_scores.groupBy("user_id", "restaurant_id")
            .agg(F.avg("predict").alias("predict")))


def holdout_error(held_out: DataFrame, menu_scores: DataFrame,
                  mu: float) -> DataFrame:
    """One row: held-out ratings, how many got a score, and the errors.

    ``held_out`` holds (user_id, restaurant_id, menu_id, rating) kept out of
    the ratings the scores were built from.  Only scored rows count towards
    ``rmse`` and ``baseline_rmse`` (the error of the training mean ``mu``
    on the same rows), so the two are comparable.
    """
    keys = ["user_id", "restaurant_id", "menu_id"]
    scored = held_out.select(*keys, "rating").join(
        menu_scores.select(*keys, "predict"), keys, "left")
    err = F.col("rating") - F.col("predict")
    base = F.when(F.col("predict").isNotNull(), F.col("rating") - F.lit(mu))
    return scored.agg(F.count(F.lit(1)).alias("n_held_out"),
                      F.count("predict").alias("n_scored"),
                      F.sqrt(F.avg(err * err)).alias("rmse"),
                      F.sqrt(F.avg(base * base)).alias("baseline_rmse"))
