"""Cheap estimates for sizing and monitoring, from mergeable sketches.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``).  A sketch
  per restaurant is built once; a neighbourhood's estimate is the union of
  the sketches of its restaurants, so no (anchor, rater) pair is ever formed.
* Quantiles use ``percentile_approx`` with a bounded rank error.
* The near-pair count joins the centres of small cells, weighted by the users
  and restaurants in them.  How many centres lie within a radius depends on the
  cell size alone, so a crowded city costs no more than its area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .spatial import within_metres

# log2 of the HLL sketch size; 14 gives a relative standard error near 0.8%.
HLL_LG_K = 14

# Cells per degree: at most 56 m a side, small against a radius of 3,000 m.
CELLS_PER_DEGREE = 2000


def distinct_per_group(df: DataFrame, group: str, value: str,
                       out: str) -> DataFrame:
    """HLL estimate of distinct non-NULL ``value`` per ``group``."""
    return (df.where(F.col(value).isNotNull()).groupBy(group)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, HLL_LG_K))
                 .cast("double").alias(out)))


def groups_with_zero(groups: DataFrame, estimates: DataFrame, group: str,
                     out: str) -> DataFrame:
    return (groups.select(group).distinct().join(estimates, group, "left")
            .select(group, F.coalesce(F.col(out), F.lit(0.0)).alias(out)))


def local_rater_estimates(near: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per anchor with nearby restaurants, estimated distinct local raters."""
    per_restaurant = (ratings.groupBy("restaurant_id")
                      .agg(F.hll_sketch_agg("user_id", HLL_LG_K).alias("sk")))
    anchors = near.select("user_id").distinct()
    merged = (near.select("user_id", "restaurant_id")
              .join(per_restaurant, "restaurant_id")
              .groupBy("user_id")
              .agg(F.hll_sketch_estimate(F.hll_union_agg("sk")).cast("double")
                   .alias("raters_estimate")))
    return groups_with_zero(anchors, merged, "user_id", "raters_estimate")


def cell_centres(places: DataFrame, key: str) -> DataFrame:
    """(``key``, lat, lng): the mean position in each cell.

    ``key`` is a struct of the cell's row, its column and its number of places.
    Rows with a missing or NaN coordinate are in no cell.  A cell with one
    position keeps it, so sparse areas lose no precision.
    """
    row, column = (F.floor(F.col(c) * CELLS_PER_DEGREE) for c in ("lat", "lng"))
    return (places.where("lat is not null and lng is not null and not isnan(lat) and not isnan(lng)")
            .groupBy(row.alias("row"), column.alias("column"))
            .agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"),
                 F.count(F.lit(1)).alias("places"))
            .select(F.struct("row", "column", "places").alias(key), "lat", "lng"))


def near_pair_estimate(anchors: DataFrame, restaurants: DataFrame,
                       radius_m: float = 3000.0) -> DataFrame:
    """One row: pairs within the radius and users with any such pair."""
    near = (within_metres(cell_centres(anchors, "home"), cell_centres(restaurants, "area"),
                          "home", "area", radius_m)
            .groupBy("home").agg(F.sum("area.places").alias("restaurants")))
    return near.agg(
        F.coalesce(F.sum(F.col("restaurants") * F.col("home.places")), F.lit(0)).cast("double")
        .alias("pairs_estimate"),
        F.coalesce(F.sum("home.places"), F.lit(0)).cast("double").alias("users_estimate"))


def score_deciles(scores: DataFrame, col: str = "predict",
                  accuracy: int = 10000) -> DataFrame:
    """(q, value) for q = 0.1 .. 0.9; rank error at most 1 / accuracy."""
    qs = [round(0.1 * k, 1) for k in range(1, 10)]
    values = scores.agg(F.percentile_approx(col, qs, accuracy).alias("v"))
    return values.select(F.posexplode("v").alias("pos", "value")).select(
        ((F.col("pos") + 1) / F.lit(10.0)).alias("q"), "value")
