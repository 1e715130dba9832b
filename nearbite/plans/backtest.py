"""Which of the recommendation lists would have named what users went on to like."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ranking import score_order, top_k
from ..operators.likers import likes
from ..sources.tables import Sources
from .catalog import Area, popular_nearby, start_of_latest

# Columns of hits, one per list.
LISTS = ("popular_hits", "cf_hits", "menu_model_hits", "restaurant_model_hits")


def lists_of(area: Area, k: int = 10) -> dict[str, DataFrame]:
    """The restaurants (user_id, restaurant_id) on each list of each user."""
    best = lambda scores: top_k(scores, "user_id", [score_order("predict", 6), F.asc("restaurant_id")], k)
    tables = (popular_nearby(area.src.reviews, area.near_m), best(area.cf_restaurant_scores()), best(area.mf_menu_restaurant_scores),
              best(area.mf_restaurant_scores))
    return {name: table.select("user_id", "restaurant_id") for name, table in zip(LISTS, tables)}


def recommendation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """One row: likes of the latest month, those near the user, and those on each list.

    The lists, both factor models included, know only the reviews before that
    month (in UTC).
    """
    every = Area(spark, folder, materialise=True)
    cutoff = start_of_latest(every.src.reviews, "month")
    before = every.src.reviews.where(F.col("created_at") < cutoff)
    wanted = likes(every.src.reviews.where(F.col("created_at") >= cutoff))
    marked = {"liked_near": every.near_m.select("user_id", "restaurant_id")}
    # A model needs ratings to learn from.
    if not before.where("user_id is not null and like_dislike is not null").isEmpty():
        marked |= lists_of(Area(spark, folder, materialise=True, reviews=before))
    for name, pairs in marked.items():
        wanted = wanted.join(pairs.distinct().withColumn(name, F.lit(1)), ["user_id", "restaurant_id"], "left")
    hits = [F.count(name).alias(name) if name in marked else F.lit(0).cast("bigint").alias(name)
            for name in ("liked_near", *LISTS)]
    return wanted.agg(F.count(F.lit(1)).alias("liked"), *hits)
