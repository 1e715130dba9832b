"""Restaurants liked by the same users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import top_k

# Likes of one user that a task pairs with all likes of that user.
BLOCK = 256


def likes(reviews: DataFrame) -> DataFrame:
    """Each (user_id, restaurant_id) with at least one like, once."""
    return (reviews.where(F.col("user_id").isNotNull() & (F.col("like_dislike") == 1))
            .select("user_id", "restaurant_id").distinct())


def common_likers(liked: DataFrame, block: int = BLOCK) -> DataFrame:
    """(low, high, common_likers) for every two restaurants that share a liker, low < high.

    A user with n likes makes n * n / 2 pairs.  The likes are dealt to blocks,
    each of which meets all likes of the user, so a user with very many of them
    is spread over many tasks.
    """
    blocks = (liked.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select("user_id", F.ceil(F.col("n") / block).cast("int").alias("blocks")))
    dealt = liked.join(blocks, "user_id")
    one = dealt.select("user_id", F.pmod(F.xxhash64("restaurant_id"), "blocks").cast("int").alias("block"),
                       F.col("restaurant_id").alias("low"))
    other = dealt.select("user_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                         F.col("restaurant_id").alias("high"))
    return (one.join(other, ["user_id", "block"]).where("low < high")
            .groupBy("low", "high").agg(F.count(F.lit(1)).alias("common_likers")))


def similar_restaurants(reviews: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """For each restaurant, the ``k`` others with the largest share of common likers.

    Similarity is the number of common likers by the number of users who like
    either restaurant; ties go to the smaller id.
    """
    liked = likes(reviews)
    totals = liked.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("likers"))
    of = lambda name: totals.toDF(name, f"{name}_likers")
    pairs = common_likers(liked, block).join(of("low"), "low").join(of("high"), "high")
    either = F.col("low_likers") + F.col("high_likers") - F.col("common_likers")
    sides = F.array(F.struct(F.col("low").alias("restaurant_id"), F.col("high").alias("similar_restaurant_id")),
                    F.struct(F.col("high").alias("restaurant_id"), F.col("low").alias("similar_restaurant_id")))
    both = (pairs.select(F.explode(sides).alias("pair"), "common_likers",
                         (F.col("common_likers") / either).alias("similarity"))
            .select("pair.*", "common_likers", "similarity"))
    return (top_k(both, "restaurant_id", [F.desc("similarity"), F.asc("similar_restaurant_id")], k)
            .select("restaurant_id", "rank", "similar_restaurant_id", "common_likers", "similarity"))
