"""Reviews turned into ratings, neighbourhoods and candidate items.

Conventions used throughout:

* The *anchor* is the user being scored; neighbourhood tables carry it as
  ``anchor_id`` so that every user is computed in one plan.
* A rating is the mean ``like_dislike`` of one user's reviews of one item,
  over reviews with a known user and a known rating; repeats each count.
* A NULL ``menu_id`` is read as the unknown menu ``-1``.
* Aggregation runs before any neighbourhood join, so the join fans out the
  (much smaller) aggregated rows rather than the raw reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .spatial import within_km, within_metres

UNKNOWN_MENU = -1


def menu_key() -> F.Column:
    """The menu id with NULL read as the unknown menu."""
    return F.coalesce(F.col("menu_id"), F.lit(UNKNOWN_MENU).cast("bigint"))


def active_users(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Users with at least one review, as stored in ``user_info``."""
    reviewers = (reviews.select("user_id").where(F.col("user_id").isNotNull())
                 .distinct())
    return users.select("user_id", "lat", "lng").join(reviewers, "user_id",
                                                      "left_semi")


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews by a known user of a known menu (not NULL, not -1)."""
    return reviews.where(F.col("user_id").isNotNull()
                         & F.col("menu_id").isNotNull()
                         & (F.col("menu_id") != UNKNOWN_MENU))


def rated_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews that carry a rating by a known user."""
    return reviews.where(F.col("user_id").isNotNull()
                         & F.col("like_dislike").isNotNull())


def menu_ratings(reviews: DataFrame) -> DataFrame:
    """Mean rating per (user_id, restaurant_id, menu_id)."""
    return (rated_reviews(reviews)
            .groupBy("user_id", "restaurant_id", menu_key().alias("menu_id"))
            .agg(F.avg("like_dislike").alias("rating")))


def restaurant_ratings(reviews: DataFrame) -> DataFrame:
    """Mean rating per (user_id, restaurant_id), unknown menus included."""
    return (rated_reviews(reviews).groupBy("user_id", "restaurant_id")
            .agg(F.avg("like_dislike").alias("rating")))


def near_3000m(anchors: DataFrame, restaurants: DataFrame,
               radius_m: float = 3000.0) -> DataFrame:
    """(user_id, restaurant_id, distance_m) strictly within ``radius_m``."""
    return within_metres(anchors, restaurants, "user_id", "restaurant_id",
                         radius_m)


def near_3km(anchors: DataFrame, restaurants: DataFrame,
             radius_km: float = 3.0) -> DataFrame:
    """(user_id, restaurant_id, distance_km) at most ``radius_km`` away."""
    return within_km(anchors, restaurants, "user_id", "restaurant_id",
                     radius_km)


def as_anchor(pairs: DataFrame) -> DataFrame:
    """Neighbourhood pairs keyed by the anchor: (anchor_id, restaurant_id)."""
    return pairs.select(F.col("user_id").alias("anchor_id"), "restaurant_id")


def _anchors_by_restaurant(near: DataFrame) -> DataFrame:
    """The side of a join to look up: a restaurant has far fewer anchors than reviews.

    Otherwise a popular restaurant's reviews would be held and read again for
    each of its anchors.
    """
    return as_anchor(near).hint("shuffle_hash")


def local_reviews(near: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every review of every restaurant near each anchor."""
    return (reviews.select("_id", "user_id", "restaurant_id", "menu_id", "like_dislike")
            .join(_anchors_by_restaurant(near), "restaurant_id")
            .select("anchor_id", "_id", "user_id", "restaurant_id", "menu_id",
                    "like_dislike"))


def local_menu_ratings(near: DataFrame, ratings: DataFrame) -> DataFrame:
    """Menu ratings of the restaurants near each anchor, by any rater."""
    return (ratings.join(_anchors_by_restaurant(near), "restaurant_id")
            .select("anchor_id", "user_id", "restaurant_id", "menu_id",
                    "rating"))


def local_restaurant_ratings(near_km: DataFrame,
                             reviews: DataFrame) -> DataFrame:
    """Per-rater restaurant means of valid rated reviews near each anchor."""
    ratings = restaurant_ratings(valid_reviews(reviews))
    return (as_anchor(near_km).join(ratings, "restaurant_id")
            .select("anchor_id", "user_id", "restaurant_id", "rating"))


def restaurant_candidates(near_km: DataFrame, reviews: DataFrame) -> DataFrame:
    """Nearby restaurants (3 km rule) with at least one valid review."""
    reviewed = valid_reviews(reviews).select("restaurant_id").distinct()
    return (near_km.select("user_id", "restaurant_id")
            .join(reviewed, "restaurant_id", "left_semi")
            .select("user_id", "restaurant_id"))


def reviewed_menus(reviews: DataFrame) -> DataFrame:
    """Every (restaurant_id, menu_id) that anyone reviewed."""
    return reviews.select("restaurant_id", menu_key().alias("menu_id")).distinct()


def menu_candidates(near: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every (restaurant, menu) anyone reviewed at a nearby restaurant."""
    return (near.select("user_id", "restaurant_id").join(reviewed_menus(reviews), "restaurant_id")
            .select("user_id", "restaurant_id", "menu_id"))


def restaurant_rating_stats(reviews: DataFrame) -> DataFrame:
    """Review, rating and like counts, like rate and reviewers per restaurant."""
    return (reviews.groupBy("restaurant_id")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count("like_dislike").alias("rated"),
                 F.count_if(F.col("like_dislike") == 1).alias("likes"),
                 F.avg("like_dislike").alias("like_rate"),
                 F.count_distinct("user_id").alias("reviewers")))


def restaurant_reach(restaurants: DataFrame, near: DataFrame) -> DataFrame:
    """Per located restaurant, the number of anchors within the radius."""
    reach = near.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("n"))
    return (restaurants.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
            .select("restaurant_id").join(reach, "restaurant_id", "left")
            .select("restaurant_id",
                    F.coalesce("n", F.lit(0).cast("bigint")).alias("active_users_near")))


def review_positions(reviews: DataFrame, users: DataFrame,
                     restaurants: DataFrame) -> DataFrame:
    """Reviews with the reviewer's and the restaurant's non-NULL positions."""
    home = users.select("user_id", F.col("lat").alias("u_lat"),
                        F.col("lng").alias("u_lng"))
    place = restaurants.select("restaurant_id", F.col("lat").alias("r_lat"),
                               F.col("lng").alias("r_lng"))
    return (reviews.select("_id", "user_id", "restaurant_id")
            .join(home, "user_id").join(place, "restaurant_id")
            .where(F.col("u_lat").isNotNull() & F.col("u_lng").isNotNull()
                   & F.col("r_lat").isNotNull() & F.col("r_lng").isNotNull()))
