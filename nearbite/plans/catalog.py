"""The named queries, each a function of (spark, data folder) -> DataFrame.

A data folder holds one Parquet file per table (``user_info.parquet``,
``restaurant_info.parquet``, ``menu_info.parquet``, ``reviews.parquet`` and
the stored ``user_comp.parquet`` / ``user_predict.parquet``).  Every query
reads whole tables and returns a lazy DataFrame; nothing is collected.
The radii are the ones the daily jobs use: 3,000 m by great-circle metres for
similarity, CF and the menu model, 3 km by the law of cosines for the
restaurant model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import great_circle_m, law_of_cosines_km
from ..functions.ranking import score_order, top_k
from ..operators import (cf, factorization as M, likers, neighbourhoods as N, ratings as R, reshape,
                         similarity as S)
from ..session import run_folder
from ..sources.tables import Sources

# Seed of the hold-out split and of ALS; fixed so that reruns agree.
SEED = 42
MENU_KEYS = ["user_id", "restaurant_id", "menu_id"]
# Numbers of latent factors that the menu model can have; without any it has biases only.
FACTOR_CHOICES = (0, 10, 100)
RESTAURANT_KEYS = ["user_id", "restaurant_id"]


class Area:
    """The shared building blocks of one data folder, built lazily.

    With ``materialise`` the blocks that several outputs share (positions,
    neighbourhoods, rating tables) are written as Parquet to a
    fresh folder under the shared folder on first use and read back, so a job
    that derives several tables from them computes each once instead of once
    per output, and later stages read a columnar file (with pruning and
    pushed filters) instead of re-running the lineage.

    ``chosen`` (a frame with user_id) limits whom the outputs are for, such as
    the users with new reviews.  Their results are those of a full run: other
    users still count as raters, and models learn from all ratings.

    ``reviews`` takes the place of the folder's reviews, such as those up to a
    point in time.
    """

    def __init__(self, spark: SparkSession, folder: str, seed: int = SEED,
                 materialise: bool = False, chosen: DataFrame | None = None,
                 reviews: DataFrame | None = None):
        self.spark = spark
        self.chosen = chosen
        self.seed = seed
        self.materialise = materialise
        self.src = Sources(spark, folder, {} if reviews is None else {"reviews": reviews})
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name, build, shared: bool = False):
        if name not in self._memo:
            df = build()
            if shared and self.materialise:
                path = run_folder(self.spark, f"area-{name}")
                df.write.parquet(path)
                df = self.spark.read.parquet(path)
            self._memo[name] = df
        return self._memo[name]

    @property
    def anchors(self) -> DataFrame:
        def build():
            active = R.active_users(self.src.users, self.src.reviews)
            if self.chosen is None:
                return active
            return active.join(self.chosen.select("user_id"), "user_id", "left_semi")

        return self._get("anchors", build, shared=True)

    @property
    def near_m(self) -> DataFrame:
        return self._get("near_m", lambda: R.near_3000m(self.anchors,
                                                        self.src.restaurants),
                         shared=True)

    @property
    def near_km(self) -> DataFrame:
        return self._get("near_km", lambda: R.near_3km(self.anchors,
                                                       self.src.restaurants),
                         shared=True)

    @property
    def menu_ratings(self) -> DataFrame:
        return self._get("menu_ratings", lambda: R.menu_ratings(self.src.reviews),
                         shared=True)

    @property
    def local_menu_ratings(self) -> DataFrame:
        return self._get("local", lambda: R.local_menu_ratings(
            self.near_m, self.menu_ratings))

    @property
    def varied_neighbours(self) -> DataFrame:
        return self._get("varied", lambda: N.varied_neighbours(self.near_m, self.menu_ratings))

    @property
    def user_similarity(self) -> DataFrame:
        return S.similarity_frame(self.varied_neighbours).select("user_id", "target_user_id", "similarity")

    def cf_menu_scores(self, edges: DataFrame | None = None) -> DataFrame:
        """Weighed by ``edges``, or by the similarities of today's ratings."""
        return cf.cf_menu_scores(self.near_m, self.menu_ratings, edges)

    def cf_restaurant_scores(self, edges: DataFrame | None = None) -> DataFrame:
        return cf.restaurant_rollup(self.cf_menu_scores(edges))

    @property
    def menu_candidates(self) -> DataFrame:
        return self._get("menu_candidates", lambda: R.menu_candidates(
            self.near_m, self.src.reviews))

    @property
    def restaurant_candidates(self) -> DataFrame:
        return self._get("restaurant_candidates", lambda: R.restaurant_candidates(
            self.near_km, self.src.reviews))

    @property
    def restaurant_ratings(self) -> DataFrame:
        return self._get("restaurant_ratings",
                         lambda: R.restaurant_ratings(self.src.reviews), shared=True)

    @property
    def menu_split(self) -> DataFrame:
        return self._get("menu_split", lambda: M.holdout_split(
            self.menu_ratings, MENU_KEYS, self.seed))

    @property
    def restaurant_split(self) -> DataFrame:
        return self._get("restaurant_split", lambda: M.holdout_split(
            self.restaurant_ratings, RESTAURANT_KEYS, self.seed))

    @property
    def menu_model(self) -> M.FactorModel:
        return self._get("menu_model", lambda: M.fit_factor_model(
            self.spark, self.menu_split.where(~F.col("held_out")), "user_id",
            "menu_id", seed=self.seed))

    @property
    def restaurant_model(self) -> M.FactorModel:
        return self._get("restaurant_model", lambda: M.fit_factor_model(
            self.spark, self.restaurant_split.where(~F.col("held_out")),
            "user_id", "restaurant_id", seed=self.seed))

    @property
    def mf_menu_scores(self) -> DataFrame:
        """The scores of ``menu_candidates``."""
        return M.predict_joined(self.near_m.select("user_id", "restaurant_id"), R.reviewed_menus(self.src.reviews),
                                "restaurant_id", self.menu_model, "user_id", "menu_id")

    @property
    def mf_menu_restaurant_scores(self) -> DataFrame:
        return cf.restaurant_rollup(self.mf_menu_scores)

    @property
    def mf_restaurant_scores(self) -> DataFrame:
        return M.predict(self.restaurant_candidates, self.restaurant_model,
                         "user_id", "restaurant_id")


def _shared(spark: SparkSession, folder: str) -> Area:
    """An area for queries that read neighbourhoods and ratings several times."""
    return Area(spark, folder, materialise=True)


def start_of_latest(reviews: DataFrame, unit: str) -> F.Column:
    """Midnight UTC on the first day of the ``unit`` (day, month) of the latest review."""
    latest = reviews.agg(F.unix_micros(F.max("created_at"))).first()[0]
    if latest is None:
        return F.lit(None).cast("timestamp")
    moment = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=latest)
    start = moment.replace(hour=0, minute=0, second=0, microsecond=0, **({"day": 1} if unit == "month" else {}))
    return F.timestamp_seconds(F.lit(int((start - dt.datetime(1970, 1, 1)).total_seconds())))


# --- sources and filters -------------------------------------------------

def active_users(spark: SparkSession, folder: str) -> DataFrame:
    return Area(spark, folder).anchors


def valid_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return R.valid_reviews(Sources(spark, folder).reviews)


# --- radius joins and distances ------------------------------------------

def restaurants_within_3000m(spark: SparkSession, folder: str) -> DataFrame:
    return Area(spark, folder).near_m


def restaurants_within_3km(spark: SparkSession, folder: str) -> DataFrame:
    return Area(spark, folder).near_km


def review_distance_m(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    pos = R.review_positions(src.reviews, src.users, src.restaurants)
    return pos.select("_id", "user_id", "restaurant_id", great_circle_m(
        F.col("u_lat"), F.col("u_lng"), F.col("r_lat"), F.col("r_lng")
    ).alias("distance_m"))


def review_distance_km(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    pos = R.review_positions(src.reviews, src.users, src.restaurants)
    return pos.select("_id", "user_id", "restaurant_id", law_of_cosines_km(
        F.col("u_lat"), F.col("u_lng"), F.col("r_lat"), F.col("r_lng")
    ).alias("distance_km"))


def local_reviews(spark: SparkSession, folder: str) -> DataFrame:
    a = Area(spark, folder)
    return R.local_reviews(a.near_m, a.src.reviews)


def neighbourhood_sizes(spark: SparkSession, folder: str) -> DataFrame:
    a = _shared(spark, folder)
    return N.neighbourhood_sizes(a.anchors, a.near_m, a.menu_ratings)


def restaurant_reach(spark: SparkSession, folder: str) -> DataFrame:
    a = Area(spark, folder)
    return R.restaurant_reach(a.src.restaurants, a.near_m)


# --- ratings ----------------------------------------------------------------

def menu_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return R.menu_ratings(Sources(spark, folder).reviews)


def restaurant_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return R.restaurant_ratings(Sources(spark, folder).reviews)


MENU_ITEM = ["restaurant_id", "menu_id"]


def rating_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Menu-by-user mean ratings in the tiled wide form (see ``reshape``)."""
    rated = R.rated_reviews(Sources(spark, folder).reviews).select(
        "user_id", "restaurant_id", R.menu_key().alias("menu_id"), "like_dislike")
    return reshape.rating_matrix(rated, MENU_ITEM, "like_dislike")


def unpivot_rating_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The rated cells of ``rating_matrix`` as long rows: a lossless round trip."""
    return reshape.unpivot_rating_matrix(rating_matrix(spark, folder), MENU_ITEM)


def local_menu_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return Area(spark, folder).local_menu_ratings


def local_restaurant_ratings(spark: SparkSession, folder: str) -> DataFrame:
    a = Area(spark, folder)
    return R.local_restaurant_ratings(a.near_km, a.src.reviews)


def restaurant_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return Area(spark, folder).restaurant_candidates


def menu_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return Area(spark, folder).menu_candidates


def restaurant_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    return R.restaurant_rating_stats(Sources(spark, folder).reviews)


def popular_nearby(reviews: DataFrame, near: DataFrame) -> DataFrame:
    """Each user's ten restaurants of ``near`` with the best like rate."""
    stats = (R.restaurant_rating_stats(reviews).where(F.col("rated") > 0)
             .select("restaurant_id", "like_rate", "rated"))
    scored = near.select("user_id", "restaurant_id").join(stats, "restaurant_id")
    ranked = top_k(scored, "user_id", [F.col("like_rate").desc(),
                                       F.col("rated").desc(),
                                       F.col("restaurant_id").asc()])
    return ranked.select("user_id", "rank", "restaurant_id", "like_rate", "rated")


def nearby_popular_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    a = Area(spark, folder)
    return popular_nearby(a.src.reviews, a.near_m)


def similar_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    return likers.similar_restaurants(Sources(spark, folder).reviews)


# --- similarity ------------------------------------------------------------

def varied_local_raters(spark: SparkSession, folder: str) -> DataFrame:
    return S.varied_local_raters(_shared(spark, folder).varied_neighbours)


def centered_local_ratings(spark: SparkSession, folder: str) -> DataFrame:
    a = _shared(spark, folder)
    return N.centered_local_ratings(a.near_m, a.menu_ratings)


def user_similarity(spark: SparkSession, folder: str) -> DataFrame:
    return _shared(spark, folder).user_similarity


def positive_similarity_edges(spark: SparkSession, folder: str) -> DataFrame:
    return S.positive_edges(_shared(spark, folder).user_similarity)


def pair_support(spark: SparkSession, folder: str) -> DataFrame:
    return S.similarity_frame(_shared(spark, folder).varied_neighbours).select(
        "user_id", "target_user_id", "shared_items", "anchor_items",
        "target_items")


def similarity_asymmetry(spark: SparkSession, folder: str) -> DataFrame:
    return S.similarity_asymmetry(_shared(spark, folder).user_similarity)


def top_similar_users(spark: SparkSession, folder: str) -> DataFrame:
    edges = _shared(spark, folder).user_similarity.where(
        F.col("user_id") != F.col("target_user_id"))
    ranked = top_k(edges, "user_id", [F.col("similarity").desc(),
                                      F.col("target_user_id").asc()])
    return ranked.select("user_id", "rank", "target_user_id", "similarity")


def similarity_edge_changes(spark: SparkSession, folder: str) -> DataFrame:
    a = _shared(spark, folder)
    return S.edge_changes(a.user_similarity, a.src.user_comp)


# --- collaborative filtering ---------------------------------------------

def weighted_neighbour_ratings(spark: SparkSession, folder: str) -> DataFrame:
    a = _shared(spark, folder)
    return cf.weighted_neighbour_ratings(a.near_m, a.menu_ratings)


def cf_menu_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _shared(spark, folder).cf_menu_scores()


def cf_restaurant_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _shared(spark, folder).cf_restaurant_scores()


def cf_scores_stored_weights(spark: SparkSession, folder: str) -> DataFrame:
    a = _shared(spark, folder)
    return a.cf_restaurant_scores(a.src.user_comp)


def top_cf_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    ranked = top_k(cf_restaurant_scores(spark, folder), "user_id",
                   [score_order("predict"), F.col("restaurant_id").asc()])
    return ranked.select("user_id", "rank", "restaurant_id", "predict")


def top_cf_menus(spark: SparkSession, folder: str) -> DataFrame:
    ranked = top_k(cf_menu_scores(spark, folder), "user_id",
                   [score_order("predict"), F.col("restaurant_id").asc(),
                    F.col("menu_id").asc()])
    return ranked.select("user_id", "rank", "restaurant_id", "menu_id", "predict")


def stale_score_rows(spark: SparkSession, folder: str) -> DataFrame:
    a = _shared(spark, folder)
    fresh = a.cf_restaurant_scores().select("user_id", "restaurant_id")
    return a.src.user_predict.join(fresh, ["user_id", "restaurant_id"], "left_anti")


# --- matrix factorisation ------------------------------------------------

def rating_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    return Area(spark, folder).menu_split.select(*MENU_KEYS, "rating", "held_out")


def menu_factor_model(spark: SparkSession, folder: str) -> DataFrame:
    return Area(spark, folder).menu_model.table


def restaurant_factor_model(spark: SparkSession, folder: str) -> DataFrame:
    return Area(spark, folder).restaurant_model.table


def mf_menu_scores(spark: SparkSession, folder: str) -> DataFrame:
    return Area(spark, folder).mf_menu_scores


def mf_menu_restaurant_scores(spark: SparkSession, folder: str) -> DataFrame:
    return Area(spark, folder).mf_menu_restaurant_scores


def mf_restaurant_scores(spark: SparkSession, folder: str) -> DataFrame:
    return Area(spark, folder).mf_restaurant_scores


def top_mf_menus(spark: SparkSession, folder: str) -> DataFrame:
    ranked = top_k(mf_menu_scores(spark, folder), "user_id",
                   [F.col("predict").desc(), F.col("restaurant_id").asc(),
                    F.col("menu_id").asc()])
    return ranked.select("user_id", "rank", "restaurant_id", "menu_id", "predict")


def menu_holdout_rmse(spark: SparkSession, folder: str) -> DataFrame:
    a = Area(spark, folder)
    return M.holdout_rmse(a.menu_split.where(F.col("held_out")), a.menu_model,
                          "user_id", "menu_id")


def choose_menu_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out error of the menu model without, with 10 and with 100 factors; the lowest is chosen."""
    return M.cross_validated(Area(spark, folder, materialise=True).menu_ratings, "user_id", "menu_id",
                             MENU_KEYS, FACTOR_CHOICES, SEED)


def cf_holdout_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out error of the weighted-neighbour menu scores.

    The menu ratings are split as for the menu model; similarities and
    scores are rebuilt from the training part only (neighbourhoods stay the
    same), and each held-out rating is compared with the score of its own
    (user, restaurant, menu), so a rating never predicts itself.
    """
    a = _shared(spark, folder)
    train = a.menu_split.where(~F.col("held_out")).drop("held_out")
    held = a.menu_split.where(F.col("held_out")).drop("held_out")
    scores = cf.cf_menu_scores(a.near_m, train)
    return cf.holdout_error(held, scores, M.mean_rating(train))


def restaurant_holdout_rmse(spark: SparkSession, folder: str) -> DataFrame:
    a = Area(spark, folder)
    return M.holdout_rmse(a.restaurant_split.where(F.col("held_out")),
                          a.restaurant_model, "user_id", "restaurant_id")


def restaurant_cf_holdout_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out error of the CF restaurant scores, beside the restaurant model's on the same rows.

    Similarities and scores come only from menu ratings whose user and
    restaurant are not held out.
    """
    a = Area(spark, folder, materialise=True)
    held = a.restaurant_split.where("held_out").select(*RESTAURANT_KEYS, "rating")
    train = a.menu_ratings.join(held, RESTAURANT_KEYS, "left_anti")
    scores = cf.restaurant_rollup(cf.cf_menu_scores(a.near_m, train))
    if held.isEmpty():
        # Without ratings there is no model either.
        both = held.withColumns({"predict": F.lit(None).cast("double"), "model": F.lit(None).cast("double")})
        mu = None
    else:
        both = M.predict(held.join(scores, RESTAURANT_KEYS, "left"), a.restaurant_model, "user_id",
                         "restaurant_id", "model")
        mu = a.restaurant_model.mu
    error = lambda guess: F.sqrt(F.avg(F.when(F.col("predict").isNotNull(), (F.col("rating") - guess) ** 2)))
    return both.agg(F.count(F.lit(1)).alias("n_test"), F.count("predict").alias("n_scored"),
                    error(F.col("predict")).alias("rmse"), error(F.col("model")).alias("model_rmse"),
                    error(F.lit(mu).cast("double")).alias("baseline_rmse"))


def bias_only_restaurant_scores(spark: SparkSession, folder: str) -> DataFrame:
    a = Area(spark, folder)
    model = M.bias_model(spark, a.restaurant_ratings, "user_id", "restaurant_id")
    return M.predict(a.restaurant_candidates, model, "user_id", "restaurant_id")


# --- combined reports ----------------------------------------------------

def blended_restaurant_scores(spark: SparkSession, folder: str) -> DataFrame:
    a = _shared(spark, folder)
    keys = ["user_id", "restaurant_id"]
    cf_s = a.cf_restaurant_scores().withColumnRenamed("predict", "cf_predict")
    mf_s = a.mf_restaurant_scores.withColumnRenamed("predict", "mf_predict")
    both = cf_s.join(mf_s, keys, "full")
    blend = F.coalesce((F.col("cf_predict") + F.col("mf_predict")) / 2,
                       F.col("cf_predict"), F.col("mf_predict"))
    return both.select(*keys, "cf_predict", "mf_predict", blend.alias("predict"))


def top_blended_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's ten best restaurants by the blended score, ties by id."""
    ranked = top_k(blended_restaurant_scores(spark, folder), "user_id",
                   [score_order("predict"), F.col("restaurant_id").asc()])
    return ranked.select("user_id", "rank", "restaurant_id", "predict")


def scoring_coverage(spark: SparkSession, folder: str) -> DataFrame:
    a = _shared(spark, folder)
    cf_n = a.cf_restaurant_scores().groupBy("user_id").agg(
        F.count(F.lit(1)).alias("cf_restaurants"))
    menu_n = a.menu_candidates.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("mf_menus"),
        F.count_distinct("restaurant_id").alias("mf_menu_restaurants"))
    rest_n = a.restaurant_candidates.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("mf_restaurants"))
    zero = F.lit(0).cast("bigint")
    return (a.anchors.join(cf_n, "user_id", "left").join(menu_n, "user_id", "left")
            .join(rest_n, "user_id", "left")
            .select("user_id",
                    (F.col("lat").isNotNull() & F.col("lng").isNotNull()).alias("has_position"),
                    *[F.coalesce(c, zero).alias(c) for c in
                      ("cf_restaurants", "mf_menus", "mf_menu_restaurants",
                       "mf_restaurants")]))
