"""Named queries that store tables or run streams, plus compaction and sketches.

Each function takes (spark, data folder).  Jobs that store tables write into
a store under the shared folder (``spark.checkpoint.dir``), starting from the
stored tables of the data folder, and return what they stored, read back.  The
setting ``spark.nearbite.store`` names a store that later runs and restarted
streams find again; without it every call starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import compact, sketches
from ..session import named_folder, run_id
from ..sources.store import TableStore
from ..sources.tables import Sources, table_path
from ..streaming import reviews as stream_jobs
from . import jobs
from .catalog import Area, start_of_latest, top_similar_users


def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, named_folder(spark, purpose), run_id(spark))


# --- loading and validation -------------------------------------------------

def source_table_load(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.load_sources(spark, folder, _store(spark, "sources"))


def review_validation(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.validate_reviews(Sources(spark, folder), _store(spark, "validation"))


def remove_double_submits(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.remove_double_submits(Sources(spark, folder).reviews, _store(spark, "single-reviews"))


# --- daily jobs -------------------------------------------------------------

def similarity_daily_update(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.similarity_update(Area(spark, folder, materialise=True), _store(spark, "similarity"))


def cf_daily_update(spark: SparkSession, folder: str) -> DataFrame:
    area, store = Area(spark, folder, materialise=True), _store(spark, "cf")
    jobs.similarity_update(area, store)
    return jobs.cf_update(area, store)


def mf_menu_daily_update(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.menu_model_update(Area(spark, folder, materialise=True), _store(spark, "menu-model"))


def mf_restaurant_daily_update(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.restaurant_model_update(Area(spark, folder, materialise=True),
                                        _store(spark, "restaurant-model"))


def nightly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.nightly_refresh(Area(spark, folder, materialise=True), _store(spark, "nightly"))


def two_night_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """CF scores after two nights: all users first, then those who wrote reviews on the latest day.

    The first night knows only the reviews before that day (in UTC).
    """
    reviews = Sources(spark, folder).reviews
    cutoff = start_of_latest(reviews, "day")
    fresh = reviews.where(F.col("created_at") >= cutoff).select("user_id").where("user_id is not null").distinct()
    first = Area(spark, folder, materialise=True, reviews=reviews.where(F.col("created_at") < cutoff))
    second = Area(spark, folder, materialise=True, chosen=fresh)
    return jobs.two_nights(first, second, _store(spark, "two-nights"))


def erase_deleted_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.erase_deleted_accounts(Sources(spark, folder), _store(spark, "accounts"))


def publish_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.publish_recommendations(Area(spark, folder, materialise=True), _store(spark, "recommendations"))


def batched_score_export(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.export_scores(Area(spark, folder, materialise=True).cf_restaurant_scores(),
                              _store(spark, "export"))


# --- compaction ---------------------------------------------------------------

def profile_review_columns(spark: SparkSession, folder: str) -> DataFrame:
    return compact.profile_columns(Sources(spark, folder).reviews,
                                   jobs.REVIEW_NUMERIC)


def fill_review_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.fill_review_sentinels(Sources(spark, folder).reviews)


def narrow_review_types(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.narrow_review_types(Sources(spark, folder).reviews)


# --- estimates ----------------------------------------------------------------

def approx_local_rater_counts(spark: SparkSession, folder: str) -> DataFrame:
    a = Area(spark, folder)
    return sketches.local_rater_estimates(a.near_m, a.menu_ratings)


def approx_restaurant_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    reviews = Sources(spark, folder).reviews
    est = sketches.distinct_per_group(reviews, "restaurant_id", "user_id",
                                      "reviewers_estimate")
    return sketches.groups_with_zero(reviews, est, "restaurant_id",
                                     "reviewers_estimate")


def approx_near_pair_count(spark: SparkSession, folder: str) -> DataFrame:
    a = Area(spark, folder)
    return sketches.near_pair_estimate(a.anchors, a.src.restaurants)


def approx_cf_score_deciles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.score_deciles(Area(spark, folder, materialise=True).cf_restaurant_scores())


def approx_top_similar_users(spark: SparkSession, folder: str) -> DataFrame:
    return top_similar_users(spark, folder).select("user_id", "target_user_id",
                                                   "similarity")


# --- streams ------------------------------------------------------------------

def _stream_setup(spark: SparkSession, folder: str, purpose: str):
    root = named_folder(spark, purpose)
    stream = stream_jobs.review_stream(spark, table_path(folder, "reviews"))
    return stream, TableStore(spark, f"{root}/tables"), f"{root}/checkpoint"


def menu_ratings_stream(spark: SparkSession, folder: str) -> DataFrame:
    stream, store, ckpt = _stream_setup(spark, folder, "menu-ratings-stream")
    return stream_jobs.menu_ratings_stream(stream, store, ckpt)


def restaurant_ratings_stream(spark: SparkSession, folder: str) -> DataFrame:
    stream, store, ckpt = _stream_setup(spark, folder, "restaurant-ratings-stream")
    return stream_jobs.restaurant_ratings_stream(stream, store, ckpt)


def restaurant_daily_activity_stream(spark: SparkSession, folder: str) -> DataFrame:
    stream, store, ckpt = _stream_setup(spark, folder, "daily-activity-stream")
    return stream_jobs.restaurant_daily_activity_stream(stream, store, ckpt)


def review_quarantine_stream(spark: SparkSession, folder: str) -> DataFrame:
    stream, store, ckpt = _stream_setup(spark, folder, "quarantine-stream")
    src = Sources(spark, folder)
    return stream_jobs.review_quarantine_stream(stream, src.users, src.restaurants,
                                                src.menus, store, ckpt)
