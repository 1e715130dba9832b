"""The daily jobs: compute a batch, upsert it into a stored table, commit.

Each job reads the source tables, builds its batch as one plan and upserts it
into a :class:`~nearbite.sources.store.TableStore`.  The stored table changes
only when the batch is fully written, so a stopped job leaves the table as it
was and a rerun ends with the same table as one full run.

``nightly_refresh`` runs the four jobs in order (similarity first, since CF
weighs raters by the stored similarities).  A restart under the same run id
skips the jobs whose tables that run has written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ranking import score_order, top_k
from ..operators import cf, compact, ratings as R, validation as V
from ..sources.store import BATCH_ROWS, TableStore, upsert_into
from ..sources.tables import SCHEMAS, SOURCE_TABLES, Sources, check_schema, table_path
from . import catalog
from .catalog import Area

SIM_KEYS = ["user_id", "target_user_id"]
SCORE_KEYS = ["user_id", "restaurant_id"]

# Stored table of each daily job.
SIMILARITY_TABLE = "user_comp"
CF_TABLE = "user_predict_2"
MENU_MODEL_TABLE = "user_predict"
RESTAURANT_MODEL_TABLE = "user_predict_1"

KEYS = {SIMILARITY_TABLE: SIM_KEYS, CF_TABLE: SCORE_KEYS, MENU_MODEL_TABLE: SCORE_KEYS,
        RESTAURANT_MODEL_TABLE: SCORE_KEYS}


def similarity_update(area: Area, store: TableStore) -> DataFrame:
    """Upsert today's similarities into the stored similarity table."""
    return upsert_into(store, SIMILARITY_TABLE, area.src.user_comp,
                       area.user_similarity, SIM_KEYS)


def stored_similarity(area: Area, store: TableStore) -> DataFrame:
    """The similarity table as stored today (after today's upsert)."""
    if not store.exists(SIMILARITY_TABLE):
        similarity_update(area, store)
    return store.read(SIMILARITY_TABLE, SIM_KEYS)


def cf_update(area: Area, store: TableStore) -> DataFrame:
    """Upsert CF scores weighted by the stored similarity table."""
    batch = area.cf_restaurant_scores(stored_similarity(area, store))
    return upsert_into(store, CF_TABLE, area.src.user_predict, batch, SCORE_KEYS,
                       BATCH_ROWS)


def menu_model_update(area: Area, store: TableStore) -> DataFrame:
    """Fit the menu model, record its hold-out RMSE and upsert its scores."""
    rmse = catalog.M.holdout_rmse(area.menu_split.where(F.col("held_out")),
                                  area.menu_model, "user_id", "menu_id")
    store.write(f"{MENU_MODEL_TABLE}_rmse", rmse)
    return upsert_into(store, MENU_MODEL_TABLE, area.src.user_predict,
                       area.mf_menu_restaurant_scores, SCORE_KEYS, BATCH_ROWS)


def restaurant_model_update(area: Area, store: TableStore) -> DataFrame:
    """Fit the restaurant model, record its RMSE and upsert its scores."""
    rmse = catalog.M.holdout_rmse(area.restaurant_split.where(F.col("held_out")),
                                  area.restaurant_model, "user_id", "restaurant_id")
    store.write(f"{RESTAURANT_MODEL_TABLE}_rmse", rmse)
    return upsert_into(store, RESTAURANT_MODEL_TABLE, area.src.user_predict,
                       area.mf_restaurant_scores, SCORE_KEYS, BATCH_ROWS)


NIGHTLY_JOBS = (
    (SIMILARITY_TABLE, similarity_update),
    (CF_TABLE, cf_update),
    (MENU_MODEL_TABLE, menu_model_update),
    (RESTAURANT_MODEL_TABLE, restaurant_model_update),
)


def nightly_refresh(area: Area, store: TableStore) -> DataFrame:
    """Run the four jobs in order; report the rows of each stored table.

    Jobs that the store's run has finished are skipped, so a stopped run goes
    on when started again; another run on the same tables does all of them anew.
    """
    for table, job in NIGHTLY_JOBS:
        if not store.finished(table):
            job(area, store)
    counts = [store.read(t, KEYS.get(t)).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count")
              for t, _ in NIGHTLY_JOBS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def two_nights(first: Area, second: Area, store: TableStore) -> DataFrame:
    """Refresh similarities and CF scores twice; return the scores stored after the second night.

    The second night starts from the tables that the first one stored.
    """
    for night in (first, second):
        similarity_update(night, store)
        scores = cf_update(night, store)
    return scores


def erase_deleted_accounts(src: Sources, store: TableStore) -> DataFrame:
    """Store reviews, similarities and scores without accounts that no longer exist.

    Reviews of deleted accounts become anonymous; similarities and scores of or
    with them are removed.  Where the store has a table already, that one is
    cleaned.  The new tables are whole, so later runs start from them.
    Returns the rows of each table and how many were removed or made anonymous.
    """
    known = src.users.select("user_id").distinct()
    given = {name: store.read(name, KEYS.get(name)) if store.exists(name) else src.table(name)
             for name in ("reviews", SIMILARITY_TABLE, MENU_MODEL_TABLE)}
    reviews = given["reviews"]
    accounts = known.select(F.col("user_id").alias("account"))
    anonymous = (reviews.join(accounts, F.col("user_id") == F.col("account"), "left")
                 .select([F.col("account").alias(c) if c == "user_id" else c for c in reviews.columns]))
    others = known.withColumnRenamed("user_id", "target_user_id")
    rest = {"reviews": anonymous,
            SIMILARITY_TABLE: given[SIMILARITY_TABLE].join(known, "user_id", "left_semi")
            .join(others, "target_user_id", "left_semi"),
            MENU_MODEL_TABLE: given[MENU_MODEL_TABLE].join(known, "user_id", "left_semi")}
    counts = []
    for name, table in rest.items():
        stored = store.write(name, table.select(given[name].columns))
        # An erased review keeps its row and loses its user.
        held = F.count("user_id") if name == "reviews" else F.count(F.lit(1))
        before = given[name].agg(held.alias("before"))
        counts.append(stored.agg(F.count(F.lit(1)).alias("row_count"), held.alias("after"))
                      .withColumn("before", F.lit(before.first()[0]))
                      .select(F.lit(name).alias("table_name"), "row_count",
                              (F.col("before") - F.col("after")).cast("bigint").alias("erased")))
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def tidy_name(name: str) -> Column:
    """A name with single spaces and none at its ends; NULL if nothing is left."""
    spaced = F.trim(F.regexp_replace(name, r"[\x09-\x0D\x20]+", " "))
    return F.when(spaced != "", spaced)


def publish_recommendations(area: Area, store: TableStore) -> DataFrame:
    """Store the list that every account is shown: up to ten restaurants, by name.

    Users with CF scores get their best-scored restaurants, each with its best
    menu that is still offered.  All others, also those who never wrote a
    review, get the restaurants near them with the best like rate.  The lists
    are a whole table, which readers see only once it is written in full.
    """
    src, keys = area.src, ["user_id", "restaurant_id"]
    menus = store.write("scored_menus", area.cf_menu_scores())
    best = top_k(cf.restaurant_rollup(menus), "user_id",
                 [score_order("predict", 6), F.asc("restaurant_id")])
    offered = src.menus.select("restaurant_id", "menu_id", F.col("name").alias("menu"), "price")
    # The smallest struct is the best score, and of equal ones the smallest menu.
    dishes = (menus.join(best.select(*keys), keys, "left_semi").join(offered, ["restaurant_id", "menu_id"])
              .groupBy(*keys).agg(F.min(F.struct((-F.round("predict", 6)).alias("order"), "menu_id", "menu", "price"))
                                  .alias("dish")))
    personal = (best.join(dishes, keys, "left")
                .select(*keys, "rank", F.lit("personal").alias("source"), F.col("predict").alias("score"), "dish"))
    others = src.users.join(menus.select("user_id").distinct(), "user_id", "left_anti")
    popular = (catalog.popular_nearby(src.reviews, R.near_3000m(others, src.restaurants))
               .select(*keys, "rank", F.lit("popular").alias("source"), F.col("like_rate").alias("score"),
                       F.lit(None).cast(personal.schema["dish"].dataType).alias("dish")))
    lists = personal.unionByName(popular).join(src.restaurants.select("restaurant_id", "name"), "restaurant_id")
    return store.write("recommendations", lists.select(
        "user_id", "rank", "source", "restaurant_id", tidy_name("name").alias("restaurant_name"), "score",
        F.col("dish.menu_id").alias("menu_id"), tidy_name("dish.menu").alias("menu_name"),
        F.col("dish.price").alias("price")))


def load_sources(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Check all source schemas, then store one typed table per source.

    Nothing is written unless every source matches its schema.  Returns the
    rows stored per table.
    """
    frames = {}
    for name in SOURCE_TABLES:
        raw = spark.read.parquet(table_path(folder, name))
        check_schema(name, raw.schema)
        frames[name] = raw
    counts = []
    for name in SOURCE_TABLES:
        typed = frames[name].select([F.col(f.name).cast(f.dataType)
                                     for f in SCHEMAS[name].fields])
        stored = store.write(name, typed)
        counts.append(stored.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def validate_reviews(src: Sources, store: TableStore) -> DataFrame:
    """Store clean and quarantined reviews; return (_id, reason) rows."""
    flagged = V.with_reasons(src.reviews, src.users, src.restaurants, src.menus)
    staged = store.write("reviews_flagged", flagged)
    store.write("reviews_clean", V.clean_part(staged))
    quarantine = store.write("reviews_quarantine", V.quarantine_part(staged))
    return V.reason_rows(quarantine)


def remove_double_submits(reviews: DataFrame, store: TableStore) -> DataFrame:
    """Store the reviews without repeated ones; return (_id, kept_id) of those removed.

    Reviews are copies if they are equal in every column except ``_id``, NULLs
    included.  The one with the smallest ``_id`` stays.
    """
    copies = Window.partitionBy([c for c in reviews.columns if c != "_id"])
    marked = store.write("reviews_marked", reviews.withColumn("kept_id", F.min("_id").over(copies)))
    store.write("reviews", marked.where("_id = kept_id").select(reviews.columns))
    return marked.where("_id > kept_id").select("_id", "kept_id")


def export_scores(scores: DataFrame, store: TableStore,
                  name: str = "cf_scores_export") -> DataFrame:
    """Write scores in files of at most 100,000 rows; return them read back."""
    return store.write(name, scores, BATCH_ROWS)


def fill_review_sentinels(reviews: DataFrame) -> DataFrame:
    return compact.fill_sentinel(reviews, ["user_id", "menu_id", "like_dislike"])


REVIEW_NUMERIC = ["_id", "user_id", "restaurant_id", "menu_id", "like_dislike"]


def narrow_review_types(reviews: DataFrame) -> DataFrame:
    profile = compact.profile_columns(reviews, REVIEW_NUMERIC)
    types = {f.name: f.dataType.simpleString() for f in reviews.schema.fields
             if f.name in REVIEW_NUMERIC}
    return compact.narrow_types(profile, types)
