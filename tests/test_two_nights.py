"""Two nights in a row, and the removal of deleted accounts from stored tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nearbite.plans import jobs, runs
from nearbite.sources.store import TableStore
from nearbite.sources.tables import Sources
from support import assert_frames_match, copied, data_dir


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_second_night_starts_from_the_first(spark, tmp_path, name):
    source = data_dir(name)
    reviews = Sources(spark, source).reviews
    day = F.date_trunc("day", F.lit(reviews.agg(F.max("created_at")).first()[0]))
    before, after = reviews.where(F.col("created_at") < day), reviews.where(F.col("created_at") >= day)
    assert not after.isEmpty()
    first = copied(source, str(tmp_path / "first"), reviews=before)
    similar, scores = runs.similarity_daily_update(spark, first), runs.cf_daily_update(spark, first)
    second = copied(source, str(tmp_path / "second"), user_comp=similar, user_predict=scores)
    # A full second night, of which only users with new reviews count.
    whole = runs.cf_daily_update(spark, second)
    fresh = after.select("user_id").where("user_id is not null").distinct()
    want = (whole.join(fresh, "user_id", "left_semi")
            .unionByName(scores.join(fresh, "user_id", "left_anti"))).toPandas()
    got = runs.two_night_refresh(spark, source).toPandas()
    assert_frames_match(got, want[list(got.columns)], atol=1e-6)


def test_without_earlier_reviews_the_first_night_changes_nothing(spark, tmp_path):
    source = data_dir("sf0.001")
    reviews = Sources(spark, source).reviews.withColumn("created_at", F.lit("2025-05-05 10:00:00").cast("timestamp"))
    folder = copied(source, str(tmp_path / "one-day"), reviews=reviews)
    assert_frames_match(runs.two_night_refresh(spark, folder).toPandas(),
                        runs.cf_daily_update(spark, folder).toPandas(), atol=1e-6)


def test_erasure_is_complete_and_stays(spark, tmp_path):
    src, store = Sources(spark, data_dir("sf0.001")), TableStore(spark, str(tmp_path / "store"))
    once = {r.table_name: r for r in jobs.erase_deleted_accounts(src, store).collect()}
    known = {r.user_id for r in src.users.collect()}
    for name, columns in (("reviews", ["user_id"]), ("user_comp", ["user_id", "target_user_id"]),
                          ("user_predict", ["user_id"])):
        stored = store.read(name)
        assert stored.columns == src.table(name).columns and once[name].erased > 0
        assert all({r[0] for r in stored.select(c).distinct().collect()} <= known | {None} for c in columns)
    others = [c for c in src.reviews.columns if c != "user_id"]
    assert_frames_match(store.read("reviews").select(others).toPandas(), src.reviews.select(others).toPandas())
    again = {r.table_name: r for r in jobs.erase_deleted_accounts(src, store).collect()}
    assert all(r.erased == 0 and r.row_count == once[name].row_count for name, r in again.items())
    # An upsert starts from the cleaned table, not from the given one.
    row = src.user_comp.limit(1).select(F.lit(-1).cast("bigint").alias("user_id"), "target_user_id", "similarity")
    store.change("user_comp", row)
    assert store.read("user_comp", jobs.SIM_KEYS).count() == once["user_comp"].row_count + 1
