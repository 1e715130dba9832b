"""Factor-model scores: who gets one, their range, roll-up, ranking and storage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nearbite.operators import factorization
from nearbite.plans import catalog, jobs
from nearbite.plans.catalog import Area
from nearbite.sources.store import TableStore
from support import assert_frames_match, data_dir


@pytest.fixture(scope="module")
def area(spark):
    return Area(spark, data_dir("sf0.001"), materialise=True)


def _keys(frame, *names):
    return {tuple(r) for r in frame.select(*names).collect()}


def test_scores_cover_the_candidates(area):
    menus = area.mf_menu_scores.toPandas()
    assert set(zip(menus.user_id, menus.restaurant_id, menus.menu_id)) == _keys(
        area.menu_candidates, "user_id", "restaurant_id", "menu_id")
    places = area.mf_restaurant_scores.toPandas()
    assert set(zip(places.user_id, places.restaurant_id)) == _keys(
        area.restaurant_candidates, "user_id", "restaurant_id")
    assert menus.predict.between(0, 1).all() and places.predict.between(0, 1).all()
    means = menus.groupby(["user_id", "restaurant_id"], as_index=False).predict.mean()
    assert_frames_match(area.mf_menu_restaurant_scores.toPandas(), means)


def test_pairs_of_one_item_are_not_sorted_for_its_factors(spark, area):
    pairs = spark.createDataFrame([(u, -1) for u in range(50)], "user_id bigint, menu_id bigint")
    scored = factorization.predict(pairs, area.menu_model, "user_id", "menu_id")
    assert scored.count() == 50
    assert "ShuffledHashJoin" in scored._jdf.queryExecution().toString()


def test_menu_scores_equal_those_of_single_pairs_and_are_not_shuffled_with_factors(area):
    scores = area.mf_menu_scores
    pairs = factorization.predict(area.menu_candidates, area.menu_model, "user_id", "menu_id")
    assert_frames_match(scores.toPandas(), pairs.toPandas())
    plan = scores._jdf.queryExecution().optimizedPlan().toString()
    # The pairs are formed last: the first join of the plan is the one by restaurant.
    first = next(line for line in plan.splitlines() if "Join " in line)
    assert "restaurant_id" in first and "Inner" in first


def test_top_menus_never_rise_with_rank(spark):
    top = catalog.top_mf_menus(spark, data_dir("sf0.001")).toPandas().sort_values(["user_id", "rank"])
    assert len(top) and top["rank"].between(1, 10).all()
    assert (top.groupby("user_id").predict.diff().dropna() <= 0).all()


@pytest.mark.parametrize("table, job", [(jobs.MENU_MODEL_TABLE, jobs.menu_model_update),
                                        (jobs.RESTAURANT_MODEL_TABLE, jobs.restaurant_model_update)])
def test_updates_keep_rows_outside_the_batch(spark, area, tmp_path, table, job):
    store = TableStore(spark, str(tmp_path))
    # Made-up rows of users whom no batch scores.
    first = area.src.user_predict.limit(0).unionByName(
        spark.createDataFrame([(-5, -6, 0.25), (-5, -7, None)],
                              "user_id bigint, restaurant_id bigint, predict double"),
        allowMissingColumns=True)
    store.write(table, first)
    stored = job(area, store)
    kept = {r.restaurant_id: r.predict for r in stored.where("user_id = -5").collect()}
    assert kept == {-6: 0.25, -7: None}
    assert stored.count() > 2


def test_chosen_users_get_the_results_of_a_full_run(spark, area):
    chosen = area.anchors.where(F.col("user_id") % 3 == 0).select("user_id")
    some = Area(spark, data_dir("sf0.001"), chosen=chosen)
    for whole, part in ((area.user_similarity, some.user_similarity),
                        (area.cf_restaurant_scores(), some.cf_restaurant_scores())):
        want = whole.join(chosen, "user_id", "left_semi").toPandas()
        assert len(want)
        assert_frames_match(part.toPandas(), want)
