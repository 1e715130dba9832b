"""Published lists equal a plain ranking; the number of factors is chosen on unseen ratings."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from nearbite.operators import factorization as M
from nearbite.plans import catalog, runs
from nearbite.sources.tables import Sources
from support import copied, data_dir
from tables import write_folder


def _tidy(name):
    return re.sub(r"[\x09-\x0D\x20]+", " ", name or "").strip(" ") or None


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_lists_equal_a_plain_ranking(spark, tmp_path, name):
    folder = data_dir(name)
    src = Sources(spark, folder)
    places = {r.restaurant_id: _tidy(r.name) for r in src.restaurants.collect()}
    menus = {(r.restaurant_id, r.menu_id): (_tidy(r.name), r.price) for r in src.menus.collect()}
    users, scores, dishes = {r.user_id for r in src.users.collect()}, {}, {}
    for r in catalog.cf_restaurant_scores(spark, folder).collect():
        scores.setdefault(r.user_id, []).append((-round(r.predict, 6), r.restaurant_id))
    for r in catalog.cf_menu_scores(spark, folder).collect():
        if (r.restaurant_id, r.menu_id) in menus:
            dishes.setdefault((r.user_id, r.restaurant_id), []).append((-round(r.predict, 6), r.menu_id))
    want = set()
    for user, found in scores.items():
        for rank, (score, place) in enumerate(sorted(found)[:10], 1):
            menu = min(dishes.get((user, place), [(0, None)]))[1]
            want.add((user, rank, "personal", place, places[place], -score, menu, *menus.get((place, menu), (None, None))))
    # With one more review of no rating each, every user is active and no rate changes.
    reviews = src.reviews.unionByName(src.users.select("user_id", F.lit(-1).alias("restaurant_id")),
                                      allowMissingColumns=True)
    active = copied(folder, str(tmp_path / "active"), reviews=reviews)
    for r in catalog.nearby_popular_restaurants(spark, active).collect():
        if r.user_id not in scores:
            want.add((r.user_id, r.rank, "popular", r.restaurant_id, places[r.restaurant_id],
                      round(r.like_rate, 6), None, None, None))
    got = [tuple(round(v, 6) if isinstance(v, float) else v for v in r)
           for r in runs.publish_recommendations(spark, folder).collect()]
    assert len(got) == len(set(got)) and {r[0] for r in got} <= users
    assert set(got) == want
    assert {r[2] for r in got} == {"personal", "popular"}


def test_every_rating_is_predicted_by_models_that_never_saw_it(spark):
    # Items 0 to 9 are liked by everybody, the others by nobody: biases tell all.
    rows = [(u, i, i, float(i < 10)) for u in range(60) for i in range(20) if (u * i) % 3]
    ratings = spark.createDataFrame(rows, "user_id bigint, restaurant_id bigint, menu_id bigint, rating double")
    keys = ["user_id", "restaurant_id", "menu_id"]
    found = M.cross_validated(ratings, "user_id", "menu_id", keys, (0, 3)).orderBy("factors").collect()
    assert [r.factors for r in found] == [0, 3] and {r.n_test for r in found} == {len(rows)}
    assert sum(r.chosen for r in found) == 1
    assert min(found, key=lambda r: r.rmse).chosen and all(r.rmse < 0.6 * r.baseline_rmse for r in found)
    folds = {r.fold: r["count"] for r in ratings.groupBy(M.fold(42, keys).alias("fold")).count().collect()}
    means = {k: ratings.where(M.fold(42, keys) != k).agg(F.avg("rating")).first()[0] for k in folds}
    plain = sum((r.rating - means[r.fold]) ** 2 for r in ratings.withColumn("fold", M.fold(42, keys)).collect())
    assert found[0].baseline_rmse == pytest.approx((plain / len(rows)) ** 0.5)


def test_without_ratings_no_factors_are_chosen(spark, tmp_path):
    folder = write_folder(str(tmp_path / "none"), [(1, 37.5, 127.0)], [(7, 37.5, 127.0)], [])
    got = [tuple(r) for r in catalog.choose_menu_factors(spark, folder).collect()]
    assert got == [(0, 0, None, None, True), (10, 0, None, None, False), (100, 0, None, None, False)]
    assert runs.publish_recommendations(spark, folder).count() == 0
