"""Sketch-based estimates stay within their stated error of the exact values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearbite.functions.geo import EARTH_RADIUS_M
from nearbite.operators import sketches
from nearbite.plans import catalog, runs
from support import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def _within(estimate, exact, rel, small):
    if exact >= 100:
        return abs(estimate - exact) <= rel * exact
    return abs(estimate - exact) <= small


def test_local_rater_estimates(spark, folder):
    est = {r.user_id: r.raters_estimate
           for r in runs.approx_local_rater_counts(spark, folder).collect()}
    exact = {r.user_id: r.local_raters
             for r in catalog.neighbourhood_sizes(spark, folder).collect()
             if r.near_restaurants > 0}
    assert est.keys() == exact.keys()
    assert all(_within(est[u], exact[u], 0.05, 5) for u in exact)


def test_restaurant_reviewer_estimates(spark, folder):
    est = {r.restaurant_id: r.reviewers_estimate
           for r in runs.approx_restaurant_reviewers(spark, folder).collect()}
    exact = {r.restaurant_id: r.reviewers
             for r in catalog.restaurant_rating_stats(spark, folder).collect()}
    assert est.keys() == exact.keys()
    assert all(_within(est[k], exact[k], 0.05, 5) for k in exact)


def test_near_pair_estimate(spark, folder):
    [row] = runs.approx_near_pair_count(spark, folder).collect()
    pairs = catalog.restaurants_within_3000m(spark, folder)
    assert row.pairs_estimate == pytest.approx(pairs.count(), rel=0.02)
    assert row.users_estimate == pytest.approx(
        pairs.select("user_id").distinct().count(), rel=0.02)


def test_near_pairs_of_a_crowded_town(spark):
    """Many users and restaurants per cell, and rows without a position."""
    rng = np.random.default_rng(5)
    users, places = (np.array([60.0, 10.0]) + rng.random((n, 2)) * [0.01, 0.04] for n in (8000, 1500))
    odd = [[None, 10.0], [float("nan"), 10.0], [60.0, None]]
    frames = [spark.createDataFrame(p.tolist() + odd, "lat double, lng double") for p in (users, places)]
    [row] = sketches.near_pair_estimate(*frames, radius_m=1000.0).collect()
    (a, b), (c, d) = np.radians(users).T[:, :, None], np.radians(places).T[:, None]
    h = np.sin((a - c) / 2) ** 2 + np.cos(a) * np.cos(c) * np.sin((b - d) / 2) ** 2
    near = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(h)) < 1000
    assert row.pairs_estimate == pytest.approx(near.sum(), rel=0.01)
    assert row.users_estimate == pytest.approx(near.any(axis=1).sum(), rel=0.01)
    # The town has 20 x 80 cells, whatever its number of users.
    assert sketches.cell_centres(frames[0], "home").count() <= 1600
    [none] = sketches.near_pair_estimate(frames[0].limit(0), frames[1]).collect()
    assert tuple(none) == (0.0, 0.0)


def test_score_deciles(spark, folder):
    scores = [r.predict for r in catalog.cf_restaurant_scores(spark, folder).collect()]
    n = len(scores)
    rows = runs.approx_cf_score_deciles(spark, folder).orderBy("q").collect()
    assert [r.q for r in rows] == pytest.approx([0.1 * k for k in range(1, 10)])
    values = [r.value for r in rows]
    assert values == sorted(values)
    for r in rows:
        below = sum(s < r.value for s in scores) / n
        at_or_below = sum(s <= r.value for s in scores) / n
        assert below <= r.q + 0.01 and at_or_below >= r.q - 0.01


def test_approx_top_similar_recall(spark, folder):
    exact = {(r.user_id, r.target_user_id)
             for r in catalog.top_similar_users(spark, folder).collect()}
    approx = runs.approx_top_similar_users(spark, folder)
    got = {(r.user_id, r.target_user_id) for r in approx.collect()}
    assert len(got & exact) >= 0.9 * len(exact)
    assert approx.where(F.col("user_id") == F.col("target_user_id")).count() == 0
