"""Nearby ratings are worked on in small groups, with the same results however they are cut."""

from __future__ import annotations

import itertools

import pytest

from nearbite.operators import cf, neighbourhoods as N
from nearbite.plans import catalog
from tables import write_folder

PEOPLE, PLACES = 60, 5


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    # Everyone lives at one point and rates two menus of each place, one way or the other.
    users = [(u, 37.5, 127.0) for u in range(PEOPLE)]
    restaurants = [(100 + r, 37.5 + 0.001 * r, 127.0) for r in range(PLACES)]
    reviews = [(u, 100 + r, 10 * r + m, (u * (r + 2) + m) % 3 % 2)
               for u, r, m in itertools.product(range(PEOPLE), range(PLACES), range(2))]
    return write_folder(str(tmp_path_factory.mktemp("crowd")), users, restaurants, reviews)


def shuffled_rows(plan) -> int:
    """Rows written to shuffles by an executed plan."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_rows(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    children = plan.children()
    return own + sum(shuffled_rows(children.apply(k)) for k in range(children.size()))


@pytest.mark.parametrize("query", ["user_similarity", "centered_local_ratings"])
def test_pairs_of_anchors_and_ratings_are_not_shuffled(spark, folder, query):
    result = getattr(catalog, query)(spark, folder)
    assert result.collect()
    # There are 60 anchors x 60 raters x 5 restaurants.
    assert shuffled_rows(result._jdf.queryExecution().executedPlan()) < PEOPLE * PEOPLE * PLACES / 2


@pytest.mark.parametrize("scores", [cf.cf_menu_scores, cf.weighted_neighbour_ratings])
def test_similarities_that_weigh_ratings_are_not_shuffled(spark, folder, scores):
    area = catalog.Area(spark, folder)
    near, ratings, edges = area.near_m, area.menu_ratings, area.user_similarity

    def found(*weights):
        result = scores(near, ratings, *weights)
        rows = sorted(tuple(round(v, 6) for v in row) for row in result.collect())
        return rows, shuffled_rows(result._jdf.queryExecution().executedPlan())

    (own, fewer), (given, more) = found(), found(edges)
    assert own and own == given
    assert fewer <= more - edges.where("similarity > 0").count()


def test_reviews_are_read_once_for_all_anchors(spark, folder):
    result = catalog.local_reviews(spark, folder)
    assert result.count() == PEOPLE * PEOPLE * PLACES * 2
    assert "ShuffledHashJoin" in result._jdf.queryExecution().toString()


def test_small_groups_give_the_same_results(spark, folder, monkeypatch):
    def results():
        area = catalog.Area(spark, folder)
        near, ratings = area.near_m, area.menu_ratings
        frames = (area.user_similarity, N.centered_local_ratings(near, ratings), N.local_counts(near, ratings),
                  cf.weighted_neighbour_ratings(near, ratings, area.user_similarity), area.cf_menu_scores())
        return [sorted(tuple(round(v, 6) for v in row) for row in frame.collect()) for frame in frames]

    whole = results()
    monkeypatch.setattr(N, "GROUP_ANCHORS", 25)
    monkeypatch.setattr(N, "GROUP_RATINGS", 150)
    assert results() == whole
    assert len(whole[1]) == PEOPLE * PEOPLE * PLACES * 2
