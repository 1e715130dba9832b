"""A hand-checked neighbourhood: asymmetry, repeats, NULLs and the radius edge."""

from __future__ import annotations

import pytest

from nearbite.plans import catalog
from tables import write_folder

USERS = [(1, 37.56, 126.98), (2, 37.56, 126.98), (3, 37.58, 126.98),
         (4, 37.56, 126.98), (5, 37.56, 126.98), (6, 35.00, 129.00)]
RESTAURANTS = [(10, 37.56, 126.98), (20, 37.57, 126.98), (30, 37.60, 126.98),
               (40, 37.58696, 126.98)]
REVIEWS = [(1, 10, 101, 1), (1, 10, 102, 0), (1, 20, 201, 1), (1, 20, 201, 0),
           (2, 10, 101, 1), (2, 10, 102, 0), (2, 20, 201, 1), (2, 20, 202, 1),
           (2, 20, 202, None), (3, 10, 101, 0), (3, 10, 102, 1), (3, 30, 301, 1),
           (4, 10, 101, 1), (4, 20, 201, 1), (6, 20, -1, 1), (6, 40, 401, 1),
           (None, 10, 101, 0)]

EXPECTED_SIMILARITY = {
    (1, 1): 100.0, (1, 2): 81.649658, (1, 3): -100.0,
    (2, 1): 81.649658, (2, 2): 100.0, (2, 3): -81.649658,
    (3, 1): -86.60254, (3, 2): -58.925565, (3, 3): 100.0,
}
EXPECTED_CF = {(1, 10): 0.5, (1, 20): 0.862372, (2, 10): 0.5, (2, 20): 0.887628,
               (3, 10): 0.5, (3, 30): 1.0}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_folder(str(tmp_path_factory.mktemp("golden")), USERS, RESTAURANTS,
                        REVIEWS)


def test_similarity(spark, folder):
    rows = catalog.user_similarity(spark, folder).collect()
    got = {(r.user_id, r.target_user_id): r.similarity for r in rows}
    assert got.keys() == EXPECTED_SIMILARITY.keys()
    for key, value in EXPECTED_SIMILARITY.items():
        assert got[key] == pytest.approx(value, abs=1e-6)


def test_cf_scores(spark, folder):
    rows = catalog.cf_restaurant_scores(spark, folder).collect()
    got = {(r.user_id, r.restaurant_id): r.predict for r in rows}
    assert got.keys() == EXPECTED_CF.keys()
    for key, value in EXPECTED_CF.items():
        assert got[key] == pytest.approx(value, abs=1e-6)


def test_radius_edge(spark, folder):
    metres = {(r.user_id, r.restaurant_id)
              for r in catalog.restaurants_within_3000m(spark, folder).collect()}
    km = {(r.user_id, r.restaurant_id): r.distance_km
          for r in catalog.restaurants_within_3km(spark, folder).collect()}
    # Restaurant 40 is 3,001.2 m from user 1 by metres but 2.9978 km by cosines.
    assert (1, 40) not in metres
    assert km[(1, 40)] == pytest.approx(2.9978, abs=1e-3)
    assert km[(1, 10)] == pytest.approx(0.0, abs=1e-4)
    assert not any(u == 6 for u, _ in metres)
