"""The sparse similarity equals the dense mean-filled Pearson correlation."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from nearbite.plans import catalog
from tables import write_folder


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = np.random.default_rng(11)
    # Everyone lives at one point, so every anchor sees every restaurant.
    users = [(u, 37.5, 127.0) for u in range(1, 16)]
    restaurants = [(100 + r, 37.5 + 0.001 * r, 127.0) for r in range(4)]
    reviews = []
    for u in range(1, 16):
        for _ in range(int(rng.integers(1, 9))):
            r = 100 + int(rng.integers(0, 4))
            m = r * 10 + int(rng.integers(0, 3))
            reviews.append((u, r, m, int(rng.integers(0, 2))))
    reviews.append((3, 100, None, 1))   # NULL menu reads as -1
    reviews.append((4, 101, -1, 0))
    path = write_folder(str(tmp_path_factory.mktemp("dense")), users, restaurants,
                        reviews)
    return path, pd.DataFrame(reviews, columns=["user_id", "restaurant_id",
                                                "menu_id", "like"])


def _dense(reviews: pd.DataFrame) -> dict:
    r = reviews.copy()
    r["menu_id"] = r["menu_id"].fillna(-1).astype(int)
    means = r.groupby(["user_id", "restaurant_id", "menu_id"])["like"].mean()
    matrix = means.unstack(["restaurant_id", "menu_id"]).T   # item x user
    varied = matrix.columns[matrix.nunique() > 1]
    filled = matrix[varied].fillna(matrix[varied].mean())
    corr = np.corrcoef(filled.to_numpy().T)
    ids = list(varied)
    return {(a, v): round(100 * corr[i, j], 6) for i, a in enumerate(ids)
            for j, v in enumerate(ids)}


def test_sparse_equals_dense(spark, folder):
    path, reviews = folder
    want = _dense(reviews)
    got = {(r.user_id, r.target_user_id): r.similarity
           for r in catalog.user_similarity(spark, path).collect()}
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert got[key] == pytest.approx(value, abs=2e-6)
