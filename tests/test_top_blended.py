"""Top blended restaurants equal a brute-force ranking of the blended scores."""

from __future__ import annotations

import numpy as np

from nearbite.plans import catalog
from support import data_dir


def test_top_blended_matches_brute_force(spark):
    folder = data_dir("sf0.001")
    scores = catalog.blended_restaurant_scores(spark, folder).toPandas()
    got = catalog.top_blended_restaurants(spark, folder).toPandas()
    scores["key"] = -np.round(scores.predict, 9)
    want = (scores.sort_values(["user_id", "key", "restaurant_id"])
            .groupby("user_id").head(10))
    want["rank"] = want.groupby("user_id").cumcount() + 1
    got = got.sort_values(["user_id", "rank"]).reset_index(drop=True)
    want = want.sort_values(["user_id", "rank"]).reset_index(drop=True)
    assert list(got.columns) == ["user_id", "rank", "restaurant_id", "predict"]
    assert len(got) == len(want)
    assert (got.user_id.to_numpy() == want.user_id.to_numpy()).all()
    assert (got.restaurant_id.to_numpy() == want.restaurant_id.to_numpy()).all()
    assert np.allclose(got.predict.to_numpy(), want.predict.to_numpy(), atol=1e-12)
