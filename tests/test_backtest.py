"""Lists, models and scores never see what they are judged by."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearbite.operators.likers import similar_restaurants
from nearbite.plans import backtest, catalog
from nearbite.sources.tables import Sources
from support import assert_frames_match, copied, data_dir

PAIR = ["user_id", "restaurant_id"]


@pytest.fixture(scope="module")
def month(spark):
    """Reviews before and after the first day of the latest month."""
    reviews = Sources(spark, data_dir("sf0.001")).reviews
    start = F.date_trunc("month", F.lit(reviews.agg(F.max("created_at")).first()[0]))
    return reviews.where(F.col("created_at") < start), reviews.where(F.col("created_at") >= start)


def test_hits_equal_those_of_lists_from_earlier_reviews_alone(spark, tmp_path, month):
    before, after = month
    past = copied(data_dir("sf0.001"), str(tmp_path / "past"), reviews=before)
    liked = after.where("like_dislike = 1 and user_id is not null").select(*PAIR).distinct().toPandas()
    hits = lambda df: len(liked.merge(df.select(*PAIR).distinct().toPandas(), on=PAIR))
    [row] = backtest.recommendation_backtest(spark, data_dir("sf0.001")).collect()
    assert row.liked == len(liked) > 0
    assert row.liked_near == hits(catalog.restaurants_within_3000m(spark, data_dir("sf0.001")))
    assert row.popular_hits == hits(catalog.nearby_popular_restaurants(spark, past)) > 0
    scores = catalog.cf_restaurant_scores(spark, past).toPandas()
    scores["predict"] = scores.predict.round(6)
    best = scores.sort_values(["predict", "restaurant_id"], ascending=[False, True]).groupby("user_id").head(10)
    assert row.cf_hits == len(liked.merge(best, on=PAIR))
    assert row.menu_model_hits <= row.liked_near and row.restaurant_model_hits <= row.liked


def test_later_reviews_do_not_change_the_lists(spark, tmp_path, month):
    """With dislikes in place of all later likes, the lists before them stay the same."""
    before, after = month
    other = copied(data_dir("sf0.001"), str(tmp_path / "other"),
                   reviews=before.unionByName(after.withColumn("like_dislike", F.lit(0))))
    [row] = backtest.recommendation_backtest(spark, other).collect()
    assert tuple(row) == (0,) * 6
    start = catalog.start_of_latest(Sources(spark, other).reviews, "month")
    lists = [backtest.lists_of(catalog.Area(spark, folder, reviews=Sources(spark, folder).reviews
                                            .where(F.col("created_at") < start)))
             for folder in (other, data_dir("sf0.001"))]
    for name in backtest.LISTS[:2]:
        assert_frames_match(lists[0][name].toPandas(), lists[1][name].toPandas())


def test_first_month_has_no_lists(spark, tmp_path):
    reviews = Sources(spark, data_dir("sf0.001")).reviews.withColumn(
        "created_at", F.lit("2025-05-05 10:00:00").cast("timestamp"))
    folder = copied(data_dir("sf0.001"), str(tmp_path / "month"), reviews=reviews)
    [row] = backtest.recommendation_backtest(spark, folder).collect()
    assert row.liked >= row.liked_near > 0 and tuple(row)[2:] == (0,) * 4


def test_held_out_restaurants_get_scores_from_other_ratings(spark, tmp_path):
    """The errors equal those of scores from a copy without the held-out ratings."""
    source = data_dir("sf0.001")
    split = catalog.Area(spark, source).restaurant_split
    held = split.where("held_out").select(*PAIR, "rating")
    # The reviews stay without their rating, so that neighbourhoods are the same.
    blank = (Sources(spark, source).reviews.join(held.select(*PAIR, F.lit(True).alias("h")), PAIR, "left")
             .withColumn("like_dislike", F.when(F.col("h").isNull(), F.col("like_dislike"))).drop("h"))
    scores = catalog.cf_restaurant_scores(spark, copied(source, str(tmp_path / "train"), reviews=blank)).toPandas()
    rows = held.toPandas()
    scored = rows.merge(scores, on=PAIR)
    [row] = catalog.restaurant_cf_holdout_rmse(spark, source).collect()
    assert (row.n_test, row.n_scored) == (len(rows), len(scored)) and len(scored)
    assert row.rmse == pytest.approx(np.sqrt(((scored.rating - scored.predict) ** 2).mean()))
    mean = split.where("not held_out").agg(F.avg("rating")).first()[0]
    assert row.baseline_rmse == pytest.approx(np.sqrt(((scored.rating - mean) ** 2).mean()))
    assert 0 <= row.model_rmse <= 1
    assert row.n_test == catalog.restaurant_holdout_rmse(spark, source).first().n_test


def test_blocks_of_likes_do_not_change_similar_restaurants(spark):
    reviews = Sources(spark, data_dir("sf0.001")).reviews
    assert_frames_match(similar_restaurants(reviews, block=2).toPandas(), similar_restaurants(reviews).toPandas())
    assert similar_restaurants(reviews.limit(0)).count() == 0
