"""The CF hold-out error equals scoring a copy of the tables without those ratings."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearbite.plans import catalog
from support import TABLES, data_dir


def _tables_without_held_out(spark, source, target):
    """Copy the tables, blanking the rating of every held-out review.

    The reviews stay (with a NULL rating), so the same users stay active
    and keep their neighbourhoods; only the held-out ratings disappear.
    """
    os.makedirs(target)
    for t in TABLES:
        if t != "reviews" and os.path.exists(os.path.join(source, f"{t}.parquet")):
            shutil.copy(os.path.join(source, f"{t}.parquet"), target)
    held = (catalog.rating_holdout_split(spark, source).where("held_out")
            .select("user_id", "restaurant_id", "menu_id", F.lit(True).alias("h")))
    reviews = spark.read.parquet(os.path.join(source, "reviews.parquet"))
    keyed = reviews.withColumn("_menu", F.coalesce("menu_id", F.lit(-1).cast("bigint")))
    blanked = (keyed.join(held.withColumnRenamed("menu_id", "_menu"),
                          ["user_id", "restaurant_id", "_menu"], "left")
               .withColumn("like_dislike",
                           F.when(F.col("h"), F.lit(None)).otherwise(F.col("like_dislike"))
                           .cast(reviews.schema["like_dislike"].dataType))
               .select(*reviews.columns))
    blanked.coalesce(1).write.parquet(os.path.join(target, "reviews.parquet"))
    return held


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cf_holdout_matches_scores_without_held_out(spark, tmp_path, folder):
    source = data_dir(folder)
    target = str(tmp_path / "train")
    _tables_without_held_out(spark, source, target)
    split = catalog.rating_holdout_split(spark, source).toPandas()
    train, held = split[~split.held_out], split[split.held_out]
    scores = catalog.cf_menu_scores(spark, target).toPandas()
    keys = ["user_id", "restaurant_id", "menu_id"]
    joined = held.merge(scores, on=keys, how="left")
    scored = joined.dropna(subset=["predict"])
    mu = train.rating.mean()

    [row] = catalog.cf_holdout_rmse(spark, source).collect()
    assert row.n_held_out == len(held)
    assert row.n_scored == len(scored)
    assert 0 < row.n_scored <= row.n_held_out
    assert row.rmse == pytest.approx(
        np.sqrt(((scored.rating - scored.predict) ** 2).mean()), abs=1e-9)
    assert row.baseline_rmse == pytest.approx(
        np.sqrt(((scored.rating - mu) ** 2).mean()), abs=1e-9)
