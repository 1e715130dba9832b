"""Hold-out split, dense ids, scoring rules and the trained models."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nearbite.operators import factorization as M
from nearbite.plans import catalog
from support import data_dir


def test_scoring_cold_start_and_clipping(spark):
    table = spark.createDataFrame(
        [("global", None, 0.6, []), ("user", 1, 0.3, [1.0]), ("item", 7, 0.2, [0.1])],
        M.MODEL_SCHEMA)
    model = M.FactorModel(0.6, table)
    pairs = spark.createDataFrame([(1, 7), (2, 7), (1, 8), (2, 8)], "u long, i long")
    got = {(r.u, r.i): r.predict for r in M.predict(pairs, model, "u", "i").collect()}
    assert got[(1, 7)] == pytest.approx(1.0)   # 0.6 + 0.3 + 0.2 + 0.1, clipped
    assert got[(2, 7)] == pytest.approx(0.8)   # unknown user
    assert got[(1, 8)] == pytest.approx(0.9)   # unknown item
    assert got[(2, 8)] == pytest.approx(0.6)   # both unknown


def test_split_depends_on_keys_only(spark):
    df = spark.range(20000).selectExpr("id as user_id", "id % 7 as restaurant_id",
                                       "id % 13 as menu_id", "0.5 as rating")
    a = M.holdout_split(df, ["user_id", "restaurant_id", "menu_id"], 5)
    b = M.holdout_split(df.repartition(7).orderBy(F.rand(3)),
                        ["user_id", "restaurant_id", "menu_id"], 5)
    held_a = {r.user_id for r in a.where("held_out").collect()}
    held_b = {r.user_id for r in b.where("held_out").collect()}
    assert held_a == held_b
    assert abs(len(held_a) / 20000 - 0.25) < 0.01


def test_numbers_depend_on_ids_only(spark):
    ids = spark.range(0, 5000, 1, 6).selectExpr("id * 1000003 + 4000000000 as big")
    numbers = M.numbered(ids, "big")
    before = {r.big: r.idx for r in numbers.collect()}
    assert sorted(before.values()) == list(range(5000))
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    try:
        assert {r.big: r.idx for r in numbers.collect()} == before
        assert {r.big: r.idx for r in M.numbered(ids.repartition(5), "big").collect()} == before
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


@pytest.fixture(scope="module")
def area(spark):
    return catalog.Area(spark, data_dir("sf0.01"))


def test_menu_model_beats_the_mean(spark, area):
    [row] = catalog.M.holdout_rmse(area.menu_split.where("held_out"), area.menu_model,
                                   "user_id", "menu_id").collect()
    total = area.menu_ratings.count()
    assert abs(row.n_test / total - 0.25) < 0.01
    assert row.rmse < row.baseline_rmse


def test_restaurant_model_beats_the_mean(spark, area):
    [row] = catalog.M.holdout_rmse(area.restaurant_split.where("held_out"),
                                   area.restaurant_model, "user_id",
                                   "restaurant_id").collect()
    assert row.rmse < row.baseline_rmse


def test_model_table_laws(spark, area):
    table = area.menu_model.table
    train = area.menu_split.where(~F.col("held_out"))
    kinds = {r.kind: r.n for r in table.groupBy("kind").agg(F.count("*").alias("n")).collect()}
    assert kinds["global"] == 1
    assert kinds["user"] == train.select("user_id").distinct().count()
    assert kinds["item"] == train.select("menu_id").distinct().count()
    lengths = {r.n for r in table.where("kind != 'global'")
               .select(F.size("factors").alias("n")).distinct().collect()}
    assert len(lengths) == 1 and lengths.pop() >= 1


def test_menu_scores_cover_candidates(spark, area):
    scores = area.mf_menu_scores
    cand = area.menu_candidates
    assert scores.count() == cand.count()
    assert scores.join(cand, ["user_id", "restaurant_id", "menu_id"], "left_anti").count() == 0
    bad = scores.where(F.col("predict").isNull() | F.isnan("predict")
                       | (F.col("predict") < 0) | (F.col("predict") > 1)).count()
    assert bad == 0
    spread = (scores.groupBy("user_id", "menu_id")
              .agg((F.max("predict") - F.min("predict")).alias("d"))
              .agg(F.max("d")).first()[0])
    assert spread == pytest.approx(0.0, abs=1e-12)
