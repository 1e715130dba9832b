"""The tiled wide rating matrix and its unpivot, against brute force."""

from __future__ import annotations

import pandas as pd

from nearbite.operators import reshape
from nearbite.plans import catalog
from support import assert_frames_match, data_dir

ITEM = ["restaurant_id", "menu_id"]

# (user_id, restaurant_id, menu_id, rating): repeats to average, a negative
# id, ids far apart, a NULL user and a NULL rating.
ROWS = [
    (1, 10, 100, 1.0), (1, 10, 100, 0.0), (2, 10, 100, 1.0), (5, 10, 100, 0.0),
    (-3, 10, 100, 1.0), (9_000_000_000_001, 10, 100, 1.0), (2, 11, 110, 0.0),
    (None, 11, 110, 1.0), (7, 11, 110, None),
]
SCHEMA = "user_id long, restaurant_id long, menu_id long, rating double"


def brute_means(rows):
    df = pd.DataFrame(rows, columns=["user_id", "restaurant_id", "menu_id", "rating"])
    df = df.dropna(subset=["user_id"])
    df["user_id"] = df["user_id"].astype("int64")
    means = df.groupby(["restaurant_id", "menu_id", "user_id"], as_index=False)["rating"].mean()
    return means.dropna(subset=["rating"])


def test_cells_sit_at_their_users(spark):
    width = 4
    df = spark.createDataFrame(ROWS, SCHEMA)
    wide = reshape.rating_matrix(df, ITEM, width=width).toPandas()
    assert list(wide.columns) == ITEM + ["user_block"] + reshape.slot_columns(width)
    want = brute_means(ROWS)
    for row in want.itertuples():
        block, slot = divmod(row.user_id, width)
        hit = wide[(wide.restaurant_id == row.restaurant_id)
                   & (wide.menu_id == row.menu_id) & (wide.user_block == block)]
        assert len(hit) == 1
        assert hit.iloc[0][f"u{slot}"] == row.rating


def test_only_rated_cells_are_grouped(spark):
    rows = spark.createDataFrame([(1, 1, 1, 1.0)], "user_id bigint, restaurant_id bigint, menu_id bigint, rating double")
    # A pivot keeps a value for every cell of a tile while it groups, rated or not.
    assert "pivot" not in reshape.rating_matrix(rows, ITEM)._jdf.queryExecution().toString().lower()


def test_round_trip_drops_empty_cells(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    wide = reshape.rating_matrix(df, ITEM, width=4)
    got = reshape.unpivot_rating_matrix(wide, ITEM, width=4).toPandas()
    want = brute_means(ROWS)[ITEM + ["user_id", "rating"]]
    assert_frames_match(got, want.reset_index(drop=True))


def test_keep_empty_returns_known_users_of_stored_tiles(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    wide = reshape.rating_matrix(df, ITEM, width=4)
    users = spark.createDataFrame([(u,) for u in (1, 2, 3, 5, 7)], "user_id long")
    got = reshape.unpivot_rating_matrix(wide, ITEM, keep_empty=True, users=users,
                                        width=4).toPandas()
    cells = {(r.restaurant_id, r.user_id): r.rating for r in got.itertuples()}
    # Item (10, 100) has tiles for blocks 0 and 1 (users 1, 2 and 5), so the
    # known users 3 and 7 show as empty cells; item (11, 110) has only the
    # block-0 tile, and user 7 rated it without a value.
    assert cells[(10, 1)] == 0.5 and cells[(10, 2)] == 1.0 and cells[(10, 5)] == 0.0
    assert pd.isna(cells[(10, 3)]) and pd.isna(cells[(10, 7)])
    assert cells[(11, 2)] == 0.0 and pd.isna(cells[(11, 1)]) and pd.isna(cells[(11, 3)])
    assert (11, 5) not in cells and len(got) == 8


def test_query_round_trip_on_odd_tables(spark):
    path = data_dir("odd")
    got = catalog.unpivot_rating_matrix(spark, path).toPandas()
    want = catalog.menu_ratings(spark, path).select(
        "restaurant_id", "menu_id", "user_id", "rating").toPandas()
    assert_frames_match(got, want)
