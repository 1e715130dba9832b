"""Review validation reasons, schema checks and the typed source load."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nearbite.operators import validation as V
from nearbite.plans import jobs
from nearbite.sources.store import TableStore
from nearbite.sources.tables import SchemaMismatch, Sources
from support import data_dir
from tables import write_folder


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    users = [(1, 37.5, 127.0), (2, 37.5, 127.0)]
    restaurants = [(10, 37.5, 127.0), (20, 37.5, 127.0)]
    menus = [(101, 10, 1000), (201, 20, 2000)]
    reviews = [
        (1, 10, 101, 1),       # clean
        (None, 10, 101, 0),    # anonymous
        (9, 10, 101, 1),       # reviewer without a user row
        (1, 10, -1, 1),        # unknown menu
        (1, 10, None, None),   # unknown menu and no rating
        (1, 10, 555, 1),       # menu not in menu_info
        (2, 10, 201, 0),       # menu of another restaurant
        (2, 10, 101, 2),       # rating out of range
        (2, 99, 101, 1),       # unknown restaurant and menu of another restaurant
    ]
    return write_folder(str(tmp_path_factory.mktemp("validation")), users,
                        restaurants, reviews, menus=menus)


def test_reasons(spark, folder):
    src = Sources(spark, folder)
    got = {(r._id, r.reason) for r in V.reason_rows(
        V.with_reasons(src.reviews, src.users, src.restaurants, src.menus)).collect()}
    assert got == {(2, "anonymous"), (3, "unknown_user"), (4, "unknown_menu"),
                   (5, "unknown_menu"), (5, "no_rating"), (6, "menu_not_found"),
                   (7, "menu_of_other_restaurant"), (8, "rating_out_of_range"),
                   (9, "unknown_restaurant"), (9, "menu_of_other_restaurant")}


def test_clean_and_quarantine_tables(spark, folder, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    reasons = jobs.validate_reviews(Sources(spark, folder), store)
    assert {r._id for r in store.read("reviews_clean").collect()} == {1}
    assert store.read("reviews_quarantine").count() == 8
    assert reasons.count() == 10


def test_a_second_removal_of_double_submits_finds_none(spark, tmp_path):
    store, reviews = TableStore(spark, str(tmp_path / "store")), Sources(spark, data_dir("sf0.001")).reviews
    removed = jobs.remove_double_submits(reviews, store).count()
    kept = store.read("reviews")
    assert removed and kept.count() + removed == reviews.count() and kept.schema == reviews.schema
    assert jobs.remove_double_submits(kept, TableStore(spark, str(tmp_path / "again"))).count() == 0


def test_source_load_counts(spark, folder, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    got = {r.table_name: r.row_count
           for r in jobs.load_sources(spark, folder, store).collect()}
    assert got == {"user_info": 2, "restaurant_info": 2, "menu_info": 2, "reviews": 9}


def test_schema_mismatch_writes_nothing(spark, folder, tmp_path):
    broken = tmp_path / "broken"
    broken.mkdir()
    for name in ("user_info", "restaurant_info", "menu_info"):
        (broken / f"{name}.parquet").write_bytes(
            open(os.path.join(folder, f"{name}.parquet"), "rb").read())
    table = pq.read_table(os.path.join(folder, "reviews.parquet")).drop(["like_dislike"])
    pq.write_table(table, broken / "reviews.parquet")
    store = TableStore(spark, str(tmp_path / "store"))
    with pytest.raises(SchemaMismatch):
        jobs.load_sources(spark, str(broken), store)
    assert not any(store.exists(n) for n in jobs.SOURCE_TABLES)


def test_unreadable_type_is_rejected(spark, folder, tmp_path):
    bad = tmp_path / "bad"
    bad.mkdir()
    table = pq.read_table(os.path.join(folder, "user_info.parquet"))
    table = table.set_column(1, "lat", pa.array([str(v) for v in table["lat"].to_pylist()]))
    pq.write_table(table, bad / "user_info.parquet")
    with pytest.raises(SchemaMismatch):
        Sources(spark, str(bad)).users
