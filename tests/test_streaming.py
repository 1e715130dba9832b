"""Stream jobs end equal to their batch queries, also across a restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from nearbite.plans import catalog
from nearbite.sources.store import TableStore
from nearbite.sources.tables import Sources
from nearbite.streaming import reviews as S
from support import assert_frames_match, data_dir


@pytest.fixture(scope="module")
def slices(tmp_path_factory):
    """sf0.001 reviews cut into six files by _id order."""
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "reviews.parquet"))
    table = table.sort_by("_id")
    root = tmp_path_factory.mktemp("feed")
    step = (table.num_rows + 5) // 6
    paths = []
    for i in range(6):
        path = root / f"part-{i:02d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _feed(tmp_path, slices, upto):
    feed = tmp_path / "incoming"
    feed.mkdir(exist_ok=True)
    for p in slices[:upto]:
        target = feed / p.name
        if not target.exists():
            target.write_bytes(p.read_bytes())
    return str(feed)


def test_menu_ratings_stream_survives_restart(spark, tmp_path, slices):
    store = TableStore(spark, str(tmp_path / "tables"))
    ckpt = str(tmp_path / "checkpoint")
    feed = _feed(tmp_path, slices, 3)
    S.menu_ratings_stream(S.review_stream(spark, feed, 1), store, ckpt)
    feed = _feed(tmp_path, slices, 6)
    got = S.menu_ratings_stream(S.review_stream(spark, feed, 1), store, ckpt)
    want = catalog.menu_ratings(spark, data_dir("sf0.001"))
    assert_frames_match(got.toPandas(), want.toPandas())


def test_merged_batches_give_the_same_ratings(spark, tmp_path, slices):
    """Six batches, merged after every second one, with a stop after three."""
    store = TableStore(spark, str(tmp_path / "tables"))
    ckpt = str(tmp_path / "checkpoint")
    for upto in (3, 6):
        feed = _feed(tmp_path, slices, upto)
        got = S.restaurant_ratings_stream(S.review_stream(spark, feed, 1), store, ckpt, merge_every=2)
    want = catalog.restaurant_ratings(spark, data_dir("sf0.001"))
    assert_frames_match(got.toPandas(), want.toPandas())
    assert store.names_under("restaurant_ratings/merged") == ["00000000", "00000001", "00000002"]
    batch = store.read("restaurant_ratings/batches/00000000/0000000000")
    assert batch.agg({"n": "sum"}).first()[0] <= pq.read_metadata(slices[0]).num_rows


def test_daily_activity_counts_late_rows(spark, tmp_path, slices):
    store = TableStore(spark, str(tmp_path / "tables"))
    ckpt = str(tmp_path / "checkpoint")
    S.restaurant_daily_activity_stream(
        S.review_stream(spark, _feed(tmp_path, slices, 2), 1), store, ckpt)
    got = S.restaurant_daily_activity_stream(
        S.review_stream(spark, _feed(tmp_path, slices, 6), 2), store, ckpt)
    reviews = Sources(spark, data_dir("sf0.001")).reviews
    want = (reviews.groupBy("restaurant_id", S.utc_day(reviews.created_at).alias("day"))
            .agg({"*": "count"}).withColumnRenamed("count(1)", "reviews"))
    assert got.count() == want.count()
    assert got.agg({"reviews": "sum"}).first()[0] == reviews.count()


def test_quarantine_stream_writes_each_review_once(spark, tmp_path, slices):
    store = TableStore(spark, str(tmp_path / "tables"))
    ckpt = str(tmp_path / "checkpoint")
    src = Sources(spark, data_dir("sf0.001"))
    args = (src.users, src.restaurants, src.menus, store, ckpt)
    S.review_quarantine_stream(S.review_stream(spark, _feed(tmp_path, slices, 4), 2), *args)
    got = S.review_quarantine_stream(S.review_stream(spark, _feed(tmp_path, slices, 6), 2),
                                     *args)
    from nearbite.operators import validation as V
    want = V.reason_rows(V.with_reasons(src.reviews, src.users, src.restaurants, src.menus))
    assert_frames_match(got.toPandas(), want.toPandas())
    clean = S.read_batches(store, "clean", src.reviews.schema).count()
    flagged = got.select("_id").distinct().count()
    assert clean + flagged == src.reviews.count()
