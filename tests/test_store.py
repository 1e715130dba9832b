"""Upserts keep stale rows, let NULLs overwrite, and count only when fully written."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from nearbite.sources.store import TableStore, upsert, upsert_into

SCHEMA = "k long, v double, note string"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_small_case(spark):
    stored = spark.createDataFrame([(1, 0.1, "a"), (2, 0.2, "b"), (3, 0.3, "c")], SCHEMA)
    batch = spark.createDataFrame([(1, 0.9, "x"), (2, None, "y"), (4, 0.4, "z")], SCHEMA)
    merged = upsert(stored, batch, ["k"], update=["v"])
    assert _rows(merged) == [(1, 0.9, "a"), (2, None, "b"), (3, 0.3, "c"), (4, 0.4, "z")]


def test_upsert_is_idempotent_and_versioned(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    initial = spark.createDataFrame([(1, 0.1, "a"), (3, 0.3, "c")], SCHEMA)
    batch = spark.createDataFrame([(1, 0.5, "a"), (2, 0.2, "b")], SCHEMA)
    once = _rows(upsert_into(store, "t", initial, batch, ["k"]))
    twice = _rows(upsert_into(store, "t", initial, batch, ["k"]))
    assert once == twice == [(1, 0.5, "a"), (2, 0.2, "b"), (3, 0.3, "c")]
    assert len(store.runs("t")) == 3  # the given table and two changes


def test_later_batches_win(spark):
    stored = spark.createDataFrame([(1, 0.1, "a"), (2, 0.2, "b")], SCHEMA)
    first = spark.createDataFrame([(1, 0.5, "x"), (3, 0.3, "c")], SCHEMA)
    second = spark.createDataFrame([(3, None, "y"), (1, 0.7, "z")], SCHEMA)
    assert _rows(upsert(stored, [first, second], ["k"])) == [(1, 0.7, "z"), (2, 0.2, "b"), (3, None, "y")]


def test_steps_per_first_key_need_no_further_shuffle(spark):
    stored = spark.createDataFrame([(1, 1, 0.1), (1, 2, 0.2)], "k long, other long, v double")
    batch = spark.createDataFrame([(1, 2, 0.5), (2, 1, 0.3)], stored.schema)
    total = upsert(stored, batch, ["k", "other"]).groupBy("k").sum("v")
    assert total._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert _rows(total) == [(1, 0.6), (2, 0.3)]


def test_whole_table_hides_earlier_changes(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    row = lambda k, v: spark.createDataFrame([(k, v, "")], SCHEMA)
    upsert_into(store, "t", row(1, 1.0), row(2, 2.0), ["k"])
    store.write("t", row(1, 1.0))
    assert _rows(store.read("t")) == [(1, 1.0, "")]
    assert _rows(upsert_into(store, "t", row(5, 5.0), row(3, 3.0), ["k"])) == [(1, 1.0, ""), (3, 3.0, "")]


def test_unfinished_runs_do_not_count(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), "monday")
    store.start("t", spark.createDataFrame([(1, 1.0, "a")], SCHEMA))
    assert not store.finished("t")
    store.change("t", spark.createDataFrame([(2, 2.0, "b")], SCHEMA))
    assert store.finished("t") and not TableStore(spark, store.root, "tuesday").finished("t")
    changes = tmp_path / "store" / "t" / store.runs("t")[1]
    (changes / "_SUCCESS").unlink()
    assert _rows(store.read("t", ["k"])) == [(1, 1.0, "a")] and not store.finished("t")


def test_failed_write_keeps_previous_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.write("t", spark.createDataFrame([(1, 1.0, "a")], SCHEMA))
    bad = spark.createDataFrame([(2, 2.0, "b")], SCHEMA).selectExpr(
        "k", "assert_true(k < 0) as v", "note")
    with pytest.raises(Exception):
        store.write("t", bad)
    assert _rows(store.read("t")) == [(1, 1.0, "a")]
    assert len(store.runs("t")) == 1


def test_batched_files_hold_at_most_the_limit(spark, tmp_path):
    import pyarrow.parquet as pq

    store = TableStore(spark, str(tmp_path / "store"))
    df = spark.range(2500).selectExpr("id as k", "cast(id as double) as v").coalesce(1)
    store.write("t", df, max_rows_per_file=1000)
    folder = store.path("t").replace("file:", "")
    sizes = sorted(pq.ParquetFile(p).metadata.num_rows
                   for p in __import__("glob").glob(folder + "/*.parquet"))
    assert sizes == [500, 1000, 1000]


def test_simultaneous_upserts_keep_all_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    initial = spark.createDataFrame([(0, 0.0, "first")], SCHEMA)
    batches = [spark.createDataFrame([(10 * w + k, float(k), "new") for k in range(1, 6)], SCHEMA)
               for w in range(3)]
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda b: upsert_into(store, "t", initial, b, ["k"]), batches))
    assert len(_rows(store.read("t", ["k"]))) == 16
    assert len(store.runs("t")) == 4
