"""Profiling, sentinel filling and lossless type narrowing."""

from __future__ import annotations

from nearbite.operators import compact


def test_fill_sentinel(spark):
    df = spark.createDataFrame([(0,), (1,), (None,)], "x long")
    out = [r.x for r in compact.fill_sentinel(df, ["x"]).collect()]
    assert sorted(out) == [-1, 0, 1]


def test_fill_sentinel_all_null_stays_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x int")
    assert [r.x for r in compact.fill_sentinel(df, ["x"]).collect()] == [None, None]


def _narrow(spark, values, dtype):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    profile = compact.profile_columns(df, ["x"])
    [row] = compact.narrow_types(profile, {"x": dtype}).collect()
    return row.narrow_type


def test_narrow_types(spark):
    assert _narrow(spark, [0, 100], "bigint") == "tinyint"
    assert _narrow(spark, [0, 200], "bigint") == "smallint"
    assert _narrow(spark, [0.5, -0.5], "double") == "float"
    assert _narrow(spark, [-40000, 5], "bigint") == "int"
    assert _narrow(spark, [0, 2 ** 40], "bigint") == "bigint"
    assert _narrow(spark, [None, None], "int") == "int"
    assert _narrow(spark, [1.0, 2.0, None], "double") == "tinyint"


def test_opposite_fractions_are_not_integral(spark):
    df = spark.createDataFrame([(0.5,), (-0.5,), (3.0,)], "x double")
    [row] = compact.profile_columns(df, ["x"]).collect()
    assert row.integral is False
    assert (row.min_value, row.max_value, row.missing) == (-0.5, 3.0, 0)


def test_narrowing_is_lossless(spark):
    values = [-128, 127, 0, None, 55]
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    profile = compact.profile_columns(df, ["x"])
    [choice] = compact.narrow_types(profile, {"x": "bigint"}).collect()
    narrowed = compact.apply_narrow_types(df, {"x": choice.narrow_type})
    assert narrowed.schema["x"].dataType.simpleString() == "tinyint"
    assert sorted(r.x for r in narrowed.collect() if r.x is not None) == [-128, 0, 55, 127]
