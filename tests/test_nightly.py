"""A stopped nightly run goes on with the same run id; another run starts anew."""

from __future__ import annotations

import pytest

from nearbite.plans import jobs, runs


def test_resume_and_second_night(spark, monkeypatch):
    done, stop = [], {"cf"}

    def job(name):
        def run(area, store):
            if name in stop:
                raise RuntimeError("stopped")
            done.append(name)
            store.write(name, spark.range(len(done)).toDF("row"))
        return name, run

    monkeypatch.setattr(jobs, "NIGHTLY_JOBS", (job("similarity"), job("cf")))
    spark.conf.set("spark.nearbite.store", "test-nightly")
    spark.conf.set("spark.nearbite.runId", "monday")
    try:
        with pytest.raises(RuntimeError):
            runs.nightly_refresh(spark, "unused")
        stop.clear()
        rows = {r.table_name: r.row_count for r in runs.nightly_refresh(spark, "unused").collect()}
        assert done == ["similarity", "cf"] and rows == {"similarity": 1, "cf": 2}
        spark.conf.set("spark.nearbite.runId", "tuesday")
        runs.nightly_refresh(spark, "unused")
        assert done == ["similarity", "cf"] * 2
    finally:
        spark.conf.unset("spark.nearbite.store")
        spark.conf.unset("spark.nearbite.runId")
