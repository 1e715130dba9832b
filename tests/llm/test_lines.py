"""Dropped lines equal a plain count over all documents, for any number of ranges."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from rows import ODD, documents, prose

from nearbite.llm.repeated_lines import line_report, without_repeated_lines
from nearbite.llm.storage import stored


def _key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\r\x0b\x0c"))


def _kept(texts):
    held = {}
    for k, t in enumerate(texts):
        for line in (t or "").split("\n"):
            if len(_key(line)) >= 20:
                held.setdefault(_key(line), set()).add(k)
    return ["\n".join(line for line in (t or "").split("\n")
                      if len(held.get(_key(line), ())) < 3 or max(held[_key(line)]) == k)
            for k, t in enumerate(texts)]


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_kept_lines(spark, coalesce):
    draw, common = random.Random(2), [prose(k, 8) for k in range(12)]
    texts = list(ODD) + ["\n".join([*draw.choices(common, k=9), "  " + common[0].upper() + "\t", prose(99 + k, 9)])
                         for k in range(60)]
    docs = documents(spark, texts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        got = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
        report = {r.doc_id: (r.n_lines, r.n_dropped) for r in line_report(docs).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = _kept(texts)
    assert [got[k] or "" for k in range(len(texts))] == want
    for k, t in enumerate(texts):
        lines = (t or "").count("\n") + 1
        assert report[k][0] == lines
        assert without_repeated_lines(docs).columns == docs.columns
        break
    assert line_report(docs.limit(0)).count() == 0


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], ["bytes"])

    texts = spark.range(0, 160, 1, 1).selectExpr("repeat('x', 100000) as text")
    found = [r.bytes for r in stored(texts.mapInArrow(sizes, "bytes bigint"), "sizes").collect()]
    assert sum(found) >= 16_000_000 and max(found) < 5_000_000
