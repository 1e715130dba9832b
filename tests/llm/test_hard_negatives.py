"""Mined negatives equal a comparison of every anchor with every row."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearbite.llm.box_tree import EVERY_SCORE, BoxTree
from nearbite.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<double>, tree string"


def _expected(rows, every):
    usable = {}
    for i, label, vector, _ in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            usable[i] = min(usable.get(i, row), row)
    out = []
    for anchor, (label, query) in usable.items():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(query, v)), i, own == label)
                        for i, (own, v) in usable.items() if i != anchor and len(v) == len(query))
        for positive, p, _ in [s for s in scores if s[2]][:5]:
            near = [(-s, i) for s, i, same in scores if not same and -50 * positive <= -100 * s <= -95 * positive]
            out += [(anchor, p, k + 1, i, -positive, s) for k, (s, i) in enumerate(near[:3])]
    return sorted(out)


@pytest.mark.parametrize("tree_rows", [40, 4096])
def test_equal_to_a_full_comparison(spark, tree_rows):
    draw = random.Random(5)
    centres = [[draw.gauss(0, .3) for _ in range(6)] for _ in range(5)]
    # Few different values, so that many scores are equal.
    rows = [(k * 3, draw.randrange(3), [round(c + draw.gauss(0, .1), 1) for c in draw.choice(centres)], "x")
            for k in range(300)]
    rows += [rows[5], rows[7], (rows[10][0], 0, [0.1] * 6, "x"), (None, 1, [0.1] * 6, "x"), (2000, None, [0.1] * 6, "x"),
             (2005, 1, None, "x"), (2010, 1, [None] * 6, "x"), (2015, 1, [math.nan] * 6, "x"), (2020, 1, [0.0] * 6, "x"),
             (2025, 1, [0.5, 0.5], "x"), (2030, 1, [0.5, 0.5], "x"), (2031, 2, [0.4, 0.5], "x"), (2035, 1, [], "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives(df, F.col("vec_id") % 5 == 0, tree_rows=tree_rows)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 5)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert hard_negatives(df.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_boxes_bound_their_rows():
    rng = np.random.default_rng(1)
    vectors, labels = rng.integers(-99, 99, (500, 4)), rng.integers(0, 3, 500)
    tree = BoxTree(np.arange(500), labels, vectors, leaf=7, fan=3)
    assert sorted(tree.ids) == list(range(500))
    query = rng.integers(-99, 99, 4)
    least, most = (b[0] for b in tree.intervals(query[None, :]))
    for node in range(tree.leaves):
        scores = tree.vectors[tree.first[node]:tree.last[node]] @ query
        assert least[node] <= scores.min() and scores.max() <= most[node] and len(scores) <= 7
    for windows in ([EVERY_SCORE], [(-50, 300), (1000, 2000)]):
        found = tree.search(query, (least, most), 3, 1, False, windows, 4)
        plain = sorted((-int(s), i) for i, s in enumerate(vectors @ query) if labels[i] != 1 and i != 3)
        assert found == [[r for r in plain if low <= -r[0] <= high][:4] for low, high in windows]
