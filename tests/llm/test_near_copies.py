"""Near-copy groups equal those of all pairs compared one by one."""

from __future__ import annotations

import random

import corpus_pipeline
from rows import ODD, documents, prose, words

from nearbite.llm import near_copies as N


def _groups(texts):
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return [(k, len(s), root[k], root[k] == k) for k, s in enumerate(sets)]


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK", 8)
    draw, texts = random.Random(1), list(ODD)
    for k in range(5):
        base = prose(k, 120).split()
        texts += [" ".join(base)] * 2
        for _ in range(12):
            copy = list(base)
            for _ in range(draw.randrange(5)):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    # Copies of copies: neighbours are alike, the first and the last are not.
    for k in range(2):
        chain = prose(10 + k, 120).split()
        for step in range(30):
            chain[(4 * step) % 120] = f"new{step}"
            texts.append(" ".join(chain))
    got = sorted(tuple(r) for r in N.near_copies(documents(spark, texts)).collect())
    assert got == _groups(texts)


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "a b c")],
                                 "doc_id bigint, text string")
    got = {(r.doc_id, r.component_id, r.kept) for r in N.near_copies(docs).collect()}
    assert got == {(None, None, True), (1, 1, True), (2, 1, False)}
    assert N.near_copies(docs.limit(0)).count() == 0


def test_one_row_stays_of_repeated_and_unnamed_documents(spark):
    one, other, third = prose(1, 60), prose(2, 60), prose(3, 60)
    rows = [(1, one, "a"), (1, one, "a"), (None, one, "a"), (None, other, "b"), (None, other, "b"),
            (None, other + " more", "b"), (2, third, None), (3, third, None), (4, "", "a"), (5, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    left = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert left.columns == docs.columns
    got = [tuple(r) for r in left.collect()]
    unnamed = [r for r in got if r[0] is None]
    assert len(unnamed) == 1 and unnamed[0] in rows[3:6]
    assert sorted(r[0] for r in got if r[0] is not None) == [1, 2, 4, 5]
