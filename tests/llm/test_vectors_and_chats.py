"""Vector links equal all cosines; formatted conversations read back exactly."""

from __future__ import annotations

import random

import numpy as np
import pytest

from nearbite.llm import vectors
from nearbite.llm.conversations import format_conversations, read_back


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 16)
    draw = np.random.default_rng(4)
    base = draw.normal(0, 1, (8, 32))
    data = np.concatenate([base[k] + draw.normal(0, 0.08, (25, 32)) for k in range(8)] + [base[:1]] * 5)
    odd = [None, [0.0] * 32, [float("nan")] * 32, [1.0, None], [1.0, 2.0]]
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(data)]
                                 + [(len(data) + k, v) for k, v in enumerate(odd)],
                                 "vec_id bigint, embedding array<double>")
    got = {r.vec_id: r for r in vectors.near_vectors(rows).collect()}
    unit = vectors.unit(data)
    near = unit @ unit.T >= 0.95
    assert [got[k].n_links for k in range(len(data))] == (near.sum(axis=1) - 1).tolist()
    assert all(got[len(data) + k].n_links == 0 and got[len(data) + k].kept for k in range(len(odd)))
    root = np.arange(len(data))
    for _ in data:
        root = np.array([root[np.flatnonzero(row)].min() for row in near])
    assert [got[k].component_id for k in range(len(data))] == root.tolist()
    assert [got[k].kept for k in range(len(data))] == (root == np.arange(len(data))).tolist()


def test_pairs_at_the_threshold_share_a_cell():
    draw = np.random.default_rng(6)
    one, other = vectors.unit(draw.normal(0, 1, (20_000, 32))), draw.normal(0, 1, (20_000, 32))
    other = vectors.unit(other - (one * other).sum(axis=1, keepdims=True) * one)
    other = 0.95 * one + np.sqrt(1 - 0.95 ** 2) * other
    places = [vectors.cells(v, vectors.TABLES, vectors.PROJECTIONS, vectors.STEP) for v in (one, other)]
    assert np.mean(~(places[0] == places[1]).any(axis=1)) < 0.001


@pytest.mark.parametrize("segment", [60, 100_000])
def test_conversations_read_back(spark, segment):
    draw = random.Random(3)
    # Made-up turns, some of which imitate the template's own marks.
    texts = ["hello", "</turn>", "\\</turn> \\", "<turn>user\nx\n</turn>\n", "", None, "é  \n", "<|endoftext|>"]
    chats = {k: [(t, draw.choice(["user", "assistant", "a\\n\nb", None]), draw.choice(texts))
                 for t in range(draw.randrange(1, 6))] for k in range(80)}
    chats |= {100 + k: chats[0] for k in range(20)}
    rows = spark.createDataFrame([(c, *t, 1) for c, turns in chats.items() for t in turns],
                                 "conv_id bigint, turn bigint, role string, text string, tokens int")
    formatted = format_conversations(rows, segment=segment)
    back = {r.conv_id: r for r in read_back(formatted).collect()}
    assert back.keys() == chats.keys()
    for c, turns in chats.items():
        plain = [(role or "", text or "") for _, role, text in turns]
        assert [tuple(t) for t in back[c].turns] == plain
        assert "".join(back[c].learned) == "".join(t for role, t in plain if role == "assistant")
    if segment > 60:
        assert sum(len(r.tokens) == 0 for r in formatted.collect()) >= 15
