"""The numpy short cuts equal plain loops, and every operator and stage takes an empty table."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import documents, prose

import corpus_pipeline
from nearbite.llm import conversations, credentials, fingerprints, language, near_copies, quality, texts, vectors


def test_network_equals_a_plain_convolution():
    rng = np.random.default_rng(2)
    windows = rng.integers(0, 256, (5, language.WINDOW)).astype(np.uint8)
    net = language.train(windows, np.array([0, 1, 0, 1, 1]), ["a", "b"])
    found = net.features(windows)
    for n, window in enumerate(windows):
        rows, plain = net.vectors[window], []
        for width, kernel in net.filters.items():
            spans = np.array([rows[t:t + width].ravel() for t in range(language.WINDOW - width + 1)])
            plain += [max(float(span @ kernel[:, f]) for span in spans) for f in range(language.FILTERS)]
        assert np.allclose(found[n], np.maximum(np.array(plain) + net.biases, 0), atol=1e-4)


def test_quality_weights_minimise_the_plain_risk():
    rng = np.random.default_rng(3)
    draw = lambda n, centre: np.column_stack([rng.normal(centre, 1, (n, 3)), np.ones(n)]).astype(np.float32)
    good, rest, prior = draw(300, 1), np.concatenate([draw(180, 1), draw(120, -1)]), 0.6
    loss = lambda x: np.log1p(np.exp(-x))

    def risk(w):
        bad = loss(-(rest @ w)).mean() - prior * loss(-(good @ w)).mean()
        return prior * loss(good @ w).mean() + max(bad, 0)

    best = quality.train(good, rest, prior)
    assert all(risk(best) <= risk(best + rng.normal(0, .3, 4)) + 1e-3 for _ in range(200))


def test_fingerprint_equals_a_plain_loop():
    rng = np.random.default_rng(4)
    kept = np.unique(rng.integers(0, 2**63, 400).astype(np.uint64))
    terms = np.unique(np.concatenate([rng.choice(kept, 50), rng.integers(0, 2**63, 50).astype(np.uint64)]))
    plain = ""
    for series in range(fingerprints.SERIES):
        salt = int(texts.mix(np.array([series + 1], np.uint64))[0])
        drawn = [int(texts.mix(np.array([int(t) ^ salt], np.uint64))[0]) for t in terms if t in set(kept.tolist())]
        depth = max(d & -d for d in drawn)
        total = sum(d for d in drawn if d & -d == depth) % 2**64
        plain += f"{int(texts.mix(np.array([total], np.uint64))[0]) >> 32:08x}"
    assert fingerprints.fingerprint(terms, kept) == plain


def test_one_text_does_not_fill_the_sample_of_secrets(spark, monkeypatch):
    monkeypatch.setattr(credentials, "train", lambda features, tags, lengths: features)
    # Made-up digests: one text of thousands, one text many times, and a few others.
    digests = " ".join("%032x" % (k * 7919 ** 8) for k in range(3000))
    docs = documents(spark, [digests] + ["token = abcdefgh12345678"] * 500 + [prose(k, 20) for k in range(50)])
    assert len(credentials.fit(docs, windows=200)) == 200


def test_empty_tables(spark):
    docs = documents(spark, ["a"]).limit(0)
    assert credentials.find_secrets(docs, credentials.fit(docs)).count() == 0
    net = language.fit(docs, F.lit(True))
    assert language.predict(docs, net, ["doc_id"]).count() == 0
    assert language.predict(documents(spark, ["a b"]), net, ["doc_id"]).first().lang_pred == "und"
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    model = quality.fit(docs, labels, F.lit(True))
    assert quality.score(docs, model, ["doc_id"]).count() == 0
    assert quality.good_documents(documents(spark, ["a b", None]), model).count() == 2
    assert fingerprints.fingerprinted(docs, fingerprints.lexicon(docs)).count() == 0
    assert near_copies.near_copies(docs).count() == 0
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert conversations.read_back(conversations.format_conversations(turns)).count() == 0


@pytest.mark.parametrize("count", [0, 60])
def test_pipeline_stages(spark, tmp_path, count):
    """Each stage takes an empty table, and a table with a column that it could use itself."""
    spark.createDataFrame([(k, 1) for k in range(count)], "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet"))
    docs = documents(spark, [prose(k % 40, 60) for k in range(60)]).limit(count).withColumn("marked", F.lit(1))
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, str(tmp_path))
        if name != "packing":
            assert found.columns == docs.columns
        if name == "near-duplicate removal":
            assert found.count() == min(count, 40)
        assert bool(found.count()) == bool(count)
