"""Groups of equal texts equal a plain dictionary of texts, however they are cut and hashed."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from rows import ODD, SCHEMA, documents, prose

from nearbite.llm.equal_texts import BASES, PRIME, chunk_sums, equal_texts, fingerprints, powers


def _lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def _expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(_lowered(text), []).append(doc_id)
    out = []
    for doc_id, text in rows:
        ids = groups[_lowered(text)]
        last = max((i for i in ids if i is not None), default=None)
        out.append((doc_id, last, len(ids), doc_id == last, hashlib.sha256(_lowered(text).encode()).hexdigest()))
    return sorted(out, key=str)


def _found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


TEXTS = [*ODD, "One Two", "É" * 30, "X" * 200_000, *(prose(k % 7, 40) for k in range(40)),
         *(prose(k % 7, 40).upper() for k in range(9))]


@pytest.mark.parametrize("chunk", [64, 1 << 20])
def test_groups(spark, chunk):
    docs = documents(spark, TEXTS)
    found = equal_texts(docs, chunk=chunk)
    assert _found(found) == _expected(list(enumerate(TEXTS)))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert equal_texts(docs.limit(0)).count() == 0


def test_texts_with_one_fingerprint_are_told_apart(spark):
    # With a base of one, a fingerprint is the sum of the bytes, the same for every order.
    texts = ["abcd", "dcba", "abcd", "bacd", "DCBA", "cabd"] * 3
    assert _found(equal_texts(documents(spark, texts), bases=(1, 1), chunk=2)) == _expected(list(enumerate(texts)))


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "c"), (None, "a b"), (None, "d"), (None, "D"), (7, "c")]
    docs = spark.createDataFrame([(i, t, None, None, 0, "x") for i, t in rows], SCHEMA)
    assert _found(equal_texts(docs)) == _expected(rows)


def test_fingerprints_do_not_depend_on_cuts(spark):
    data = np.frombuffer(random.Random(1).randbytes(1000), np.uint8)
    for base in BASES:
        table = powers(base, 1000)
        plain = sum(int(b) * pow(base, k, PRIME) for k, b in enumerate(data)) % PRIME
        for cuts in ([0, 1000], [0, 1, 999, 1000], [0, 300, 300, 1000]):
            sums = chunk_sums(data, np.array(cuts), np.array(cuts[:-1]), table, base)
            assert int(sums.sum()) % PRIME == plain
    docs = documents(spark, TEXTS)
    assert _found(fingerprints(docs)) == _found(fingerprints(docs, chunk=1000))
