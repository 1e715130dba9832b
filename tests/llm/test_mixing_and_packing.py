"""Mixes meet their targets; packed pieces give every document's ids back."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from rows import ODD, documents, prose, words
from tokenizers import Tokenizer

from nearbite.llm.cutting_stock import plan_bins
from nearbite.llm.mixture import mix_plan, mixed, targets
from nearbite.llm.packing import pack
from nearbite.llm.tokens import WordEncoder, tokenizer_json


def test_excess_is_shared_again():
    assert targets({"a": 10, "b": 1000}, {"a": 5, "b": 1}) == {"a": 30.0, "b": 980.0}
    assert targets({"a": 0}, {"a": 5}) == {"a": 0.0}


def test_taken_words_meet_targets(spark):
    texts = [*ODD, *(prose(k, 5 + k % 90) for k in range(300))]
    docs = documents(spark, texts)
    rows = mix_plan(docs).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r["size"] == len(words(texts[r.doc_id])) and 0 <= r.taken <= 3 * r["size"]
        taken[r.doc_id % 3] += r.taken
        target[r.doc_id % 3] = r.target
    assert all(abs(taken[k] - target[k]) <= 1 for k in target)
    mix = mixed(docs)
    assert mix.columns == docs.columns
    made = Counter()
    for r in mix.collect():
        made[r.doc_id] += len(words(r.text))
    assert all(abs(made[r.doc_id] - r.taken) <= 1 for r in rows)
    assert mixed(docs.limit(0)).count() == 0


@pytest.mark.parametrize("count", [1, 3, 40, 2000])
def test_plans_hold_every_piece_once(count):
    sizes = np.clip(np.random.default_rng(count).lognormal(3.5, 1, count).astype(int), 1, 128).tolist()
    held = Counter()
    for bins, pattern in (plan := plan_bins(Counter(sizes), 128)):
        assert sum(s * n for s, n in pattern.items()) <= 128
        for s, n in pattern.items():
            held[s] += bins * n
    assert held == Counter(sizes)
    assert sum(b for b, _ in plan) <= 1.02 * sum(sizes) / 128 + 3


def test_ids_equal_the_tokenizer():
    texts = [*(t or "" for t in ODD), " a\n b  \n\n c \u3000d\x1c'll", "tail  "]
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = WordEncoder(tokenizer_json())
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids
        assert encoder.decode(ids.tolist()) == text


def test_pieces_give_documents_back(spark):
    texts = [*ODD, *(prose(k, 20 + 40 * k) for k in range(60))]
    rows = pack(documents(spark, texts), with_ids=True).collect()
    encoder, found, sequences = WordEncoder(tokenizer_json()), defaultdict(list), defaultdict(list)
    for r in rows:
        found[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, text in enumerate(texts):
        ids = [i for _, part in sorted(found[k]) for i in part]
        assert ids[-1] == 1 and encoder.decode(ids[:-1]) == (text or "")
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048
    assert pack(documents(spark, [None]).limit(0)).count() == 0
