"""Alignments and counts equal those of whole texts encoded and compared token by token."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from rows import ODD, documents, prose
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nearbite.llm.perfect_hash import PerfectHash
from nearbite.llm.queries import token_alignment
from nearbite.llm.token_pairs import aligned, piece_model
from nearbite.llm.tokens import WordEncoder, tokenizer_json
from nearbite.llm.word_alignment import piece_bytes

TEXTS = [*ODD, "a;\r\n b", " ", " \n", "x \r \n  ", "a▁b c", "<s> </s> <unk> <0x0A>", "\x00", "\x1c a\x85b\xa0c",
         "漢字 テスト \U0001f600", "'ll  's\n\n\tfoo {\r\n}", "　 x", "  lead", "tail  ",
         *(prose(k, 30) for k in range(20)), prose(3, 30)]


@pytest.fixture(scope="module")
def expected():
    """Per text: tokens of A, tokens of B, links by shared bytes, groups as text."""
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    a_bytes = WordEncoder(tokenizer_json(), plain=True).token_bytes
    pieces = SentencePieceProcessor(model_proto=piece_model())
    b_bytes = piece_bytes(pieces)
    out = []
    for text in TEXTS:
        a = whole.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        data = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes[i] for i in a) != data or b"".join(b_bytes[i] for i in b) != data:
            out.append(([], [], [], ""))
            continue
        of_a = [k for k, i in enumerate(a) for _ in a_bytes[i]]
        of_b = [k for k, i in enumerate(b) for _ in b_bytes[i]]
        links = [(a[i], b[j]) for i, j in sorted(set(zip(of_a, of_b)))]
        groups, i, j = [], 0, 0
        for k in range(1, len(data) + 1):
            if k == len(data) or (of_a[k] != of_a[k - 1] and of_b[k] != of_b[k - 1]):
                groups.append(",".join(map(str, a[i:of_a[k - 1] + 1])) + "|" + ",".join(map(str, b[j:of_b[k - 1] + 1])))
                i, j = of_a[k - 1] + 1, of_b[k - 1] + 1
        out.append((a, b, links, ";".join(groups)))
    return out


@pytest.mark.parametrize("table_pairs", [1 << 22, 60])
def test_alignments(spark, expected, table_pairs):
    counts = Counter(pair for _, _, links, _ in expected for pair in set(links))
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    docs = documents(spark, TEXTS)
    found = {r.doc_id: r for r in aligned(docs, table_pairs=table_pairs).collect()}
    for k, (a, b, links, groups) in enumerate(expected):
        n_groups = groups.count(";") + 1 if groups else 0
        assert tuple(found[k]) == (k, len(a), len(b), n_groups, len(links),
                                   sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links), groups)


def test_empty_table(spark):
    assert aligned(documents(spark, ["a"]).limit(0)).count() == 0


def test_digests(spark, tmp_path, expected):
    documents(spark, TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in token_alignment(spark, str(tmp_path)).collect()}
    for k, (*_, groups) in enumerate(expected):
        assert found[k].groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("count", [0, 1, 2, 5000])
def test_perfect_hash(count):
    keys = np.unique(np.random.default_rng(count).integers(0, 1 << 40, count).astype(np.uint64))
    assert np.array_equal(np.sort(PerfectHash(keys)(keys)), np.arange(len(keys)))
