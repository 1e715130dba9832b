"""Small tables for the text operators. All texts, ids and credentials are made up."""

from __future__ import annotations

import random
import re
import string

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EN = "the and of to in that with for was this from have which their there".split()
DE = "der und die das nicht mit auf eine für über wird auch nach schön größe".split()


def prose(seed: int, n: int, words=EN) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(words) + draw.choice(["", "", "ing", "er", "ly"]) for _ in range(n))


def documents(spark, texts, langs=None):
    """Documents with an extra column whose name some operators use themselves."""
    rows = [(k, t, (langs or ["en"] * len(texts))[k], [None, "a", "b"][k % 3], len(t or ""), "x")
            for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


ODD = [None, "", " \n\t ", "one two", "ONE two", "é" * 30, "x" * 200_000, "a b c d e", "<|endoftext|> a  b"]
