"""Fast token ids from a byte-level BPE tokenizer file.

Byte-level BPE never joins a character with white space that follows it, so a
text falls into words, each with the white space before it, whose ids do not
depend on their neighbours.  Ids are worked out once per distinct word and
then looked up, which is several times faster than encoding whole texts.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# White space as the tokenizer's split pattern sees it.
WHITE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
       "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
_WORDS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
WHITE_BEFORE_SPACE = [c + " " for c in WHITE]

# The split pattern of byte-level BPE.
_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
          r"|\s+(?!\S)|\s+")

# Distinct words kept before the table starts anew.
KEPT_WORDS = 1 << 17


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; by default ``byte_bpe_50k.json`` in $TOKENIZER_DIR.

    Read on the driver and sent along with a job, so executors need no file.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def _bytes_of_characters() -> dict[str, int]:
    """Byte-level BPE writes each byte as one printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


class _Index(dict):
    """Numbers words in the order in which they are first asked for, and lists new ones."""

    def __init__(self):
        self.new = []

    def __missing__(self, word):
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordEncoder:
    """Token ids as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them.

    That turns the name of a special token inside a text into the token; with
    ``plain`` it stays ordinary text.
    """

    def __init__(self, content: str, plain: bool = False):
        spec = json.loads(content)
        specials = [t["content"] for t in spec["added_tokens"]]
        self._specials = [] if plain else specials
        byte = _bytes_of_characters()
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in specials}
        self._content, self._whole = content, None
        self._bpe = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks,
                                      special_tokens={})
        self.token_bytes = {i: token for token, i in ranks.items()}
        self.token_bytes |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        self._sizes = np.zeros(max(self.token_bytes) + 1, np.int64)
        for i, token in self.token_bytes.items():
            self._sizes[i] = len(token)
        self._forget()

    def _forget(self) -> None:
        self._index = _Index()
        self._ids = np.zeros(0, np.uint32)
        self._begins = np.zeros(0, np.int64)
        self._lengths = np.zeros(0, np.int64)

    def _words(self, text: str) -> list:
        """The text's words: a string stands for itself after one space, a tuple for its content."""
        if text[-1:] not in WHITE and not any(pair in text for pair in WHITE_BEFORE_SPACE):
            words = text.split(" ")
            words[0] = (words[0],)
            return words
        return [w[1:] if w[0] == " " and w[1:2] not in WHITE and " " not in w[1:] else (w,)
                for w in _WORDS.findall(text)]

    def _learn(self) -> None:
        """Encode the words numbered since the last call."""
        words, self._index.new = self._index.new, []
        after_space = np.array([type(w) is str for w in words], bool)
        begins, lengths = np.zeros((2, len(words)), np.int64)
        text = "".join([" " + w for w in words if type(w) is str])
        ids = np.array(self._bpe.encode_ordinary(text), np.uint32)
        token_at = np.cumsum(self._sizes[ids]) - self._sizes[ids]
        spaces = np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == 32)
        cuts = np.append(np.searchsorted(token_at, spaces), len(ids))
        begins[after_space], lengths[after_space] = cuts[:-1], np.diff(cuts)
        parts, at = [self._ids, ids], len(ids)
        for k in np.flatnonzero(~after_space):
            parts.append(np.array(self._bpe.encode_ordinary(words[k][0]), np.uint32))
            begins[k], lengths[k] = at, len(parts[-1])
            at += lengths[k]
        self._begins = np.append(self._begins, begins + len(self._ids))
        self._lengths = np.append(self._lengths, lengths)
        self._ids = np.concatenate(parts)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """One array of ids per text; null counts as empty."""
        if not texts:
            return []
        if len(self._index) > KEPT_WORDS:
            self._forget()
        words, ends, whole = [], [], {}
        for k, text in enumerate(texts):
            if text and any(s in text for s in self._specials):
                self._whole = self._whole or Tokenizer.from_str(self._content)
                found = self._whole.encode(text, add_special_tokens=False)
                whole[k] = np.array(found.ids, np.uint32)
            elif text:
                words += self._words(text)
            ends.append(len(words))
        number = np.fromiter(map(self._index.__getitem__, words), np.int64, len(words))
        if self._index.new:
            self._learn()
        sizes = self._lengths[number]
        edges = np.append(0, np.cumsum(sizes))
        ids = self._ids[np.repeat(self._begins[number] - edges[:-1], sizes) + np.arange(edges[-1])]
        cuts = edges[np.append(0, ends)]
        return [whole.get(k, ids[a:b]) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]

    def decode(self, ids) -> str:
        """The text that ids stand for, special tokens included."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8")
