"""How two tokenizers cut the same words.

Byte-level BPE and piece models both start a new token where white space
follows a word, as long as no piece spans such a place.  A text therefore falls
into words, each with the white space before it, that both tokenizers cut in
the same way wherever they stand.  Words are aligned once and then looked up.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from sentencepiece import SentencePieceProcessor

from .tokens import WHITE, WHITE_BEFORE_SPACE, WordEncoder

# Words and characters that are remembered before the tables start anew.
KEPT_WORDS, KEPT_CHARS = 1 << 19, 1 << 25


def piece_bytes(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for."""
    names = [pieces.id_to_piece(i) for i in range(len(pieces))]
    return [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)]


def word_pattern(pieces: list[bytes]) -> re.Pattern:
    """Matches words with the white space before them; no piece reaches from one into the next."""
    texts = [p.decode(errors="ignore") for p in pieces]
    joined = {t[k] for t in texts for k in range(1, len(t)) if t[k] in WHITE and t[k - 1] not in WHITE}
    word = f"[{WHITE}]*[^{WHITE}]*"
    return re.compile(word + (f"(?:[{''.join(sorted(joined))}]{word})*" if joined else ""))


class WordAligner:
    """Aligned words of texts under a byte-level BPE (A) and a piece model (B).

    After ``read``, row k of ``figures`` holds, for word k, its tokens of A and
    of B, its groups and its links; ``links`` holds the linked id pairs of all
    words, each as one number, with word k's from ``begins[k]`` on; ``shown[k]``
    lists its groups as text.  A word that one of the models changes is not
    ``exact``.
    """

    def __init__(self, bpe: str, piece_model: bytes):
        self._a = WordEncoder(bpe, plain=True)
        self._b = SentencePieceProcessor(model_proto=piece_model)
        self._a_sizes = np.zeros(max(self._a.token_bytes) + 1, np.int64)
        for i, token in self._a.token_bytes.items():
            self._a_sizes[i] = len(token)
        self._b_bytes = piece_bytes(self._b)
        self._b_sizes = np.array([len(p) for p in self._b_bytes])
        self.width = len(self._b_bytes)
        self._pattern = word_pattern(self._b_bytes)
        names = [f"{i}{mark}" for i in range(max(self.width, len(self._a_sizes))) for mark in ",|;"]
        self._names, self._name_sizes = np.array(names, object), np.array([len(n) for n in names])
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._chars = 0
        self.figures = np.zeros((0, 4), np.int64)
        self.exact = np.zeros(0, bool)
        self.links = np.zeros(0, np.uint64)
        self.begins = np.zeros(0, np.int64)
        self.shown: list[str] = []

    def _words(self, text: str) -> list:
        """The text's words: a string follows one space, a tuple holds all there is."""
        if text[0] != " " and not any(pair in text for pair in WHITE_BEFORE_SPACE):
            return text.split(" ")
        return [w[1:] if w[0] == " " else (w,) for w in self._pattern.findall(" " + text)[:-1]]

    def _align(self, words: list[str]) -> None:
        """Add figures, links and groups of consecutive new words."""
        text = " x" + "".join(words)
        a = self._a.encode([text])[0].astype(np.int64)
        b = np.array(self._b.encode(text[1:]), np.int64)
        whole = text.encode()
        if b"".join([self._b_bytes[i] for i in b]) != whole or self._a_sizes[a].sum() != len(whole):
            if len(words) == 1:
                self._new.append((np.zeros((1, 4), np.int64), np.zeros(0, np.uint64), [""], [False]))
            else:
                self._align(words[:len(words) // 2])
                self._align(words[len(words) // 2:])
            return
        a_ends, b_ends = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        ends = 2 + np.cumsum([0, *map(len, words if text.isascii() else map(str.encode, words))])
        # Two tokens that overlap share the bytes between two neighbouring cuts, and no others.
        merged = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        again = np.append(False, merged[1:] == merged[:-1])
        cuts, both = merged[~again], merged[again]
        if (both[np.searchsorted(both, ends)] != ends).any():
            raise ValueError("the tokenizers do not both cut texts before white space")
        cuts = cuts[cuts > 2]
        links = a[np.searchsorted(a_ends, cuts)] * self.width + b[np.searchsorted(b_ends, cuts)]
        figures = np.stack([np.diff(np.searchsorted(e, ends, side="right"))
                            for e in (a_ends, b_ends, both, cuts)], axis=1)
        self._new.append((figures, links.astype(np.uint64), self._listed(a, b, a_ends, b_ends, both, figures),
                          [True] * len(words)))

    def _listed(self, a, b, a_ends, b_ends, both, figures) -> list[str]:
        """Each word's groups as text: ids of A, a bar, ids of B, and semicolons between groups."""
        ids = np.concatenate([a[a_ends > 2], b[b_ends > 2]])
        ends = np.concatenate([a_ends[a_ends > 2], b_ends[b_ends > 2]])
        of_b = np.arange(len(ids)) >= (a_ends > 2).sum()
        group = np.searchsorted(both, ends)
        mark = np.where(both[group] == ends, 1 + of_b, 0)
        order = np.argsort(2 * group + of_b, kind="stable")
        names = (3 * ids + mark)[order]
        text = "".join(self._names[names].tolist())
        sizes = np.append(0, np.cumsum(self._name_sizes[names]))
        cuts = sizes[np.append(0, np.cumsum(figures[:, 0] + figures[:, 1]))].tolist()
        return [text[p:q - 1] for p, q in zip(cuts[:-1], cuts[1:])]

    def _learn(self, words: list) -> None:
        words = [" " + w if type(w) is str else w[0] for w in words]
        self._new, first = [], 0
        # White space at the end of a text is cut differently before another word.
        for k in [k for k, word in enumerate(words) if word[-1] in WHITE] + [len(words)]:
            for part in (words[first:k], words[k:k + 1]):
                if part:
                    self._align(part)
            first = k + 1
        figures, links, shown, exact = zip(*self._new)
        figures = np.concatenate(figures)
        ends = len(self.links) + np.cumsum(figures[:, 3])
        self.begins = np.append(self.begins, ends - figures[:, 3])
        self.links = np.concatenate([self.links, *links])
        self.figures = np.concatenate([self.figures, figures])
        self.exact = np.append(self.exact, sum(exact, []))
        for part in shown:
            self.shown += part

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words of the texts, and each text's bounds among them.

        A null or empty text has no words, and neither has one whose bytes
        either tokenizer does not give back.
        """
        if len(self._number) > KEPT_WORDS or self._chars > KEPT_CHARS:
            self._forget()
        words = [self._words(text) if text else [] for text in texts]
        known, new = self._number, []
        for own in words:
            for word in own:
                if word not in known:
                    known[word] = len(known)
                    self._chars += len(word) if type(word) is str else len(word[0])
                    new.append(word)
        if new:
            self._learn(new)
        numbers = [np.fromiter(map(known.__getitem__, own), np.int64, len(own)) for own in words]
        numbers = [n if self.exact[n].all() else n[:0] for n in numbers]
        return np.concatenate([np.zeros(0, np.int64), *numbers]), np.cumsum([0, *map(len, numbers)])

    def links_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The linked id pairs of the given words, and how many each word has."""
        sizes = self.figures[numbers, 3]
        ends = np.cumsum(sizes)
        at = np.repeat(self.begins[numbers] - ends + sizes, sizes) + np.arange(sizes.sum())
        return self.links[at], sizes


@lru_cache(maxsize=1)
def shared_aligner(bpe: str, piece_model: bytes) -> WordAligner:
    """An aligner that a Python worker keeps for its next tasks."""
    return WordAligner(bpe, piece_model)
