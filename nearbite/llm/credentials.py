"""Finding secrets in texts: fixed patterns, and a linear-chain conditional random field.

The patterns find assignments to well-known names, access keys and long
hexadecimal runs.  The field tags every word as the begin or inside of a
secret or as outside, from its shape, its neighbours and traits of the whole
text.  It learns from what the patterns find in a bounded sample, and so also
tags secrets that are written or named differently.  The best tags are found
by the Viterbi algorithm.  Words that no neighbour could move out of
``outside`` are settled at once for a whole batch, which cuts the chain into
short runs without changing the result.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import SPACE, mix, small_batches, span_hashes, text_bytes, word_spans

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "tagged")

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
# A name and its sign in front of a match, as other words than the match.
_NAMED = re.compile(r"""[\w.-]{1,60}["']?(?::|\s[:=])\s["']?$""")

OUTSIDE, BEGIN, INSIDE = 0, 1, 2

# Texts to learn from, about as many at most, and the words kept around a find.
SAMPLE, AROUND = 20_000, 12

# Windows of words to learn from.
WINDOWS = 5000

STEPS, RATE, DECAY = 200, 0.1, 1e-4

_NEIGHBOURS = 1 << 10
_SHAPES = 16 * 8 * 4
# Blocks of the feature table: own shape, shape before, shape after, word before, second word before, text.
_STARTS = np.cumsum([0, _SHAPES, _SHAPES, _SHAPES, _NEIGHBOURS, _NEIGHBOURS])
_TOTAL = int(_STARTS[-1]) + 8

_KIND_BITS = np.full(256, 8, np.uint8)
_KIND_BITS[ord("a"):ord("z") + 1] = 1
_KIND_BITS[128:] = 1
_KIND_BITS[ord("A"):ord("Z") + 1] = 2
_KIND_BITS[ord("0"):ord("9") + 1] = 4
_KIND_BITS[SPACE] = 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of all pattern matches, in characters."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in _NAMES):
        found += [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def tagged_spans(text: str, found: list[tuple[int, int, int]], words: np.ndarray, tags: np.ndarray,
                 starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of the tagged words that the pattern matches ``found`` leave.

    ``words`` are the numbers of the tagged words, with their tags and places
    in characters.  A word that a match touches belongs to the match, and so
    does a name that the match is assigned to.  A begin tag starts a new span.
    """
    taken = sorted((s - len(name[0]) if (name := _NAMED.search(text[max(s - 64, 0):s])) else s, e)
                   for s, e, _ in found)
    reach = np.maximum.accumulate([0] + [e for _, e in taken])
    left = reach[np.searchsorted([s for s, _ in taken], ends)] <= starts
    words, tags, starts, ends = words[left], tags[left], starts[left], ends[left]
    opening = np.append(True, (np.diff(words) > 1) | (tags[1:] == BEGIN))[:len(words)]
    closing = np.append(opening[1:], True)[:len(words)]
    return [(a, b, 3) for a, b in zip(starts[opening].tolist(), ends[closing].tolist())]


def word_features(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                  first: np.ndarray) -> np.ndarray:
    """Six rows of the feature table for every word."""
    if not len(starts):
        return np.zeros((0, 6), np.int64)
    bits = np.bitwise_or.reduceat(_KIND_BITS[data], starts)
    digits = np.append(0, np.cumsum((data >= 48) & (data <= 57), dtype=np.int64))
    size = ends - starts
    share = (digits[ends] - digits[starts]) * 4 // (size + 1)
    shape = bits.astype(np.int64) * 32 + np.minimum(np.log2(size + 1).astype(np.int64), 7) * 4 + share
    words = (span_hashes(data, starts, ends) % np.uint64(_NEIGHBOURS)).astype(np.int64)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    out = np.empty((len(starts), 6), np.int64)
    out[:, 0] = shape
    out[1:, 1], out[0, 1] = shape[:-1], 0
    out[:-1, 2], out[-1, 2] = shape[1:], 0
    out[1:, 3], out[0, 3] = words[:-1], 0
    out[2:, 4], out[:2, 4] = words[:-2], 0
    opening, closing = first[:-1][np.diff(first) > 0], first[1:][np.diff(first) > 0] - 1
    out[opening, 1] = out[opening, 3] = out[opening, 4] = 0
    out[closing, 2] = 0
    second = opening + 1
    out[second[second <= closing], 4] = 0
    whole = (digits[bounds[1:]] - digits[bounds[:-1]]) * 64 // (np.diff(bounds) + 1)
    out[:, 5] = np.minimum(whole, 7)[row]
    return out + _STARTS


@dataclass
class Field:
    """Scores of features per tag, and of one tag following another."""

    features: np.ndarray
    moves: np.ndarray

    def tags(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The best tags of all words; ``first`` holds where each text begins and ends."""
        out = np.zeros(len(scores), np.int64)
        moves = np.pad(self.moves, (0, 1))  # the last row and column: no neighbour
        # What a tag can gain over ``outside`` from the best neighbours it may have.
        into, out_of = moves[:, :3] - moves[:, :1], moves[:3] - moves[:1]
        gain = into.max(axis=0) + out_of.max(axis=1)
        open_words = np.flatnonzero((scores + gain)[:, 1:].max(axis=1) >= scores[:, OUTSIDE])
        if not len(open_words):
            return out
        text = np.searchsorted(first, open_words, side="right")
        breaks = np.flatnonzero((np.diff(open_words) > 1) | (np.diff(text) > 0)) + 1
        begins, ends = np.append(0, breaks), np.append(breaks, len(open_words))
        left = np.where(open_words[begins] > first[text[begins] - 1], OUTSIDE, 3)
        right = np.where(open_words[ends - 1] + 1 < first[text[begins]], OUTSIDE, 3)
        single = ends - begins == 1
        at = open_words[begins[single]]
        out[at] = (scores[at] + moves[left[single], :3] + moves[:3, right[single]].T).argmax(axis=1)
        for k in np.flatnonzero(~single):
            run = open_words[begins[k]:ends[k]]
            out[run] = self._best(scores[run], moves[left[k], :3], moves[:3, right[k]])
        return out

    def _best(self, scores: np.ndarray, enter: np.ndarray, leave: np.ndarray) -> list[int]:
        """Viterbi over one run, with what each tag scores next to the run's neighbours."""
        best = scores[0] + enter
        back = []
        for score in scores[1:]:
            ways = best[:, None] + self.moves
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + score
        path = [int((best + leave).argmax())]
        for choice in reversed(back):
            path.append(int(choice[path[-1]]))
        return path[::-1]


def train(features: np.ndarray, tags: np.ndarray, lengths: np.ndarray) -> Field:
    """Fit the field to tagged word sequences (padded rows) by maximum likelihood."""
    n, width = tags.shape
    field = Field(np.zeros((_TOTAL, 3)), np.zeros((3, 3)))
    real = np.arange(width) < lengths[:, None]
    gold = np.eye(3)[tags] * real[:, :, None]
    pairs = real[:, 1:]
    gold_moves = np.einsum("nta,ntb->ab", gold[:, :-1] * pairs[:, :, None], gold[:, 1:])
    params = [field.features, field.moves]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    flat = features[real].ravel()
    for step in range(1, STEPS + 1):
        scores = field.features[features].sum(axis=2)
        ahead, behind = np.zeros((2, n, width, 3))
        ahead[:, 0] = scores[:, 0]
        for t in range(1, width):
            new = np.logaddexp.reduce(ahead[:, t - 1, :, None] + field.moves, axis=1) + scores[:, t]
            ahead[:, t] = np.where(real[:, t, None], new, ahead[:, t - 1])
        for t in range(width - 2, -1, -1):
            new = np.logaddexp.reduce(field.moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], new, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
        chance = np.exp(ahead + behind - total) * real[:, :, None]
        joint = np.exp(ahead[:, :-1, :, None] + field.moves + (scores + behind)[:, 1:, None, :] - total[..., None])
        wrong = np.repeat((chance - gold)[real], features.shape[2], axis=0)
        slopes = [np.stack([np.bincount(flat, wrong[:, k], _TOTAL) for k in range(3)], axis=1),
                  (joint * pairs[:, :, None, None]).sum(axis=(0, 1)) - gold_moves]
        for p, g, a, b in zip(params, slopes, first, second):
            g = g / n + DECAY * p
            a += 0.1 * (g - a)
            b += 0.01 * (g * g - b)
            p -= RATE * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.99 ** step)) + 1e-8)
    return field


def _tagged(text: str, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Tags that follow from the patterns, for the words of one text.

    Matches that share words are one secret, with one begin.
    """
    tags = np.zeros(len(starts), np.int64)
    byte_at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    for a, b, _ in pattern_spans(text):
        inside = slice(np.searchsorted(ends, byte_at[a], side="right"), np.searchsorted(starts, byte_at[b]))
        opening = tags[inside.start] or BEGIN
        tags[inside] = INSIDE
        tags[inside.start] = opening
    return tags


def fit(docs: DataFrame, sample: int = SAMPLE, around: int = AROUND, windows: int = WINDOWS) -> Field:
    """Learn from pattern matches in about ``sample`` texts, chosen by a hash of doc_id and text.

    Whole texts are searched.  A window is the words around a match, or as many
    words from the middle of one text in sixteen.  At most ``windows`` of them
    are learned from, chosen by a hash of their text and position, so many
    matches in one text or in its copies do not crowd out the others.
    """
    share = min(1.0, sample / max(docs.count(), 1))
    chosen = docs.select("text", F.xxhash64("doc_id", "text").alias("hash")).where(
        F.pmod("hash", F.lit(1 << 30)) < int(share * (1 << 30)))

    def run(batches):
        for batch in small_batches(batches, "text"):
            data, bounds = text_bytes(batch.column("text"))
            starts, ends, first = word_spans(data, bounds)
            features = word_features(data, bounds, starts, ends, first)
            rows, hashes = [], batch.column("hash").to_numpy().view(np.uint64)
            for k, text in enumerate(batch.column("text").to_pylist()):
                a, b = first[k], first[k + 1]
                if a == b:
                    continue
                tags = _tagged(text, data[bounds[k]:bounds[k + 1]], starts[a:b] - bounds[k], ends[a:b] - bounds[k])
                centres = np.flatnonzero(tags == BEGIN).tolist()
                if not centres and len(text) % 16 == 0:
                    centres = [(b - a) // 2]
                drawn = mix(hashes[k] ^ mix(np.array(centres, np.uint64))).view(np.int64).tolist()
                for c, place in zip(centres, drawn):
                    part = slice(max(c - around, 0), c + around)
                    rows.append((place, features[a:b][part].ravel().tolist(), tags[part].tolist()))
            kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                             names=["place", "features", "tags"])

    found = chosen.mapInArrow(run, "place bigint, features array<bigint>, tags array<bigint>")
    rows = [(r.features, r.tags) for r in found.orderBy("place").limit(windows).collect()]
    lengths = np.array([len(t) for _, t in rows], int)
    if not len(rows):
        return Field(np.zeros((_TOTAL, 3)) + [1, 0, 0], np.zeros((3, 3)))
    features, tags = np.zeros((len(rows), 2 * around, 6), np.int64), np.zeros((len(rows), 2 * around), np.int64)
    for k, (f, t) in enumerate(rows):
        features[k, :len(t)] = np.reshape(f, (-1, 6))
        tags[k, :len(t)] = t
    return train(features, tags, lengths)


def find_secrets(docs: DataFrame, field: Field) -> DataFrame:
    """One row per row of ``docs``: doc_id and spans, an array of (kind, start, end).

    Whole texts are searched; positions count characters, the end is exclusive.
    All pattern matches are listed.  Tagged words that no pattern match touches
    are added as kind ``tagged``, one span per secret, also right next to a
    match.  Null counts as empty.  Each row is searched by itself, so repeated
    rows get equal results.
    """
    sent = docs.sparkSession.sparkContext.broadcast(field)
    schema = "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>"
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches):
        model = sent.value
        table = model.features.astype(np.float32)
        for batch in small_batches(batches, "text", 1 << 20):
            data, bounds = text_bytes(batch.column("text"))
            starts, ends, first = word_spans(data, bounds)
            features = word_features(data, bounds, starts, ends, first)
            scores = table[features[:, 0]]
            for column in features.T[1:]:
                scores += table[column]
            tags = model.tags(scores, first)
            hits = np.flatnonzero(tags)
            rows = np.searchsorted(hits, first)
            chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            out = []
            for k, text in enumerate(batch.column("text").to_pylist()):
                spans = pattern_spans(text or "")
                words = hits[rows[k]:rows[k + 1]]
                if len(words):
                    places = (chars[x[words]] - chars[bounds[k]] for x in (starts, ends))
                    spans = spans + tagged_spans(text, spans, words, tags[words], *places)
                out.append([(KINDS[kind], s, e) for s, e, kind in sorted(spans, key=lambda x: (x[0], x[2]))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(
                    [[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in out], pa.list_(span))],
                names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)
