"""Text quality learned from trusted good texts and unlabelled ones.

The classifier never sees a bad label.  It minimises the non-negative unbiased
risk of positive-unlabelled learning: the loss that unlabelled texts cause as
negatives, less the share of it that good texts among them must cause, where
that difference may not fall below zero.  The share of good texts is estimated
as well: texts that score highest are nearly all good, so the smallest ratio
of unlabelled to trusted texts above some score bounds the share.

A text is described by how its characters follow each other, as classes such
as lower case, digit, bar or line break, and by how many words repeat the word
before them, over the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import small_batches, span_hashes, text_bytes, word_spans

# Texts with this score or more are kept.
THRESHOLD = 0.7

# Trusted and unlabelled texts to learn from, each about as many at most.
SAMPLE = 4000

STEPS, RATE, DECAY = 800, 0.05, 1e-5

# Features are multiplied by this, so that weights need not grow large.
SCALE = 4


def _byte_classes() -> np.ndarray:
    """Each byte's class: punctuation marks are classes of their own."""
    classes = np.zeros(256, np.int64)
    classes[ord("a"):ord("z") + 1] = 1
    classes[ord("A"):ord("Z") + 1] = 2
    classes[ord("0"):ord("9") + 1] = 3
    classes[128:] = 4
    classes[32], classes[10] = 5, 6
    marks = [b for b in range(33, 127) if not chr(b).isalnum()]
    classes[marks] = 7 + np.arange(len(marks))
    return classes


_CLASSES = _byte_classes()
_KINDS = int(_CLASSES.max()) + 1
N_FEATURES = _KINDS * _KINDS + 2


def describe(column: pa.Array) -> np.ndarray:
    """One row of features per text: square roots of the shares of class pairs and repeats."""
    data, bounds = text_bytes(column)
    starts, ends, first = word_spans(data, bounds)
    words = span_hashes(data, starts, ends)
    kinds = _CLASSES[data]
    out = np.zeros((len(bounds) - 1, N_FEATURES), np.float32)
    for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if b - a > 1:
            pairs = np.bincount(kinds[a:b - 1] * _KINDS + kinds[a + 1:b], minlength=N_FEATURES)
            out[row] = SCALE * np.sqrt(pairs / (b - a - 1))
        own = words[first[row]:first[row + 1]]
        if len(own) > 1:
            out[row, -2] = SCALE * np.sqrt((own[1:] == own[:-1]).mean())
        out[row, -1] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _descend(start: np.ndarray, gradient) -> np.ndarray:
    """Adam over full batches."""
    weights, first, second = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for step in range(1, STEPS + 1):
        slope = gradient(weights) + DECAY * weights
        first += 0.1 * (slope - first)
        second += 0.001 * (slope * slope - second)
        weights -= RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return weights


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled, from both samples' features.

    A classifier tells the samples apart on one half; on the other half, the
    ratio of the two samples' shares above a score is smallest where only good
    texts are left.  The threshold is chosen with allowance for chance.
    """
    fit_p, fit_u = good[::2], unlabelled[::2]
    weights = _descend(np.zeros(good.shape[1], np.float32), lambda w: (
        fit_u.T @ _sigmoid(fit_u @ w) / len(fit_u) - fit_p.T @ _sigmoid(-(fit_p @ w)) / len(fit_p)))
    p, u = np.sort(good[1::2] @ weights), np.sort(unlabelled[1::2] @ weights)
    if not len(p) or not len(u):
        return 0.5
    share_p = 1 - np.arange(len(p)) / len(p)
    share_u = 1 - np.searchsorted(u, p) / len(u)
    doubt = np.sqrt(np.log(40) / 2) * (len(u) ** -0.5 + len(p) ** -0.5)
    best = int(((share_u + doubt) / share_p).argmin())
    return float(np.clip(share_u[best] / share_p[best], 0.01, 0.99))


def train(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Weights that minimise the non-negative positive-unlabelled risk."""

    def slope(w):
        on_good, on_rest = good @ w, unlabelled @ w
        # Logistic loss: log(1 + exp(-x)) as a good text, log(1 + exp(x)) as a bad one.
        as_good = -(good.T @ _sigmoid(-on_good)) / len(good)
        good_as_bad = good.T @ _sigmoid(on_good) / len(good)
        rest_as_bad = unlabelled.T @ _sigmoid(on_rest) / len(unlabelled)
        bad_risk = np.logaddexp(0, on_rest).mean() - prior * np.logaddexp(0, on_good).mean()
        if bad_risk < 0:
            return prior * good_as_bad - rest_as_bad
        return prior * as_good + rest_as_bad - prior * good_as_bad

    return _descend(np.zeros(good.shape[1], np.float32), slope)


@dataclass
class QualityModel:
    weights: np.ndarray
    prior: float


def _sample(rows: DataFrame, key: str, salt: int, size: int) -> DataFrame:
    """About ``size`` rows, chosen by a hash of ``key``; all where there are fewer."""
    share = min(1.0, size / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64(key, F.lit(salt)), F.lit(1 << 30)) < int(share * (1 << 30)))


def _collected(texts: DataFrame) -> np.ndarray:
    def run(batches):
        for batch in small_batches(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [pa.array([r.tobytes() for r in describe(batch.column("text"))], pa.binary())],
                names=["features"])

    rows = texts.select("text").mapInArrow(run, "features binary").collect()
    found = np.array([np.frombuffer(r[0], np.float32) for r in rows]).reshape(-1, N_FEATURES)
    return found[np.lexsort(found.T[_KINDS:_KINDS + 8])]


def fit(docs: DataFrame, labels: DataFrame, usable: Column, size: int = SAMPLE) -> QualityModel:
    """Learn from documents that ``usable`` allows (a condition on doc_id).

    Trusted good texts are those labelled 1; the unlabelled texts are drawn
    from all documents whatever their label.  Both samples hold about ``size``
    whole texts and are the same on every run.  Repeated rows count as often as
    they occur.  Where no text is labelled as good, nothing can be told apart,
    and all texts are taken for good.
    """
    good = _sample(labels.where("quality = 1").where(usable).select("doc_id").distinct(), "doc_id", 1, size)
    # About ``size`` ids, so the list can go to every executor.
    trusted = _collected(docs.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left_semi"))
    if not len(trusted):
        # Only the last feature, which all texts have, gets a weight.
        return QualityModel(np.eye(N_FEATURES, dtype=np.float32)[-1] * 5, 1.0)
    rest = _collected(_sample(docs.where(usable).select("doc_id", "text"), "doc_id", 2, size))
    seen = trusted.any(axis=0) | rest.any(axis=0)
    trusted, rest = trusted[:, seen], rest[:, seen]
    prior = estimate_prior(trusted, rest)
    weights = np.zeros(N_FEATURES, np.float32)
    weights[seen] = train(trusted, rest, prior)
    return QualityModel(weights, prior)


def score(docs: DataFrame, model: QualityModel, keep: list[str], name: str = "score") -> DataFrame:
    """The columns ``keep`` of every row with its score, 0 to 1; null counts as empty."""
    kept = docs.select(*keep, F.col("text"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[:-1]]
                       + [f"`{name}` double"])
    weights = model.weights

    def run(batches):
        for batch in small_batches(batches, "text"):
            found = _sigmoid((describe(batch.column("text")) @ weights).astype(np.float64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found)],
                                             names=[*keep, name])

    return kept.mapInArrow(run, schema)


def good_documents(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``; all columns stay."""

    weights = model.weights

    def run(batches):
        for batch in small_batches(batches, "text"):
            found = _sigmoid((describe(batch.column("text")) @ weights).astype(np.float64))
            yield batch.filter(pa.array(found >= threshold))

    return docs.mapInArrow(run, docs.schema)
