"""Language identification with a byte-level convolutional network in numpy.

A text is read as UTF-8 in windows of a fixed number of bytes.  Each byte has
a small learned vector; filters of several widths slide over the window, the
strongest response of each filter is kept, and a softmax over these gives the
window's languages.  A text's language is the mean over all of its windows,
so texts of any length are read whole.  Training needs a bounded number of
labelled windows; prediction is a map over the documents without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import small_batches, text_bytes

# Every filter width must divide the window.
WINDOW = 240
WIDTHS = (2, 3, 4)
DIMENSIONS, FILTERS = 8, 16

# Labelled texts taken per language, one window from each.
PER_LANGUAGE = 1500
PASSES, BATCH, RATE = 12, 64, 0.01

UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """The learned arrays: byte vectors, filters per width, and the output layer."""

    languages: list[str]
    vectors: np.ndarray
    filters: dict[int, np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    shift: np.ndarray

    def features(self, windows: np.ndarray) -> np.ndarray:
        """Each filter's strongest response per window (rows of WINDOW bytes), cut off at zero.

        Shifting the flat byte vectors by one byte at a time turns every
        filter width into plain matrix products over reshaped memory.
        """
        n, dims = len(windows), self.vectors.shape[1]
        flat = np.zeros((n * WINDOW + max(WIDTHS), dims), np.float32)
        np.take(self.vectors, windows.ravel(), axis=0, out=flat[:n * WINDOW], mode="clip")
        flat = flat.ravel()
        out = []
        for width, kernel in self.filters.items():
            best = None
            for shift in range(width):
                part = flat[shift * dims:shift * dims + n * WINDOW * dims].reshape(-1, width * dims)
                found = (part @ kernel).reshape(n, WINDOW // width, -1)
                found = (found[:, :-1] if shift else found).max(axis=1)
                best = found if best is None else np.maximum(best, found)
            out.append(best)
        return np.maximum(np.concatenate(out, axis=1) + self.biases, 0)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return softmax(self.features(windows) @ self.output + self.shift)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str],
          seed: int = 5) -> ByteNetwork:
    """Fit the network with Adam; rare languages weigh as much as common ones."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    many = FILTERS * len(WIDTHS)
    net = ByteNetwork(languages, rng.normal(0, 1, (256, DIMENSIONS)).astype(np.float32),
                      {w: draw(w * DIMENSIONS, FILTERS) for w in WIDTHS},
                      np.zeros(many, np.float32), draw(many, len(languages)),
                      np.zeros(len(languages), np.float32))
    weight = len(labels) / np.maximum(np.bincount(labels, minlength=len(languages)), 1)
    weight = weight / len(languages)
    params = [net.vectors, *net.filters.values(), net.biases, net.output, net.shift]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(PASSES):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), BATCH):
            rows = order[at:at + BATCH]
            step += 1
            for p, g, a, b in zip(params, _gradients(net, windows[rows], labels[rows], weight),
                                  first, second):
                a += 0.1 * (g - a)
                b += 0.01 * (g * g - b)
                p -= RATE * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.99 ** step)) + 1e-7)
    return net


def _gradients(net: ByteNetwork, windows: np.ndarray, labels: np.ndarray,
               weight: np.ndarray) -> list[np.ndarray]:
    """Gradients of the weighted cross-entropy, in the order of the parameters."""
    n = len(windows)
    embedded = net.vectors[windows]
    peaks, responses = [], []
    for width, kernel in net.filters.items():
        spans = np.lib.stride_tricks.sliding_window_view(embedded, width, axis=1)
        spans = spans.transpose(0, 1, 3, 2).reshape(n, WINDOW - width + 1, -1)
        found = spans @ kernel
        at = found.argmax(axis=1)
        peaks.append((at, np.take_along_axis(spans[:, :, :, None], at[:, None, None, :], axis=1)[:, 0]))
        responses.append(np.take_along_axis(found, at[:, None, :], axis=1)[:, 0])
    before = np.concatenate(responses, axis=1) + net.biases
    hidden = np.maximum(before, 0)
    error = softmax(hidden @ net.output + net.shift)
    error[np.arange(n), labels] -= 1
    error *= weight[labels][:, None] / n
    back = (error @ net.output.T) * (before > 0)
    vectors, kernels = np.zeros_like(net.vectors), []
    for k, (width, kernel) in enumerate(net.filters.items()):
        part = back[:, k * FILTERS:(k + 1) * FILTERS]
        at, inputs = peaks[k]
        kernels.append(np.einsum("nf,ndf->df", part, inputs))
        pulled = part[:, None, :] * kernel[None]
        for j in range(width):
            rows = np.take_along_axis(windows, at + j, axis=1)
            np.add.at(vectors, rows.ravel(), pulled[:, j * DIMENSIONS:(j + 1) * DIMENSIONS]
                      .transpose(0, 2, 1).reshape(-1, DIMENSIONS))
    return [vectors, *kernels, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]


def _padded(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rows of WINDOW bytes; a short one is filled up with zeros."""
    if not len(data):
        return np.zeros((len(starts), WINDOW), np.uint8)
    at = starts[:, None] + np.arange(WINDOW)
    out = data[np.minimum(at, len(data) - 1)]
    out[at >= ends[:, None]] = 0
    return out


def fit(docs: DataFrame, usable: Column, per_language: int = PER_LANGUAGE) -> ByteNetwork:
    """Learn from ``text`` and ``lang`` of the rows that ``usable`` allows.

    One window at a hashed place is taken from each of at most
    ``per_language`` texts per language, chosen by a hash of the text, so the
    sample is the same on every run.  Null and empty texts teach nothing, and
    equal texts count once.  Without any labelled text, the network knows no
    language and calls every text ``und``.
    """
    place = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - F.lit(WINDOW), F.lit(1)))
    rows = (docs.where(usable).where("lang is not null and length(text) > 0")
            .select("lang", F.xxhash64("text").alias("hash"),
                    F.substring("text", place.cast("int") + 1, F.lit(WINDOW)).alias("text"))
            .groupBy("lang", F.pmod("hash", F.lit(per_language)).alias("place"))
            .agg(F.min_by("text", "hash").alias("text"))
            .orderBy("lang", "place").toPandas())
    if not len(rows):
        return train(np.zeros((0, WINDOW), np.uint8), np.zeros(0, np.int64), [UNKNOWN])
    languages = sorted(set(rows["lang"]))
    data, bounds = text_bytes(pa.array(rows["text"], pa.string()))
    labels = rows["lang"].map({name: k for k, name in enumerate(languages)}).to_numpy()
    ends = np.minimum(bounds[1:], bounds[:-1] + WINDOW)
    return train(_padded(data, bounds[:-1], ends), labels, languages)


def predict(docs: DataFrame, net: ByteNetwork, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with lang_pred and score, the mean probability over all windows.

    A text that is null or has no letter is ``und`` with a score of 0.  Each row
    is judged by itself, so repeated rows get equal results.
    """
    sent = docs.sparkSession.sparkContext.broadcast(net)
    kept = docs.select(*keep, "text")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[:-1]]
                       + ["lang_pred string", "score double"])

    def run(batches):
        model = sent.value
        for batch in small_batches(batches, "text", 1 << 20):
            data, bounds = text_bytes(batch.column("text"))
            counts = np.maximum(-(-np.diff(bounds) // WINDOW), 1)
            row = np.repeat(np.arange(len(counts)), counts)
            number = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            starts = bounds[row] + number * WINDOW
            ends = np.minimum(starts + WINDOW, bounds[row + 1])
            total = np.zeros((len(batch), len(model.languages)))
            for at in range(0, len(row), 512):
                part = slice(at, at + 512)
                found = model.probabilities(_padded(data, starts[part], ends[part]))
                np.add.at(total, row[part], found * np.maximum(ends[part] - starts[part], 1)[:, None])
            total /= total.sum(axis=1, keepdims=True)
            lettered = np.asarray(pc.fill_null(pc.match_substring_regex(
                batch.column("text"), r"\p{L}"), False))
            best = total.argmax(axis=1)
            names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered)]
            score = np.where(np.array(names) != UNKNOWN, np.minimum(total.max(axis=1), 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(score)],
                names=[*keep, "lang_pred", "score"])

    return kept.mapInArrow(run, schema)
