"""Document fingerprints from the terms that neither all nor few documents hold.

Terms within a band of inverse document frequency form the lexicon.  Several
random series of nested lexicons are drawn from it, each half as large as the
one before.  For each series, the distinct terms that a document has in the
smallest lexicon it meets are hashed.  Equal texts agree in every hash; the
more terms two texts share, the more hashes they share, whatever their length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import mix, small_batches, span_hashes, text_bytes, word_spans

# A term counts if this share of the documents holds it: an inverse document
# frequency between ln 10 and ln 1000.
MIN_SHARE, MAX_SHARE = 0.001, 0.1

SERIES = 32

# Terms gathered in a task before they are counted.
_GATHERED = 1 << 22


def term_sets(column: pa.Array) -> list[np.ndarray]:
    """Each text's distinct words, in any case, as sorted hashes; null has none."""
    data, bounds = text_bytes(column)
    starts, ends, first = word_spans(data, bounds)
    words = span_hashes(data, starts, ends)
    return [np.unique(words[a:b]) for a, b in zip(first[:-1], first[1:])]


def lexicon(docs: DataFrame, min_share: float = MIN_SHARE, max_share: float = MAX_SHARE) -> np.ndarray:
    """The sorted hashes of all terms in the band, counted over all rows, repeated ones included.

    It holds at most (distinct terms of a mean document) / ``min_share``
    terms, however many documents there are, so it can go to every executor.
    """

    def count(batches):
        def flush():
            terms, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)],
                                              names=["term", "n"])
        held, size = [], 0
        for batch in small_batches(batches, "text"):
            sets = term_sets(batch.column("text"))
            held += sets
            size += sum(map(len, sets))
            if size > _GATHERED:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    total = docs.count()
    found = (docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term")
             .agg(F.sum("n").alias("n"))
             .where(F.col("n").between(min_share * total, max_share * total)).select("term").toArrow())
    return np.sort(found.column("term").to_numpy().astype(np.int64).view(np.uint64))


def fingerprint(terms: np.ndarray, kept: np.ndarray, series: int = SERIES) -> str:
    """One 32-bit hash per series, as hexadecimal digits.

    A text with no term of the lexicon is described by all of its terms; a
    text without words has a fingerprint of zeros.
    """
    if len(kept) and len(terms):
        at = np.minimum(np.searchsorted(kept, terms), len(kept) - 1)
        inside = terms[kept[at] == terms]
        terms = inside if len(inside) else terms
    if not len(terms):
        return "0" * 8 * series
    drawn = mix(terms[None, :] ^ mix(np.arange(1, series + 1, dtype=np.uint64))[:, None])
    # A term is in the k-th nested lexicon if its draw ends in k zero bits.
    depth = drawn & (~drawn + np.uint64(1))
    deepest = depth == depth.max(axis=1, keepdims=True)
    joined = mix(np.where(deepest, drawn, np.uint64(0)).sum(axis=1, dtype=np.uint64))
    return (joined >> np.uint64(32)).astype(">u4").tobytes().hex()


def text_fingerprints(column: pa.Array, kept: np.ndarray, series: int = SERIES) -> list[str]:
    """The fingerprint of every text of a string column, a few megabytes at a time."""
    return [fingerprint(terms, kept, series)
            for batch in small_batches([pa.record_batch([column], ["t"])], "t")
            for terms in term_sets(batch.column("t"))]


def fingerprinted(docs: DataFrame, kept: np.ndarray, text: str = "text",
                  name: str = "fingerprint", series: int = SERIES) -> DataFrame:
    """``docs`` with the fingerprint of one text column, computed where the rows are."""
    sent = docs.sparkSession.sparkContext.broadcast(kept)

    @F.pandas_udf("string")
    def prints(column):
        found = text_fingerprints(pa.array(column, pa.string()), sent.value, series)
        return type(column)(found, index=column.index, dtype=object)

    return docs.withColumn(name, prints(text))


def likeness(one: str, other: str, series: int = SERIES):
    """The share of series in which two fingerprint columns agree, 0 to 1."""
    same = [(F.substring(one, 8 * k + 1, 8) == F.substring(other, 8 * k + 1, 8)).cast("int")
            for k in range(series)]
    return sum(same[1:], same[0]) / F.lit(float(series))
