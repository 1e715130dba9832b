"""The operators of this package applied to whole tables of a data folder.

Each function takes (spark, folder); the folder holds ``documents.parquet``
(doc_id, text, lang, source, n_chars), ``labels.parquet`` (doc_id, quality)
and ``embeddings.parquet`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (credentials, equal_texts, language, mixture, near_copies, packing, quality, repeated_lines,
               token_pairs, vectors)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(parts: int) -> Column:
    """A document's fold, 0 to ``parts`` - 1, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts per pattern, a digest of the pattern spans, all spans."""
    docs = _table(spark, folder, "documents")
    found = credentials.find_secrets(docs, credentials.fit(docs))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "tagged")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language per document; fold 1 of 3 is held out of training."""
    docs = _table(spark, folder, "documents").withColumn("held_out", fold(3) == 1)
    net = language.fit(docs, ~F.col("held_out"))
    return language.predict(docs, net, ["doc_id", "held_out"])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixture.mix_plan(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score per document; fold 2 of 4 is held out of training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (fold(4) == 2).alias("held_out"))
    model = quality.fit(docs, _table(spark, folder, "labels"), fold(4) != 2)
    return (quality.score(docs, model, ["doc_id", "held_out"])
            .withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int")))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its lines, how many repeat elsewhere and go, and a digest of the rest."""
    return repeated_lines.line_report(_table(spark, folder, "documents"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all vectors."""
    return vectors.near_vectors(_table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    return packing.pack(_table(spark, folder, "documents"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_copies.near_copies(_table(spark, folder, "documents"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the one that stays of all documents with an equal text."""
    return equal_texts.equal_texts(_table(spark, folder, "documents"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how its tokens under two tokenizers overlap, and a digest of the alignment."""
    found = token_pairs.aligned(_table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
