"""From raw documents to packed training sequences, one stage after the other.

``STAGES`` lists (name, function); each function takes (spark, docs, folder)
and returns a DataFrame.  All but the last return the columns of the
documents.  ``run`` writes every stage's result under ``spark.checkpoint.dir``
and starts the next one from those files, so a lost executor never sends the
job back past a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.llm import mixture, near_copies, packing, quality, repeated_lines
from nearbite.llm.queries import fold
from nearbite.llm.storage import stored, unused_name


def _counted(docs: DataFrame) -> DataFrame:
    """``n_chars``, where there is such a column, brought in line with the text."""
    if "n_chars" not in docs.columns:
        return docs
    kind = docs.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.length("text").cast(kind))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return quality.good_documents(docs, quality.fit(docs, labels, fold(4) != 2))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that others repeat."""
    return _counted(repeated_lines.without_repeated_lines(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies.

    Rows that repeat a doc_id are one document, of which one row stays.  A row
    without doc_id is compared under a key made from its text, so equal texts
    without doc_id are one document too; where it is a near copy of a document
    with a doc_id, that one stays.
    """
    # Keys from texts are above the usual ids, and the smallest of a group stays.
    key = F.coalesce(F.col("doc_id").cast("bigint"),
                     F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62))
    groups = near_copies.near_copies(docs.select(key.alias("doc_id"), "text"))
    marked = unused_name(docs, "marked")
    marks = stored(groups.groupBy(F.col("doc_id").alias(marked))
                   .agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
                   .where("not kept or rows > 1"), "marked-documents")
    single = docs.join(marks, key == F.col(marked), "left_anti")
    repeated = (docs.join(marks.where("kept"), key == F.col(marked), "left_semi")
                .groupBy(key.alias("key"))
                .agg(F.min_by(F.struct(*docs.columns), F.xxhash64(*docs.columns)).alias("row")))
    return single.unionByName(repeated.select("row.*"))


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return _counted(mixture.mixed(docs))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents with their ids and places in sequences."""
    return packing.pack(docs, with_ids=True)


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", unrepeated_lines),
    ("near-duplicate removal", one_of_each_group),
    ("source mixing", weighted_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` of ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
