"""Structured Streaming jobs over the review feed.

Reviews arrive as Parquet files in a folder (or as one file); each trigger
picks up new files.  Late rows (an old ``created_at``) and repeated rows are
ordinary input: nothing is dropped for lateness.

Running totals are kept without streaming state.  Each micro-batch is summed
by itself and stored under its batch id, so it writes only the keys that it
holds, and a batch that is replayed after a restart replaces its own sums.
Every ``MERGE_EVERY`` batches the sums are merged into one table.  A reader adds
the merged table and the batches since.

The validation stream checks each micro-batch as an ordinary batch and writes
it to its own committed tables, which a replay replaces as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import validation as V
from ..operators.ratings import menu_key, rated_reviews
from ..sources.store import TableStore
from ..sources.tables import SCHEMAS

# Micro-batches whose sums are stored apart before they are merged.
MERGE_EVERY = 20


def review_stream(spark: SparkSession, source: str,
                  files_per_trigger: int | None = None) -> DataFrame:
    """The reviews under ``source`` as a stream with the fixed schema.

    ``source`` is a folder that receives review files, or a single file (then
    its folder is watched for that file name only).
    """
    reader = spark.readStream.schema(SCHEMAS["reviews"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(path):
        reader = reader.option("pathGlobFilter", path.getName())
        source = path.getParent().toString()
    return reader.parquet(source)


def utc_day(ts: F.Column) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def _run(query_writer, checkpoint: str) -> None:
    query = (query_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stored_totals(store: TableStore, table: str, keys: list[str], schema,
                  upto: int | None = None) -> DataFrame:
    """Sums per key over all stored batches, or over those of the groups up to ``upto``.

    ``merged/g`` holds the sums of all groups up to g.  With ``upto`` that
    group itself is summed from its batches, so a replay merges it anew.
    """
    last, parts = -1, []
    for name in reversed(store.names_under(f"{table}/merged")):
        if (upto is None or int(name) < upto) and store.exists(f"{table}/merged/{name}"):
            last, parts = int(name), [store.path(f"{table}/merged/{name}")]
            break
    for name in store.names_under(f"{table}/batches"):
        if last < int(name) and (upto is None or int(name) <= upto):
            parts += store.paths_under(f"{table}/batches/{name}")
    if not parts:
        return store.spark.createDataFrame([], schema)
    values = [name for name in schema.names if name not in keys]
    return (store.spark.read.schema(schema).parquet(*parts).groupBy(*keys)
            .agg(*[F.sum(v).cast(schema[v].dataType).alias(v) for v in values]))


def running_totals(stream: DataFrame, store: TableStore, table: str,
                   keys: list[F.Column], sums: list[F.Column], checkpoint: str,
                   merge_every: int = MERGE_EVERY) -> DataFrame:
    """Keep ``sums`` (sums or counts) per key over all micro-batches.

    ``merge_every`` must stay the same over the life of a table.
    """
    schema = stream.groupBy(*keys).agg(*sums).schema
    names = schema.names[:len(keys)]

    def add(batch: DataFrame, batch_id: int) -> None:
        group = batch_id // merge_every
        store.write(f"{table}/batches/{group:08d}/{batch_id:010d}", batch.groupBy(*keys).agg(*sums))
        if batch_id % merge_every == merge_every - 1:
            store.write(f"{table}/merged/{group:08d}", stored_totals(store, table, names, schema, group))

    _run(stream.writeStream.foreachBatch(add), checkpoint)
    return stored_totals(store, table, names, schema)


def menu_ratings_stream(stream: DataFrame, store: TableStore, checkpoint: str,
                        merge_every: int = MERGE_EVERY) -> DataFrame:
    """Per (user, restaurant, menu) mean rating, kept current from the stream."""
    table = running_totals(
        rated_reviews(stream), store, "menu_ratings",
        [F.col("user_id"), F.col("restaurant_id"), menu_key().alias("menu_id")],
        [F.sum("like_dislike").alias("s"), F.count(F.lit(1)).alias("n")],
        checkpoint, merge_every)
    return table.select("user_id", "restaurant_id", "menu_id",
                        (F.col("s") / F.col("n")).alias("rating"))


def restaurant_ratings_stream(stream: DataFrame, store: TableStore, checkpoint: str,
                              merge_every: int = MERGE_EVERY) -> DataFrame:
    """Per (user, restaurant) mean rating, kept current from the stream."""
    table = running_totals(
        rated_reviews(stream), store, "restaurant_ratings",
        [F.col("user_id"), F.col("restaurant_id")],
        [F.sum("like_dislike").alias("s"), F.count(F.lit(1)).alias("n")],
        checkpoint, merge_every)
    return table.select("user_id", "restaurant_id",
                        (F.col("s") / F.col("n")).alias("rating"))


def restaurant_daily_activity_stream(stream: DataFrame, store: TableStore, checkpoint: str,
                                     merge_every: int = MERGE_EVERY) -> DataFrame:
    """Reviews, likes and dislikes per restaurant and UTC day of writing."""
    like = F.col("like_dislike")
    return running_totals(
        stream, store, "restaurant_daily_activity",
        [F.col("restaurant_id"), utc_day(F.col("created_at")).alias("day")],
        [F.count(F.lit(1)).alias("reviews"), F.count_if(like == 1).alias("likes"),
         F.count_if(like == 0).alias("dislikes")],
        checkpoint, merge_every)


def review_quarantine_stream(stream: DataFrame, users: DataFrame,
                             restaurants: DataFrame, menus: DataFrame,
                             store: TableStore, checkpoint: str) -> DataFrame:
    """Validate streamed reviews; clean and flagged rows go to separate tables."""
    schema = V.with_reasons(stream, users, restaurants, menus).schema

    def route(batch: DataFrame, batch_id: int) -> None:
        flagged = V.with_reasons(batch, users, restaurants, menus)
        staged = store.write(f"flagged/b{batch_id:010d}", flagged)
        store.write(f"clean/b{batch_id:010d}", V.clean_part(staged))
        store.write(f"quarantine/b{batch_id:010d}", V.quarantine_part(staged))

    _run(stream.writeStream.foreachBatch(route), checkpoint)
    return V.reason_rows(read_batches(store, "quarantine", schema))


def read_batches(store: TableStore, prefix: str, schema) -> DataFrame:
    """Union of the committed per-batch tables under ``prefix``."""
    paths = store.paths_under(prefix)
    spark = store.spark
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
