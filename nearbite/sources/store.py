"""Stored tables: a folder of Parquet files per run, and keyed upserts.

A table lives in ``<root>/<name>/`` and has one folder per run that wrote to
it.  A run writes either the whole table or only the rows that it changes.
Spark puts the file ``_SUCCESS`` into a folder once all of its files are
written, and only such folders count, so a failed or stopped run changes
nothing.  Readers start from the last whole table and take each key's newest
row from the runs since.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Rows per written file for stored score tables.
BATCH_ROWS = 100_000

WHOLE, CHANGES = "whole", "changes"


class TableStore:
    """Tables under ``root`` (any Hadoop file system), written by the run ``run``.

    Runs may change a table at the same time.  A whole table must not be
    written while another run changes it, as it would hide those changes.
    """

    def __init__(self, spark: SparkSession, root: str, run: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run = run or uuid.uuid4().hex[:12]
        self._Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration())

    def names_under(self, prefix: str) -> list[str]:
        """Names of the folders in the folder ``prefix``, in order."""
        folder = self._Path(f"{self.root}/{prefix}")
        if not self._fs.exists(folder):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(folder)
                      if s.isDirectory())

    def runs(self, name: str) -> list[str]:
        """The finished folders that make up the table, from the last whole one on."""
        done = [f for f in self.names_under(name)
                if self._fs.exists(self._Path(f"{self.root}/{name}/{f}/_SUCCESS"))]
        whole = [k for k, folder in enumerate(done) if f"-{WHOLE}-" in folder]
        return done[whole[-1]:] if whole else []

    def exists(self, name: str) -> bool:
        return bool(self.runs(name))

    def finished(self, name: str) -> bool:
        """Whether this store's run has written the table."""
        return any(folder.endswith(f"-{self.run}") for folder in self.runs(name))

    def _write(self, name: str, df: DataFrame, folder: str, max_rows_per_file: int | None) -> None:
        writer = df.write.mode("errorifexists")
        if max_rows_per_file:
            writer = writer.option("maxRecordsPerFile", max_rows_per_file)
        writer.parquet(f"{self.root}/{name}/{folder}")

    def write(self, name: str, df: DataFrame, max_rows_per_file: int | None = None) -> DataFrame:
        """Write ``df`` as the whole table; return it read back."""
        self._write(name, df, f"{time.time_ns():020d}-{WHOLE}-{self.run}", max_rows_per_file)
        return self.read(name)

    def start(self, name: str, given: DataFrame) -> None:
        """Make ``given`` the table that all runs change, unless there is one."""
        if not self.exists(name):
            # Sorts before every run, also before one that starts at the same time.
            self._write(name, given, f"{0:020d}-{WHOLE}-{uuid.uuid4().hex}", None)

    def change(self, name: str, rows: DataFrame, max_rows_per_file: int | None = BATCH_ROWS) -> None:
        """Write new and changed rows of the table."""
        self._write(name, rows, f"{time.time_ns():020d}-{CHANGES}-{self.run}", max_rows_per_file)

    def read(self, name: str, keys: list[str] | None = None) -> DataFrame:
        """The table; ``keys`` are needed once there are changes."""
        runs = [self.spark.read.parquet(f"{self.root}/{name}/{folder}") for folder in self.runs(name)]
        if not runs:
            raise FileNotFoundError(f"no finished run of {name} in {self.root}")
        return upsert(runs[0], runs[1:], keys) if runs[1:] else runs[0]

    def path(self, name: str) -> str | None:
        """The folder of the last whole table."""
        runs = self.runs(name)
        return f"{self.root}/{name}/{runs[0]}" if runs else None

    def paths_under(self, prefix: str) -> list[str]:
        """The folders of the last whole tables of every table in the folder ``prefix``."""
        paths = [self.path(f"{prefix}/{name}") for name in self.names_under(prefix)]
        return [path for path in paths if path]


def upsert(stored: DataFrame, batches: DataFrame | list[DataFrame], keys: list[str],
           update: list[str] | None = None) -> DataFrame:
    """Insert new keys; for existing keys overwrite the ``update`` columns.

    ``update`` defaults to every non-key column.  Batch values win, NULLs
    included, and of several batches the last one that has the key; columns
    outside ``update`` keep their stored value; stored rows whose key no batch
    has are kept.  A batch must hold each key once.  Rows are shuffled by the
    first key only, so that later steps per user need no further shuffle.
    """
    rows = stored.withColumn("_turn", F.lit(0))
    for turn, batch in enumerate([batches] if isinstance(batches, DataFrame) else batches, 1):
        rows = rows.unionByName(batch.select(stored.columns).withColumn("_turn", F.lit(turn)))
    # Rows are sorted rather than hashed, which takes less memory and is the order that joins per user need.
    newest = Window.partitionBy(*keys).orderBy(F.desc("_turn"))
    every = newest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    kept = [] if update is None else [c for c in stored.columns if c not in keys and c not in update]
    return (rows.repartition(keys[0])
            .select(*[F.last(c).over(every).alias(c) if c in kept else c for c in stored.columns],
                    F.row_number().over(newest).alias("_place"))
            .where("_place = 1").select(stored.columns))


def upsert_into(store: TableStore, name: str, initial: DataFrame,
                batch: DataFrame, keys: list[str],
                max_rows_per_file: int | None = BATCH_ROWS) -> DataFrame:
    """Upsert ``batch`` into the stored table ``name``; return the table.

    ``initial`` is the state to start from when nothing is stored yet.  Only
    the batch is written, and it counts once it is written in full.
    """
    store.start(name, initial)
    store.change(name, batch, max_rows_per_file)
    return store.read(name, keys)
