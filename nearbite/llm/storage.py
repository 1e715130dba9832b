"""Tables that a job writes once and reads again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import run_folder


_ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# Python and the JVM each hold several batches of this size per task.
ROWS_AT_ONCE = "4m"
_BLOOM_FILTER = "spark.sql.optimizer.runtime.bloomFilter."
# Filters for tables of any size, each of 8 MB: 1 in 26 other rows passes at 8 million keys.
_PREFILTERED = {_BLOOM_FILTER + "applicationSideScanSizeThreshold": "0",
                _BLOOM_FILTER + "creationSideThreshold": "1p",
                _BLOOM_FILTER + "expectedNumItems": "4000000",
                _BLOOM_FILTER + "numBits": str(1 << 26)}


def stored(df: DataFrame, purpose: str, arrow_rows: int | None = None,
           prefilter_joins: bool = False) -> DataFrame:
    """``df`` written to a fresh folder under ``spark.checkpoint.dir`` and read back.

    Later steps then start from files that every executor can read, so a lost
    executor costs its own tasks and nothing before this point.  While ``df`` is
    written, Python gets about ``ROWS_AT_ONCE`` bytes at a time, or ``arrow_rows``
    rows if that is less, which bounds the memory that long texts take.  With ``prefilter_joins``,
    Spark's run-time Bloom filters thin out a table before a join shuffles it.
    Their size is fixed: with tens of millions of keys they let most rows
    pass, which changes no result.
    """
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    wanted = {_ARROW_BYTES: ROWS_AT_ONCE}
    if arrow_rows:
        wanted[_ARROW_ROWS] = arrow_rows
    if prefilter_joins:
        wanted |= _PREFILTERED
    usual = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
