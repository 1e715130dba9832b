"""Running totals over very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored


def running_totals(df: DataFrame, group: str, order: list[str], value: str,
                   name: str = "before") -> DataFrame:
    """``df`` with the sum of ``value`` over the earlier rows of the row's group.

    Rows are range-partitioned by group and order, so that a large group
    spreads over many ranges; each range is summed by itself, and a small
    table of range totals gives what the earlier ranges of the group hold.
    ``group`` must not be null.  Rows equal in ``order`` follow each other in
    some order.
    """
    ranged = stored(df.repartitionByRange(group, *order)
                    .withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(group, "_range").agg(F.sum(value).alias("_held"))
               .withColumn("_offset", F.coalesce(F.sum("_held").over(earlier), F.lit(0)))
               .drop("_held"))
    within = (Window.partitionBy(group, "_range").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (ranged.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(offsets, [group, "_range"])
            .withColumn(name, F.col("_offset") + F.col("_within"))
            .drop("_range", "_offset", "_within"))
