"""Top-k per group.

``row_number() <= k`` over a window lets Spark insert a group limit before
the shuffle, so each task keeps at most ``k`` rows per group and a hot group
never travels whole to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: str, order: list[Column], k: int = 10,
          rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each ``group`` by ``order`` (ties broken there)."""
    w = Window.partitionBy(group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k))


def score_order(col: str, digits: int = 9) -> Column:
    """Descending order on a learned or averaged score.

    Scores are compared at ``digits`` decimals so that summation-order noise
    in the last bits never reorders scores that are equal; the tie-breaking
    columns that follow decide between them.
    """
    return F.round(F.col(col), digits).desc()
