"""Profiling and compaction of numeric columns before a table is stored.

Every statistic comes from one aggregation pass; the per-column rows are
produced by unpivoting that single-row result, so the work is one
distributed scan whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Integer types from narrowest to widest with their value ranges.
INTEGER_RANGES = [
    ("tinyint", -128, 127),
    ("smallint", -32768, 32767),
    ("int", -2147483648, 2147483647),
    ("bigint", -9223372036854775808, 9223372036854775807),
]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType)]


def _integral(c: str, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, T.IntegralType):
        return F.lit(True)
    x = F.col(c)
    # Judged value by value; NaN and infinities are not whole numbers.
    whole = F.when(x.isNull(), F.lit(None)).otherwise(
        ~F.isnan(x) & (x == F.floor(x)))
    return F.coalesce(F.bool_and(whole), F.lit(True))


def profile_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per numeric column: min, max (as double), missing count, integral."""
    columns = columns or numeric_columns(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.min(F.col(c).cast("double")).alias(f"mn{i}"),
                 F.max(F.col(c).cast("double")).alias(f"mx{i}"),
                 F.count_if(F.col(c).isNull()).alias(f"na{i}"),
                 _integral(c, types[c]).alias(f"in{i}")]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"mn{i}").alias("min_value"),
                 F.col(f"mx{i}").alias("max_value"), F.col(f"na{i}").alias("missing"),
                 F.col(f"in{i}").alias("integral"))
        for i, c in enumerate(columns)]))
    return wide.select(rows.alias("r")).select("r.*")


def fill_sentinel(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NULL (and NaN) in ``columns`` by that column's minimum minus 1.

    The minima are one aggregated row of one value per column; that row is
    the only thing read back, and the fill is a plain projection with the
    minima as literals.
    """
    def missing(c):
        dtype = df.schema[c].dataType
        if isinstance(dtype, (T.FloatType, T.DoubleType)):
            return F.col(c).isNull() | F.isnan(c)
        return F.col(c).isNull()

    minima = df.agg(*[F.min(F.when(~missing(c), F.col(c))).alias(c)
                      for c in columns]).first()
    out = []
    for f in df.schema.fields:
        c = f.name
        if c in columns:
            low = minima[c]
            sentinel = F.lit(None) if low is None else F.lit(low) - 1
            filled = F.when(missing(c), sentinel).otherwise(F.col(c))
            out.append(filled.cast(f.dataType).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def narrow_types(profile: DataFrame, current_types: dict[str, str]) -> DataFrame:
    """Smallest lossless type per profiled column.

    Integral columns get the first integer type whose range holds min and
    max; other columns get ``float``; a column without values keeps its type.
    """
    current = F.create_map(*[F.lit(x) for kv in current_types.items() for x in kv])
    choice = F.when(F.col("min_value").isNull(), current[F.col("column_name")])
    choice = choice.when(~F.col("integral"), F.lit("float"))
    for name, lo, hi in INTEGER_RANGES:
        choice = choice.when((F.col("min_value") >= lo) & (F.col("max_value") <= hi),
                             F.lit(name))
    return profile.select("column_name", choice.alias("narrow_type"))


def apply_narrow_types(df: DataFrame, choices: dict[str, str]) -> DataFrame:
    """Cast each column to its chosen type; other columns pass unchanged."""
    return df.select(*[F.col(c).cast(choices[c]).alias(c) if c in choices
                       else F.col(c) for c in df.columns])
