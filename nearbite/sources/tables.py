"""Typed readers for the input and stored tables.

Each table has a fixed schema.  A reader checks the stored file schema against
it before any data is touched: a missing column or a type that cannot be read
losslessly as the declared type raises :class:`SchemaMismatch`.  The returned
DataFrame is a plain projection of the scan, so Catalyst still prunes columns
and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LONG, INT, DOUBLE, STRING, TS = (T.LongType(), T.IntegerType(), T.DoubleType(),
                                 T.StringType(), T.TimestampType())

SCHEMAS: dict[str, T.StructType] = {
    "user_info": _schema(("user_id", LONG), ("lat", DOUBLE), ("lng", DOUBLE)),
    "restaurant_info": _schema(("restaurant_id", LONG), ("name", STRING),
                               ("lat", DOUBLE), ("lng", DOUBLE)),
    "menu_info": _schema(("menu_id", LONG), ("restaurant_id", LONG),
                         ("name", STRING), ("price", INT)),
    "reviews": _schema(("_id", LONG), ("user_id", LONG), ("restaurant_id", LONG),
                       ("menu_id", LONG), ("like_dislike", INT),
                       ("content", STRING), ("created_at", TS)),
    "user_comp": _schema(("user_id", LONG), ("target_user_id", LONG),
                         ("similarity", DOUBLE)),
    "user_predict": _schema(("user_id", LONG), ("restaurant_id", LONG),
                            ("predict", DOUBLE)),
}

# The four tables a daily run reads; the stored score tables come on top.
SOURCE_TABLES = ("user_info", "restaurant_info", "menu_info", "reviews")

# Stored file types that read losslessly as the declared type.
_WIDENS_TO = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (T.DoubleType, T.FloatType, T.IntegerType, T.ShortType,
                   T.ByteType),
    T.StringType: (T.StringType,),
    T.TimestampType: (T.TimestampType,),
}


class SchemaMismatch(ValueError):
    """A stored table lacks a column or holds one of an unreadable type."""


def check_schema(name: str, actual: T.StructType,
                 expected: T.StructType | None = None) -> None:
    expected = expected or SCHEMAS[name]
    found = {f.name: f.dataType for f in actual.fields}
    for want in expected.fields:
        have = found.get(want.name)
        if have is None:
            raise SchemaMismatch(f"{name}: column {want.name} is missing")
        if not isinstance(have, _WIDENS_TO[type(want.dataType)]):
            raise SchemaMismatch(
                f"{name}: column {want.name} is {have.simpleString()}, "
                f"cannot be read as {want.dataType.simpleString()}")


def conform(name: str, df: DataFrame) -> DataFrame:
    """Check ``df`` against the table's schema and project it to that schema."""
    expected = SCHEMAS[name]
    check_schema(name, df.schema, expected)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name)
                      for f in expected.fields])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as the typed table ``name``."""
    return conform(name, spark.read.parquet(table_path(folder, name)))


@dataclass
class Sources:
    """The tables of one data folder, read lazily and typed on first use."""

    spark: SparkSession
    folder: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def users(self) -> DataFrame:
        return self.table("user_info")

    @property
    def restaurants(self) -> DataFrame:
        return self.table("restaurant_info")

    @property
    def menus(self) -> DataFrame:
        return self.table("menu_info")

    @property
    def reviews(self) -> DataFrame:
        return self.table("reviews")

    @property
    def user_comp(self) -> DataFrame:
        return self.table("user_comp")

    @property
    def user_predict(self) -> DataFrame:
        return self.table("user_predict")
