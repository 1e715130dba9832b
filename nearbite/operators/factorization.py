"""Biased matrix factorisation on Spark MLlib.

The model predicts ``clip(mu + b(u) + b(i) + p(u).q(i), 0, 1)``:

* ``mu`` is the mean training rating;
* item biases are damped means of ``r - mu`` (damping 10), user biases damped
  means of ``r - mu - b(i)`` (damping 15), both plain grouped aggregations;
* the latent factors come from MLlib's ALS fitted to the residuals
  ``r - mu - b(u) - b(i)``.  ALS wants 32-bit ids, so every
  id is numbered by its hash and value, whatever its range.

A user or item unknown to the model adds neither its bias nor a dot product,
so an unseen pair scores ``clip(mu)``; NULL and NaN never reach the clamp.

The hold-out split is a hash of (seed, row key): the same rows are held out on
every run and under any partitioning, about one in four.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import run_folder

ITEM_DAMPING = 10.0
USER_DAMPING = 15.0

ALS_BLOCKS = 10

# Hash buckets in which ids are numbered.
ID_BUCKETS = 256

MODEL_SCHEMA = "kind string, id bigint, bias double, factors array<float>"


def fold(seed: int, keys: list[str]) -> Column:
    """One of four folds of about equal size: first 8 hex digits of an md5, modulo 4."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    bucket = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return F.pmod(bucket, F.lit(4)).cast("int")


def holdout_flag(seed: int, keys: list[str]) -> Column:
    """True for about 25% of rows: those of the first fold."""
    return fold(seed, keys) == 0


def holdout_split(ratings: DataFrame, keys: list[str], seed: int = 42) -> DataFrame:
    """``ratings`` with a ``held_out`` flag that depends on (seed, keys) only."""
    return ratings.withColumn("held_out", holdout_flag(seed, keys))


def damped_biases(train: DataFrame, user: str, item: str,
                  mu: float) -> tuple[DataFrame, DataFrame]:
    """(item, b_i) and (user, b_u) tables with the damped-mean rule."""
    r = F.col("rating")
    item_bias = (train.groupBy(item)
                 .agg((F.sum(r - mu) / (F.count(F.lit(1)) + ITEM_DAMPING)).alias("b_i")))
    user_bias = (train.join(item_bias, item)
                 .groupBy(user)
                 .agg((F.sum(r - mu - F.col("b_i"))
                       / (F.count(F.lit(1)) + USER_DAMPING)).alias("b_u")))
    return item_bias, user_bias


def mean_rating(train: DataFrame) -> float:
    value = train.agg(F.avg("rating")).first()[0]
    return float(value) if value is not None else 0.0


def numbered(rows: DataFrame, col: str, buckets: int = ID_BUCKETS) -> DataFrame:
    """``rows``, one per id, with ``idx`` = 0..n-1, which depends on the ids only.

    An id falls into a bucket by its hash and is numbered there in id order,
    after all ids of earlier buckets.  One count per bucket reaches the driver.
    """
    bucket = F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")
    held = {r["bucket"]: r["count"] for r in rows.groupBy(bucket.alias("bucket")).count().collect()}
    offsets, total = [], 0
    for k in range(buckets):
        offsets.append(total)
        total += held.get(k, 0)
    if total >= 2 ** 31:
        raise ValueError(f"{total} distinct {col} values exceed 32-bit ids")
    within = F.row_number().over(Window.partitionBy(bucket).orderBy(col)) - 1
    offset = F.element_at(F.array(*[F.lit(n) for n in offsets]), bucket + 1)
    return rows.withColumn("idx", (offset + within).cast("int"))


@dataclass
class FactorModel:
    """Global mean plus user and item rows (id, bias, factors)."""

    mu: float
    table: DataFrame  # kind, id, bias, factors

    def users(self) -> DataFrame:
        return self.table.where(F.col("kind") == "user")

    def items(self) -> DataFrame:
        return self.table.where(F.col("kind") == "item")


def _written(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a fresh folder under the shared folder, read back."""
    path = run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def fit_factor_model(spark: SparkSession, train: DataFrame, user: str, item: str,
                     rank: int = 10, max_iter: int = 10, reg: float = 0.1,
                     seed: int = 42, blocks: int = ALS_BLOCKS) -> FactorModel:
    """Fit biases and ALS factors on ``train`` (user, item, rating).

    The training ratings and the bias tables are written once to the shared
    folder, so the several passes of the fit read them instead of re-running
    their lineage; each bias table also holds the 32-bit number that ALS knows
    its id by.  ALS starts its factors block by block, so ``blocks`` is part of
    the model like ``seed`` and does not follow the size of the cluster.  The
    model table is written once and read back, so scoring plans reuse it
    instead of refitting.
    """
    train = _written(spark, train.select(user, item, "rating")
                     .where(F.col("rating").isNotNull()), "factor-train")
    mu = mean_rating(train)
    item_bias, user_bias = damped_biases(train, user, item, mu)
    item_bias = _written(spark, numbered(
        _written(spark, item_bias, "factor-item-bias"), item), "factor-items")
    user_bias = _written(spark, numbered(
        _written(spark, user_bias, "factor-user-bias"), user), "factor-users")
    resid = (train.join(item_bias.withColumnRenamed("idx", "i"), item)
             .join(user_bias.withColumnRenamed("idx", "u"), user)
             .select("u", "i", (F.col("rating") - mu - F.col("b_u") - F.col("b_i"))
                     .alias("residual")))
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="u", itemCol="i",
              ratingCol="residual", seed=seed, nonnegative=False,
              coldStartStrategy="nan", numUserBlocks=blocks, numItemBlocks=blocks,
              checkpointInterval=5)
    fitted = als.fit(resid)
    users = (user_bias.join(fitted.userFactors.withColumnRenamed("id", "idx"), "idx")
             .select(F.lit("user").alias("kind"), F.col(user).alias("id"),
                     F.col("b_u").alias("bias"), F.col("features").alias("factors")))
    items = (item_bias.join(fitted.itemFactors.withColumnRenamed("id", "idx"), "idx")
             .select(F.lit("item").alias("kind"), F.col(item).alias("id"),
                     F.col("b_i").alias("bias"), F.col("features").alias("factors")))
    glob = spark.createDataFrame([("global", None, mu, [])], MODEL_SCHEMA)
    path = run_folder(spark, "factor-model")
    glob.unionByName(users).unionByName(items).write.parquet(path)
    return FactorModel(mu, spark.read.parquet(path))


def bias_model(spark: SparkSession, train: DataFrame, user: str,
               item: str) -> FactorModel:
    """The same model without latent factors (empty factor arrays)."""
    train = train.select(user, item, "rating").where(F.col("rating").isNotNull())
    mu = mean_rating(train)
    item_bias, user_bias = damped_biases(train, user, item, mu)
    empty = F.array().cast(T.ArrayType(T.FloatType()))
    users = user_bias.select(F.lit("user").alias("kind"), F.col(user).alias("id"),
                             F.col("b_u").alias("bias"), empty.alias("factors"))
    items = item_bias.select(F.lit("item").alias("kind"), F.col(item).alias("id"),
                             F.col("b_i").alias("bias"), empty.alias("factors"))
    glob = spark.createDataFrame([("global", None, mu, [])], MODEL_SCHEMA)
    return FactorModel(mu, glob.unionByName(users).unionByName(items))


def _dot(p: Column, q: Column) -> Column:
    products = F.zip_with(p, q, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def clip_unit(raw: Column, fallback: Column) -> Column:
    """Clamp to [0, 1]; NULL or NaN falls back before clamping."""
    safe = F.when(raw.isNull() | F.isnan(raw), fallback).otherwise(raw)
    return F.when(safe > 1.0, F.lit(1.0)).when(safe < 0.0, F.lit(0.0)).otherwise(safe)


def _with_user(rows: DataFrame, model: FactorModel, user: str) -> DataFrame:
    users = model.users().select(F.col("id").alias(user), F.col("bias").alias("_bu"),
                                 F.col("factors").alias("_p"))
    return rows.join(users, user, "left")


def _with_item(rows: DataFrame, model: FactorModel, item: str) -> DataFrame:
    # Items are looked up, as the rows of one, such as the unknown menu, can be too many to sort.
    items = model.items().select(F.col("id").alias(item), F.col("bias").alias("_bi"),
                                 F.col("factors").alias("_q")).hint("shuffle_hash")
    return rows.join(items, item, "left")


def _score(model: FactorModel) -> Column:
    """The clipped score of rows that have their user's and their item's part of the model."""
    dot = F.when(F.col("_p").isNotNull() & F.col("_q").isNotNull(),
                 _dot(F.col("_p"), F.col("_q")))
    mu = F.lit(model.mu)
    raw = (mu + F.coalesce(F.col("_bu"), F.lit(0.0)) + F.coalesce(F.col("_bi"), F.lit(0.0))
           + F.coalesce(dot, F.lit(0.0)))
    return clip_unit(raw, mu)


def predict(pairs: DataFrame, model: FactorModel, user: str, item: str,
            out: str = "predict") -> DataFrame:
    """``pairs`` with the model's clipped score in column ``out``."""
    scored = _with_user(_with_item(pairs, model, item), model, user)
    return scored.select(*pairs.columns, _score(model).alias(out))


def predict_joined(users: DataFrame, items: DataFrame, on: str, model: FactorModel, user: str, item: str,
                   out: str = "predict") -> DataFrame:
    """The scores of all pairs of ``users`` and ``items`` that agree in ``on``.

    Each side gets its factors before the pairs are formed, so that pairs, of
    which there are many more, are never shuffled with factors.
    """
    scored = _with_user(users, model, user).join(_with_item(items, model, item), on)
    return scored.select(user, on, item, _score(model).alias(out))


def holdout_rmse(held_out: DataFrame, model: FactorModel, user: str,
                 item: str) -> DataFrame:
    """One row: n_test, rmse of the model, rmse of the training mean."""
    scored = predict(held_out.select(user, item, "rating"), model, user, item)
    err = F.col("rating") - F.col("predict")
    base = F.col("rating") - F.lit(model.mu)
    return scored.agg(F.count(F.lit(1)).alias("n_test"),
                      F.sqrt(F.avg(err * err)).alias("rmse"),
                      F.sqrt(F.avg(base * base)).alias("baseline_rmse"))


def cross_validated(ratings: DataFrame, user: str, item: str, keys: list[str],
                    choices: tuple[int, ...], seed: int = 42) -> DataFrame:
    """One row per number of factors: factors, n_test, rmse, baseline_rmse, chosen.

    Every rating is predicted by a model trained on the other three folds, and
    the baseline by their mean.  The lowest error is chosen, of equal ones the
    one with fewer factors.  Without ratings the errors are null and the
    fewest factors are chosen.  One row of sums per model reaches the driver.
    """
    spark = ratings.sparkSession
    folds = _written(spark, ratings.where(F.col("rating").isNotNull())
                     .select(*keys, "rating", fold(seed, keys).alias("fold")), "folds")
    sums = {factors: [0, 0.0, 0.0] for factors in sorted(choices)}
    for held in range(4):
        test, train = folds.where(F.col("fold") == held), folds.where(F.col("fold") != held)
        learns = not train.isEmpty()
        for factors, total in sums.items():
            model = (fit_factor_model(spark, train, user, item, rank=factors, seed=seed)
                     if factors and learns else bias_model(spark, train, user, item))
            square = lambda guess: F.coalesce(F.sum((F.col("rating") - guess) ** 2), F.lit(0.0))
            found = predict(test, model, user, item).agg(
                F.count(F.lit(1)), square(F.col("predict")), square(F.lit(model.mu))).first()
            sums[factors] = [a + b for a, b in zip(total, found)]
    error = lambda total, n: (total / n) ** 0.5 if n else None
    rows = [(factors, n, error(model, n), error(mean, n)) for factors, (n, model, mean) in sums.items()]
    best = min(rows, key=lambda row: (row[2] or 0.0, row[0]))[0]
    return spark.createDataFrame([(*row, row[0] == best) for row in rows],
                                 "factors int, n_test bigint, rmse double, baseline_rmse double, chosen boolean")
