"""Mixing sources to target weights by hash-random draws and exact budgets.

Every document gets a hash-random key.  Documents are range-sorted by source
and key, distributed prefix sums of their word counts find where each source's
budget ends, and all documents before that point are taken.  A source whose
budget exceeds its size is first taken whole, as many times as fit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranges import running_totals
from .storage import stored, unused_name

WORD = "[^\\x20\\x09-\\x0D]+"

# Weights of the sources in order of their names, repeated as needed.
WEIGHTS = (5, 2, 1)

# A source is used at most so many times over.
EPOCHS = 3

SEED = 11


def targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float],
            epochs: float = EPOCHS) -> dict[str | None, float]:
    """Share the sum of all sizes by weight, at most ``epochs`` times a source's size.

    What a source cannot take is shared again by weight among the others.
    """
    left, out, free = float(sum(sizes.values())), {}, dict(weights)
    while free:
        unit = left / sum(free.values())
        full = [s for s, w in free.items() if unit * w > epochs * sizes[s]]
        if not full:
            return out | {s: unit * w for s, w in free.items()}
        for s in full:
            out[s] = float(epochs * sizes[s])
            left -= out[s]
            del free[s]
    return out


def in_name_order(names, weights: Sequence[float] = WEIGHTS) -> dict[str | None, float]:
    """Weights dealt to names by code point, null last."""
    ordered = sorted(names, key=lambda n: (n is None, n or ""))
    return {n: weights[k % len(weights)] for k, n in enumerate(ordered)}


def _source_key(source: Column) -> Column:
    """Null becomes a value of its own, so that joins keep it."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _draw(doc_id: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.coalesce(doc_id.cast("string"), F.lit("")))


def sized(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """(doc_id, source_key, draw, size): each document's word count and random key."""
    return docs.select(
        "doc_id", _source_key(F.col("source").cast("string")).alias("source_key"),
        _draw(F.col("doc_id"), seed).alias("draw"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))


def budgets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
            epochs: int = EPOCHS) -> DataFrame:
    """One row per source: how often it is taken whole, and where the last pass ends.

    Columns: source_key, source_size, target, whole (full passes), cut (the
    first key that the last pass does not take in full), part (the share of
    that key's words which it takes).  The rows come in one partition: written
    to one small file, they can be sent to the documents rather than joined by
    a shuffle.
    """
    spark = sizes.sparkSession
    held = {r["source_key"]: r["n"] for r in
            sizes.groupBy("source_key").agg(F.sum("size").alias("n")).collect()}
    by_name = {key[1:] if key else None: key for key in held}
    aims = targets({n: held[k] for n, k in by_name.items()}, in_name_order(by_name, weights), epochs)
    rows = []
    for name, key in by_name.items():
        words = min(round(aims[name]), epochs * held[key])
        whole = words // held[key] if held[key] else 0
        rows.append((key, held[key], aims[name], whole, words - whole * held[key]))
    table = spark.createDataFrame(
        rows, "source_key string, source_size bigint, target double, whole bigint, rest bigint")
    # Spark knows the size of a written table, and sends this one along as long as it is small.
    table = stored(table.coalesce(1), "targets")
    keys = sizes.groupBy("source_key", "draw").agg(F.sum("size").alias("words"))
    ends = (running_totals(keys, "source_key", ["draw"], "words")
            .join(table.select("source_key", "rest"), "source_key")
            .where("before <= rest and rest < before + words")
            .select("source_key", F.col("draw").alias("cut"),
                    ((F.col("rest") - F.col("before")) / F.col("words")).alias("part")))
    return table.join(ends, "source_key", "left").drop("rest").repartition(1)


def _last_pass(size: Column) -> Column:
    """Words that the last pass takes of a document."""
    return (F.when(F.col("draw") < F.col("cut"), size)
            .when(F.col("draw") == F.col("cut"), F.round(size * F.col("part")).cast("bigint"))
            .otherwise(F.lit(0)))


def mix_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, epochs: int = EPOCHS,
             seed: int = SEED) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, source_size, target, taken.

    ``taken`` counts the words that the mix takes of the document, repeats
    included.  A null text has no words; a null source is a source of its own;
    rows that repeat a doc_id within a source are taken alike.  The result
    depends on the rows and the seed only.
    """
    sizes = stored(sized(docs, seed), "sizes")
    return (sizes.join(stored(budgets(sizes, weights, epochs), "budgets"), "source_key")
            .select("doc_id", "size", "source_size", "target",
                    (F.col("whole") * F.col("size") + _last_pass(F.col("size"))).alias("taken")))


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, epochs: int = EPOCHS,
          seed: int = SEED) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated or left out as the plan says.

    At most one document per source is shortened, to the words that complete
    the budget.  Texts are read once more but not shuffled while the table of
    budgets, one row per source, is small enough for Spark to send it along.
    """
    plan = stored(budgets(stored(sized(docs, seed), "sizes"), weights, epochs), "budgets")
    plan = plan.select("source_key", F.struct("whole", "cut", "part").alias("plan"))
    key, budget, copies = (unused_name(docs, n) for n in ("source_key", "plan", "copies"))
    rows = docs.join(plan.toDF(key, budget), _source_key(docs["source"].cast("string")) == F.col(key))
    draw, cut = _draw(docs["doc_id"], seed), F.col(f"{budget}.cut")
    times = F.col(f"{budget}.whole") + F.coalesce((draw < cut).cast("int"), F.lit(0))
    whole = (rows.withColumn(copies, F.explode(F.array_repeat(F.lit(0), times.cast("int"))))
             .select(docs.columns))

    @F.pandas_udf("string")
    def opening(text, share):
        from re import finditer
        out = []
        for t, s in zip(text, share):
            ends = [m.end() for m in finditer(WORD, t)]
            count = int(len(ends) * s + 0.5)
            out.append(t[:ends[count - 1]] if count else "")
        return type(text)(out, dtype=object)

    part = F.col(f"{budget}.part")
    shortened = (rows.where((draw == cut) & (part > 0) & docs["text"].isNotNull())
                 .select(*[opening(docs["text"], part).alias(c) if c == "text" else docs[c]
                           for c in docs.columns]).where("text <> ''"))
    return whole.unionByName(shortened)
