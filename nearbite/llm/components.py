"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _roots(edges: DataFrame) -> DataFrame:
    """(node, top): each node's smallest neighbour, followed down to one that has none smaller."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    tops = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                  .select("node", F.least("node", "near").alias("top")), "tops")
    before = None
    while True:
        total = tops.agg(F.sum(F.col("top").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return tops
        before = total
        further = tops.select(F.col("node").alias("via"), F.col("top").alias("next"))
        tops = stored(tops.join(further, tops["top"] == further["via"])
                      .select("node", F.col("next").alias("top")), "tops")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b).

    A component is named by its smallest node.  Each pass merges every node
    into the end of its chain of smallest neighbours.  Links inside a merged
    node vanish and equal ones become one, so at most half of the nodes are
    left for the next pass, and later passes read little.  Every table is
    written, and joins read written tables on both sides, so Spark can split
    the rows of a node with very many links.
    """
    ordered = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    edges = stored(links.where("a <> b").select(*ordered("a", "b")).distinct(), "links")
    passes = [_roots(edges)]
    while True:
        tops = passes[-1]
        one, other = tops.toDF("one", "low"), tops.toDF("other", "high")
        edges = stored(edges.join(one, edges["a"] == one["one"]).join(other, F.col("b") == F.col("other"))
                       .where("low <> high").select(*ordered("low", "high")).distinct(), "links")
        if edges.isEmpty():
            break
        passes.append(_roots(edges))
    named = passes.pop().toDF("node", "component")
    while passes:
        upper = named.toDF("merged", "name")
        lower = passes.pop()
        named = stored(lower.join(upper, lower["top"] == upper["merged"], "left")
                       .select("node", F.coalesce("name", "top").alias("component")), "labels")
    return named


def first_reachable(size: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the first node reachable over the given links."""
    root = np.arange(size)
    while len(one):
        low = np.minimum(root[one], root[other])
        if (low == root[one]).all() and (low == root[other]).all():
            break
        np.minimum.at(root, one, low)
        np.minimum.at(root, other, low)
    return root
