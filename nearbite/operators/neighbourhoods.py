"""Work on each anchor's nearby ratings, group by group.

Every rating is near hundreds of anchors, so a table of (anchor, rating) pairs
is some hundred times larger than the ratings.  It is never shuffled here.
Anchors who live close together form a block: each takes the nearby restaurant
whose hash is smallest, which neighbours mostly share.  A block gets one copy of
the ratings near any of its anchors.  Large blocks are cut by anchor and by
rater, so that a group stays small however popular a restaurant is.  Pairs are
formed only inside a group, whose function returns what is asked of them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ratings import as_anchor

# A group has about so many anchors and ratings at most.
GROUP_ANCHORS, GROUP_RATINGS = 128, 16_000

# A popular restaurant's ratings are dealt to so many tasks to find their blocks.
SALTS = 16

# Rows of a batch that a group returns.
_BATCH = 65_536


def _share(key: str, parts: Column | int) -> Column:
    return F.pmod(F.xxhash64(key), parts)


def _numbers(size: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(size) - 1))


def blocks(near: DataFrame, ratings: DataFrame) -> DataFrame:
    """(anchor_id, block, parts, buckets): each anchor's block and how it is cut."""
    first = F.min(F.struct(F.xxhash64("restaurant_id").alias("hash"), "restaurant_id"))
    home = as_anchor(near).groupBy("anchor_id").agg(first["restaurant_id"].alias("block"))
    rated = ratings.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("n"))
    buckets = (as_anchor(near).join(home, "anchor_id").select("block", "restaurant_id").distinct()
               .join(rated, "restaurant_id").groupBy("block")
               .agg(F.ceil(F.sum("n") / GROUP_RATINGS).alias("buckets")))
    parts = home.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / GROUP_ANCHORS).alias("parts"))
    return home.join(parts.join(buckets, "block"), "block")


def _dealt_ratings(near: DataFrame, ratings: DataFrame, homes: DataFrame) -> DataFrame:
    """The ratings near each block's anchors, by (block, slot)."""
    places = (as_anchor(near).join(homes, "anchor_id")
              .select("restaurant_id", "block", "parts", "buckets").distinct()
              .withColumn("salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SALTS - 1).cast("bigint")))))
    return (ratings.withColumn("salt", _share("user_id", SALTS)).join(places, ["restaurant_id", "salt"])
            .withColumn("part", _numbers("parts"))
            .select("block", (F.col("part") * F.col("buckets") + _share("user_id", F.col("buckets"))).alias("slot"),
                    "user_id", "restaurant_id", "menu_id", "rating"))


def _dealt_anchors(rows: DataFrame, homes: DataFrame, rater: str | None = None) -> DataFrame:
    """Rows of anchors, sent to all groups of their anchor or to the one with ``rater``."""
    placed = rows.join(homes, "anchor_id")
    placed = placed.withColumn("bucket", _share(rater, F.col("buckets")) if rater else _numbers("buckets"))
    # A new name for the block, as both sides of a cogroup may come from the same rows.
    return placed.select(F.col("block").alias("area"),
                         (_share("anchor_id", F.col("parts")) * F.col("buckets") + F.col("bucket")).alias("slot"),
                         *rows.columns)


def _in_groups(ratings: DataFrame, anchors: DataFrame, function: Callable, schema: str) -> DataFrame:
    types = {"bigint": pa.int64(), "double": pa.float64()}
    fields = pa.schema([(name, types[kind]) for name, kind in map(str.split, schema.split(", "))])

    def run(ratings: pa.Table, anchors: pa.Table) -> pa.Table:
        if not len(ratings) or not len(anchors):
            return fields.empty_table()
        found = pa.table(function(Group(ratings, anchors)), names=fields.names).cast(fields)
        return pa.concat_tables([found.slice(at, _BATCH) for at in range(0, max(len(found), 1), _BATCH)])

    return (ratings.groupBy("block", "slot").cogroup(anchors.groupBy("area", "slot"))
            .applyInArrow(run, schema))


def matches(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions (in ``left``, in ``right``) of all pairs of equal values."""
    order = np.argsort(right, kind="stable")
    start, end = (np.searchsorted(right[order], left, side) for side in ("left", "right"))
    sizes = end - start
    at = np.repeat(np.arange(len(left)), sizes)
    within = np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return at, order[start[at] + within]


class Group:
    """Ratings, anchors who may be near them, and the pairs of both that are near.

    Row ``k`` of the pairs is the rating ``row[k]`` near the anchor of number
    ``anchor[k]``; ``pair[k]`` numbers its (rater, anchor).
    """

    def __init__(self, ratings: pa.Table, anchors: pa.Table):
        column = lambda table, name: table.column(name).to_numpy()
        self.user, self.place, self.menu, self.rating = (
            column(ratings, name) for name in ("user_id", "restaurant_id", "menu_id", "rating"))
        self.users, self.rater = np.unique(self.user, return_inverse=True)
        kind = column(anchors, "kind")
        self.rows = {k: anchors.filter(pa.array(kind == k)) for k in (NEAR, OWN, EDGE)}
        near = self.rows[NEAR]
        self.anchors, number = np.unique(column(near, "anchor_id"), return_inverse=True)
        self.row, at = matches(self.place, column(near, "key"))
        self.anchor = number[at]
        self.pair = self.rater[self.row] * len(self.anchors) + self.anchor
        self.value = self.rating[self.row]

    def sums(self, pair: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        """Number or sum of values per (rater, anchor)."""
        return np.bincount(pair, values, len(self.users) * len(self.anchors))

    def known(self, kind: int) -> tuple[np.ndarray, ...]:
        """The anchor's number, restaurant or rater, menu and value of the rows of a kind."""
        rows = self.rows[kind]
        anchor, key, menu, value = (rows.column(c).to_numpy() for c in ("anchor_id", "key", "menu_id", "value"))
        return np.searchsorted(self.anchors, anchor), key, menu, value

    def varied(self) -> np.ndarray:
        """Whether a (rater, anchor) has two different ratings."""
        some = np.zeros(len(self.users) * len(self.anchors))
        some[self.pair] = self.value
        differ = np.zeros(len(some), bool)
        differ[self.pair[self.value != some[self.pair]]] = True
        return differ

    @staticmethod
    def items(places: np.ndarray, menus: np.ndarray) -> np.ndarray:
        """A number for each (restaurant, menu)."""
        (_, place), (known, menu) = (np.unique(ids, return_inverse=True) for ids in (places, menus))
        return place * len(known) + menu

    def names(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids (anchor, rater) of numbered pairs."""
        return self.anchors[pairs % len(self.anchors)], self.users[pairs // len(self.anchors)]


# Kinds of rows about an anchor: a restaurant near it, its own rating there, a rater's weight.
NEAR, OWN, EDGE = 0, 1, 2


def _about(rows: DataFrame, kind: int, key: str, menu: Column, value: Column) -> DataFrame:
    return rows.select("anchor_id", F.lit(kind).alias("kind"), F.col(key).alias("key"),
                       menu.cast("bigint").alias("menu_id"), value.cast("double").alias("value"))


def _near_rows(near: DataFrame) -> DataFrame:
    return _about(as_anchor(near), NEAR, "restaurant_id", F.lit(0), F.lit(0))


def _own_rows(near: DataFrame, ratings: DataFrame) -> DataFrame:
    own = (ratings.withColumnRenamed("user_id", "anchor_id")
           .join(as_anchor(near), ["anchor_id", "restaurant_id"], "left_semi"))
    return _about(own, OWN, "restaurant_id", F.col("menu_id"), F.col("rating"))


def _similar(group: Group) -> tuple[np.ndarray, ...]:
    """Numbers of the pairs (varied rater, anchor), and per pair what is known of them.

    That is the rater's number of items and their mean, the similarity, the
    number of shared items and of the anchor's, and whether the anchor is varied.
    """
    count = group.sums(group.pair)
    mean = group.sums(group.pair, group.value) / np.maximum(count, 1)
    spread = group.sums(group.pair, (group.value - mean[group.pair]) ** 2)
    # The anchors' own ratings, less their means.
    anchor, place, menu, value = group.known(OWN)
    size = len(group.anchors)
    own_count = np.bincount(anchor, minlength=size)
    own = value - (np.bincount(anchor, value, size) / np.maximum(own_count, 1))[anchor]
    own_spread = np.bincount(anchor, own ** 2, size)
    low, high = np.full(size, np.inf), np.full(size, -np.inf)
    np.minimum.at(low, anchor, value)
    np.maximum.at(high, anchor, value)
    # Ratings of the same item by an anchor and a rater.
    items = group.items(np.r_[group.place, place], np.r_[group.menu, menu])
    row, at = matches(items[:len(group.place)], items[len(group.place):])
    pair = group.rater[row] * size + anchor[at]
    shared = group.sums(pair)
    dot = group.sums(pair, own[at] * (group.rating[row] - mean[pair]))
    pairs = np.flatnonzero(group.varied())
    to = pairs % size
    varied_anchor = (low < high)[to]
    with np.errstate(divide="ignore", invalid="ignore"):
        similarity = 100 * dot[pairs] / np.sqrt(spread[pairs] * own_spread[to])
    return pairs, count[pairs], mean[pairs], similarity, shared[pairs], own_count[to], varied_anchor


def varied_neighbours(near: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per anchor and nearby rater whose ratings there are not all equal.

    ``similarity`` and ``anchor_items`` are NULL where the anchor's own are.
    """

    def listed(group: Group) -> list:
        pairs, count, mean, similarity, shared, own_count, varied_anchor = _similar(group)
        return [*group.names(pairs), count, mean, pa.array(similarity, mask=~varied_anchor), shared,
                pa.array(own_count, mask=~varied_anchor)]

    homes = blocks(near, ratings)
    about = _near_rows(near).union(_own_rows(near, ratings))
    return _in_groups(_dealt_ratings(near, ratings, homes), _dealt_anchors(about, homes), listed,
                      "anchor_id bigint, user_id bigint, n_items bigint, mean_rating double, "
                      "similarity double, shared_items bigint, anchor_items bigint")


def centered_local_ratings(near: DataFrame, ratings: DataFrame) -> DataFrame:
    """Local ratings of varied raters minus their local mean."""

    def centered(group: Group) -> list:
        mean = group.sums(group.pair, group.value) / np.maximum(group.sums(group.pair), 1)
        kept = group.varied()[group.pair]
        row, pair = group.row[kept], group.pair[kept]
        return [*group.names(pair), group.place[row], group.menu[row], group.value[kept] - mean[pair]]

    homes = blocks(near, ratings)
    return _in_groups(_dealt_ratings(near, ratings, homes), _dealt_anchors(_near_rows(near), homes), centered,
                      "anchor_id bigint, user_id bigint, restaurant_id bigint, menu_id bigint, deviation double")


def local_counts(near: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per anchor with any: the distinct raters near it and their ratings there."""

    def counted(group: Group) -> list:
        size = len(group.anchors)
        raters = (group.sums(group.pair).reshape(-1, size) > 0).sum(axis=0)
        return [group.anchors, raters, np.bincount(group.anchor, minlength=size)]

    homes = blocks(near, ratings)
    parts = _in_groups(_dealt_ratings(near, ratings, homes), _dealt_anchors(_near_rows(near), homes), counted,
                       "anchor_id bigint, local_raters bigint, local_ratings bigint")
    return (parts.groupBy("anchor_id").agg(F.sum("local_raters").alias("local_raters"),
                                           F.sum("local_ratings").alias("local_ratings"))
            .where("local_ratings > 0"))


def neighbourhood_sizes(anchors: DataFrame, near: DataFrame,
                        ratings: DataFrame) -> DataFrame:
    """Per anchor: nearby restaurants, distinct local raters, local ratings."""
    restaurants = (near.groupBy("user_id")
                   .agg(F.count(F.lit(1)).alias("near_restaurants")))
    local = local_counts(near, ratings).withColumnRenamed("anchor_id", "user_id")
    zero = F.lit(0).cast("bigint")
    return (anchors.select("user_id").join(restaurants, "user_id", "left")
            .join(local, "user_id", "left")
            .select("user_id",
                    F.coalesce("near_restaurants", zero).alias("near_restaurants"),
                    F.coalesce("local_raters", zero).alias("local_raters"),
                    F.coalesce("local_ratings", zero).alias("local_ratings")))


def _given_weights(group: Group) -> np.ndarray:
    """The weight of each (rater, anchor) that came with the group, zero for those without."""
    anchor, rater, _, weight = group.known(EDGE)
    at = np.minimum(np.searchsorted(group.users, rater), len(group.users) - 1)
    found = group.users[at] == rater
    return group.sums(at[found] * len(group.anchors) + anchor[found], weight[found])


def _similarity_weights(group: Group) -> np.ndarray:
    """The similarity of each (rater, anchor), to 6 decimals, zero where it is not positive."""
    pairs, _, _, similarity, _, _, varied_anchor = _similar(group)
    rounded = np.floor(np.where(varied_anchor, similarity, 0) * 1e6 + 0.5) / 1e6
    weight = np.zeros(len(group.users) * len(group.anchors))
    weight[pairs] = np.where(rounded > 0, rounded, 0)
    return weight


def _weighed(near: DataFrame, ratings: DataFrame, weights: DataFrame | None,
             function: Callable, schema: str) -> DataFrame:
    """Apply ``function`` to groups and the weights of their pairs.

    Without ``weights`` these are the positive similarities by the same ratings.
    A group has all that they depend on, so they are worked out where they are
    used and never shuffled.
    """
    weigh = _similarity_weights if weights is None else _given_weights

    def run(group: Group) -> list:
        return function(group, weigh(group)[group.pair])

    homes = blocks(near, ratings)
    if weights is None:
        about = _dealt_anchors(_near_rows(near).union(_own_rows(near, ratings)), homes)
    else:
        edges = _about(weights, EDGE, "user_id", F.lit(0), F.col("weight"))
        about = _dealt_anchors(_near_rows(near), homes).union(_dealt_anchors(edges, homes, "key"))
    return _in_groups(_dealt_ratings(near, ratings, homes), about, run, schema)


def weighted_ratings(near: DataFrame, ratings: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """The local ratings of raters with a weight in (anchor_id, user_id, weight), all above zero.

    Without ``weights`` a rater weighs as much as their positive similarity.
    """

    def weighted(group: Group, weight: np.ndarray) -> list:
        kept = weight > 0
        row = group.row[kept]
        return [*group.names(group.pair[kept]), group.place[row], group.menu[row], group.value[kept], weight[kept]]

    return _weighed(near, ratings, weights, weighted,
                    "anchor_id bigint, user_id bigint, restaurant_id bigint, menu_id bigint, "
                    "rating double, weight double")


def weighted_sums(near: DataFrame, ratings: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Per anchor and nearby menu: the sums of weights and of weighted ratings, in parts to add up."""

    def summed(group: Group, weight: np.ndarray) -> list:
        kept = weight > 0
        weight, row, size = weight[kept], group.row[kept], len(group.anchors)
        _, first, item = np.unique(group.items(group.place, group.menu), return_index=True, return_inverse=True)
        cell = item[row] * size + group.anchor[kept]
        total = np.bincount(cell, weight, len(first) * size)
        cells = np.flatnonzero(total)
        at = first[cells // size]
        return [group.anchors[cells % size], group.place[at], group.menu[at], total[cells],
                np.bincount(cell, weight * group.value[kept], len(total))[cells]]

    return _weighed(near, ratings, weights, summed,
                    "anchor_id bigint, restaurant_id bigint, menu_id bigint, weight double, weighted double")
