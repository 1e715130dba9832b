"""Wide item-by-user rating matrices and back.

A matrix with one column per user cannot be a DataFrame at scale: the column
set would grow with the users, and ``pivot`` without explicit values first
collects every distinct user to the driver.  The wide form here is tiled
instead, as block matrices are: users are split into blocks of ``width``
consecutive ids, and each row holds one item's ratings for one block, in the
fixed columns ``u0`` .. ``u{width-1}``.  Cell ``uj`` of the row for block
``b`` belongs to user ``b * width + j``; a NULL cell is a user without a
rating of the item.  Only tiles holding at least one rating exist, so the
wide form is never larger than ``width`` times the long one, and a popular
item spreads over as many rows as its raters need rather than one huge row.

Building the tiles is one grouped aggregation over (item, block).  Most tiles
hold few ratings, so only the rated cells are grouped, and a row gets its full
width when it leaves; unpivoting is a narrow ``unpivot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Users per row of the tiled matrix.
TILE_WIDTH = 64


def slot_columns(width: int = TILE_WIDTH) -> list[str]:
    return [f"u{j}" for j in range(width)]


def rating_matrix(ratings: DataFrame, item_cols: list[str],
                  value_col: str = "rating",
                  width: int = TILE_WIDTH) -> DataFrame:
    """Tile long (user_id, item..., value) rows into the wide form.

    Each cell holds the mean of the user's non-NULL values for the item, so
    raw reviews can be tiled directly; rows without a value make no cell.
    Output columns: the item columns, ``user_block``, then ``u0`` ..
    ``u{width-1}``.
    """
    # Integer arithmetic keeps 64-bit ids exact; pmod handles negative ids.
    slot = F.pmod(F.col("user_id"), F.lit(width).cast("bigint"))
    block = F.expr(f"(user_id - pmod(user_id, {width})) div {width}")
    long = (ratings.where(F.col("user_id").isNotNull()
                          & F.col(value_col).isNotNull())
            .select(*item_cols, block.alias("user_block"),
                    slot.cast("int").alias("slot"),
                    F.col(value_col).cast("double").alias("value")))
    cells = long.groupBy(*item_cols, "user_block", "slot").agg(F.avg("value").alias("value"))
    tiles = (cells.groupBy(*item_cols, "user_block")
             .agg(F.map_from_entries(F.collect_list(F.struct("slot", "value"))).alias("cells")))
    return tiles.select(*item_cols, "user_block",
                        *[F.try_element_at("cells", F.lit(j)).alias(c)
                          for j, c in enumerate(slot_columns(width))])


def unpivot_rating_matrix(matrix: DataFrame, item_cols: list[str],
                          keep_empty: bool = False,
                          users: DataFrame | None = None,
                          width: int = TILE_WIDTH) -> DataFrame:
    """Long (item..., user_id, rating) rows from the tiled wide form.

    By default empty cells are dropped, which gives back exactly the rows the
    matrix was built from.  With ``keep_empty`` the empty cells of the stored
    tiles come back with a NULL rating; pass ``users`` (a frame with
    ``user_id``) to keep only cells of known users, since a block may name
    ids no user has.  Tiles without any rating are not stored, so empty cells
    are never materialised for every item and every user.
    """
    slots = slot_columns(width)
    cells = matrix.unpivot([*item_cols, "user_block"], slots, "slot", "rating")
    user = (F.col("user_block") * F.lit(width)
            + F.substring("slot", 2, 8).cast("bigint")).alias("user_id")
    out = cells.select(*item_cols, user, "rating")
    if not keep_empty:
        return out.where(F.col("rating").isNotNull())
    if users is not None:
        out = out.join(users.select("user_id").distinct(), "user_id", "left_semi")
    return out.select(*item_cols, "user_id", "rating")
