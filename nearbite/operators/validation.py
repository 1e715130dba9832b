"""Review validation: every reason a review cannot be used, one row each.

Reference checks are left joins against the dimension tables, each reduced to
its key (and, for menus, the owning restaurant) before the join; the reasons
are built as an array of conditional literals and exploded, so a review with
three problems yields three rows and a clean review none.  The same function
serves batch tables and streams (stream-static joins).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ratings import UNKNOWN_MENU

# Reason codes, in the order they are tested.
REASONS = ("anonymous", "unknown_user", "unknown_menu", "menu_not_found",
           "menu_of_other_restaurant", "no_rating", "rating_out_of_range",
           "unknown_restaurant")


def with_reasons(reviews: DataFrame, users: DataFrame, restaurants: DataFrame,
                 menus: DataFrame) -> DataFrame:
    """``reviews`` plus ``reasons``: the array of reason codes that hold."""
    u = users.select("user_id", F.lit(True).alias("_user_found"))
    r = restaurants.select("restaurant_id", F.lit(True).alias("_rest_found"))
    m = menus.select("menu_id", F.col("restaurant_id").alias("_menu_rest"),
                     F.lit(True).alias("_menu_found"))
    j = (reviews.join(u, "user_id", "left").join(r, "restaurant_id", "left")
         .join(m, "menu_id", "left"))
    user, menu, like = F.col("user_id"), F.col("menu_id"), F.col("like_dislike")
    known_menu = menu.isNotNull() & (menu != UNKNOWN_MENU)
    tests = {
        "anonymous": user.isNull(),
        "unknown_user": user.isNotNull() & F.col("_user_found").isNull(),
        "unknown_menu": ~known_menu,
        "menu_not_found": known_menu & F.col("_menu_found").isNull(),
        "menu_of_other_restaurant": F.col("_menu_found")
                                    & (F.col("_menu_rest") != F.col("restaurant_id")),
        "no_rating": like.isNull(),
        "rating_out_of_range": like.isNotNull() & ~like.isin(0, 1),
        "unknown_restaurant": F.col("_rest_found").isNull(),
    }
    flags = F.array(*[F.when(F.coalesce(tests[k], F.lit(False)), F.lit(k))
                      for k in REASONS])
    reasons = F.filter(flags, lambda x: x.isNotNull())
    return j.select(*reviews.columns, reasons.alias("reasons"))


def reason_rows(flagged: DataFrame) -> DataFrame:
    """(_id, reason) for every reason of every review."""
    return flagged.select("_id", F.explode("reasons").alias("reason"))


def clean_part(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.size("reasons") == 0).drop("reasons")


def quarantine_part(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.size("reasons") > 0)
