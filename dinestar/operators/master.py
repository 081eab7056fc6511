"""One clean record for each restaurant, settled from listings that disagree.

Every column is a vote of its own: the value that most of a restaurant's listings
carry wins.  Votes are counted by restaurant, column and value, so a restaurant
with very many listings is counted in parts, and no task holds all its values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from dinestar.functions import trim_spaces, url_key

#: Columns that say something about the restaurant rather than about one listing.
SETTLED = ["name", "address", "online_order", "book_table", "rate", "votes", "phone", "location", "rest_type",
           "dish_liked", "cuisines", "approx_cost"]


def _vote(column: str) -> Column:
    """A listing's value for ``column``; null where it says nothing."""
    value = trim_spaces(column)
    says = value != ""
    if column == "phone":
        says &= ~value.ilike("%not%available%")
    return F.when(says, value)


def restaurant_master(raw: DataFrame) -> DataFrame:
    """One row per restaurant (url key) with the most frequent value of each column,
    of equally frequent ones the smallest, and in how many columns its listings
    disagree (``conflicts``).  Listings without a url belong to no restaurant."""
    votes = F.array(*[F.struct(F.lit(c).alias("column"), _vote(c).alias("value")) for c in SETTLED])
    counted = (raw.where("url IS NOT NULL").select(url_key("url").alias("url_key"), F.explode(votes).alias("vote"))
               .groupBy("url_key", "vote.column", "vote.value").agg(F.count(F.lit(1)).alias("n")))
    first = F.min(F.when(F.col("value").isNotNull(), F.struct(-F.col("n"), "value")))
    settled = counted.groupBy("url_key", "column").agg(first["value"].alias("value"), F.count("value").alias("values"))
    return settled.groupBy("url_key").agg(
        *[F.max(F.when(F.col("column") == c, F.col("value"))).alias(c) for c in SETTLED],
        F.count_if(F.col("values") > 1).alias("conflicts"))
