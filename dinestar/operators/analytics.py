"""Business questions over raw listings, stored facts and dimensions.

Every question is a declarative plan on built-in functions: filters and
projections reach the Parquet scan, cuisine lists are exploded with a
``Generate`` (no shuffle), and groupings aggregate partially before their
shuffle, so a heavily skewed city or cuisine only costs one partial row per
task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from dinestar.functions import (
    norm, read_cost, read_count, read_number, read_whole_number, rating_text,
    rounded_mean, split_list, trim_spaces, url_key, clean_tokens,
)
from dinestar.operators.reviews import review_entries


def _yes(c: str, trim: bool) -> F.Column:
    col = F.col(c)
    if trim:
        col = F.trim(col)
    return F.lower(col) == F.lit("yes")


def offers_service() -> F.Column:
    """Online order or table booking, by the untrimmed flags."""
    return _yes("online_order", trim=False) | _yes("book_table", trim=False)


def missing_phone() -> F.Column:
    p = F.col("phone")
    return p.isNull() | (F.trim(p) == F.lit("")) | p.ilike("%not%available%")


# ---------------------------------------------------------------- measures

def typed_measures(raw: DataFrame) -> DataFrame:
    """Rating, cost for two and votes read from their text, per raw row."""
    return raw.select(
        "url", "rate", "approx_cost", F.col("votes").alias("votes_text"),
        read_whole_number(rating_text("rate")).cast("double").alias("rating"),
        read_cost("approx_cost").try_cast("bigint").alias("cost_for_two"),
        read_whole_number("votes").try_cast("bigint").alias("votes"),
    )


# ---------------------------------------------------------------- cuisines

def cuisine_city_pairs(raw: DataFrame) -> DataFrame:
    """One normalised cuisine token per listing and token, with its city."""
    return (raw.where(F.col("cuisines").isNotNull() & F.col("listed_in_city").isNotNull())
            .select(F.explode(split_list("cuisines")).alias("token"), F.col("listed_in_city").alias("city"))
            .select(norm("token").alias("cuisine"), "city"))


def cuisines_by_city(raw: DataFrame, sort: bool = True) -> DataFrame:
    """Cuisine mentions per city, most frequent first within each city."""
    counted = (cuisine_city_pairs(raw).groupBy("city", "cuisine")
               .agg(F.count(F.lit(1)).alias("total_orders"))
               .select("cuisine", "city", "total_orders"))
    if sort:
        counted = counted.orderBy(F.col("city").asc(), F.col("total_orders").desc())
    return counted


def budget_cuisines(raw: DataFrame, merge_padded: bool = True, sort: bool = True) -> DataFrame:
    """Mean cost per cuisine token, thousands commas removed.

    With ``merge_padded`` tokens are grouped after trimming (' Chinese' and
    'Chinese' merge); without it they are grouped exactly as split and only
    labelled with the trimmed token, so a label can repeat.
    """
    tokens = (raw.where(F.col("approx_cost").isNotNull())
              .select(F.explode(split_list("cuisines")).alias("token"),
                      read_cost("approx_cost", strip_commas=True).alias("cost")))
    if merge_padded:
        out = (tokens.groupBy(trim_spaces("token").alias("cuisine"))
               .agg(rounded_mean("cost").alias("avg_cost")))
    else:
        out = (tokens.groupBy("token").agg(rounded_mean("cost").alias("avg_cost"))
               .select(trim_spaces("token").alias("cuisine"), "avg_cost"))
    if sort and merge_padded:
        out = out.orderBy(F.col("avg_cost").asc_nulls_last())
    return out


def city_cuisine_cost_profile(raw: DataFrame) -> DataFrame:
    """Per city and cuisine: listings mentioning it and their mean cost."""
    tokens = (raw.where(F.col("cuisines").isNotNull() & F.col("listed_in_city").isNotNull())
              .select(F.col("listed_in_city").alias("city"),
                      F.explode(split_list("cuisines")).alias("token"),
                      read_cost("approx_cost", strip_commas=True).alias("cost"))
              .select("city", norm("token").alias("cuisine"), "cost")
              .where(F.col("cuisine") != F.lit("")))
    return (tokens.groupBy("city", "cuisine")
            .agg(F.count(F.lit(1)).alias("listings"), rounded_mean("cost").alias("avg_cost")))


def listing_cube(raw: DataFrame) -> DataFrame:
    """Listings, distinct restaurants and mean cost by city, listing type and kind of
    place, and all subtotals.  ``by_city`` and the like tell a subtotal, which has
    null there, from rows where the value itself is null."""
    groups = {"city": "listed_in_city", "type": "listed_in_type", "place": "rest_type"}
    rows = raw.select(*[F.col(column).alias(name) for name, column in groups.items()], url_key("url").alias("url_key"),
                      read_cost("approx_cost", strip_commas=True).alias("cost"))
    return (rows.cube(*groups).agg(
        *[(F.grouping(name) == 0).alias(f"by_{name}") for name in groups], F.count(F.lit(1)).alias("listings"),
        F.count_distinct("url_key").alias("restaurants"), rounded_mean("cost").alias("avg_cost"))
        .select(*[f"by_{name}" for name in groups], *groups, "listings", "restaurants", "avg_cost"))


def cuisine_cooccurrence(raw: DataFrame) -> DataFrame:
    """Listings naming each unordered pair of different cuisines.

    Pairs are generated inside each row from its own (small, bounded) cuisine
    list and counted with a partial aggregation; no join is needed.
    """
    cuisines = raw.where(F.col("cuisines").isNotNull()).select(
        F.array_sort(clean_tokens("cuisines")).alias("cs"))
    pairs = cuisines.select(F.explode(F.flatten(F.transform(
        "cs", lambda a, i: F.transform(F.slice("cs", i + 2, F.size("cs")),
                                       lambda b: F.struct(a.alias("cuisine_a"), b.alias("cuisine_b")))
    ))).alias("p"))
    return (pairs.groupBy("p.cuisine_a", "p.cuisine_b")
            .agg(F.count(F.lit(1)).alias("listings")))


def dish_popularity_shift_by_type(raw: DataFrame, top: int = 5) -> DataFrame:
    """Liked dishes whose share of listings differs most between Buffet and
    Delivery listings (delivery share minus buffet share)."""
    kind = norm("listed_in_type")
    rows = raw.where(kind.isin("buffet", "delivery")).select(
        kind.alias("kind"), F.col("dish_liked"))
    with_dishes = rows.where(F.col("dish_liked").isNotNull())
    # Two scalars: the number of rows of each type that name any dish.
    totals = with_dishes.agg(
        F.count_if(F.col("kind") == "buffet").alias("buffet_rows"),
        F.count_if(F.col("kind") == "delivery").alias("delivery_rows")).first()
    dishes = (with_dishes.select("kind", F.explode(clean_tokens("dish_liked")).alias("dish"))
              .groupBy("dish").agg(
                  F.count_if(F.col("kind") == "buffet").alias("buffet_listings"),
                  F.count_if(F.col("kind") == "delivery").alias("delivery_listings")))

    def share(count_col: str, rows: int) -> F.Column:
        return F.col(count_col) / F.lit(float(rows)) if rows else F.lit(0.0)

    shares = dishes.select(
        "dish", "buffet_listings", "delivery_listings",
        (share("delivery_listings", totals["delivery_rows"])
         - share("buffet_listings", totals["buffet_rows"])).alias("shift"))
    ranked = shares.orderBy(F.abs("shift").desc(), F.col("dish").asc()).limit(top)
    w = Window.orderBy(F.abs("shift").desc(), F.col("dish").asc())
    return ranked.select(F.row_number().over(w).cast("bigint").alias("rank"), "dish",
                         "buffet_listings", "delivery_listings", "shift")


# ---------------------------------------------------------------- costs

def avg_cost_by_type(raw: DataFrame, strip_commas: bool = False, sort: bool = True) -> DataFrame:
    """Mean readable cost per listing type as stored (NULL is a group)."""
    out = (raw.select(F.col("listed_in_type").alias("restaurant_type"),
                      read_cost("approx_cost", strip_commas).alias("cost"))
           .where(F.col("cost").isNotNull())
           .groupBy("restaurant_type").agg(rounded_mean("cost").alias("avg_cost_for_two")))
    if sort:
        out = out.orderBy(F.col("avg_cost_for_two").asc())
    return out


def single_cuisine_cost(raw: DataFrame, cuisines: tuple[str, ...] = ("north indian", "south indian"),
                        strip_commas: bool = False) -> DataFrame:
    """Mean cost of listings whose whole cuisine list is one of ``cuisines``
    (compared case-insensitively), grouped by the list as stored."""
    return (raw.where(norm("cuisines").isin(*cuisines))
            .groupBy("cuisines")
            .agg(rounded_mean(read_cost("approx_cost", strip_commas)).alias("avg_cost_for_two")))


# ---------------------------------------------------------------- services

def service_count(raw: DataFrame) -> DataFrame:
    return raw.where(offers_service()).agg(F.count(F.lit(1)).alias("total_delivery_restaurants"))


def missing_phone_count(raw: DataFrame) -> DataFrame:
    return (raw.where(offers_service() & missing_phone())
            .agg(F.count(F.lit(1)).alias("delivery_with_missing_phone")))


def service_phone_summary(raw: DataFrame) -> DataFrame:
    """Service-offering listings and those missing a phone, in one pass."""
    return raw.where(offers_service()).agg(
        F.count(F.lit(1)).alias("total_delivery_restaurants"),
        F.count_if(missing_phone()).alias("missing_phone_count"))


def both_services(raw: DataFrame) -> DataFrame:
    """Listings taking both online orders and bookings (flags trimmed)."""
    return raw.where(_yes("online_order", trim=True) & _yes("book_table", trim=True)).select(
        "name", "address", "online_order", "book_table", "cuisines", "approx_cost")


def service_mix_by_city(raw: DataFrame) -> DataFrame:
    online = F.coalesce(_yes("online_order", trim=True), F.lit(False))
    booking = F.coalesce(_yes("book_table", trim=True), F.lit(False))
    return (raw.where(F.col("listed_in_city").isNotNull())
            .groupBy(F.col("listed_in_city").alias("city"))
            .agg(F.count(F.lit(1)).alias("listings"), F.count_if(online).alias("online"),
                 F.count_if(booking).alias("booking"), F.count_if(online & booking).alias("both")))


# ---------------------------------------------------------------- cities

def top_cities(raw: DataFrame, sort: bool = True) -> DataFrame:
    out = (raw.where(F.col("listed_in_city").isNotNull())
           .groupBy(F.col("listed_in_city").alias("city"))
           .agg(F.count(F.lit(1)).alias("total_restaurants")))
    if sort:
        out = out.orderBy(F.col("total_restaurants").desc())
    return out


def top_rated_per_city(raw: DataFrame, per_city: int = 3) -> DataFrame:
    """Best-rated restaurants (by url) per city.

    Rows are first reduced to one per (city, restaurant) by a partially
    aggregated group-by; the per-city ranking window then sees one row per
    restaurant, and Spark's window group limit keeps only the first few rows
    per city before the sort, so a city holding a third of all listings costs
    a bounded amount of memory.
    """
    per_restaurant = (raw.where(F.col("listed_in_city").isNotNull())
                      .select(F.col("listed_in_city").alias("city"), url_key("url").alias("url_key"),
                              read_number(rating_text("rate")).alias("rating"),
                              read_count("votes").alias("votes"))
                      .groupBy("city", "url_key")
                      .agg(F.max("rating").alias("rating"), F.max("votes").alias("votes"))
                      .where(F.col("rating").isNotNull()))
    w = Window.partitionBy("city").orderBy(F.col("rating").desc(), F.col("votes").desc_nulls_last(),
                                           F.col("url_key").asc())
    return (per_restaurant.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= per_city)
            .select("city", F.col("rank").cast("bigint").alias("rank"), "url_key", "rating", "votes"))


# ---------------------------------------------------------------- restaurants

def restaurant_listing_rollup(raw: DataFrame) -> DataFrame:
    """Per restaurant (url key): listing rows, distinct types, cities and
    names, best rating and most votes."""
    return (raw.select(url_key("url").alias("url_key"), norm("listed_in_type").alias("t"),
                       "listed_in_city", "name",
                       read_number(rating_text("rate")).alias("rating"),
                       read_count("votes").alias("v"))
            .groupBy("url_key")
            .agg(F.count(F.lit(1)).alias("listing_rows"),
                 F.count_distinct("t").alias("types"),
                 F.count_distinct("listed_in_city").alias("cities"),
                 F.count_distinct("name").alias("names"),
                 F.max("rating").alias("best_rating"),
                 F.max("v").alias("max_votes")))


def recent_restaurants(dim: DataFrame, as_of: dt.datetime, months: int = 3) -> DataFrame:
    """Restaurants stamped at or after ``as_of`` minus ``months`` calendar
    months (time of day kept, clamped to month end), newest first."""
    cutoff = F.timestamp_add("MONTH", F.lit(-months), F.lit(as_of).cast("timestamp_ntz"))
    return (dim.where(F.col("created_at") >= cutoff)
            .select("restaurant_id", "name", "address", "created_at")
            .orderBy(F.col("created_at").desc()))


# ---------------------------------------------------------------- facts

def top_rated(fact: DataFrame, restaurants: DataFrame, k: int = 10, with_address: bool = True) -> DataFrame:
    """The ``k`` best-rated facts with their restaurant.

    Rating descending, then votes descending with NULL votes first, then name
    and address ascending with NULLs last.  Spark plans the sort and limit as
    a per-partition top-k merge (``TakeOrderedAndProject``).
    """
    joined = (fact.where(F.col("rating").isNotNull()).select("restaurant_id", "rating", "votes")
              .join(restaurants.select("restaurant_id", "name", "address"), "restaurant_id"))
    ordered = joined.orderBy(F.col("rating").desc(), F.col("votes").desc_nulls_first(),
                             F.col("name").asc_nulls_last(), F.col("address").asc_nulls_last()).limit(k)
    cols = ["name", "address", "rating", "votes"] if with_address else ["name", "rating", "votes"]
    return ordered.select(*cols)


def stored_rating_by_type(fact: DataFrame, types: DataFrame) -> DataFrame:
    """Stored facts per listing type: facts, rated facts, mean rating, votes.

    Facts are aggregated by ``type_id`` before the join, so only one partial
    row per type and task crosses the shuffle.
    """
    per_type = fact.where(F.col("type_id").isNotNull()).groupBy("type_id").agg(
        F.count(F.lit(1)).alias("facts"), F.count("rating").alias("rated"),
        F.avg("rating").alias("avg_rating"), F.sum("votes").alias("total_votes"))
    return types.select("type_id", "listed_in_type").join(per_type, "type_id").select(
        "type_id", "listed_in_type", "facts", "rated", "avg_rating", "total_votes")


# ---------------------------------------------------------------- chains and price levels

def chain_footprint(raw: DataFrame) -> DataFrame:
    """Restaurant names listed under at least two urls: how many urls,
    cities, listing types and listing rows each such chain holds.

    Distinct counts run as one aggregation over (name, value) pairs with
    partial aggregation, so a chain holding a large share of all listings
    is reduced inside each task before the shuffle.
    """
    rows = raw.where(F.col("name").isNotNull()).select(
        norm("name").alias("name_key"), url_key("url").alias("url_key"),
        F.col("listed_in_city").alias("city"), norm("listed_in_type").alias("listing_type"))
    return (rows.groupBy("name_key")
            .agg(F.count_distinct("url_key").alias("urls"), F.count_distinct("city").alias("cities"),
                 F.count_distinct("listing_type").alias("types"), F.count(F.lit(1)).alias("listing_rows"))
            .where(F.col("urls") >= 2))


# Upper bounds (exclusive) of the cost-for-two bands and their labels.
COST_BANDS = [(300, "under 300"), (600, "300-599"), (1000, "600-999")]
TOP_COST_BAND = "1000 and above"


def cost_band(cost: F.Column) -> F.Column:
    band = F.when(cost < COST_BANDS[0][0], F.lit(COST_BANDS[0][1]))
    for upper, label in COST_BANDS[1:]:
        band = band.when(cost < upper, F.lit(label))
    return band.otherwise(F.lit(TOP_COST_BAND))


def cost_band_ratings(raw: DataFrame) -> DataFrame:
    """Per city and cost-for-two band (commas removed): listings, rated
    listings and their mean rating (the text before '/', not rounded)."""
    rows = (raw.where(F.col("listed_in_city").isNotNull())
            .select(F.col("listed_in_city").alias("city"),
                    read_cost("approx_cost", strip_commas=True).alias("cost"),
                    read_number(rating_text("rate")).alias("rating"))
            .where(F.col("cost").isNotNull()))
    return (rows.groupBy("city", cost_band(F.col("cost")).alias("cost_band"))
            .agg(F.count(F.lit(1)).alias("listings"), F.count("rating").alias("rated"),
                 F.avg("rating").alias("avg_rating")))


def votes_weighted_cuisine_rating(raw: DataFrame) -> DataFrame:
    """Per cuisine, the mean rating of its listings weighted by their votes.
    Only listings whose rating and votes can be read count."""
    rating, votes = read_number(rating_text("rate")), read_count("votes")
    both = rating.isNotNull() & votes.isNotNull()
    rows = raw.select(F.explode(F.array_distinct(clean_tokens("cuisines"))).alias("cuisine"),
                      F.when(both, rating).alias("rating"), F.when(both, votes).alias("votes"))
    total = F.coalesce(F.sum("votes"), F.lit(0))
    mean = F.sum(F.col("rating") * F.col("votes")) / F.nullif(total, F.lit(0))
    lowest, highest = (f(F.when(F.col("votes") > 0, F.col("rating"))) for f in (F.min, F.max))
    return rows.groupBy("cuisine").agg(
        F.count("votes").alias("listings"), total.cast("bigint").alias("total_votes"),
        F.when(total > 0, F.least(F.greatest(mean, lowest), highest)).alias("weighted_rating"))


def review_sentiment_by_type(raw: DataFrame) -> DataFrame:
    """Per listing type the mean stars of its reviews beside the mean rating of
    its listings.  Both are aggregated before they are joined, so unpacking
    reviews never repeats a listing."""
    listed = raw.groupBy(F.col("listed_in_type").alias("restaurant_type")).agg(
        F.count(read_number(rating_text("rate"))).alias("rated_listings"),
        F.avg(read_number(rating_text("rate"))).alias("avg_rating"))
    said = review_entries(raw, "listed_in_type").groupBy("listed_in_type").agg(
        F.count(F.lit(1)).alias("n"), F.avg("stars").alias("avg_stars"))
    return listed.join(said, F.col("restaurant_type").eqNullSafe(F.col("listed_in_type")), "left").select(
        "restaurant_type", F.coalesce("n", F.lit(0)).alias("reviews"), "avg_stars", "rated_listings", "avg_rating")
