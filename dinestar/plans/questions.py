"""Business questions over the raw listings and the stored star schema.

The ``as_of`` parameter of the recency questions defaults to
``2025-02-01 00:00:00``; pass the run's time in production.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dinestar.operators import analytics as A
from dinestar.sources import read_table

AS_OF = dt.datetime(2025, 2, 1, 0, 0, 0)


def raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings_raw")


def typed_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating, cost for two and votes read from each raw row's text."""
    return A.typed_measures(raw_listings(spark, tables_dir))


def cuisine_city_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised cuisine tokens paired with each listing's city."""
    return A.cuisine_city_pairs(raw_listings(spark, tables_dir))


def cuisines_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cuisine mentions per city, most frequent first within each city."""
    return A.cuisines_by_city(raw_listings(spark, tables_dir))


def avg_cost_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cost for two per listing type over plainly numeric costs."""
    return A.avg_cost_by_type(raw_listings(spark, tables_dir))


def budget_cuisines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cost per trimmed cuisine token, cheapest first."""
    return A.budget_cuisines(raw_listings(spark, tables_dir), merge_padded=True)


def budget_cuisines_by_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cost per untrimmed cuisine token, labelled with the trimmed one."""
    return A.budget_cuisines(raw_listings(spark, tables_dir), merge_padded=False)


def service_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings taking online orders or table bookings."""
    return A.service_count(raw_listings(spark, tables_dir))


def missing_phone_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service-offering listings without a usable phone."""
    return A.missing_phone_count(raw_listings(spark, tables_dir))


def service_phone_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both service counts in one pass."""
    return A.service_phone_summary(raw_listings(spark, tables_dir))


def both_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings taking both online orders and bookings."""
    return A.both_services(raw_listings(spark, tables_dir))


def single_cuisine_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cost of only-North-Indian and only-South-Indian listings."""
    return A.single_cuisine_cost(raw_listings(spark, tables_dir))


def top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per city, largest first."""
    return A.top_cities(raw_listings(spark, tables_dir))


def recent_restaurants(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Stored restaurants stamped in the three months before ``as_of``."""
    return A.recent_restaurants(read_table(spark, tables_dir, "known_restaurants"), as_of)


def top_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best-rated stored facts with restaurant name and address."""
    return A.top_rated(read_table(spark, tables_dir, "known_facts"),
                       read_table(spark, tables_dir, "known_restaurants"))


def top_rated_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best-rated stored facts with restaurant names."""
    return A.top_rated(read_table(spark, tables_dir, "known_facts"),
                       read_table(spark, tables_dir, "known_restaurants"), with_address=False)


def stored_rating_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts per listing type: counts, mean rating, total votes."""
    return A.stored_rating_by_type(read_table(spark, tables_dir, "known_facts"),
                                   read_table(spark, tables_dir, "known_types"))


def city_cuisine_cost_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and cuisine: mentions and mean cost for two."""
    return A.city_cuisine_cost_profile(raw_listings(spark, tables_dir))


def listing_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings, restaurants and mean cost by city, type and kind of place, with
    all subtotals."""
    return A.listing_cube(raw_listings(spark, tables_dir))


def cuisine_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings naming each pair of cuisines together."""
    return A.cuisine_cooccurrence(raw_listings(spark, tables_dir))


def dish_popularity_shift_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five dishes whose popularity differs most between Buffet and Delivery."""
    return A.dish_popularity_shift_by_type(raw_listings(spark, tables_dir))


def service_mix_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: listings taking online orders, bookings, or both."""
    return A.service_mix_by_city(raw_listings(spark, tables_dir))


def top_rated_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three best-rated restaurants per city."""
    return A.top_rated_per_city(raw_listings(spark, tables_dir))


def restaurant_listing_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restaurant: listings, types, cities, names, best rating, votes."""
    return A.restaurant_listing_rollup(raw_listings(spark, tables_dir))


def chain_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names listed under several urls, with their urls, cities, types and rows."""
    return A.chain_footprint(raw_listings(spark, tables_dir))


def cost_band_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and mean rating per city and cost-for-two band."""
    return A.cost_band_ratings(raw_listings(spark, tables_dir))


def votes_weighted_cuisine_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per cuisine in which a much-voted listing counts more."""
    return A.votes_weighted_cuisine_rating(raw_listings(spark, tables_dir))


def review_sentiment_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What reviewers say beside what listings show, per listing type."""
    return A.review_sentiment_by_type(raw_listings(spark, tables_dir))


# Jobs of this module, runnable by name.
JOBS = (
    "typed_measures",
    "cuisine_city_pairs",
    "cuisines_by_city",
    "avg_cost_by_type",
    "budget_cuisines",
    "budget_cuisines_by_token",
    "service_count",
    "missing_phone_count",
    "service_phone_summary",
    "both_services",
    "single_cuisine_cost",
    "top_cities",
    "recent_restaurants",
    "top_rated",
    "top_rated_names",
    "stored_rating_by_type",
    "city_cuisine_cost_profile",
    "listing_cube",
    "cuisine_cooccurrence",
    "dish_popularity_shift_by_type",
    "service_mix_by_city",
    "top_rated_per_city",
    "restaurant_listing_rollup",
    "chain_footprint",
    "cost_band_ratings",
    "votes_weighted_cuisine_rating",
    "review_sentiment_by_type",
)
