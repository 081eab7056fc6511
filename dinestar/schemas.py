"""Declared schemas.  Nothing is inferred: raw listings are seventeen
nullable strings in file order, typed later by the number readers."""

from __future__ import annotations

from pyspark.sql import types as T

# The seventeen listing columns, in CSV file order.
LISTING_COLUMNS = [
    "url", "address", "name", "online_order", "book_table", "rate", "votes",
    "phone", "location", "rest_type", "dish_liked", "cuisines", "approx_cost",
    "reviews_list", "menu_item", "listed_in_type", "listed_in_city",
]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LISTING_COLUMNS])

DROPS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("modified_at", T.TimestampNTZType(), True),
    T.StructField("size_bytes", T.LongType(), True),
    T.StructField("body", T.StringType(), True),
])
