"""Unpacking review lists.

A review list is ``[`` then zero or more items separated by ``, `` then
``]``; an item is ``(first, second)`` where each string is quoted with ``'``
or ``"`` and runs to the next same quote.  The first string is ``Rated X``
(X the stars), the second starts with ``RATED`` followed by the text.  The
whole list is checked against the form with one regular expression; items
are then extracted, numbered and split into stars and text, all with
built-in functions, so review lists of any length stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

_STARS = r"""(?:'Rated ([0-9]+(?:\.[0-9]+)?)'|"Rated ([0-9]+(?:\.[0-9]+)?)")"""
_TEXT = r"""(?:'RATED([^']*)'|"RATED([^"]*)")"""
ITEM = rf"\({_STARS}, {_TEXT}\)"
# Possessive, so that matching needs no stack for lists of many reviews.
LIST = rf"^\[(?:{ITEM}(?:, {ITEM})*+)?\]\z"
# Leading spaces, line breaks and literal backslash-n pairs before a text.
_LEADING = r"^(?: |\r|\n|\\n)+"


def review_entries(raw: DataFrame, listing: str = "url") -> DataFrame:
    """One row per review: the column ``listing`` of its row, review_no
    (1-based), stars, text."""
    lists = raw.select(listing, "reviews_list").where(F.col("reviews_list").rlike(LIST)).select(
        listing, F.regexp_extract_all("reviews_list", F.lit(ITEM), 0).alias("items"))
    items = lists.select(listing, F.posexplode("items").alias("pos", "item"))
    stars = F.coalesce(F.nullif(F.regexp_extract("item", ITEM, 1), F.lit("")),
                       F.nullif(F.regexp_extract("item", ITEM, 2), F.lit("")))
    single = F.regexp_extract("item", ITEM, 3)
    double = F.regexp_extract("item", ITEM, 4)
    text = F.when(F.col("item").rlike(r"""^\((?:'[^']*'|"[^"]*"), '"""), single).otherwise(double)
    return items.select(listing, (F.col("pos") + 1).cast("bigint").alias("review_no"),
                        stars.cast("double").alias("stars"),
                        F.regexp_replace(text, _LEADING, "").alias("text"))


def unparsed_lists(raw: DataFrame) -> DataFrame:
    """One row: review lists present but not of the expected form."""
    return raw.agg(F.count_if(F.col("reviews_list").isNotNull()).alias("lists"),
                   F.count_if(F.col("reviews_list").isNotNull() & ~F.col("reviews_list").rlike(LIST))
                   .alias("unparsed"))
