"""Formatting values as report text.

Counts print as plain digits, means with exactly two decimals (a
``decimal(38,2)`` prints that way), whole ratings without decimals and
timestamps as ``yyyy-MM-dd HH:mm:ss.SSS``.  NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from dinestar.functions.text import _col


def as_text(c: Column | str) -> Column:
    return _col(c).cast("string")


def rating_text_whole(c: Column | str) -> Column:
    """A rating as text: whole values without decimals ('5'), others as is."""
    c = _col(c)
    whole = (c == F.floor(c)) & (F.abs(c) < F.lit(1e18))
    return F.when(whole, F.floor(c).cast("bigint").cast("string")).otherwise(c.cast("string"))


def timestamp_text(c: Column | str) -> Column:
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss.SSS")
