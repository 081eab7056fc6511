"""Reading numbers from listing text.

A *decimal number* is an optional sign, digits with an optional point (or a
point and digits), an optional exponent and optional surrounding U+0020
spaces.  Anything else - thousands commas, currency signs, words, ``-``,
empty text, tabs or line breaks - reads as NULL.  Spark's cast alone would
also accept tabs and line breaks, so the text is checked against the pattern
first; the cast then does the exact decimal conversion.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from dinestar.functions.text import _col

# Whole-text pattern of a decimal number (Java regular expression).
NUMBER_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def read_whole_number(c: Column | str) -> Column:
    """Decimal number rounded half away from zero to a whole number.

    Returns ``decimal(38,0)``: '4.5' gives 5, '-2.5' gives -3, '1e3' 1000.
    """
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("decimal(38,0)"))


def read_number(c: Column | str) -> Column:
    """Decimal number as a double, not rounded ('3.9' gives 3.9)."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def read_count(c: Column | str) -> Column:
    """Digits-only text as a bigint; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("bigint"))


def rating_text(c: Column | str = "rate") -> Column:
    """Text of a rating before the first '/', or all of it if there is none."""
    return F.split_part(_col(c), F.lit("/"), F.lit(1))


def read_cost(c: Column | str = "approx_cost", strip_commas: bool = False) -> Column:
    """Cost for two as a whole ``decimal(38,0)``.

    With ``strip_commas`` every comma is removed first, so '1,200' reads as
    1200; without it '1,200' is NULL.
    """
    c = _col(c)
    if strip_commas:
        c = F.replace(c, F.lit(","), F.lit(""))
    return read_whole_number(c)
