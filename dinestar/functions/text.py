"""Text normalisation.

Spark's ``trim`` removes only U+0020 spaces, which is exactly the trimming
the listing rules use: tabs, line breaks and non-breaking spaces are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces."""
    return F.trim(_col(c))


def norm(c: Column | str) -> Column:
    """Lower-case and trim spaces: the case-insensitive match form."""
    return F.trim(F.lower(_col(c)))


def url_key(c: Column | str = "url") -> Column:
    """A restaurant's identity: its url lower-cased and space-trimmed."""
    return norm(c)


def split_list(c: Column | str) -> Column:
    """Split a comma-separated list at every comma, keeping empty tokens.

    ``'a,,b,'`` gives four tokens and ``''`` one; NULL stays NULL, so an
    ``explode`` of it gives no rows.
    """
    return F.split(_col(c), ",", -1)


def clean_tokens(c: Column | str) -> Column:
    """Distinct non-empty lower-cased, trimmed tokens of a comma list."""
    tokens = F.transform(split_list(c), lambda t: F.trim(F.lower(t)))
    return F.array_distinct(F.filter(tokens, lambda t: t != F.lit("")))
