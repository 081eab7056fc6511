"""Column expressions shared by every job."""

from dinestar.functions.text import norm, trim_spaces, url_key, split_list, clean_tokens
from dinestar.functions.numbers import (
    NUMBER_PATTERN, read_whole_number, read_number, read_count, read_cost, rating_text,
)
from dinestar.functions.aggregates import rounded_mean
from dinestar.functions.formatting import as_text, rating_text_whole, timestamp_text

__all__ = [
    "norm", "trim_spaces", "url_key", "split_list", "clean_tokens",
    "NUMBER_PATTERN", "read_whole_number", "read_number", "read_count", "read_cost",
    "rating_text", "rounded_mean", "as_text", "rating_text_whole", "timestamp_text",
]
