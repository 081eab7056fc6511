"""Filtering pages by URL: rules first, then a list of unwanted URLs.

Listed URLs are looked up in two steps.  A blocked Bloom filter (every URL sets
its bits within one 64-bit block) is broadcast and passes over pages that are
surely not listed; the few that may be are joined with the list itself, which
removes false positives.  The filter's size is bounded: with a list too long
for it more pages reach the join, and the result stays the same.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from dinestar.llm.bloom import MOST_BLOCKS, BloomFilter

class Rule(NamedTuple):
    """Verdict for a host with its subdomains, where the path starts so."""
    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``; A-Z in lower
    case; empty if the URL is null or has no ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """Host and path without ``www.``, port 80 or 443, an index page's name and
    the last slash, so that spellings of one page's URL are equal."""
    host = F.regexp_replace(host_of(url), r"^www\.|:(80|443)$", "")
    return F.concat(host, F.regexp_replace(path_of(url), r"(/index\.html?)?/*$", ""))


def in_list(rows: DataFrame, urls: DataFrame, url: str = "url", most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """Add ``is_listed``: whether the canonical URL is that of a row of
    ``urls`` (its first column).  Null URLs are never listed."""
    listed = urls.select(canonical(F.col(urls.columns[0])).alias("_listed_url")).where("_listed_url != ''").distinct()
    known = BloomFilter(listed.select(F.xxhash64("_listed_url")), most_blocks)
    own = rows.withColumn("_page_url", canonical(F.col(url)))
    probed = known.marked(own.withColumn("_page_hash", F.xxhash64("_page_url")), "_page_hash", "_maybe")
    exact = probed.where("_maybe").join(listed, F.col("_page_url") == F.col("_listed_url"), "left").withColumn(
        "is_listed", F.col("_listed_url").isNotNull())
    others = probed.where("NOT _maybe").withColumn("is_listed", F.lit(False))
    columns = [c for c in rows.columns if c != "is_listed"] + ["is_listed"]
    return exact.select(*columns).unionAll(others.select(*columns))


def rule_for(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The longest fitting rule, written as host and path, and its verdict;
    both null if none fits."""
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        rule, verdict = F.when(fits, F.lit(r.host + r.path)).otherwise(rule), F.when(fits, F.lit(r.verdict)).otherwise(verdict)
    return rule, verdict


def judge(pages: DataFrame, rules: list[Rule], blocked: DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """Columns ``key, host, path, rule, verdict`` for every row: the verdict of
    the longest fitting rule, else ``block`` for URLs on the list ``blocked``
    and ``allow`` for others."""
    rows = in_list(pages.select(F.col(key).alias("key"), F.col(url).alias("url")), blocked)
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    return rows.select("key", host.alias("host"), path.alias("path"), "is_listed").select(
        F.col("key").alias(key), "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(F.col("is_listed"), "block").otherwise("allow")).alias("verdict"))
