"""Similar restaurants of one neighbourhood.

Restaurants are compared by their tags: the cuisines and liked dishes of all
their listings.  Within a neighbourhood they meet in blocks of bounded size,
each pair of blocks once, in one task, which counts shared tags as a product of
matrices and passes on only the most similar of each restaurant.  A busy
neighbourhood is therefore many tasks, not a large one; its work grows with the
square of its restaurants.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, functions as F

from dinestar.functions import clean_tokens, url_key

# Executors need not have the library installed: functions travel with their tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Restaurants of one block, about.
BLOCK = 1024
#: Tags that are counted at once.
TAGS = 4096


def restaurant_tags(raw: DataFrame) -> DataFrame:
    """Columns ``url_key`` and ``tags``, the distinct hashed tags.  A cuisine
    and a dish of one name are two tags."""
    tags = lambda column: F.coalesce(
        F.transform(clean_tokens(column), lambda token: F.xxhash64(F.lit(column), token)), F.array().cast("array<long>"))
    return (raw.where("url IS NOT NULL")
            .select(url_key("url").alias("url_key"), F.explode(F.concat(tags("cuisines"), tags("dish_liked"))).alias("tag"))
            .groupBy("url_key").agg(F.collect_set("tag").alias("tags")))


def shared_tags(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many tags each of ``left`` (rows) has in common with each of ``right``."""
    known, place = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    owner = np.repeat(np.arange(len(left) + len(right)), [len(tags) for tags in [*left, *right]])
    shared = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(known), TAGS):
        here = (place >= start) & (place < start + TAGS)
        has = np.zeros((len(left) + len(right), min(TAGS, len(known) - start)), np.float32)
        has[owner[here], place[here] - start] = 1
        shared += has[:len(left)] @ has[len(left):].T
    return shared.astype(np.float64)


def _best_of_blocks(k: int):
    def best(table: pa.Table) -> pa.Table:
        table = table.sort_by("url_key")  # ranks equal similarities by url
        own = table.column("own").to_numpy()
        names = np.array(table.column("url_key").to_pylist(), dtype=object)
        tags = [np.array(t, np.int64) for t in table.column("tags").to_pylist()]
        a, b = (table.column(c)[0].as_py() for c in "ab")
        left, right = np.flatnonzero(own == a), np.flatnonzero(own == b)
        found: list[tuple[str, str, float]] = []
        if len(left) and len(right):
            shared = shared_tags([tags[i] for i in left], [tags[i] for i in right])
            sizes = np.array([len(t) for t in tags], float)
            similarity = shared / (sizes[left][:, None] + sizes[right][None, :] - shared)
            similarity[names[left][:, None] == names[right][None, :]] = 0
            views = [(left, right, similarity)] + ([(right, left, similarity.T)] if a != b else [])
            for asking, asked, near in views:
                first = np.argsort(-near, axis=1, kind="stable")[:, :k]
                found += [(names[asking[i]], names[asked[j]], near[i, j])
                          for i, js in enumerate(first) for j in js if near[i, j] > 0]
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.string(), pa.float64()], strict=True)],
                        ["url_key", "similar_url_key", "similarity"])
    return best


def similar_restaurants(raw: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` restaurants for each that share a neighbourhood and a tag
    with it, most similar first: shared tags divided by the tags that at least
    one has.  Equal similarities are ranked by url."""
    homes = raw.where("location IS NOT NULL").select(url_key("url").alias("url_key"), "location").distinct()
    blocks = (homes.groupBy("location").agg(F.count("*").alias("n"))
              .select("location", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    placed = (homes.join(blocks, "location").join(restaurant_tags(raw), "url_key")
              .withColumn("own", F.pmod(F.xxhash64("url_key"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    met = placed.select("url_key", "tags", "location", "own", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    found = met.groupBy("location", "a", "b").applyInArrow(
        _best_of_blocks(k), "url_key string, similar_url_key string, similarity double")
    # Two restaurants that share several neighbourhoods are found in each, with one rank.
    rank = F.dense_rank().over(Window.partitionBy("url_key").orderBy(F.desc("similarity"), "similar_url_key"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("url_key", F.col("rank").cast("bigint"), "similar_url_key", "similarity").distinct())
