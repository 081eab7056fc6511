"""Similar restaurants equal a comparison of all pairs.  The listings are made
up for the tests."""

from __future__ import annotations

import random

import pyarrow as pa

from dinestar.operators import similar


def test_similar_restaurants_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK", 20)  # several blocks in one neighbourhood
    draw = random.Random(3)
    some = lambda n: ", ".join(draw.choice(["Thai", "soup", "Pizza ", "cake", "", "dosa", "tea", "Rolls"]) for _ in range(n))
    rows = [(f" Shop/{draw.randrange(90)}", draw.choice(["BTM", "BTM", "HSR", None]), some(2), some(draw.randrange(5)))
            for _ in range(160)] + [(None, "BTM", "Thai", "soup"), ("shop/empty", "BTM", None, None), ("shop/alone", "Hebbal", "Thai", None)]
    raw = spark.createDataFrame(rows + rows[:30], "url string, location string, cuisines string, dish_liked string")

    tags, homes = {}, {}
    for url, location, cuisines, dishes in rows:
        if url is not None:
            key = url.strip(" ").lower()
            tags.setdefault(key, set()).update((kind, t.strip(" ").lower()) for kind, text in enumerate([cuisines, dishes])
                                               for t in (text or "").split(",") if t.strip(" "))
            homes.setdefault(key, set()).update({location} - {None})
    alike = lambda a, b: len(tags[a] & tags[b]) / len(tags[a] | tags[b]) if tags[a] & tags[b] and homes[a] & homes[b] else 0
    best = {(a, n + 1): s for a in tags for n, s in enumerate(sorted((alike(a, b) for b in tags if b != a), reverse=True)[:5]) if s}

    found = similar.similar_restaurants(raw).collect()
    assert {(r.url_key, r.rank): r.similarity for r in found} == best and len(found) == len(best)
    assert all(r.similarity == alike(r.url_key, r.similar_url_key) and r.url_key != r.similar_url_key for r in found)
    assert len({(r.url_key, r.similar_url_key) for r in found}) == len(found)


def test_two_blocks_meet_once_for_both():
    best = similar._best_of_blocks(5)
    table = lambda own: pa.table({"url_key": ["a", "b"], "tags": [[1, 2], [2]], "own": own, "a": [0, 0], "b": [1, 1]})
    met = best(table([0, 1])).to_pylist()
    assert [(r["url_key"], r["similar_url_key"], r["similarity"]) for r in met] == [("a", "b", 0.5), ("b", "a", 0.5)]
    assert best(table([1, 1])).num_rows == 0  # both are in one block and meet there
