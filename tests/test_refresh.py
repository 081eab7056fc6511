"""The star schema kept current from staged files.  File contents are made up
for the tests; the stored tables are copies of given ones."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from dinestar.plans import modelling
from dinestar.sources import read_table
from tests.conftest import tables
from tests.test_staged_edge_cases import land, record

STORED = ["known_restaurants", "known_phones", "known_cuisine_pairs", "known_types", "known_facts"]


def test_new_uploads_replace_facts_and_members_stay(spark):
    folder = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    for name in STORED:
        shutil.copyfile(f"{tables('sf0.001')}/{name}.parquet", os.path.join(folder, f"{name}.parquet"))
    top = read_table(spark, folder, "known_restaurants").agg(F.max("restaurant_id")).first()[0]
    top_fact = read_table(spark, folder, "known_facts").agg(F.max("fact_id")).first()[0]
    one, two = "stage/listings/snapshot=2024-01-01/one.csv", "stage/listings/snapshot=2024-01-02/two.csv"

    land(folder, "listing_drops.parquet/1.parquet",
         (one, "2024-01-01", [record("new/a", "BTM"), record("new/a", "BTM"), record(" NEW/A", "BTM"), "too,few"]),
         (two, "2024-01-02", [record("new/b", "BTM", cost='"1,200"', rate="NEW")]))
    first = modelling.star_schema_refresh(spark, folder).collect()
    assert sorted((r.path, r.url, r.cost_for_two, r.rating) for r in first) == [
        (one, " NEW/A", 300, 4.0), (one, "new/a", 300, 4.0), (one, "new/a", 300, 4.0), (two, "new/b", None, None)]  # costs with commas are not read
    ids = {r.url: r.restaurant_id for r in first}
    assert min(ids.values()) > top and len({r.fact_id for r in first}) == 4 and min(r.fact_id for r in first) > top_fact
    assert modelling.star_schema_refresh(spark, folder).collect() == first

    land(folder, "listing_drops.parquet/2.parquet", (one, "2024-01-05", [record("new/b", "BTM"), record("new/c", "BTM")]))
    second = modelling.star_schema_refresh(spark, folder).collect()
    assert sorted((r.path, r.url) for r in second) == [(one, "new/b"), (one, "new/c"), (two, "new/b")]
    assert {r.restaurant_id for r in second if r.url == "new/b"} == {ids["new/b"]}
    assert sorted(r for r in second if r.path == two) == sorted(r for r in first if r.path == two)
    assert len({r.fact_id for r in [*first, *second]}) == 6
    stored = read_table(spark, folder, "known_facts").count()
    whole = modelling.refreshed_facts(spark, folder)
    assert whole.count() == stored + 3 and whole.select("fact_id").distinct().count() == stored + 3


def test_members_with_one_match_key_are_added_once(spark):
    folder = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    for name in STORED:
        shutil.copyfile(f"{tables('sf0.001')}/{name}.parquet", os.path.join(folder, f"{name}.parquet"))
    rows = [record("new/x", "BTM"), record("new/x", "BTM").replace("name of", "Name of"), record("new/x ", "BTM").replace("of new/x ", "of new/x")]
    land(folder, "listing_drops.parquet/1.parquet", ("stage/listings/snapshot=2024-01-01/x.csv", "2024-01-01", rows))
    assert len({r.restaurant_id for r in modelling.star_schema_refresh(spark, folder).collect()}) == 1
