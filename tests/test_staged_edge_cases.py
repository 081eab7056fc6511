"""Staged files as they should not be but are, with expected rows written by
hand.  All file contents here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dinestar.functions import read_whole_number, rounded_mean
from dinestar.operators.analytics import review_sentiment_by_type
from dinestar.operators.reviews import review_entries
from dinestar.plans import modelling, reporting, staging
from dinestar.schemas import LISTING_COLUMNS
from dinestar.sources.csv_tokenizer import iter_records

HEADER = ",".join(LISTING_COLUMNS)


def record(url: str, city: str, cuisines: str = "Thai", cost: str = "300", rate: str = "4/5") -> str:
    values = {"url": url, "name": f"name of {url}", "listed_in_city": city, "cuisines": f'"{cuisines}"', "approx_cost": cost,
              "rate": rate, "votes": "10", "phone": "080 1234 5678", "listed_in_type": "Cafes", "address": "a", "online_order": "Yes",
              "book_table": "No", "dish_liked": "Soup"}
    return ",".join(values.get(c, "") for c in LISTING_COLUMNS)


def land(folder: str, file: str, *drops: tuple[str, str, list[str]]) -> str:
    """Write landing-table rows ``(path, day of arrival, records)``."""
    os.makedirs(os.path.dirname(os.path.join(folder, file)), exist_ok=True)
    rows = []
    for path, arrived, records in drops:
        body = "\n".join([HEADER, *records]) + "\n"
        rows.append({"path": path, "modified_at": dt.datetime.fromisoformat(arrived), "size_bytes": len(body.encode()), "body": body})
    schema = pa.schema([("path", pa.string()), ("modified_at", pa.timestamp("us")), ("size_bytes", pa.int64()), ("body", pa.string())])
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, file))
    return os.path.join(folder, file)


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="landing-", dir="/tmp")


def test_unclosed_quote_ends_at_once():
    began = time.time()
    assert list(iter_records('a,b\n"' + "x" * 200_000)) == [["a", "b"], ["x" * 200_000]]
    assert time.time() - began < 2


def test_landing_folder_late_files_and_undated_paths(spark, folder):
    land(folder, "listing_drops.parquet/a.parquet", ("s/snapshot=2024-01-05/a.csv", "2024-01-05", [record("u1", "X", "Thai, Thai,Cafe"), record("u2", "X")]))
    old = land(folder, "listing_drops.parquet/b.parquet", ("s/undated.csv", "2024-01-06", [record("u3", "Y")]))
    assert staging.drop_stream_ingest(spark, folder).count() == 3
    old = land(folder, "listing_drops.parquet/c.parquet", ("s/snapshot=2024-01-08/c.csv", "2024-01-08", [record("u1", "Y")]))
    os.utime(old, (time.time() - 40 * 86400,) * 2)
    assert {tuple(r) for r in staging.streaming_top_cities(spark, folder).collect()} == {("X", 2), ("Y", 2)}
    assert {tuple(r) for r in staging.streaming_cuisines_by_city(spark, folder).collect()} == {
        ("thai", "X", 3), ("cafe", "X", 1), ("thai", "Y", 2)}
    first, last = dt.date(2024, 1, 5), dt.date(2024, 1, 8)
    assert {tuple(r) for r in staging.restaurant_first_seen(spark, folder).collect()} == {
        ("u1", first, last, 2), ("u2", first, first, 1), ("u3", None, None, 0)}


def test_report_from_staged_files_alone(spark, folder):
    land(folder, "listing_drops.parquet", ("s/snapshot=2024-01-05/a.csv", "2024-01-05", [record("u1", "X"), record("u2", "Y", cost="500")]))
    rows = [tuple(r) for r in reporting.staged_files_to_report(spark, folder).collect()]
    assert ("Avg Cost per Type", "Cafes", "400.00", None, None, None) in rows
    assert ("Top Cuisines per City", "X", "thai", "1", None, None) in rows
    assert ("Delivery & Missing Phones", "2", "0", None, None, None) in rows
    assert sum(r[0] == "Recently Added Restaurants" for r in rows) == 2
    assert sum(r[0] == "Top Rated Restaurants" for r in rows) == 2
    assert sorted(rows, key=str) == sorted(map(tuple, reporting.staged_files_to_report(spark, folder).collect()), key=str)


def test_numbers_end_with_the_text_and_means_are_exact(spark):
    texts = spark.createDataFrame([("500\n",), ("500",)], "t string")
    assert [r[0] for r in texts.select(read_whole_number("t")).collect()] == [None, Decimal(500)]
    costs = spark.createDataFrame([("a", "1e36"), ("a", "300"), ("b", "-1"), ("b", "-2"), ("b", "-2"), ("c", None)], "k string, t string")
    means = dict(map(tuple, costs.groupBy("k").agg(rounded_mean(read_whole_number("t"))).collect()))
    assert means == {"a": Decimal(5 * 10**35 + 150), "b": Decimal("-1.67"), "c": None}


def test_long_review_lists(spark):
    item = "('Rated 4.0', 'RATED\n fine')"
    rows = spark.createDataFrame([("u", "[" + ", ".join([item] * 20_000) + "]", "Cafes", "3/5"), ("v", f"[{item}]\n", "Pubs", "-")],
                                 "url string, reviews_list string, listed_in_type string, rate string")
    assert review_entries(rows).groupBy("url").count().collect() == [("u", 20_000)]
    assert {tuple(r) for r in review_sentiment_by_type(rows).collect()} == {("Cafes", 20_000, 4.0, 1, 3.0), ("Pubs", 0, None, 0, None)}


def test_stored_dimensions_are_read_on_every_merge(spark, folder):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("known_restaurants", "known_phones", "known_cuisine_pairs", "known_types", "listings_raw"):
        pq.write_table(pq.read_table(f"{source}/{name}.parquet"), f"{folder}/{name}.parquet")
    first = {tuple(r) for r in modelling.dimension_upsert(spark, folder).collect()}
    types = pq.read_table(f"{source}/known_types.parquet")
    more = pa.Table.from_pydict({"type_id": [1000], "listed_in_type": ["Food trucks"]}, schema=types.schema)
    pq.write_table(pa.concat_tables([types, more]), f"{folder}/known_types.parquet")
    spark.catalog.clearCache()
    second = {tuple(r) for r in modelling.dimension_upsert(spark, folder).collect()}
    assert second - first == {("type", 1000, "Food trucks", None, None, None, None, None)} and first <= second


def test_placeholders_cover_every_fact_key(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = modelling.dimension_placeholders(spark, tables_dir)
    facts = spark.read.parquet(f"{tables_dir}/known_facts.parquet").where("restaurant_id IS NOT NULL")
    members = out.where("dimension = 'restaurant'")
    assert facts.join(members, F.col("restaurant_id") == F.col("member_id"), "left_anti").isEmpty()
    stored = spark.read.parquet(f"{tables_dir}/known_restaurants.parquet")
    added = members.join(stored, F.col("restaurant_id") == F.col("member_id"), "left_anti")
    assert added.where("coalesce(a1, a2, a3, a4, a5, string(created_at)) IS NOT NULL").isEmpty()
    assert members.count() == stored.count() + added.count()
