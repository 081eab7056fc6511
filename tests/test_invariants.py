"""Invariants between jobs: backfilling twice changes nothing, the combined
service summary equals its two parts, and the report's two city sections
agree with each other and with the city counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dinestar.operators import analytics as A
from dinestar.operators.dimensions import backfill
from dinestar.plans import reporting
from tests.conftest import tables


def test_backfill_is_idempotent(spark):
    stored = spark.read.parquet(f"{tables('odd')}/known_restaurants.parquet")
    once = backfill(stored, "created_at", dt.datetime(2025, 2, 1))
    twice = backfill(once, "created_at", dt.datetime(1999, 1, 1))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.where(F.col("created_at").isNull()).count() == 0


def test_service_summary_equals_its_parts(spark):
    for sf in ("sf0.01", "odd"):
        raw = spark.read.parquet(f"{tables(sf)}/listings_raw.parquet")
        both = A.service_phone_summary(raw).first()
        assert both[0] == A.service_count(raw).first()[0]
        assert both[1] == A.missing_phone_count(raw).first()[0]


def test_report_city_sections_agree(spark):
    folder = tables("sf0.01")
    report = reporting.build_report(spark, folder)

    def section(label):
        return sorted((r.column1, r.column2) for r in report.where(F.col("use_case") == label).collect())

    by_count = section("Top Cities by Restaurant Count")
    assert by_count == section("Top Cities with Most Restaurants")
    raw = spark.read.parquet(f"{folder}/listings_raw.parquet")
    assert by_count == sorted((r.city, str(r.total_restaurants)) for r in A.top_cities(raw).collect())
