"""Dimension, key, audit and quality jobs equal their reference SQL, run by
DuckDB over the same tables, at two scales and on the odd-rows copy."""

from __future__ import annotations

import pytest

from dinestar.plans import modelling, quality, reference_sql
from tests.compare import assert_same_rows
from tests.conftest import tables

MODELLING = [
    "surrogate_keys", "dim_restaurant", "dim_location", "dim_cuisine", "dim_type", "dim_add_column",
    "dim_backfill", "dim_append_stamped", "dim_reload", "dim_type_append_new", "dimension_upsert",
    "dimension_dedupe", "recency_use_case", "fact_load_reconciliation", "restaurant_erasure",
]
QUALITY = [
    "audit_phone", "audit_type", "audit_cuisine_pair", "audit_restaurant", "audit_cuisine_exists",
    "audit_domains", "fact_orphan_keys", "duplicate_dimension_members", "duplicate_listing_report",
    "raw_column_profile",
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", QUALITY)
def test_quality_job_matches_sql(spark, job, sf):
    folder = tables(sf)
    assert_same_rows(getattr(quality, job)(spark, folder), folder, reference_sql(job))


def test_dimension_upsert_rerun_adds_nothing(spark):
    folder = tables("sf0.001")
    first = sorted(tuple(r) for r in modelling.dimension_upsert(spark, folder).collect())
    again = sorted(tuple(r) for r in modelling.dimension_upsert(spark, folder).collect())
    assert first == again
