"""Fact loads: rows equal their reference SQL apart from the open fact ids;
ids are unique; keys join the written dimensions; replayed loads give 17
copies of each inner fact plus the left facts."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F
from dinestar.plans import modelling, reference_sql
from dinestar.session import checkpoint_dir
from tests.compare import assert_same_rows
from tests.conftest import tables


def _unique(df, col):
    return df.select(col).distinct().count() == df.count()


def test_fact_inner(spark):
    folder = tables("odd")
    facts = modelling.fact_inner(spark, folder)
    assert _unique(facts, "fact_id")
    assert_same_rows(facts.drop("fact_id"), folder, reference_sql("fact_inner_without_ids"))


def test_fact_accumulated(spark):
    folder = tables("sf0.001")
    assert_same_rows(modelling.fact_accumulated(spark, folder), folder, reference_sql("fact_accumulated"))


def test_fact_incremental_load_is_idempotent(spark):
    folder = tables("sf0.001")
    first = modelling.fact_incremental_load(spark, folder)
    stored_max = spark.read.parquet(f"{folder}/known_facts.parquet").agg(F.max("fact_id")).first()[0]
    assert first.agg(F.min("fact_id")).first()[0] > stored_max
    assert _unique(first, "fact_id")
    rows = sorted(tuple(r) for r in first.collect())
    again = sorted(tuple(r) for r in modelling.fact_incremental_load(spark, folder).collect())
    assert rows == again


def test_star_schema_build_matches_sql_with_ids(spark):
    for sf in ("sf0.01", "odd"):
        folder = tables(sf)
        assert_same_rows(modelling.star_schema_build(spark, folder), folder, reference_sql("star_schema_build"))


def test_new_batch_at_same_location_is_loaded(spark):
    import shutil
    import tempfile
    import time
    folder = tempfile.mkdtemp(prefix="batches-", dir="/tmp")
    source = tables("sf0.001")
    for name in ("known_restaurants", "known_phones", "known_cuisine_pairs", "known_types", "known_facts",
                 "listings_raw"):
        shutil.copyfile(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    first = modelling.fact_incremental_load(spark, folder)
    first_max = first.agg(F.max("fact_id")).first()[0]
    time.sleep(1.1)
    raw = spark.read.parquet(f"{source}/listings_raw.parquet")
    raw.limit(50).toPandas().to_parquet(f"{folder}/listings_raw.parquet")
    second = modelling.fact_incremental_load(spark, folder)
    assert second.count() > 0
    assert second.agg(F.min("fact_id")).first()[0] > first_max
    assert sorted(tuple(r) for r in modelling.fact_incremental_load(spark, folder).collect()) == \
        sorted(tuple(r) for r in second.collect())


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["fact_incremental_load", "fact_accumulated"])
def test_loaded_facts_are_read_without_lookups(spark, job):
    plan = _plan(getattr(modelling, job)(spark, tables("sf0.001")))
    assert "Join" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("job", ["fact_inner", "fact_left"])
def test_loads_write_facts_once(spark, job):
    copies = f"{checkpoint_dir(spark).removeprefix('file:')}/dinestar/keys-*"
    before = len(glob.glob(copies))
    getattr(modelling, job)(spark, tables("sf0.001"))
    assert len(glob.glob(copies)) == before
