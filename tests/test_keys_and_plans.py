"""Key assignment and plan shapes.

Keys must be dense, ordered and independent of how the input is split,
even when one row is repeated many times; question and audit plans must stay
in the JVM (no Python UDFs), avoid cross and nested-loop joins, and read only
the columns they use.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dinestar.operators.keys import assign_keys
from dinestar.plans import quality, questions
from tests.conftest import tables


def test_keys_dense_ordered_and_layout_free(spark):
    rows = [(i % 7 if i % 5 else None, f"v{i % 11}") for i in range(300)]
    df = spark.createDataFrame(rows, "a int, b string").distinct()
    results = []
    for parts in (1, 3, 17):
        keyed = assign_keys(df.repartition(parts), "k", ["a", "b"], start=5)
        results.append(sorted(tuple(r) for r in keyed.collect()))
    assert results[0] == results[1] == results[2]
    keys = [r[0] for r in results[0]]
    assert sorted(keys) == list(range(5, 5 + len(keys)))
    ordered = sorted(results[0], key=lambda r: r[0])
    as_sorted = sorted(ordered, key=lambda r: ((r[1] is not None, r[1] or 0), r[2]))
    assert ordered == as_sorted


def test_many_copies_are_spread_and_numbered_once(spark):
    # One row repeated 20,000 times among a few others; a position column
    # breaks the ties so the copies do not all land in one range.
    hot = spark.range(20000).select(F.lit(1).alias("a"), F.col("id").alias("_src"))
    cold = spark.range(50).select((F.col("id") + 2).alias("a"), F.col("id").alias("_src"))
    df = hot.unionByName(cold)
    keyed = assign_keys(df, "k", ["a", "_src"], num_partitions=8)
    assert keyed.agg(F.min("k"), F.max("k"), F.count_distinct("k")).first() == (1, 20050, 20050)
    def ranges_holding_copies(cols):
        ranged = df.repartitionByRange(8, *[F.col(c).asc_nulls_first() for c in cols])
        return ranged.where(F.col("a") == 1).select(F.spark_partition_id()).distinct().count()
    assert ranges_holding_copies(["a"]) == 1
    assert ranges_holding_copies(["a", "_src"]) >= 4


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [(questions, n) for n in ["cuisines_by_city", "avg_cost_by_type", "budget_cuisines", "service_phone_summary",
                                 "both_services", "single_cuisine_cost", "top_cities", "top_rated",
                                 "city_cuisine_cost_profile", "cuisine_cooccurrence", "top_rated_per_city",
                                 "restaurant_listing_rollup", "chain_footprint", "cost_band_ratings"]] + \
       [(quality, n) for n in ["audit_phone", "audit_type", "audit_cuisine_pair", "audit_restaurant",
                               "audit_cuisine_exists", "duplicate_listing_report", "raw_column_profile"]]


@pytest.mark.parametrize("module,name", JOBS)
def test_plan_stays_in_jvm_without_cross_joins(spark, module, name):
    plan = getattr(module, name)(spark, tables("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, (name, node)


def test_scans_read_only_used_columns(spark):
    plan = questions.cuisines_by_city(spark, tables("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<cuisines:string,listed_in_city:string>" in plan
    assert "PushedFilters: [IsNotNull(cuisines), IsNotNull(listed_in_city)]" in plan
