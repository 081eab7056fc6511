"""Golden answers on a tiny hand-built listings table and edge cases that
pin the semantics: whole-number ratings, skipped comma costs, exact rounded
means, untrimmed service flags, NULL-aware audits and lookup fan-out."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dinestar.functions import read_whole_number, rounded_mean, split_list
from dinestar.operators import analytics as A
from dinestar.operators import audits
from dinestar.operators import dimensions as D
from dinestar.schemas import RAW_SCHEMA

# Made-up listings for the test.
COLUMNS = ["name", "url", "address", "online_order", "book_table", "rate", "votes", "phone", "dish_liked",
           "cuisines", "approx_cost", "listed_in_type", "listed_in_city"]
ROWS = [
    ("Alpha", "u1", "a1", "Yes", "Yes", "4.1/5", "700", "111", "Pasta", "North Indian, Chinese", "800", "Buffet", "East"),
    ("Beta", "u2", "a2", "Yes", "No", "4.5 /5", "100", "222", "Dosa", "South Indian", "300", "Delivery", "East"),
    ("Gamma", "u3", "a3", "No", "Yes", "4.9/5", "50", "Not Available", "Momos", "Chinese", "1,200", "Buffet", "West"),
    ("Dune", "u4", "a4", " yes ", "YES", "NEW", "0", None, "Thali", "North Indian", "500", "Delivery", "West"),
    ("Echo", "u5", "a5", "No", "No", "-", "n/a", "555", None, "north indian", "400", "Delivery", None),
    ("ALPHA ", "U1", "a1", "Yes", "No", "4.1/5", "700", "111", "Pasta", "North Indian, Chinese", "800", "Delivery", "East"),
    (None, "u7", "a7", "Yes", "No", "3.0/5", "5", " ", "Tea", None, None, "Cafes", "West"),
    ("Zeta", "u8", "a8", " yes ", "No", "4.6/5", None, "888", "Cake", "Cafe", "free", "Cafes", "East"),
]


@pytest.fixture(scope="module")
def raw(spark):
    df = spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in COLUMNS))
    return df.select(*[(F.col(c) if c in COLUMNS else F.lit(None).cast("string")).alias(c)
                       for c in RAW_SCHEMA.fieldNames()])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _dims(raw):
    return {spec.name: D.build_dimension(raw, spec) for spec in D.ALL_DIMENSIONS}


def test_dimension_sizes(raw):
    assert [D.build_dimension(raw, s).count() for s in D.ALL_DIMENSIONS] == [8, 7, 7, 3]


def test_cuisines_by_city(raw):
    got = {(r.city, r.cuisine): r.total_orders for r in A.cuisines_by_city(raw).collect()}
    assert got == {("East", "north indian"): 2, ("East", "chinese"): 2, ("East", "south indian"): 1,
                   ("East", "cafe"): 1, ("West", "chinese"): 1, ("West", "north indian"): 1}


def test_cost_questions(raw):
    assert _rows(A.avg_cost_by_type(raw)) == sorted([("Delivery", Decimal("500.00")), ("Buffet", Decimal("800.00"))],
                                                    key=repr)
    assert dict(A.budget_cuisines(raw).collect()) == {
        "South Indian": Decimal("300.00"), "north indian": Decimal("400.00"), "North Indian": Decimal("700.00"),
        "Chinese": Decimal("933.33"), "Cafe": None}
    by_token = sorted((r.cuisine, r.avg_cost) for r in A.budget_cuisines(raw, merge_padded=False).collect()
                      if r.cuisine == "Chinese")
    assert by_token == [("Chinese", Decimal("800.00")), ("Chinese", Decimal("1200.00"))]
    assert dict(A.single_cuisine_cost(raw).collect()) == {
        "South Indian": Decimal("300.00"), "north indian": Decimal("400.00"), "North Indian": Decimal("500.00")}


def test_service_questions(raw):
    assert tuple(A.service_phone_summary(raw).first()) == (6, 3)
    assert A.service_count(raw).first()[0] == 6
    assert A.missing_phone_count(raw).first()[0] == 3
    assert sorted(r.name for r in A.both_services(raw).collect()) == ["Alpha", "Dune"]
    empty = raw.limit(0)
    assert tuple(A.service_phone_summary(empty).first()) == (0, 0)
    assert A.service_count(empty).first()[0] == 0


def test_top_cities(raw):
    assert dict(A.top_cities(raw).collect()) == {"East": 4, "West": 3}


def test_number_reading(spark):
    df = spark.createDataFrame([(v,) for v in ["2.5", "-2.5", "1e3", "", "1_000", " 4.5 ", "\t3", "1,200"]], "s string")
    assert [r[0] for r in df.select(read_whole_number("s")).collect()] == [3, -3, 1000, None, None, 5, None, None]


def test_rounded_means_are_exact(spark):
    one_in_201 = spark.createDataFrame([(1,)] + [(0,)] * 200, "v int").select(F.col("v").cast("decimal(38,0)"))
    assert one_in_201.agg(rounded_mean("v")).first()[0] == Decimal("0.00")
    over_200 = spark.createDataFrame([(2,)] + [(1,)] * 199, "v int").select(F.col("v").cast("decimal(38,0)"))
    assert over_200.agg(rounded_mean("v")).first()[0] == Decimal("1.01")
    negative = spark.createDataFrame([(-1,), (-2,)], "v int").select(F.col("v").cast("decimal(38,0)"))
    assert negative.agg(rounded_mean("v")).first()[0] == Decimal("-1.50")


def test_split_keeps_empty_tokens(spark):
    df = spark.createDataFrame([("a,,b,",), ("",), (None,)], "c string")
    assert [r[0] for r in df.select(F.size(split_list("c"))).collect()] == [4, 1, None]


def test_row_value_not_in(spark):
    probe = spark.createDataFrame([("a", "x"), ("a", None), ("b", None), ("b", "y")], "d string, c string")
    stored = spark.createDataFrame([("a", "x")], "dishes_liked string, cuisines string")
    assert _rows(audits.not_in_pairs(probe, "d", "c", stored, "dishes_liked", "cuisines")) == \
        sorted([("b", None), ("b", "y")], key=repr)
    exists = audits.not_exists(probe, [F.col("d"), F.col("c")], stored,
                               [F.col("dishes_liked"), F.col("cuisines")], ["d", "c"])
    assert _rows(exists) == sorted([("a", None), ("b", None), ("b", "y")], key=repr)


def test_single_column_not_in_with_null_and_empty(spark):
    probe = spark.createDataFrame([("p",), (None,)], "v string")
    with_null = spark.createDataFrame([("q",), (None,)], "v string")
    empty = spark.createDataFrame([], "v string")
    assert audits.not_in(probe, F.col("v"), with_null).count() == 0
    assert _rows(audits.not_in(probe, F.col("v"), empty)) == sorted([("p",), (None,)], key=repr)


def test_new_type_case_variants_both_added(spark):
    stored = spark.createDataFrame([(1, "Buffet")], "type_id bigint, listed_in_type string")
    raw = spark.createDataFrame([("Bar",), ("bar ",), (" Buffet",), (None,)], "listed_in_type string")
    out = D.append_new_types(stored, raw)
    assert sorted(r.listed_in_type for r in out.collect()) == ["Bar", "Buffet", "bar"]
    assert sorted(r.type_id for r in out.collect()) == [1, 2, 3]


def test_replayed_loads_give_seventeen_copies_plus_left(spark, raw):
    import tempfile
    from dinestar.plans import modelling
    folder = tempfile.mkdtemp(prefix="golden-", dir="/tmp")
    raw.write.parquet(f"{folder}/listings_raw.parquet")
    assert modelling.fact_accumulated(spark, folder).count() == 17 * 7 + 9
