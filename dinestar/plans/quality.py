"""Audits of dimension coverage and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from dinestar.functions import norm, trim_spaces
from dinestar.operators import audits, profiling
from dinestar.sources import read_table


def _raw(spark, tables_dir):
    return read_table(spark, tables_dir, "listings_raw")


def audit_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw phones whose trimmed form is NOT IN the trimmed stored phones."""
    raw = _raw(spark, tables_dir).select("phone").distinct()
    stored = read_table(spark, tables_dir, "known_phones").select(trim_spaces("phone").alias("v"))
    return audits.not_in(raw, trim_spaces("phone"), stored)


def audit_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw types whose normalised form is NOT IN the normalised stored types."""
    raw = _raw(spark, tables_dir).select("listed_in_type").distinct()
    stored = read_table(spark, tables_dir, "known_types").select(norm("listed_in_type").alias("v"))
    return audits.not_in(raw, norm("listed_in_type"), stored)


def audit_cuisine_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw (dish_liked, cuisines) pairs NOT IN the stored pairs as row values."""
    return audits.not_in_pairs(_raw(spark, tables_dir), "dish_liked", "cuisines",
                               read_table(spark, tables_dir, "known_cuisine_pairs"), "dishes_liked", "cuisines")


def audit_restaurant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw (name, url) pairs with no stored restaurant of equal normalised
    name and url (NOT EXISTS)."""
    stored = read_table(spark, tables_dir, "known_restaurants")
    return audits.not_exists(_raw(spark, tables_dir), [norm("name"), norm("url")],
                             stored, [norm("name"), norm("url")], ["name", "url"])


def audit_cuisine_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw (dish_liked, cuisines) pairs with no trimmed stored match (NOT EXISTS)."""
    stored = read_table(spark, tables_dir, "known_cuisine_pairs")
    return audits.not_exists(_raw(spark, tables_dir), [trim_spaces("dish_liked"), trim_spaces("cuisines")],
                             stored, [trim_spaces("dishes_liked"), trim_spaces("cuisines")],
                             ["dish_liked", "cuisines"])


def audit_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct phone and type values on the raw and the dimension side."""
    raw = _raw(spark, tables_dir)
    lists = [
        ("phone", "raw", raw.select(trim_spaces("phone").alias("value"))),
        ("phone", "dimension", read_table(spark, tables_dir, "known_phones").select(trim_spaces("phone").alias("value"))),
        ("type", "raw", raw.select(F.col("listed_in_type").alias("value"))),
        ("type", "dimension", read_table(spark, tables_dir, "known_types").select(F.col("listed_in_type").alias("value"))),
    ]
    out = None
    for attribute, side, values in lists:
        part = values.distinct().select(F.lit(attribute).alias("attribute"), F.lit(side).alias("side"), "value")
        out = part if out is None else out.unionByName(part)
    return out


def fact_orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts whose keys point at no stored dimension member."""
    return profiling.fact_orphan_keys(read_table(spark, tables_dir, "known_facts"), {
        "restaurant_id": read_table(spark, tables_dir, "known_restaurants").select("restaurant_id"),
        "location_id": read_table(spark, tables_dir, "known_phones").select("location_id"),
        "cuisine_id": read_table(spark, tables_dir, "known_cuisine_pairs").select("cuisine_id"),
        "type_id": read_table(spark, tables_dir, "known_types").select("type_id"),
    })


def duplicate_dimension_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored restaurants loaded more than once under different keys."""
    return profiling.duplicate_dimension_members(read_table(spark, tables_dir, "known_restaurants"))


def duplicate_listing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw listing rows occurring more than once, with their copies."""
    return profiling.duplicate_listing_report(_raw(spark, tables_dir))


def raw_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, blanks, distinct values and longest value per raw column."""
    return profiling.raw_column_profile(_raw(spark, tables_dir))


# Jobs of this module, runnable by name.
JOBS = (
    "audit_phone",
    "audit_type",
    "audit_cuisine_pair",
    "audit_restaurant",
    "audit_cuisine_exists",
    "audit_domains",
    "fact_orphan_keys",
    "duplicate_dimension_members",
    "duplicate_listing_report",
    "raw_column_profile",
)
