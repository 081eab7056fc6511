"""The consolidated use-case report: ten labelled answers stacked into one
long text table ``use_case, column1 .. column5``.

Each section is a projection of an answer to six text columns; the sections
are combined with ``unionByName`` into one plan and written once.  Values are
formatted explicitly: counts as digits, means with two decimals, whole
ratings without decimals, timestamps as ``yyyy-MM-dd HH:mm:ss.SSS``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from dinestar.functions import as_text, rating_text_whole, timestamp_text

REPORT_COLUMNS = ["use_case", "column1", "column2", "column3", "column4", "column5"]


def section(label: str, df: DataFrame, slots: list[Column]) -> DataFrame:
    """One report section: ``label`` and up to five text slots."""
    cols = [F.lit(label).alias("use_case")]
    padded = list(slots) + [F.lit(None).cast("string")] * (5 - len(slots))
    cols += [c.cast("string").alias(f"column{i + 1}") for i, c in enumerate(padded)]
    return df.select(*cols)


def use_case_report(top_rated: DataFrame, cuisines_by_city: DataFrame, avg_cost_by_type: DataFrame,
                    budget_by_token: DataFrame, service_phone: DataFrame, both: DataFrame,
                    single_cuisine: DataFrame, recent: DataFrame, top_cities: DataFrame) -> DataFrame:
    sections = [
        section("Top Rated Restaurants", top_rated,
                [F.col("name"), F.col("address"), rating_text_whole("rating"), as_text("votes")]),
        section("Top Cuisines per City", cuisines_by_city,
                [F.col("city"), F.col("cuisine"), as_text("total_orders")]),
        section("Avg Cost per Type", avg_cost_by_type,
                [F.col("restaurant_type"), as_text("avg_cost_for_two")]),
        section("Budget Cuisines", budget_by_token, [F.col("cuisine"), as_text("avg_cost")]),
        section("Delivery & Missing Phones", service_phone,
                [as_text("total_delivery_restaurants"), as_text("missing_phone_count")]),
        section("Both Services", both,
                [F.col("name"), F.col("address"), F.col("online_order"), F.col("book_table"),
                 F.col("approx_cost")]),
        section("North/South Indian", single_cuisine, [F.col("cuisines"), as_text("avg_cost_for_two")]),
        section("Recently Added Restaurants", recent,
                [F.col("name"), F.col("address"), timestamp_text("created_at")]),
        section("Top Cities by Restaurant Count", top_cities,
                [F.col("city"), as_text("total_restaurants")]),
        section("Top Cities with Most Restaurants", top_cities,
                [F.col("city"), as_text("total_restaurants")]),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out
