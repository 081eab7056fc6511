"""Removing restaurants that are no longer listed from a stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from dinestar.functions import url_key
from dinestar.sources import materialize
from dinestar.sources.shared import TableLog


def delisted(tables: dict[str, DataFrame], listings: DataFrame) -> dict[str, DataFrame]:
    """The tables without delisted restaurants, and the removed rows as ``erased``
    (``table_name, id``).

    A restaurant with a url that no listing has goes with all rows it was stored in
    and all its facts.  A phone goes if removed facts used it and no other does."""
    restaurants, phones, facts = (tables[name] for name in ("known_restaurants", "known_phones", "known_facts"))
    listed = listings.select(url_key("url").alias("_url")).where("_url IS NOT NULL").distinct()
    marked = restaurants.withColumn("_url", url_key("url")).join(listed.withColumn("_listed", F.lit(True)), "_url", "left")
    marked = materialize(marked.withColumn("_gone", F.col("_url").isNotNull() & F.col("_listed").isNull()).drop("_url", "_listed"), "restaurants")
    gone = marked.where("_gone").select("restaurant_id")
    lost = materialize(facts.join(gone, "restaurant_id", "left_semi").select("fact_id", "restaurant_id", "location_id"), "lost-facts")
    kept = facts.join(gone, "restaurant_id", "left_anti").select(*facts.columns)
    unused = materialize(lost.select("location_id").distinct().join(kept, "location_id", "left_anti"), "unused-phones")
    row = lambda rows, table, key: rows.select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("id"))
    return {
        "known_restaurants": marked.where("NOT _gone").drop("_gone"),
        "known_phones": phones.join(unused, "location_id", "left_anti").select(*phones.columns),
        "known_facts": kept,
        "erased": row(gone, "known_restaurants", "restaurant_id").unionAll(row(lost, "known_facts", "fact_id")).unionAll(
            row(phones.join(unused, "location_id", "left_semi"), "known_phones", "location_id")),
    }


def erase_delisted(log: TableLog, listings: DataFrame) -> DataFrame:
    """Erase delisted restaurants from the tables of ``log`` as one commit and return
    the removed rows.  Whatever others commit meanwhile stays, and is erased from."""
    return log.change(lambda tables: delisted(tables, listings))["erased"]
