"""Data-quality profiles of raw listings and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from dinestar.functions import norm


def _short(value: F.Column) -> F.Column:
    """Stands for a value when counting distinct ones: long text by its digest,
    so that reviews aren't shuffled."""
    return F.when(F.octet_length(value) > 64, F.sha2(value.cast("binary"), 256)).otherwise(F.concat(F.lit("="), value))


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, blanks, distinct non-NULL values and the
    longest value in code points.

    Simple counts come from one aggregation pass; distinct values from one
    shuffle of (column, value) pairs with map-side de-duplication, instead
    of one ``count(DISTINCT)`` per column (which would expand every row once
    per column before a single aggregation).
    """
    cols = raw.columns
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`")
        aggs += [F.count_if(v.isNull()).alias(f"n{i}"),
                 F.count_if(v.isNotNull() & (F.trim(v) == F.lit(""))).alias(f"b{i}"),
                 F.max(F.char_length(v)).alias(f"m{i}")]
    simple = raw.agg(*aggs).select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("rows"), F.col(f"n{i}").alias("nulls"),
                 F.col(f"b{i}").alias("blanks"), F.col(f"m{i}").cast("bigint").alias("max_length"))
        for i, c in enumerate(cols)])).alias("s")).select("s.*")
    stacked = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _short(F.col(f"`{c}`")).alias("value")) for c in cols])).alias("s")
    ).select("s.*").where(F.col("value").isNotNull())
    distinct = (stacked.distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values")))
    return (simple.join(F.broadcast(distinct), "column_name", "left")
            .select("column_name", "rows", "nulls", "blanks",
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                    "max_length"))


def duplicate_listing_report(raw: DataFrame) -> DataFrame:
    """Raw rows occurring more than once (all columns equal, NULL equal to
    NULL), with their number of copies.

    Rows are grouped once, by the SHA-256 digest of all their columns; only the
    digest and the columns shown are shuffled.
    """
    shown = ["url", "name", "listed_in_type", "listed_in_city"]
    row = F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in raw.columns])).cast("binary"), 256)
    return (raw.groupBy(row.alias("_row"), *shown).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1).select(*shown, "copies"))


def duplicate_dimension_members(restaurants: DataFrame) -> DataFrame:
    """Stored restaurants sharing a normalised name and url under several
    keys, with the keys in ascending order."""
    return (restaurants.where(F.col("name").isNotNull() & F.col("url").isNotNull())
            .groupBy(norm("name").alias("name_key"), norm("url").alias("url_key"))
            .agg(F.count(F.lit(1)).alias("members"),
                 F.array_sort(F.collect_list("restaurant_id")).alias("ids"))
            .where(F.col("members") >= 2))


def fact_orphan_keys(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Stored facts whose non-NULL keys point at no stored member.

    ``dims`` maps each key column to its dimension's id column as a
    one-column DataFrame.  Each check is a left anti join on the key.
    """
    parts = []
    for key, ids in dims.items():
        values = ids.select(F.col(ids.columns[0]).alias("_id")).distinct()
        probe = facts.select("fact_id", F.col(key).alias("key_value")).where(F.col("key_value").isNotNull())
        parts.append(probe.join(values, probe["key_value"] == values["_id"], "left_anti")
                     .select("fact_id", F.lit(key).alias("key_column"), "key_value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
