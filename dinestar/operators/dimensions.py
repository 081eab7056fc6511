"""Dimensions of the listing star schema.

A :class:`DimensionSpec` names a dimension's key, its attributes as raw
listing columns and as stored columns, and the *match form* used to look
members up: restaurants match on lower-cased, space-trimmed name and url;
phones, cuisine pairs and types on space-trimmed values, case significant.
Members are stored as the distinct raw tuples, NULL counted as a value.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, functions as F

from dinestar.functions import norm, trim_spaces
from dinestar.operators.keys import assign_keys, next_key


@dataclass(frozen=True)
class DimensionSpec:
    name: str                       # 'restaurant', 'phone', 'cuisine', 'type'
    key: str                        # surrogate key column
    raw: tuple[str, ...]            # attribute columns in the raw listings
    stored: tuple[str, ...]         # the same attributes as stored
    match: tuple[Callable[[Column], Column], ...]  # match form per matched attribute
    matched: tuple[int, ...]        # positions of the attributes used for lookups

    def raw_members(self, raw: DataFrame) -> DataFrame:
        """Distinct raw attribute tuples under their stored names."""
        return raw.select(*[F.col(r).alias(s) for r, s in zip(self.raw, self.stored)]).distinct()

    def raw_match(self, prefix: str = "_m") -> list[Column]:
        return [fn(F.col(self.raw[i])).alias(f"{prefix}{j}") for j, (i, fn) in
                enumerate(zip(self.matched, self.match))]

    def stored_match(self, prefix: str = "_m") -> list[Column]:
        return [fn(F.col(self.stored[i])).alias(f"{prefix}{j}") for j, (i, fn) in
                enumerate(zip(self.matched, self.match))]


RESTAURANT = DimensionSpec("restaurant", "restaurant_id",
                           ("name", "address", "online_order", "book_table", "url"),
                           ("name", "address", "online_order", "book_table", "url"),
                           (norm, norm), (0, 4))
PHONE = DimensionSpec("phone", "location_id", ("phone",), ("phone",), (trim_spaces,), (0,))
CUISINE = DimensionSpec("cuisine", "cuisine_id", ("dish_liked", "cuisines"),
                        ("dishes_liked", "cuisines"), (trim_spaces, trim_spaces), (0, 1))
LISTING_TYPE = DimensionSpec("type", "type_id", ("listed_in_type",), ("listed_in_type",),
                             (trim_spaces,), (0,))

ALL_DIMENSIONS = (RESTAURANT, PHONE, CUISINE, LISTING_TYPE)


def build_dimension(raw: DataFrame, spec: DimensionSpec, start: int = 1) -> DataFrame:
    """One keyed member per distinct raw tuple; keys dense in tuple order."""
    return assign_keys(spec.raw_members(raw), spec.key, list(spec.stored), start)


def append_members(dim: DataFrame, raw: DataFrame, spec: DimensionSpec,
                   stamp: dt.datetime | None = None) -> DataFrame:
    """Append every distinct raw member again under new keys above the
    stored maximum, without checking for existing members.  With ``stamp``
    the appended members get ``created_at = stamp``."""
    start = next_key(dim, spec.key)
    added = build_dimension(raw, spec, start)
    if stamp is not None or "created_at" in dim.columns:
        stamp_col = F.lit(stamp).cast("timestamp_ntz") if stamp is not None else F.lit(None).cast("timestamp_ntz")
        added = added.withColumn("created_at", stamp_col)
    return dim.unionByName(added.select(*dim.columns))


def append_columns(dim: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows that supply only some columns: the others are NULL, and
    every column keeps the stored table's name, order and type."""
    unknown = set(rows.columns) - set(dim.columns)
    if unknown:
        raise ValueError(f"the table has no columns {sorted(unknown)}")
    return dim.unionAll(rows.select(*[
        (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in dim.schema]))


def append_new_types(dim: DataFrame, raw: DataFrame, spec: DimensionSpec = LISTING_TYPE) -> DataFrame:
    """Top up the type dimension with trimmed raw types whose lower-cased
    form is NOT IN the lower-cased, trimmed stored values (SQL semantics:
    one NULL stored value blocks every insert; NULL candidates never go in).
    """
    attr = spec.stored[0]
    stored_null = dim.where(F.col(attr).isNull()).limit(1).count() > 0
    if stored_null:
        return dim
    candidates = (raw.select(trim_spaces(spec.raw[0]).alias(attr)).distinct()
                  .where(F.col(attr).isNotNull()))
    stored_norm = dim.select(norm(attr).alias("_k")).distinct()
    new = candidates.join(stored_norm, F.lower(candidates[attr]) == stored_norm["_k"], "left_anti")
    keyed = assign_keys(new, spec.key, [attr], next_key(dim, spec.key))
    return dim.unionByName(keyed.select(*dim.columns))


def add_column(df: DataFrame, name: str, data_type: str) -> DataFrame:
    """Add a nullable column of ``data_type`` that is NULL in every row."""
    return df.withColumn(name, F.lit(None).cast(data_type))


def backfill(df: DataFrame, column: str, as_of: dt.datetime) -> DataFrame:
    """Set NULLs in ``column`` to ``as_of``; other values are kept."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(as_of).cast("timestamp_ntz")))


def long_form(dim: DataFrame, spec: DimensionSpec, with_created_at: bool = False) -> DataFrame:
    """A dimension as rows of ``dimension, member_id, a1..a5``."""
    slots = [F.col(s).cast("string") for s in spec.stored]
    slots += [F.lit(None).cast("string")] * (5 - len(slots))
    cols = [F.lit(spec.name).alias("dimension"), F.col(spec.key).cast("bigint").alias("member_id")]
    cols += [c.alias(f"a{i + 1}") for i, c in enumerate(slots)]
    if with_created_at:
        stamp = F.col("created_at") if "created_at" in dim.columns else F.lit(None)
        cols.append(stamp.cast("timestamp_ntz").alias("created_at"))
    return dim.select(*cols)


def replaced_members(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Members that repeat another's match key: their id and ``remaining``,
    the smallest id with that key.  Keys that contain a NULL equal no other."""
    first = (dim.groupBy(*spec.stored_match()).agg(F.min(spec.key).alias("_first"), F.max(spec.key).alias("_last"))
             .where("_first < _last").drop("_last"))
    names = [f"_m{j}" for j in range(len(spec.matched))]
    repeated = dim.select(spec.key, *spec.stored_match()).join(first, names)
    return (repeated.groupBy(spec.key).agg(F.max("_first").alias("remaining"))
            .where(F.col("remaining") < F.col(spec.key)))


def first_members(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The member with the smallest id of each match key."""
    return (dim.groupBy(*spec.stored_match()).agg(F.min_by(F.struct(*dim.columns), spec.key).alias("_member"))
            .select("_member.*"))


def without_stored(members: DataFrame, dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The members whose match key equals no stored member's."""
    names = [f"_m{j}" for j in range(len(spec.matched))]
    return (members.select("*", *spec.stored_match()).join(dim.select(*spec.stored_match()).distinct(), names, "left_anti")
            .select(*members.columns))


def upsert_members(dim: DataFrame, raw: DataFrame, spec: DimensionSpec,
                   stamp: dt.datetime | None = None, one_per_key: bool = False) -> DataFrame:
    """Add raw members whose match key has no NULL and equals no stored
    member's key; stored members are kept unchanged.  Merging the same raw
    table again adds nothing, because every added member's key is then
    stored.  With ``one_per_key``, of raw members with one match key only the
    first is added."""
    members = spec.raw_members(raw)
    keys_raw = [fn(F.col(spec.stored[i])) for i, fn in zip(spec.matched, spec.match)]
    members = members.select("*", *[k.alias(f"_m{j}") for j, k in enumerate(keys_raw)])
    not_null = None
    for j in range(len(keys_raw)):
        cond = F.col(f"_m{j}").isNotNull()
        not_null = cond if not_null is None else (not_null & cond)
    members = members.where(not_null)
    if one_per_key:
        keys = [f"_m{j}" for j in range(len(keys_raw))]
        members = members.groupBy(*keys).agg(F.min(F.struct(*spec.stored)).alias("_first")).select("_first.*", *keys)
    stored_keys = dim.select(*spec.stored_match()).distinct()
    new = members.join(stored_keys, [f"_m{j}" for j in range(len(keys_raw))], "left_anti").drop(
        *[f"_m{j}" for j in range(len(keys_raw))])
    keyed = assign_keys(new, spec.key, list(spec.stored), next_key(dim, spec.key))
    if "created_at" in dim.columns:
        stamp_col = F.lit(stamp).cast("timestamp_ntz") if stamp is not None else F.lit(None).cast("timestamp_ntz")
        keyed = keyed.withColumn("created_at", stamp_col)
    return dim.unionByName(keyed.select(*dim.columns))
