"""Star-schema jobs: dimensions, surrogate keys, fact loads and the
restaurant dimension's load stamps.

Jobs write under ``<warehouse>/<job>/``.  Tables that change - a widened or
backfilled dimension, merged dimensions - are written as new versions
(:func:`dinestar.sources.write_version`), never in place.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from dinestar.operators import dimensions as D
from dinestar.operators.erasure import erase_delisted
from dinestar.operators.facts import (KEYS, MEASURES, attach_attributes, lookup_facts, narrow, reconcile_load, with_fact_ids,
                                      with_new_ids, write_facts)
from dinestar.operators.keys import assign_keys, next_key
from dinestar.operators.analytics import recent_restaurants
from dinestar.plans.concurrency import run_together
from dinestar.plans.staging import drop_ingest
from dinestar.sources import content_tag, materialize, path_exists, read_current, read_table, table_path, write_version
from dinestar.sources.shared import TableLog, exclusive
from dinestar.session import input_tag, job_dir
from dinestar.streaming import DropIngest

AS_OF = dt.datetime(2025, 2, 1, 0, 0, 0)

STORED = {"restaurant": "known_restaurants", "phone": "known_phones",
          "cuisine": "known_cuisine_pairs", "type": "known_types"}


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings_raw")


def _stored_dims(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, table) for name, table in STORED.items()}


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write the next version of a table; earlier ones stay readable."""
    return df.sparkSession.read.parquet(write_version(df, path))


# ------------------------------------------------------------ dimensions

def surrogate_keys(spark: SparkSession, tables_dir: str, start: int = 1) -> DataFrame:
    """Distinct cuisine pairs keyed densely from ``start`` in ascending order
    of (dishes_liked, cuisines), NULL first, code-point order."""
    return D.build_dimension(_raw(spark, tables_dir), D.CUISINE, start)


def _build_and_write(spark: SparkSession, tables_dir: str, spec: D.DimensionSpec, job: str) -> DataFrame:
    dim = D.build_dimension(_raw(spark, tables_dir), spec)
    return _write_and_read(dim, f"{job_dir(spark, job)}/{input_tag(tables_dir)}/dim_{spec.name if spec.name != 'phone' else 'location'}")


def dim_restaurant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurant dimension: one keyed member per distinct raw tuple."""
    return _build_and_write(spark, tables_dir, D.RESTAURANT, "dim_restaurant")


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone dimension: one keyed member per distinct raw phone text."""
    return _build_and_write(spark, tables_dir, D.PHONE, "dim_location")


def dim_cuisine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cuisine dimension: one keyed member per distinct (dishes, cuisines)."""
    return _build_and_write(spark, tables_dir, D.CUISINE, "dim_cuisine")


def dim_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing-type dimension: one keyed member per distinct raw type."""
    return _build_and_write(spark, tables_dir, D.LISTING_TYPE, "dim_type")


def dim_add_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The restaurant dimension widened by a NULL ``created_at`` stamp,
    written as a new version."""
    dim = D.build_dimension(_raw(spark, tables_dir), D.RESTAURANT)
    widened = D.add_column(dim, "created_at", "timestamp_ntz")
    path = write_version(widened, f"{job_dir(spark, 'dim_add_column')}/dim_restaurant")
    return spark.read.parquet(path)


def dim_backfill(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Stored restaurants with missing stamps set to ``as_of``, written as a
    new version."""
    stored = read_table(spark, tables_dir, "known_restaurants")
    path = write_version(D.backfill(stored, "created_at", as_of),
                         f"{job_dir(spark, 'dim_backfill')}/{input_tag(tables_dir)}/dim_restaurant")
    return spark.read.parquet(path)


def dim_append_stamped(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Stored restaurants plus every distinct raw restaurant stamped
    ``as_of``, under new keys, without checking for existing members."""
    stored = read_table(spark, tables_dir, "known_restaurants")
    out = D.append_members(stored, _raw(spark, tables_dir), D.RESTAURANT, stamp=as_of)
    path = write_version(out, f"{job_dir(spark, 'dim_append_stamped')}/{input_tag(tables_dir)}/dim_restaurant")
    return spark.read.parquet(path)


def dim_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored member of the four dimensions plus every distinct raw
    member appended again under new keys, in long form."""
    raw = _raw(spark, tables_dir)
    stored = _stored_dims(spark, tables_dir)
    root = f"{job_dir(spark, 'dim_reload')}/{input_tag(tables_dir)}"

    def reload(spec: D.DimensionSpec) -> DataFrame:
        dim = stored[spec.name].select(spec.key, *spec.stored)
        path = write_version(D.append_members(dim, raw, spec), f"{root}/{spec.name}")
        return D.long_form(spark.read.parquet(path), spec)

    done = run_together({spec.name: (lambda spec=spec: reload(spec)) for spec in D.ALL_DIMENSIONS})
    parts = [done[spec.name] for spec in D.ALL_DIMENSIONS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dim_type_append_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored types topped up with trimmed raw types whose normalised form
    is missing (NOT IN semantics)."""
    out = D.append_new_types(read_table(spark, tables_dir, "known_types"), _raw(spark, tables_dir))
    path = write_version(out, f"{job_dir(spark, 'dim_type_append_new')}/{input_tag(tables_dir)}/dim_type")
    return spark.read.parquet(path)


def dimension_upsert(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Merge the raw listings into the four stored dimensions; only members
    whose match key is new are added, so a rerun adds nothing.  Each merged
    dimension is written as a new version and later runs merge into it."""
    root = f"{job_dir(spark, 'dimension_upsert')}/{input_tag(tables_dir)}"
    with exclusive(spark, f"{root}/writers"):
        merged = merge_dimensions(spark, tables_dir, root, as_of, renumber=True)
    parts = [D.long_form(merged[spec.name], spec, with_created_at=True) for spec in D.ALL_DIMENSIONS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_placeholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored dimensions with a placeholder member, all NULL but for its
    id, for every key that a stored fact holds and its dimension lacks."""
    facts = read_table(spark, tables_dir, "known_facts")
    root = f"{job_dir(spark, 'dimension_placeholders')}/{input_tag(tables_dir)}"
    stored, out = _stored_dims(spark, tables_dir), None
    for spec in D.ALL_DIMENSIONS:
        dim = stored[spec.name]
        missing = facts.select(spec.key).where(F.col(spec.key).isNotNull()).distinct().join(dim, spec.key, "left_anti")
        filled = _write_and_read(D.append_columns(dim, missing), f"{root}/{spec.name}")
        rows = D.long_form(filled, spec, with_created_at=True)
        out = rows if out is None else out.unionByName(rows)
    return out


def dimension_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts repointed from members that were loaded again under new
    ids to those with the smallest id.  Writes the four dimensions without the
    repeated members, and the facts."""
    stored, facts = _stored_dims(spark, tables_dir), read_table(spark, tables_dir, "known_facts")
    columns, root = facts.columns, f"{job_dir(spark, 'dimension_dedupe')}/{input_tag(tables_dir)}"
    for spec in D.ALL_DIMENSIONS:
        replaced = materialize(D.replaced_members(stored[spec.name], spec), "replaced")
        write_version(stored[spec.name].join(replaced, spec.key, "left_anti"), f"{root}/{spec.name}")
        facts = (facts.join(replaced, spec.key, "left")
                 .withColumn(spec.key, F.coalesce("remaining", spec.key)).drop("remaining"))
    return _write_and_read(facts.select(*columns), f"{root}/fact_restaurant")


def merge_dimensions(spark: SparkSession, tables_dir: str, root: str, as_of: dt.datetime = AS_OF,
                     raw: DataFrame | None = None, one_per_key: bool = False, renumber: bool = False) -> dict[str, DataFrame]:
    """Merge members of ``raw`` (by default the raw listings) into each stored dimension and write the results as
    new versions under ``root``.  The stored tables are read afresh every time;
    members that earlier merges added are kept beside them, under their ids.

    If a stored table has since grown into ids of added members, these get new ids
    with ``renumber``, or are dropped where it now has an equal member; without, as
    facts may point at them, the merge fails."""
    raw = _raw(spark, tables_dir) if raw is None else raw
    stored = _stored_dims(spark, tables_dir)

    def merge(spec: D.DimensionSpec) -> DataFrame:
        base = stored[spec.name]
        ids = base.select(spec.key)
        earlier = read_current(spark, f"{root}/{spec.name}_added")
        if earlier is not None:
            taken = earlier.join(ids, spec.key, "left_semi")
            if not taken.isEmpty():
                if not renumber:
                    raise ValueError(f"the stored {spec.name} dimension now uses ids that earlier merges gave to added members")
                rest = earlier.join(ids, spec.key, "left_anti")
                start = max(next_key(base, spec.key), next_key(rest, spec.key))
                columns = [c for c in earlier.columns if c != spec.key]
                moved = assign_keys(taken.select(*columns), spec.key, columns, start)
                earlier = materialize(rest.unionByName(D.without_stored(moved, base, spec)), "added-members")
            base = base.unionByName(earlier)
        out = D.upsert_members(base, raw, spec, stamp=as_of if spec is D.RESTAURANT else None, one_per_key=one_per_key)
        added = write_version(out.join(ids, spec.key, "left_anti"), f"{root}/{spec.name}_added")
        merged = stored[spec.name].unionByName(spark.read.parquet(added))
        return spark.read.parquet(write_version(merged, f"{root}/{spec.name}"))

    return run_together({spec.name: (lambda spec=spec: merge(spec)) for spec in D.ALL_DIMENSIONS})


# ------------------------------------------------------------ facts

def fact_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw listings loaded as facts by inner lookups against the stored
    dimensions; the rows are appended to the job's fact table."""
    return _load_against_stored(spark, tables_dir, "fact_inner", how="inner", skip_null_names=False)


def fact_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw listings with a name loaded by left lookups, keeping misses."""
    return _load_against_stored(spark, tables_dir, "fact_left", how="left", skip_null_names=True)


def _load_against_stored(spark, tables_dir, job, how, skip_null_names) -> DataFrame:
    facts = lookup_facts(_raw(spark, tables_dir), _stored_dims(spark, tables_dir), how, skip_null_names)
    table = f"{job_dir(spark, job)}/{input_tag(tables_dir)}/fact_restaurant"
    with exclusive(spark, f"{table}_writers"):  # ids follow those of the loads before
        start = next_key(spark.read.parquet(table), "fact_id") if path_exists(spark, table) else 1
        return narrow(write_facts(facts, table, start))


def fact_load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many raw listings each combination of lookup outcomes has, and how many
    facts inner and left loads make of them."""
    return reconcile_load(_raw(spark, tables_dir), _stored_dims(spark, tables_dir))


def restaurant_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove restaurants that are no longer listed from the stored star schema, with
    their facts and the phones only they used; returns the removed rows.  The input
    tables stay; they are the first commit of a new log of tables, the result is the
    second."""
    log = TableLog(spark, f"{job_dir(spark, 'restaurant_erasure')}/{input_tag(tables_dir)}/{uuid.uuid4().hex}")
    log.add_paths({name: table_path(spark, tables_dir, name) for name in ("known_restaurants", "known_phones", "known_facts")})
    return erase_delisted(log, _raw(spark, tables_dir))


STAR_DIMENSIONS = {"restaurant": "dim_restaurant", "phone": "dim_location", "cuisine": "dim_cuisine", "type": "dim_type"}


def star_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the star schema built from the tables in ``tables_dir``."""
    return f"{job_dir(spark, 'star_schema_build')}/{input_tag(tables_dir)}"


def write_star(spark: SparkSession, raw: DataFrame, root: str) -> dict[str, DataFrame]:
    """Build the four dimensions and the inner-joined facts of ``raw``, write
    each as the next version of its table under ``root``, and return them."""
    dims = run_together({spec.name: (lambda spec=spec: _write_and_read(D.build_dimension(raw, spec),
                                                                       f"{root}/{STAR_DIMENSIONS[spec.name]}"))
                         for spec in D.ALL_DIMENSIONS})
    facts = _write_and_read(narrow(with_fact_ids(lookup_facts(raw, dims, "inner"))), f"{root}/fact_restaurant")
    return {STAR_DIMENSIONS[name]: dim for name, dim in dims.items()} | {"fact_restaurant": facts}


def star_schema_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the four dimensions and the inner-joined fact table from the
    raw listings, write all five, and return the facts with their members'
    attributes."""
    star = write_star(spark, _raw(spark, tables_dir), star_root(spark, tables_dir))
    facts, dims = star["fact_restaurant"], {name: star[table] for name, table in STAR_DIMENSIONS.items()}
    return attach_attributes(facts, dims).select(
        "fact_id", *KEYS, "name", "address", "online_order", "book_table", "url", "phone",
        "dishes_liked", "cuisines", "listed_in_type", *MEASURES)


def fact_accumulated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay four successive loads: inner facts, left facts (named rows),
    every dimension member appended again, inner facts against the doubled
    dimensions.  Returns the accumulated facts' attributes and measures."""
    raw = _raw(spark, tables_dir)
    root = f"{job_dir(spark, 'fact_accumulated')}/{input_tag(tables_dir)}/{uuid.uuid4().hex}"  # each replay begins anew
    dims = run_together({spec.name: (lambda spec=spec: _write_and_read(D.build_dimension(raw, spec),
                                                                       f"{root}/dims_first/{spec.name}"))
                         for spec in D.ALL_DIMENSIONS})
    table = f"{root}/fact_restaurant"
    write_facts(lookup_facts(raw, dims, "inner", values=FACT_VALUES), table)
    write_facts(lookup_facts(raw, dims, "left", skip_null_names=True, values=FACT_VALUES), table,
                 next_key(spark.read.parquet(table), "fact_id"))
    doubled = run_together({spec.name: (lambda spec=spec: _write_and_read(D.append_members(dims[spec.name], raw, spec),
                                                                          f"{root}/dims_reloaded/{spec.name}"))
                            for spec in D.ALL_DIMENSIONS})
    write_facts(lookup_facts(raw, doubled, "inner", values=FACT_VALUES), table, next_key(spark.read.parquet(table), "fact_id"))
    return spark.read.parquet(table).select(*FACT_VALUES, *MEASURES)


def fact_incremental_load(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF,
                          batch_id: str | None = None) -> DataFrame:
    """Append facts for a new listings batch to the stored fact table.

    The batch is merged into the stored dimensions first (as
    :func:`dimension_upsert`), then looked up against the merged members.
    The fact table is the stored facts plus one folder per loaded batch; a
    batch folder is complete once its ``_SUCCESS`` marker exists, so a rerun
    or restart of a loaded batch appends nothing and returns the rows it
    appended before.  Unless given, a batch is identified by its raw
    listings' files (names, sizes and modification times), so new files at
    the same location form a new batch.
    """
    batch_id = batch_id or content_tag(spark, table_path(spark, tables_dir, "listings_raw"))
    root = f"{job_dir(spark, 'fact_incremental_load')}/{input_tag(tables_dir)}"
    with exclusive(spark, f"{root}/writers"):
        return _load_batch(spark, tables_dir, as_of, batch_id, root)


def _load_batch(spark: SparkSession, tables_dir: str, as_of: dt.datetime, batch_id: str, root: str) -> DataFrame:
    batch_path = f"{root}/fact_batches/batch={batch_id}"
    if path_exists(spark, f"{batch_path}/_SUCCESS"):
        return spark.read.parquet(batch_path).select("fact_id", *KEYS, *FACT_VALUES, *MEASURES)
    merged = merge_dimensions(spark, tables_dir, f"{root}/dims", as_of)
    stored_facts = read_table(spark, tables_dir, "known_facts")
    start = next_key(stored_facts, "fact_id")
    batches = f"{root}/fact_batches"
    if path_exists(spark, batches):
        start = max(start, next_key(spark.read.parquet(batches), "fact_id"))
    facts = lookup_facts(_raw(spark, tables_dir), merged, "inner", values=FACT_VALUES)
    return write_facts(facts, batch_path, start, mode="overwrite").select("fact_id", *KEYS, *FACT_VALUES, *MEASURES)


def star_schema_refresh(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The facts of all staged files' latest versions, kept up to date as
    files arrive.

    Only file versions without facts are looked up, each record at the member
    with the smallest id; a key that no member has gets one new member.  Their
    facts are added to the table in one commit and earlier ones are not written
    again, so a run costs what has arrived since the last, and one that fails changes
    nothing and can be repeated.  :func:`refreshed_facts` reads the whole table.
    Beside it lie the four dimensions and the malformed records."""
    ingest, root = drop_ingest(spark, tables_dir), _refresh_dir(spark, tables_dir)
    with exclusive(spark, f"{root}/writers"):
        _add_staged_facts(spark, tables_dir, as_of, ingest, root)
    return _staged_facts(spark, ingest, root).select("path", "fact_id", *KEYS, *FACT_VALUES, *MEASURES)


FACT_VALUES = ("name", "url", "phone", "dishes_liked", "cuisines", "listed_in_type")
VERSION = ("path", "modified_at")


def _refresh_dir(spark: SparkSession, tables_dir: str) -> str:
    return f"{job_dir(spark, 'star_schema_refresh')}/{input_tag(tables_dir)}"


def refreshed_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table as :func:`star_schema_refresh` left it: the stored facts and those
    of the staged files' latest versions, with keys and measures."""
    staged = _staged_facts(spark, drop_ingest(spark, tables_dir, run=False), _refresh_dir(spark, tables_dir))
    return narrow(read_table(spark, tables_dir, "known_facts")).unionByName(narrow(staged))


def _staged_facts(spark: SparkSession, ingest: DropIngest, root: str) -> DataFrame:
    """Facts of all runs but those whose file has been uploaded again."""
    runs = TableLog(spark, f"{root}/staged_facts").snapshot()[1]
    return spark.read.parquet(*runs.values()).join(ingest.current_versions().select(*VERSION), [*VERSION], "left_semi")


def _add_staged_facts(spark: SparkSession, tables_dir: str, as_of: dt.datetime, ingest: DropIngest, root: str) -> None:
    write_version(ingest.quarantine(), f"{root}/quarantine")
    log = TableLog(spark, f"{root}/staged_facts")
    run, earlier = log.snapshot()
    records = ingest.records().where("name IS NOT NULL").withColumn("dishes_liked", F.col("dish_liked"))
    start = next_key(read_table(spark, tables_dir, "known_facts"), "fact_id")
    if earlier:
        facts = spark.read.parquet(*earlier.values())
        start = max(start, next_key(facts, "fact_id"))
        records = records.join(facts.select(*VERSION).distinct(), [*VERSION], "left_anti")
    records = materialize(records, "new-records")
    if earlier and records.isEmpty():
        return
    dims = merge_dimensions(spark, tables_dir, f"{root}/dims", as_of, records, one_per_key=True)
    first = {spec.name: D.first_members(dims[spec.name], spec) for spec in D.ALL_DIMENSIONS}
    new = with_new_ids(lookup_facts(records, first, "left", keep=(*VERSION, *FACT_VALUES)), start)
    log.add_paths({f"run-{run + 1}": write_version(new, f"{root}/staged_facts/runs")})


# ------------------------------------------------------------ load stamps

def recency_use_case(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Backfill missing stamps, append every raw restaurant stamped
    ``as_of`` (new version), then list restaurants added in the last three
    months, newest first."""
    stored = read_table(spark, tables_dir, "known_restaurants")
    stamped = D.append_members(D.backfill(stored, "created_at", as_of), _raw(spark, tables_dir),
                               D.RESTAURANT, stamp=as_of)
    path = write_version(stamped, f"{job_dir(spark, 'recency_use_case')}/{input_tag(tables_dir)}/dim_restaurant")
    return recent_restaurants(spark.read.parquet(path), as_of)


# Jobs of this module, runnable by name.
JOBS = (
    "surrogate_keys",
    "dim_restaurant",
    "dim_location",
    "dim_cuisine",
    "dim_type",
    "dim_add_column",
    "dim_backfill",
    "dim_append_stamped",
    "dim_reload",
    "dim_type_append_new",
    "dimension_upsert",
    "dimension_placeholders",
    "dimension_dedupe",
    "fact_inner",
    "fact_left",
    "fact_load_reconciliation",
    "restaurant_erasure",
    "fact_accumulated",
    "star_schema_build",
    "fact_incremental_load",
    "star_schema_refresh",
    "recency_use_case",
)
