"""Staged-file jobs: ingesting listing CSV files (batch and streaming),
validating file versions, listing the landing area, and what the snapshots
say about restaurants over time.

All ingestion jobs share one streaming ingestion state per landing folder
(``<warehouse>/staged_files/<input tag>``), also across applications: each file version is parsed once,
and rerunning any job only processes files that landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from dinestar.functions import url_key
from dinestar.operators import sketches, trends
from dinestar.session import input_tag, job_dir, warehouse_dir
from dinestar.sources import content_tag, is_folder, read_table, table_path, write_version
from dinestar.sources.staged_csv import snapshot_day
from dinestar.sources.tables import materialize
from dinestar.streaming import DropIngest

DROPS_TABLE = "listing_drops"


def drop_ingest(spark: SparkSession, tables_dir: str, run: bool = True, keep_totals: bool = False) -> DropIngest:
    """The ingestion of the landing table ``listing_drops`` in
    ``tables_dir`` as a stream, brought up to date when ``run``.  The table
    is either one file or a folder into which new Parquet files keep landing,
    named ``listing_drops.parquet`` or ``listing_drops``."""
    location = table_path(spark, tables_dir, DROPS_TABLE)
    if not is_folder(spark, location):
        # One file holding the whole table: a replaced file is a new table
        # (the stream never re-reads a file name it has seen), so the state
        # is keyed by the file's content.
        landing, pattern, tag = tables_dir, f"{DROPS_TABLE}.parquet", content_tag(spark, location)
    else:
        landing, pattern, tag = location, "*.parquet", input_tag(tables_dir)
    ingest = DropIngest(spark, landing, f"{warehouse_dir(spark)}/staged_files/{tag}", file_glob=pattern,
                        keep_totals=keep_totals)
    if run:
        ingest.run_available()
    return ingest


def stage_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the staged files into the raw listings table (path plus the
    seventeen columns), each file version once, newest version per path;
    malformed records go to a quarantine table with path and record number."""
    ingest = drop_ingest(spark, tables_dir)
    root = f"{job_dir(spark, 'stage_csv_ingest')}/{input_tag(tables_dir)}"
    write_version(ingest.quarantine(), f"{root}/quarantine")
    return spark.read.parquet(write_version(ingest.listings(), f"{root}/listings_raw"))


def drop_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged files ingested as a stream: the loaded rows once every landed
    file has been processed."""
    return drop_ingest(spark, tables_dir).listings()


def streaming_top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-city record counts kept up to date as staged files stream in."""
    return drop_ingest(spark, tables_dir).city_counts()


def streaming_cuisines_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cuisine mentions per city kept up to date as staged files stream in."""
    return drop_ingest(spark, tables_dir).cuisine_counts()


def snapshot_city_counts_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per snapshot day and city, ignoring file versions that arrive
    more than seven days after their snapshot day; the ignored versions are
    written to a report."""
    ingest = drop_ingest(spark, tables_dir)
    write_version(ingest.late_versions(),
                f"{job_dir(spark, 'snapshot_city_counts_late')}/{input_tag(tables_dir)}/late_versions")
    return ingest.snapshot_city_counts()


def drop_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per staged file version: well-formed and malformed records,
    whether a later upload replaced it, and whether its size is right."""
    ingest = drop_ingest(spark, tables_dir)
    write_version(ingest.quarantine().select("path", "modified_at", "record_no", "n_fields", "fields"),
                f"{job_dir(spark, 'drop_validation_report')}/{input_tag(tables_dir)}/quarantine")
    versions = ingest.versions()
    newest = versions.groupBy("path").agg(F.max("modified_at").alias("_newest"))
    return versions.join(newest, "path").select(
        "path", "modified_at", F.col("records").cast("bigint").alias("records"),
        F.col("malformed").cast("bigint").alias("malformed"),
        (F.col("modified_at") < F.col("_newest")).alias("superseded"), "size_matches")


def stage_manifest(spark: SparkSession, tables_dir: str, prefix: str = "stage/listings/") -> DataFrame:
    """Staged files under ``prefix``: current version's arrival and size,
    and how many versions were uploaded.  Reads no file bodies."""
    drops = read_table(spark, tables_dir, DROPS_TABLE).select("path", "modified_at", "size_bytes")
    return (drops.where(F.col("path").startswith(prefix)).groupBy("path")
            .agg(F.max_by(F.struct("modified_at", "size_bytes"), "modified_at").alias("v"),
                 F.count_distinct("modified_at").alias("versions"))
            .select("path", "v.modified_at", "v.size_bytes", "versions"))


def upload_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records that each upload of a staged file adds or removes, with the change
    in their number of copies."""
    return drop_ingest(spark, tables_dir).changes()


def restaurant_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last snapshot day each restaurant (url key) appears in,
    and in how many snapshot days."""
    rows = drop_ingest(spark, tables_dir).listings()
    return (rows.select(url_key("url").alias("url_key"), snapshot_day("path").alias("day"))
            .groupBy("url_key")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count_distinct("day").alias("snapshots")))


def vanished_restaurants(spark: SparkSession, tables_dir: str, absent_days: int = 30) -> DataFrame:
    """Restaurants missing from all snapshots for ``absent_days`` after a run of
    appearances, with the run's first and last day.  Files that arrive over seven days
    late do not count, so what is reported stays true."""
    return drop_ingest(spark, tables_dir).vanished(absent_days)


def snapshot_overlap_estimate(spark: SparkSession, tables_dir: str, back: int = 12) -> DataFrame:
    """About how many restaurants each snapshot day shares with each of the ``back``
    days before it, from sketches kept with the file versions."""
    return sketches.overlaps(drop_ingest(spark, tables_dir).restaurants_by_day(), back)


def monthly_report_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business report's answers for every month of snapshots, each beside its
    value in the month before; malformed records are set aside with their path."""
    ingest = drop_ingest(spark, tables_dir)
    root = f"{job_dir(spark, 'monthly_report_trend')}/{input_tag(tables_dir)}"
    write_version(ingest.quarantine(), f"{root}/quarantine")
    listings = ingest.listings().withColumn("month", F.trunc(snapshot_day("path"), "month"))
    answers = materialize(trends.monthly_answers(listings), "monthly-answers")
    return spark.read.parquet(write_version(trends.monthly_trend(answers), f"{root}/trend"))


# Jobs of this module, runnable by name.
JOBS = (
    "stage_manifest",
    "stage_csv_ingest",
    "drop_stream_ingest",
    "drop_validation_report",
    "streaming_top_cities",
    "streaming_cuisines_by_city",
    "snapshot_city_counts_late",
    "restaurant_first_seen",
    "upload_changes",
    "vanished_restaurants",
    "snapshot_overlap_estimate",
    "monthly_report_trend",
)
