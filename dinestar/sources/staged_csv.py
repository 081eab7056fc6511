"""Staged listing CSV files.

Staged files arrive as rows of a landing table (``path, modified_at,
size_bytes, body``); ``body`` is the whole file.  A body is CSV:

* a leading byte-order mark is ignored, the first line is a header;
* records end at LF or CR LF outside quotes; empty lines are ignored;
* fields are separated by commas; a field enclosed in double quotes may hold
  commas, line breaks and doubled quotes (one quote each);
* an unquoted empty field or an unquoted ``\\N`` is NULL, a quoted empty
  field is the empty string, all other text is kept exactly;
* a record with exactly 17 fields is a listing; others are malformed and set
  aside with their path and record number.

Spark's CSV reader cannot tell a quoted empty field from an unquoted one (or
a quoted ``\\N``), so each file is tokenised by
:func:`dinestar.sources.csv_tokenizer.split_records`, a small helper run
inside ``mapInArrow`` (the module is shipped to the workers by value): files are spread over tasks, each
task parses whole files, and everything after tokenising - choosing file
versions, mapping fields to columns, counting - is DataFrame code.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from dinestar.schemas import LISTING_COLUMNS
from dinestar.sources import csv_tokenizer

_SNAPSHOT = r"snapshot=([0-9]{4}-[0-9]{2}-[0-9]{2})"

RECORDS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("modified_at", T.TimestampNTZType(), True),
    T.StructField("record_no", T.LongType(), True),
    T.StructField("n_fields", T.IntegerType(), True),
    T.StructField("fields", T.ArrayType(T.StringType(), True), True),
])


def parse_files(drops: DataFrame, target_partition_bytes: int = 32 << 20) -> DataFrame:
    """One row per record of every file version in ``drops``:
    ``path, modified_at, record_no, n_fields, fields``.

    The files are first spread over partitions of about
    ``target_partition_bytes`` of text (from the ``size_bytes`` column, read
    without the bodies), so a task's Arrow batches stay bounded however many
    files land.
    """
    total = drops.agg(F.sum("size_bytes")).first()[0] or 0
    parts = max(1, math.ceil(total / target_partition_bytes))
    spread = drops.select("path", "modified_at", "body").repartition(parts, "path", "modified_at")
    return spread.mapInArrow(csv_tokenizer.parse_batches, RECORDS_SCHEMA)


def latest_versions(drops: DataFrame) -> DataFrame:
    """The newest version (largest ``modified_at``) of each path."""
    newest = drops.groupBy("path").agg(F.max("modified_at").alias("modified_at"))
    return drops.join(newest, ["path", "modified_at"], "left_semi")


def listing_rows(records: DataFrame) -> DataFrame:
    """Well-formed records as ``path`` plus the seventeen listing columns."""
    return records.where(F.col("n_fields") == len(LISTING_COLUMNS)).select(
        "path", *[F.col("fields")[i].alias(c) for i, c in enumerate(LISTING_COLUMNS)])


def malformed_rows(records: DataFrame) -> DataFrame:
    return records.where(F.col("n_fields") != len(LISTING_COLUMNS))


def snapshot_day(path_col: str = "path") -> F.Column:
    """The date after ``snapshot=`` in a staged path; NULL without one."""
    return F.regexp_extract(F.col(path_col), _SNAPSHOT, 1).try_cast("date")


def read_csv_files(spark, path: str) -> DataFrame:
    """CSV files under ``path`` (searched recursively) as landing-table rows:
    ``path, modified_at, size_bytes, body``, one row per file.  Files are
    read whole, so quoted line breaks stay inside their records."""
    files = (spark.read.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.csv").load(path))
    return files_as_drops(files)


def files_as_drops(files: DataFrame) -> DataFrame:
    """Whole-text file rows (``value`` plus Spark's file ``_metadata``) as
    landing-table rows."""
    return files.select(F.col("_metadata.file_path").alias("path"),
                        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
                        F.col("_metadata.file_size").alias("size_bytes"),
                        F.col("value").alias("body"))


def load_csv(spark, path: str, fail_on_malformed: bool = False) -> DataFrame:
    """Listing rows (``path`` plus the seventeen columns) of every CSV file
    under ``path``, read by the declared schema and never inferred.  A
    record with another field count is set aside, or, with
    ``fail_on_malformed``, stops the load."""
    records = parse_files(read_csv_files(spark, path))
    if fail_on_malformed:
        bad = malformed_rows(records).select("path", "record_no", "n_fields").first()
        if bad is not None:
            raise ValueError(f"record {bad['record_no']} of {bad['path']} has {bad['n_fields']} fields, "
                             f"expected {len(LISTING_COLUMNS)}")
    return listing_rows(records)


def file_manifest(spark, prefix: str) -> DataFrame:
    """The files under ``prefix`` (recursively): ``path, length,
    modified_at``.  Only file metadata is read, never contents."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(prefix)
             .select("path", "length", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at")))
    return files
