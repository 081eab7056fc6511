"""Versioned tables, content tags, table locations and CSV round trips."""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import functions as F

from dinestar.sources import content_tag, current_version, read_current, table_path, write_version
from dinestar.sources.csv_files import export_csv, export_single_file, read_export


def test_versions_advance_and_skip_incomplete(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="versions-", dir="/tmp"), "dim")
    assert read_current(spark, root) is None
    first = write_version(spark.range(3), root)
    second = write_version(spark.range(5), root)
    assert first.endswith("v00000001") and second.endswith("v00000002")
    os.makedirs(os.path.join(root, "v00000003"))  # a write that never completed
    assert current_version(spark, root) == second
    assert read_current(spark, root).count() == 5
    assert write_version(spark.range(1), root).endswith("v00000004")


def test_content_tag_follows_files(spark):
    folder = tempfile.mkdtemp(prefix="tag-", dir="/tmp")
    spark.range(3).write.parquet(os.path.join(folder, "t"))
    before = content_tag(spark, os.path.join(folder, "t"))
    assert before == content_tag(spark, os.path.join(folder, "t"))
    time.sleep(1.1)
    spark.range(4).write.mode("overwrite").parquet(os.path.join(folder, "t"))
    assert content_tag(spark, os.path.join(folder, "t")) != before


def test_table_path_prefers_parquet_file_then_folder(spark):
    folder = tempfile.mkdtemp(prefix="layout-", dir="/tmp")
    spark.range(2).write.parquet(os.path.join(folder, "a"))
    spark.range(2).write.parquet(os.path.join(folder, "b.parquet"))
    assert table_path(spark, folder, "a").endswith("/a")
    assert table_path(spark, folder, "b").endswith("/b.parquet")


def test_csv_round_trip_keeps_awkward_text(spark):
    values = ["a\r\nb", "a\rb", " lead", "trail ", "", None, 'q"q', "c,d", "tab\t", "\\N", "\\N ", "\ufeffx", " "]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-", dir="/tmp"), "out")
    export_csv(df, path)
    back = sorted(read_export(spark, path, ["i", "v"]).collect(), key=lambda r: int(r.i))
    assert [r.v for r in back] == values
    written = "".join(r.value + "\n" for r in spark.read.text(path).collect())
    assert all(line in written for line in ('2," lead"\n', '3,"trail "\n', '4,""\n', '5,\\N\n', '6,"q""q"\n', '9,"\\N"\n', "8,tab\t\n"))


def test_large_export_is_read_in_one_piece(spark):
    """A single file that Spark would split many times, with line breaks and quotes in its fields."""
    df = spark.range(40_000).select(F.col("id").cast("string").alias("i"), F.concat(
        F.lit('said "yes",\n\r\n'), F.repeat(F.lit("x\n"), (F.col("id") % 40).cast("int"))).alias("text"))
    path = os.path.join(tempfile.mkdtemp(prefix="csv-", dir="/tmp"), "out")
    export_single_file(df, path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 8
        back = read_export(spark, path, df.columns)
        assert back.count() == 40_000
        assert back.exceptAll(df).isEmpty() and df.exceptAll(back).isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
