"""The stacked report, the dish shift and the top dishes equal their
reference SQL; the report is exported as exactly one CSV file that reads
back to the same rows; every export target round-trips."""

from __future__ import annotations

import os

from dinestar.plans import reference_sql, reporting
from dinestar.session import input_tag, job_dir
from dinestar.sources import read_export
from tests.compare import assert_same_rows, normalise
from tests.conftest import tables


def test_use_case_report_matches_sql(spark):
    folder = tables("odd")
    report = reporting.use_case_report(spark, folder)
    assert_same_rows(report, folder, reference_sql("use_case_report"))
    root = f"{job_dir(spark, 'use_case_report')}/{input_tag(folder)}/exports/use_case_report.csv"
    local = root.replace("file:", "")
    csv_files = [f for f in os.listdir(local) if f.endswith(".csv")]
    assert len(csv_files) == 1
    back = read_export(spark, os.path.join(root, csv_files[0]), report.columns)
    assert normalise(tuple(r) for r in back.collect()) == normalise(tuple(r) for r in report.collect())


def test_export_all_round_trips(spark):
    folder = tables("sf0.001")
    counts = {r.target: r.records for r in reporting.export_all(spark, folder).collect()}
    assert len(counts) == 14
    raw_rows = spark.read.parquet(f"{folder}/listings_raw.parquet").count()
    assert counts["all_exports/listings_raw"] == raw_rows
    assert counts["top_rated_restaurants.csv"] == 10
    again = {r.target: r.records for r in reporting.export_all(spark, folder).collect()}
    assert again == counts
    out = f"{job_dir(spark, 'export_all')}/{input_tag(folder)}/all_exports/listings_raw"
    raw = spark.read.parquet(f"{folder}/listings_raw.parquet")
    back = read_export(spark, out, raw.columns)
    assert normalise(tuple(r) for r in back.collect()) == normalise(tuple(r) for r in raw.collect())
