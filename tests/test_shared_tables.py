"""Tables shared by several writers, and jobs run by several applications at once.
All rows are made up for the tests, except those of the given tables."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from dinestar.plans import modelling, staging
from dinestar.sources import write_version
from tests.conftest import tables
from tests.test_staging import _brute_force

#: Runs every job on staged files and prints digests of their results.  Neither the
#: working folder nor the environment lets Python workers import the library.
RUN_JOBS = """
import json, os, sys
sys.path.insert(0, sys.argv[1])
from dinestar.plans import insights, modelling, reporting, staging
from dinestar.session import build_session
from pyspark.sql import functions as F
spark = build_session("local[4]", shuffle_partitions=4, extra={"spark.sql.warehouse.dir": sys.argv[3], "spark.checkpoint.dir": sys.argv[3] + "/c"})
jobs = [staging.stage_csv_ingest, staging.drop_stream_ingest, staging.drop_validation_report, staging.streaming_top_cities,
        staging.streaming_cuisines_by_city, staging.snapshot_city_counts_late, staging.restaurant_first_seen, staging.upload_changes,
        insights.restaurant_history_scd, modelling.star_schema_refresh, reporting.staged_files_to_report, insights.similar_restaurants]
found = {}
for job in jobs[int(sys.argv[4]):] + jobs[:int(sys.argv[4])]:
    rows = job(spark, sys.argv[2])
    rows = rows.drop("fact_id", "restaurant_id", "location_id", "cuisine_id", "type_id")
    text = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
    found[job.__name__] = [str(x) for x in rows.select(F.xxhash64(text).cast("decimal(38,0)").alias("h")).agg(F.count("*"), F.sum("h")).first()]
print("RESULT" + json.dumps(found))
"""


def test_two_applications_on_one_warehouse(tmp_path):
    """Both run all jobs on staged files, in different order, and get the same."""
    repository = str(Path(__file__).resolve().parent.parent)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = lambda warehouse, first: subprocess.Popen(
        [sys.executable, "-c", RUN_JOBS, repository, tables("sf0.001"), str(tmp_path / warehouse), str(first)],
        cwd=tmp_path, env=env, stdout=subprocess.PIPE, stderr=subprocess.STDOUT, text=True)
    outputs = [process.communicate()[0] for process in [run("shared", 0), run("shared", 3), run("alone", 0)]]
    results = [json.loads(output.partition("RESULT")[2].splitlines()[0]) if "RESULT" in output else output[-3000:] for output in outputs]
    assert results[0] == results[1] == results[2]


def test_versions_written_at_once(spark, tmp_path):
    with ThreadPoolExecutor(6) as pool:
        paths = list(pool.map(lambda i: write_version(spark.range(i), f"{tmp_path}/t"), range(1, 7)))
    assert len(set(paths)) == 6
    assert sorted(spark.read.parquet(path).count() for path in paths) == list(range(1, 7))


def test_upload_changes_add_up(spark):
    folder = tables("odd")
    versions, _ = _brute_force(folder)
    changes: dict = {}
    for r in staging.upload_changes(spark, folder).collect():
        assert r.copies_change
        changes.setdefault((r.path, r.modified_at), []).append((tuple(r)[2:19], r.copies_change))
    state: dict = {}
    for path, stamp in sorted(versions):
        records = state.setdefault(path, Counter())
        for record, change in changes.pop((path, stamp), []):
            records[record] += change
        assert +records == Counter(tuple(f) for f in versions[path, stamp][1] if len(f) == 17)
    assert not changes


def test_merging_goes_on_when_stored_tables_grow(spark, tmp_path):
    """The stored table takes ids that an earlier merge gave to members of its own."""
    for name in ("listings_raw", "known_restaurants", "known_phones", "known_cuisine_pairs", "known_types"):
        spark.read.parquet(f"{tables('sf0.001')}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    first = {tuple(r)[2:7] for r in modelling.dimension_upsert(spark, str(tmp_path)).where("dimension = 'phone'").collect()}
    last = spark.read.parquet(f"{tmp_path}/known_phones.parquet").agg({"location_id": "max"}).first()[0]
    spark.createDataFrame([(last + 1, "new"), (last + 2, "newer")], "location_id long, phone string").write.mode("append").parquet(f"{tmp_path}/known_phones.parquet")
    rows = modelling.dimension_upsert(spark, str(tmp_path)).where("dimension = 'phone'").collect()
    assert len({r.member_id for r in rows}) == len(rows)
    assert {tuple(r)[2:7] for r in rows} == first | {("new", None, None, None, None), ("newer", None, None, None, None)}
