"""Staged CSV files: the tokenizer's rules, the batch and streaming
ingestion against a brute-force reading of the same files, restarts and
re-uploads."""

from __future__ import annotations

import collections
import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dinestar.plans import reference_sql, staging
from dinestar.schemas import LISTING_COLUMNS
from dinestar.sources import csv_tokenizer
from dinestar.sources.csv_tokenizer import split_records
from dinestar.streaming import DropIngest
from tests.compare import assert_same_rows, normalise
from tests.conftest import tables

HEADER = ",".join(LISTING_COLUMNS)


def test_tokenizer_rules():
    body = ('﻿' + HEADER + '\r\n'
            '1,"x,y",\\N,"",,"q""\r\nz"\n'
            '\n'
            '"\\N", a ,b\n'
            'last')
    assert split_records(body) == [
        ["1", "x,y", None, "", None, 'q"\r\nz'],
        ["\\N", " a ", "b"],
        ["last"],
    ]


def test_tokenizer_blank_trailing_line_and_lone_cr():
    assert split_records("h\na\rb,c\r\n\r\n") == [["a\rb", "c"]]
    assert split_records("h\n") == []
    assert split_records("") == []


def test_parsed_records_are_handed_back_in_small_batches():
    # Made up for the test: forty records of a million characters.
    body = HEADER + "\n" + "\n".join(["x" * 1_000_000 + "," * 16] * 40)
    files = pa.record_batch({"path": ["a"], "modified_at": [dt.datetime(2024, 1, 1)], "body": [body]})
    sizes = [batch.num_rows for batch in csv_tokenizer.parse_batches(iter([files]))]
    assert sum(sizes) == 40 and max(sizes) <= 5


def _brute_force(folder):
    """Records per file version, read with the tokenizer row by row."""
    table = pq.read_table(os.path.join(folder, "listing_drops.parquet")).to_pylist()
    versions = {}
    for row in table:
        versions[(row["path"], row["modified_at"])] = (row, split_records(row["body"]))
    newest = {}
    for (path, stamp) in versions:
        if path not in newest or stamp > newest[path]:
            newest[path] = stamp
    return versions, newest


def test_stage_csv_ingest_matches_brute_force(spark):
    folder = tables("odd")
    versions, newest = _brute_force(folder)
    expected = [(path, *fields) for path, stamp in newest.items()
                for fields in versions[(path, stamp)][1] if len(fields) == 17]
    got = staging.stage_csv_ingest(spark, folder)
    assert got.columns == ["path"] + LISTING_COLUMNS
    assert normalise(tuple(r) for r in got.collect()) == normalise(expected)


def test_validation_report_and_counts_match_brute_force(spark):
    folder = tables("odd")
    versions, newest = _brute_force(folder)
    report = {(r.path, r.modified_at): r for r in staging.drop_validation_report(spark, folder).collect()}
    assert set(report) == set(versions)
    for key, (row, recs) in versions.items():
        r = report[key]
        assert r.records == sum(1 for f in recs if len(f) == 17)
        assert r.malformed == sum(1 for f in recs if len(f) != 17)
        assert r.superseded == (key[1] < newest[key[0]])
        assert r.size_matches == (row["size_bytes"] == len(row["body"].encode("utf-8")))
    cities = collections.Counter()
    for path, stamp in newest.items():
        for f in versions[(path, stamp)][1]:
            if len(f) == 17 and f[16] is not None:
                cities[f[16]] += 1
    got = {r.city: r.total_restaurants for r in staging.streaming_top_cities(spark, folder).collect()}
    assert got == dict(cities)


def test_snapshot_counts_ignore_late_versions(spark):
    folder = tables("sf0.01")
    versions, _ = _brute_force(folder)
    on_time = {}
    for (path, stamp) in versions:
        day = dt.date.fromisoformat(path.split("snapshot=")[1][:10])
        if stamp < dt.datetime.combine(day, dt.time()) + dt.timedelta(days=8):
            if path not in on_time or stamp > on_time[path]:
                on_time[path] = stamp
    expected = collections.Counter()
    for path, stamp in on_time.items():
        day = dt.date.fromisoformat(path.split("snapshot=")[1][:10])
        for f in versions[(path, stamp)][1]:
            if len(f) == 17 and f[16] is not None:
                expected[(day, f[16])] += 1
    got = {(r.snapshot_day, r.city): r.records for r in staging.snapshot_city_counts_late(spark, folder).collect()}
    assert got == dict(expected)


def test_stage_manifest_matches_sql(spark):
    folder = tables("odd")
    assert_same_rows(staging.stage_manifest(spark, folder), folder, reference_sql("stage_manifest"))


def _land(rows, folder, name):
    """Write landing-table rows as one Parquet file in ``folder``."""
    import pyarrow as pa
    schema = pa.schema([("path", pa.string()), ("modified_at", pa.timestamp("us")),
                        ("size_bytes", pa.int64()), ("body", pa.string())])
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, name))


def test_stream_restart_and_reupload(spark):
    """Files land in three steps; the stream is stopped and restarted between
    them; a path uploaded again replaces its earlier records.  The final rows
    equal the batch reading of all landed versions, none twice."""
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    # Made-up staged files for the test.
    def body(*records):
        return HEADER + "\n" + "".join(",".join(r) + "\n" for r in records)
    rec = lambda url, city: [url, "addr", "N", "Yes", "No", "4.1/5", "10", "1", "L", "T", "d", "c", "300",
                             "[]", "[]", "Delivery", city]
    t0 = dt.datetime(2024, 1, 2, 3, 0)
    first = [{"path": "stage/listings/snapshot=2024-01-01/a.csv", "modified_at": t0,
              "size_bytes": 0, "body": body(rec("u1", "East"), rec("u2", "West"))}]
    second = [{"path": "stage/listings/snapshot=2024-01-01/b.csv", "modified_at": t0 + dt.timedelta(hours=1),
               "size_bytes": 0, "body": body(rec("u3", "East"), rec("u3", "East"), ["only", "two"])}]
    third = [{"path": "stage/listings/snapshot=2024-01-01/a.csv", "modified_at": t0 + dt.timedelta(days=1),
              "size_bytes": 0, "body": body(rec("u9", "North"))}]
    ingest = DropIngest(spark, landing, state, files_per_trigger=1, keep_totals=True)
    _land(first, landing, "part-1.parquet")
    ingest.run_available()
    _land(second, landing, "part-2.parquet")
    ingest.run_available()
    ingest.run_available()
    _land(third, landing, "part-3.parquet")
    DropIngest(spark, landing, state, files_per_trigger=1, keep_totals=True).run_available()
    rows = sorted((r.path[-5:], r.url, r.listed_in_city) for r in ingest.listings().collect())
    assert rows == [("a.csv", "u9", "North"), ("b.csv", "u3", "East"), ("b.csv", "u3", "East")]
    assert {r.city: r.total_restaurants for r in ingest.city_counts().collect()} == {"North": 1, "East": 2}
    refreshed = ingest.current_totals("city_counts")
    assert {r.city: r.total_restaurants for r in refreshed.collect()} == {"North": 1, "East": 2}
    assert ingest.quarantine().count() == 1
    assert ingest.versions().count() == 3
    changes = sorted((r.modified_at, r.url, r.copies_change) for r in ingest.changes().collect())
    assert changes == [(t0, "u1", 1), (t0, "u2", 1), (t0 + dt.timedelta(hours=1), "u3", 2),
                       (t0 + dt.timedelta(days=1), "u1", -1), (t0 + dt.timedelta(days=1), "u2", -1), (t0 + dt.timedelta(days=1), "u9", 1)]


def test_landing_folder_layout(spark):
    """A landing table kept as a folder of Parquet files is ingested like
    the single-file layout."""
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    os.makedirs(os.path.join(folder, "listing_drops"))
    table = pq.read_table(os.path.join(tables("sf0.001"), "listing_drops.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(folder, "listing_drops", "a.parquet"))
    pq.write_table(table.slice(half), os.path.join(folder, "listing_drops", "b.parquet"))
    got = normalise(tuple(r) for r in staging.drop_stream_ingest(spark, folder).collect())
    want = normalise(tuple(r) for r in staging.drop_stream_ingest(spark, tables("sf0.001")).collect())
    assert got == want and len(got) > 0


def _write_csv_files(folder):
    """Made-up staged CSV files: one clean, one with a malformed record."""
    os.makedirs(os.path.join(folder, "snapshot=2024-02-01"))
    row = lambda url: f'{url},"1, Main Road",N,Yes,No,4.0/5,10,"111\r\n222",L,T,,"A, B",300,[],[],Delivery,East'
    with open(os.path.join(folder, "snapshot=2024-02-01", "a.csv"), "w", newline="") as f:
        f.write("﻿" + HEADER + "\r\n" + row("u1") + "\r\n" + row("u2") + "\n\n")
    with open(os.path.join(folder, "snapshot=2024-02-01", "b.csv"), "w", newline="") as f:
        f.write(HEADER + "\n" + row("u3") + "\nonly,three,fields\n")


def test_load_csv_files(spark):
    from dinestar.sources.staged_csv import file_manifest, load_csv
    folder = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
    _write_csv_files(folder)
    rows = load_csv(spark, folder).collect()
    assert sorted(r.url for r in rows) == ["u1", "u2", "u3"]
    assert {r.phone for r in rows} == {"111\r\n222"} and {r.address for r in rows} == {"1, Main Road"}
    assert {r.dish_liked for r in rows} == {None}
    with pytest.raises(ValueError):
        load_csv(spark, folder, fail_on_malformed=True)
    manifest = file_manifest(spark, folder).collect()
    assert sorted(os.path.basename(r.path) for r in manifest) == ["a.csv", "b.csv"]


def test_stream_csv_files(spark):
    folder = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    _write_csv_files(folder)
    ingest = DropIngest(spark, folder, state, csv_files=True)
    ingest.run_available()
    assert sorted(r.url for r in ingest.listings().collect()) == ["u1", "u2", "u3"]
    assert ingest.quarantine().count() == 1
    assert {r.city: r.total_restaurants for r in ingest.city_counts().collect()} == {"East": 3}


def test_views_before_anything_landed(spark):
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    ingest = DropIngest(spark, landing, state)
    assert ingest.listings().count() == 0
    assert ingest.city_counts().count() == 0
    assert ingest.snapshot_city_counts().count() == 0
    assert ingest.versions().count() == 0


def test_continuous_mode_processes_and_refreshes_totals(spark):
    folder = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    _write_csv_files(folder)
    ingest = DropIngest(spark, folder, state, csv_files=True, keep_totals=True)
    query = ingest.start(processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert {r.city: r.total_restaurants for r in ingest.current_totals("city_counts").collect()} == {"East": 3}
