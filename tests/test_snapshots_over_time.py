"""Restaurants over the staged snapshots: absences, days in common and versions valid at
once, each against a plain version."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from dinestar.functions import url_key
from dinestar.plans import staging
from dinestar.schemas import DROPS_SCHEMA, LISTING_COLUMNS
from dinestar.sources.staged_csv import snapshot_day
from dinestar.streaming import DropIngest
from tests.conftest import tables

START = dt.date(2024, 1, 1)


def staged_file(day: int, urls: list[str], late: int = 1, name: str = "a") -> tuple:
    """A file made up for the test; its records have a url only."""
    lines = [",".join(LISTING_COLUMNS), *(url + "," * (len(LISTING_COLUMNS) - 1) for url in urls)]
    body = "\n".join(lines)
    date = START + dt.timedelta(day)
    arrived = dt.datetime.combine(date, dt.time()) + dt.timedelta(late)
    return f"stage/listings/snapshot={date}/{name}.csv", arrived, len(body), body


def plain_absences(files: list[tuple], absent: int, late: int) -> list[tuple]:
    seen = collections.defaultdict(set)
    for path, arrived, _, body in files:
        day = dt.date.fromisoformat(path.split("=")[1][:10])
        if arrived < dt.datetime.combine(day, dt.time()) + dt.timedelta(late):
            for line in body.split("\n")[1:]:
                seen[line.split(",")[0].strip().lower()].add(day)
    certain = max(day for days in seen.values() for day in days) - dt.timedelta(late)
    found = []
    for url, days in seen.items():
        days, first = sorted(days), min(days)
        for day, following in zip(days, [*days[1:], None]):
            if following is None or (following - day).days > absent:
                if day + dt.timedelta(absent) <= certain:
                    found.append((url, first, day))
                first = following
    return sorted(found)


@pytest.mark.parametrize("files_at_once", [None, 1])
def test_absences_do_not_depend_on_arrival(spark, tmp_path, files_at_once):
    chance = random.Random(5)
    files = [staged_file(day, [f"u{i}" for i in range(12) if chance.random() < 0.25] + ["always", " Always "])
             for day in range(0, 120, 6)]
    files += [staged_file(0, ["gap"]), staged_file(10, ["gap"], name="b"), staged_file(21, ["gap"], name="b"),
              staged_file(60, ["ignored"], late=9, name="b"), staged_file(5, ["once"], late=7, name="b")]
    files.sort(key=lambda file: file[1])
    landing = tmp_path / "landing"
    ingest = DropIngest(spark, str(landing), str(tmp_path / "state"))
    for part in ([files[:8], files[8:9], files[9:]] if files_at_once else [files]):
        spark.createDataFrame(part, DROPS_SCHEMA).coalesce(1).write.mode("append").parquet(str(landing))
        ingest.run_available()
        found = ingest.vanished(10)
    assert sorted(map(tuple, found.collect())) == plain_absences(files, 10, 8)
    assert sorted(map(tuple, ingest.vanished(10).collect())) == plain_absences(files, 10, 8)


def test_absences_without_files(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    ingest = DropIngest(spark, str(tmp_path / "landing"), str(tmp_path / "state"))
    assert ingest.vanished(30).count() == 0


def test_overlaps_are_near_exact_counts(spark):
    folder = tables("sf0.1")
    listings = staging.drop_stream_ingest(spark, folder).select(url_key("url").alias("url"), snapshot_day("path").alias("day"))
    days = {r.day: set(r.urls) for r in listings.groupBy("day").agg(F.collect_set("url").alias("urls")).collect()}
    found = staging.snapshot_overlap_estimate(spark, folder, back=3).collect()
    order = sorted(days)
    assert {(r.earlier_day, r.day) for r in found} == {(order[i], order[j]) for j in range(len(order)) for i in range(max(0, j - 3), j)}
    for row in found:
        both = days[row.earlier_day] | days[row.day]
        assert abs(row.common - len(days[row.earlier_day] & days[row.day])) <= 0.03 * len(both)
        assert row.kept_share == row.common / row.earlier_restaurants
