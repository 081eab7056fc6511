"""The command line runs a job by name and writes its answer."""

from __future__ import annotations

import os
import tempfile

from dinestar.__main__ import main
from tests.conftest import tables


def test_run_writes_answer(spark, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir="/tmp"), "top_cities")
    main(["run", "top_cities", tables("sf0.001"), "--show", "3", "--output", out])
    assert "total_restaurants" in capsys.readouterr().out
    written = spark.read.parquet(out)
    assert written.columns == ["city", "total_restaurants"] and written.count() > 0


def test_list_names_jobs(capsys):
    main(["list"])
    names = capsys.readouterr().out.split()
    assert "star_schema_build" in names and "drop_stream_ingest" in names
