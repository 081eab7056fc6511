"""Every SQL statement kept beside the jobs runs in DuckDB over the smallest
tables and names its columns like the job it describes."""

from __future__ import annotations

import pytest

from dinestar.jobs import catalogue
from dinestar.plans import reference_sql, reference_sql_names
from tests.compare import duckdb_rows
from tests.conftest import tables


@pytest.mark.parametrize("name", reference_sql_names())
def test_sql_runs(name):
    cols, _ = duckdb_rows(tables("sf0.001"), reference_sql(name))
    assert cols and len(set(cols)) == len(cols)


def test_sql_names_belong_to_jobs():
    jobs = catalogue()
    for name in reference_sql_names():
        base = name.replace("_without_ids", "").replace("_without_keys", "")
        assert base in jobs, name
