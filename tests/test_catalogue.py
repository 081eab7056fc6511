"""The job catalogue names every job once, and each is a function of
(spark, tables_dir)."""

from __future__ import annotations

import inspect

from dinestar.jobs import catalogue


def test_catalogue_lists_callable_jobs():
    jobs = catalogue()
    assert len(jobs) == 87
    for name, job in jobs.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "tables_dir"], name
        assert job.__name__ == name
