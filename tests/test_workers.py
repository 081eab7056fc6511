"""Jobs with Python code in their tasks work on executors without the library."""

from __future__ import annotations

from tests.conftest import tables
from tests.workers import run_without_library


def test_jobs_need_no_library_on_executors(tmp_path):
    run_without_library(["dinestar.plans.staging:monthly_report_trend", "dinestar.plans.insights:similar_restaurants",
                         "dinestar.plans.reporting:export_all"], tables("sf0.001"), str(tmp_path))
