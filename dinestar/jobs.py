"""The catalogue of runnable jobs, by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dinestar.plans import insights, modelling, quality, questions, reporting, staging

Job = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Job]:
    """Every job of the library, by name."""
    jobs: dict[str, Job] = {}
    for module in (questions, modelling, quality, staging, reporting, insights):
        for name in getattr(module, "JOBS", ()):
            jobs[name] = getattr(module, name)
    return jobs
