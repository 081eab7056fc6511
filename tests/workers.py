"""Running jobs where executors have no copy of the library."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

_SCRIPT = """
import importlib, sys
sys.path.insert(0, sys.argv[1])  # known to this process alone, not to the workers it starts
from dinestar.session import build_session
folder, scratch = sys.argv[2:4]
spark = build_session("local[4]", shuffle_partitions=4, extra={
    "spark.sql.warehouse.dir": scratch + "/warehouse", "spark.checkpoint.dir": scratch + "/checkpoints"})

def known(batches):
    import importlib.util
    for batch in batches:
        yield batch.assign(known=importlib.util.find_spec("dinestar") is not None)[["known"]]

assert not spark.range(1).mapInPandas(known, "known boolean").first().known
for name in sys.argv[4:]:
    module, job = name.split(":")
    getattr(importlib.import_module(module), job)(spark, folder).write.format("noop").mode("overwrite").save()
    print("finished", name)
"""


def run_without_library(jobs: list[str], folder: str, scratch: str) -> None:
    """Run ``module:job`` names over the tables of ``folder`` in an application whose
    Python workers cannot import the library."""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", _SCRIPT, str(Path(__file__).parents[1]), folder, scratch, *jobs],
                          cwd=scratch, env=env, capture_output=True, text=True)
    assert [line.removeprefix("finished ") for line in done.stdout.splitlines() if line.startswith("finished ")] == jobs, done.stderr[-3000:]
