"""Session helpers: building a local session and locating shared folders.

On a cluster the session comes from the deployment; the library only reads
two settings from it:

* ``spark.checkpoint.dir`` - shared folder for reliable checkpoints.  When it
  is unset, a ``_checkpoints`` folder under the warehouse is used, because the
  warehouse is shared storage by definition.
* ``spark.sql.warehouse.dir`` - where jobs write their tables.  The setting
  ``dinestar.output.dir`` overrides it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "dinestar",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _strip(path: str) -> str:
    return path.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for tables written by jobs."""
    explicit = spark.conf.get("dinestar.output.dir", None)
    if explicit:
        return _strip(explicit)
    return _strip(spark.conf.get("spark.sql.warehouse.dir")) + "/dinestar"


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared checkpoint folder; registers it with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _strip(current)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = _strip(spark.conf.get("spark.sql.warehouse.dir")) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return _strip(sc.getCheckpointDir() or configured)


def job_dir(spark: SparkSession, job: str) -> str:
    """Folder owned by one job under the warehouse."""
    return f"{warehouse_dir(spark)}/{job}"


def input_tag(path: str) -> str:
    """Short stable tag of an input location, so jobs run over different
    inputs keep their written tables and state apart."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]
