"""Parquet tables, plain and versioned.

Parquet files are immutable and Spark refuses to overwrite a path it is
reading, so changes to a stored table (adding a column, backfilling a stamp,
merging new members) are written as a new *version*: a numbered folder
``<root>/v00000001``, ``v00000002``, ...  A version counts once Spark's
``_SUCCESS`` marker is present, so a failed write is never read; readers take
the highest complete version.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{8})$")


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``: ``<name>.parquet`` (a file
    or folder) if present, else the folder ``<name>``."""
    base = f"{folder.rstrip('/')}/{name}"
    return f"{base}.parquet" if path_exists(spark, f"{base}.parquet") or not path_exists(spark, base) else base


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (see :func:`table_path`)."""
    return spark.read.parquet(table_path(spark, folder, name))


def write_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` (earlier contents are discarded)."""
    df.write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to the table at ``path``, creating it if needed."""
    df.write.mode("append").parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def _versions(spark: SparkSession, root: str) -> list[int]:
    fs, hpath, jvm = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        m = _VERSION.match(status.getPath().getName())
        if m and status.isDirectory():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(m.group(1)))
    return sorted(found)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version under ``root``, if any."""
    versions = _versions(spark, root)
    return f"{root}/v{versions[-1]:08d}" if versions else None


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version under ``root`` and return its path.  Versions
    written at the same time get different numbers."""
    from dinestar.sources.shared import file_system, move_if_free
    spark = df.sparkSession
    draft = f"{root}/_new-{uuid.uuid4().hex}"
    df.write.parquet(draft)
    fs, path = file_system(spark, root)
    while True:
        taken = [int(m.group(1)) for s in fs.listStatus(path(root)) if (m := _VERSION.match(s.getPath().getName()))]
        target = f"{root}/v{max(taken, default=0) + 1:08d}"
        if move_if_free(spark, draft, target):
            return target


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version under ``root``, or None."""
    path = current_version(spark, root)
    return spark.read.parquet(path) if path else None


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it
    back: the lineage is cut, and what was computed once (sampled range
    boundaries, positions) stays fixed even if executors are lost later.
    Each call writes a new folder ``<checkpoint dir>/dinestar/<label>-<id>``.
    """
    from dinestar.session import checkpoint_dir
    path = f"{checkpoint_dir(df.sparkSession)}/dinestar/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def content_tag(spark: SparkSession, path: str) -> str:
    """A tag that changes when the files under ``path`` change: a hash of
    the path with every file's name, size and modification time (listing
    metadata only; no file is read)."""
    import hashlib
    fs, hpath, _ = _fs(spark, path)
    entries = []
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            entries.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    digest = hashlib.sha1(path.rstrip("/").encode())
    for entry in sorted(entries):
        digest.update(entry.encode())
    return digest.hexdigest()[:16]
