"""Continuous ingestion of staged listing files.

The landing table (``path, modified_at, size_bytes, body``; one row per
uploaded file version) is read with Spark's file stream source, so new
Parquet files in the landing folder become micro-batches in arrival order.
Each micro-batch is handled by ``foreachBatch``:

1. every file version in the batch is tokenised once and its records are
   written to ``parsed/batch=<id>/attempt=<name>``;
2. small per-version contributions are derived from them and written to
   ``city_counts/``, ``cuisine_counts/`` and ``restaurants/`` in the same way;
3. the batch's version list (sizes, record counts, lateness and a sketch of the
   restaurants) is written to ``versions/``;
4. the attempt is committed: its name goes to ``commits/<id>``, unless another
   attempt at the batch was first;
5. optionally, the current totals are refreshed as new versions under
   ``current/``.

Nothing that was written is ever overwritten, and readers only see committed
attempts, so a micro-batch that is replayed after a failure adds nothing twice and
disturbs nobody.  The stream checkpoint records which source files were committed,
so a restart resumes without loading a file twice or skipping one.

Several applications may use one state folder: one at a time runs the stream, the
others wait for it and then find its results.

Readers combine the committed batches: for each path the version with the
latest ``modified_at`` wins (whichever batch brought it), so a file uploaded
again replaces the records of its earlier version, and counts are sums of
the winning versions' contributions - a few rows per file, however large
the files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from dinestar.functions import norm, split_list, url_key
from dinestar.schemas import DROPS_SCHEMA, LISTING_COLUMNS as _COLUMNS
from dinestar.sources import read_current, write_version
from dinestar.sources.shared import exclusive, file_system, move_if_free, write_text
from dinestar.sources.staged_csv import files_as_drops, malformed_rows, parse_files, snapshot_day
from dinestar.streaming.absences import absences

# Files are never too old to load.  (Spark's source skips those a week older than the newest by default.)
MAX_FILE_AGE = "36500d"
ON_TIME_DAYS = 8   # a version is on time before its snapshot day's midnight plus 8 days
#: Sketches keep up to 2 to this power hashes: 8 bytes each, and 0.8 % standard error.
SKETCH_SIZE = 14


class DropIngest:
    """Ingestion state for one landing folder, kept under ``state_root``."""

    def __init__(self, spark: SparkSession, landing_dir: str, state_root: str,
                 file_glob: str = "*.parquet", files_per_trigger: int | None = None,
                 csv_files: bool = False, keep_totals: bool = False):
        """``landing_dir`` holds either Parquet files of landing-table rows
        or, with ``csv_files``, the staged CSV files themselves.  With
        ``keep_totals`` every micro-batch also refreshes the current totals
        under ``current/`` for readers that poll them."""
        self.spark = spark
        self.landing_dir = landing_dir
        self.state_root = state_root.rstrip("/")
        self.file_glob = file_glob if not (csv_files and file_glob == "*.parquet") else "*.csv"
        self.files_per_trigger = files_per_trigger
        self.csv_files = csv_files
        self.keep_totals = keep_totals

    # ------------------------------------------------------------ running

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.option("pathGlobFilter", self.file_glob).option("maxFileAge", MAX_FILE_AGE)
        if self.files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.files_per_trigger))
        if self.csv_files:
            files = (reader.format("text").option("wholetext", "true")
                     .option("recursiveFileLookup", "true").load(self.landing_dir))
            return files_as_drops(files)
        return reader.schema(DROPS_SCHEMA).parquet(self.landing_dir)

    def start(self, processing_time: str | None = None):
        """Start the stream.  Without ``processing_time`` it processes what
        has landed and stops (``availableNow``); with it, it keeps running."""
        writer = (self.stream().writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", f"{self.state_root}/_checkpoint"))
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        else:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run_available(self) -> None:
        """Process every file that has landed, then return."""
        with exclusive(self.spark, self.state_root):
            self.start().awaitTermination()

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id in self._commits():
            return
        root, attempt = self.state_root, f"a{uuid.uuid4().hex}"
        place = f"batch={batch_id}/attempt={attempt}"
        drops = batch.select("path", "modified_at", "size_bytes", "body")
        parsed_path = f"{root}/parsed/{place}"
        parse_files(drops).write.parquet(parsed_path)
        parsed = self.spark.read.parquet(parsed_path)
        rows = parsed.where(F.col("n_fields") == len(_COLUMNS)).select(
            "path", "modified_at", *[F.col("fields")[i].alias(c) for i, c in enumerate(_COLUMNS)])
        (rows.where(F.col("listed_in_city").isNotNull())
         .groupBy("path", "modified_at", F.col("listed_in_city").alias("city"))
         .agg(F.count(F.lit(1)).alias("records"))
         .write.parquet(f"{root}/city_counts/{place}"))
        (rows.where(F.col("cuisines").isNotNull() & F.col("listed_in_city").isNotNull())
         .select("path", "modified_at", F.col("listed_in_city").alias("city"),
                 F.explode(split_list("cuisines")).alias("token"))
         .groupBy("path", "modified_at", "city", norm("token").alias("cuisine"))
         .agg(F.count(F.lit(1)).alias("total_orders"))
         .write.parquet(f"{root}/cuisine_counts/{place}"))
        on_time = F.col("modified_at") < F.timestamp_add(
            "DAY", F.lit(ON_TIME_DAYS), F.col("snapshot_day").cast("timestamp_ntz"))
        (rows.where("url IS NOT NULL")
         .select("path", "modified_at", snapshot_day("path").alias("snapshot_day"), url_key("url").alias("url_key")).distinct()
         .withColumn("on_time", on_time).write.parquet(f"{root}/restaurants/{place}"))
        url = F.when(F.col("n_fields") == len(_COLUMNS), url_key(F.col("fields")[_COLUMNS.index("url")]))
        counts = parsed.groupBy("path", "modified_at").agg(
            F.theta_sketch_agg(url, SKETCH_SIZE).alias("restaurants"),
            F.count_if(F.col("n_fields") == len(_COLUMNS)).alias("records"),
            F.count_if(F.col("n_fields") != len(_COLUMNS)).alias("malformed"))
        versions = (drops.select("path", "modified_at", "size_bytes",
                                 (F.col("size_bytes") == F.octet_length("body")).alias("size_matches"))
                    .join(counts, ["path", "modified_at"], "left")
                    .select("path", "modified_at", "size_bytes", "size_matches",
                            F.coalesce("records", F.lit(0)).alias("records"),
                            F.coalesce("malformed", F.lit(0)).alias("malformed"),
                            snapshot_day("path").alias("snapshot_day"), "restaurants")
                    .withColumn("on_time", on_time))
        versions.write.parquet(f"{root}/versions/{place}")
        draft = f"{root}/_{attempt}"
        write_text(self.spark, f"{draft}/{attempt}", "")
        move_if_free(self.spark, draft, f"{root}/commits/{batch_id}")
        if self.keep_totals:
            self.refresh_totals()

    def _commits(self) -> dict[int, str]:
        """The committed attempt of each micro-batch."""
        fs, path = file_system(self.spark, self.state_root)
        found = [status.getPath() for status in fs.globStatus(path(f"{self.state_root}/commits/*/a*"))]
        return {int(entry.getParent().getName()): entry.getName() for entry in found}

    def refresh_totals(self) -> None:
        """Write the current totals as new versions under ``current/``, so
        readers get up-to-date counts after every micro-batch without
        recomputing them.  The totals are small (one row per city, city and
        cuisine, or day and city); they are recomputed from the per-version
        contributions, so a refresh missed by a crash is made good by the
        next one."""
        for name, totals in (("city_counts", self.city_counts()),
                             ("cuisine_counts", self.cuisine_counts()),
                             ("snapshot_city_counts", self.snapshot_city_counts())):
            write_version(totals, f"{self.state_root}/current/{name}")

    def current_totals(self, name: str) -> DataFrame | None:
        """The latest refreshed totals ``name`` (``city_counts``,
        ``cuisine_counts`` or ``snapshot_city_counts``), if any."""
        return read_current(self.spark, f"{self.state_root}/current/{name}")

    # ------------------------------------------------------------ views

    # Schemas of the per-batch outputs, for reading before anything landed.
    _EMPTY = {
        "parsed": "path string, modified_at timestamp_ntz, record_no bigint, n_fields int, "
                  "fields array<string>, batch int",
        "city_counts": "path string, modified_at timestamp_ntz, city string, records bigint, batch int",
        "cuisine_counts": "path string, modified_at timestamp_ntz, city string, cuisine string, "
                          "total_orders bigint, batch int",
        "versions": "path string, modified_at timestamp_ntz, size_bytes bigint, size_matches boolean, records bigint, "
                    "malformed bigint, snapshot_day date, restaurants binary, on_time boolean, batch int",
    }

    _RESTAURANTS = "path string, modified_at timestamp_ntz, snapshot_day date, url_key string, on_time boolean"

    def _read(self, name: str) -> DataFrame:
        root = f"{self.state_root}/{name}"
        paths = [f"{root}/batch={batch}/attempt={attempt}" for batch, attempt in sorted(self._commits().items())]
        if not paths:
            return self.spark.createDataFrame([], self._EMPTY[name])
        return self.spark.read.option("basePath", root).parquet(*paths).drop("attempt")

    def versions(self) -> DataFrame:
        """Committed file versions, each once (the first batch that brought
        it), with its batch id."""
        v = self._read("versions")
        first = v.groupBy("path", "modified_at").agg(F.min("batch").alias("batch"))
        return v.join(first, ["path", "modified_at", "batch"], "left_semi")

    def current_versions(self, on_time_only: bool = False) -> DataFrame:
        """The winning version of each path: latest ``modified_at`` (among
        on-time versions if ``on_time_only``)."""
        v = self.versions()
        if on_time_only:
            v = v.where(F.col("on_time"))
        newest = v.groupBy("path").agg(F.max("modified_at").alias("modified_at"))
        return v.join(newest, ["path", "modified_at"], "left_semi").select("path", "modified_at", "batch")

    def _current(self, name: str, on_time_only: bool = False) -> DataFrame:
        return self._read(name).join(self.current_versions(on_time_only),
                                     ["path", "modified_at", "batch"], "left_semi")

    def listings(self) -> DataFrame:
        """Well-formed records of each path's current version."""
        return self.records().drop("modified_at")

    def all_records(self) -> DataFrame:
        """Well-formed records of every version, also replaced ones, with the times
        from which (``modified_at``) and until which (``replaced_at``, null for the
        current one) it was its path's latest."""
        versions = self.versions().select("path", "modified_at", "batch")
        following = F.lead("modified_at").over(Window.partitionBy("path").orderBy("modified_at"))
        parsed = self._read("parsed").where(F.col("n_fields") == len(_COLUMNS)).join(
            versions.withColumn("replaced_at", following), ["path", "modified_at", "batch"])
        return parsed.select("path", "modified_at", "replaced_at", *[F.col("fields")[i].alias(c) for i, c in enumerate(_COLUMNS)])

    def records(self) -> DataFrame:
        """The same with the version's ``modified_at``."""
        parsed = self._current("parsed")
        return parsed.where(F.col("n_fields") == len(_COLUMNS)).select(
            "path", "modified_at", *[F.col("fields")[i].alias(c) for i, c in enumerate(_COLUMNS)])

    def changes(self) -> DataFrame:
        """What each version adds to and removes from the one before it at its path:
        distinct well-formed records with the change in their number of copies.

        A version's records count once when it arrives and are taken back when the
        next one does, so no two versions are ever joined."""
        steps = F.array(F.struct("modified_at", F.lit(1).alias("copies")), F.struct(F.col("replaced_at").alias("modified_at"), F.lit(-1).alias("copies")))
        return (self.all_records().select("path", *_COLUMNS, F.explode(steps).alias("step")).where("step.modified_at IS NOT NULL")
                .groupBy("path", "step.modified_at", *_COLUMNS).agg(F.sum("step.copies").alias("copies_change"))
                .where("copies_change != 0"))

    def quarantine(self) -> DataFrame:
        """Malformed records of every committed version, with path and
        record number."""
        return malformed_rows(self._read("parsed").join(
            self.versions().select("path", "modified_at", "batch"), ["path", "modified_at", "batch"], "left_semi"))

    def city_counts(self) -> DataFrame:
        return (self._current("city_counts").groupBy("city")
                .agg(F.sum("records").cast("bigint").alias("total_restaurants")))

    def cuisine_counts(self) -> DataFrame:
        return (self._current("cuisine_counts").groupBy("city", "cuisine")
                .agg(F.sum("total_orders").cast("bigint").alias("total_orders"))
                .select("cuisine", "city", "total_orders"))

    def snapshot_city_counts(self) -> DataFrame:
        """Records per snapshot day and city over each path's latest on-time
        version; late versions are ignored entirely."""
        counts = self._current("city_counts", on_time_only=True)
        return (counts.select(snapshot_day("path").alias("snapshot_day"), "city", "records")
                .groupBy("snapshot_day", "city").agg(F.sum("records").cast("bigint").alias("records")))

    def restaurants_by_day(self) -> DataFrame:
        """``day`` and a sketch of its ``restaurants``, merged from those of the files'
        current versions; reads no records."""
        current = self.versions().join(self.current_versions(), ["path", "modified_at", "batch"], "left_semi")
        return (current.where("snapshot_day IS NOT NULL").groupBy(F.col("snapshot_day").alias("day"))
                .agg(F.theta_union_agg("restaurants", SKETCH_SIZE).alias("restaurants")))

    def vanished(self, absent_days: int) -> DataFrame:
        """Absences of ``absent_days`` or more that are certain by now (see
        :mod:`.absences`), from a second stream over what this one wrote.  It remembers
        restaurants seen lately only, and its results are appended for good."""
        root = f"{self.state_root}/absences-{absent_days}"
        fs, path = file_system(self.spark, root)
        with exclusive(self.spark, root):
            for folder in (f"{self.state_root}/restaurants", f"{root}/found"):
                fs.mkdirs(path(folder))
            sightings = (self.spark.readStream.schema(self._RESTAURANTS).option("maxFileAge", MAX_FILE_AGE)
                         .option("recursiveFileLookup", "true").parquet(f"{self.state_root}/restaurants"))
            (absences(sightings.where("on_time"), absent_days, ON_TIME_DAYS).writeStream
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True)
             .start(f"{root}/found", format="parquet", outputMode="append").awaitTermination())
        return self.spark.read.schema("url_key string, first_day date, last_day date").parquet(f"{root}/found")

    def late_versions(self) -> DataFrame:
        return self.versions().where(~F.col("on_time")).select("path", "modified_at", "snapshot_day")
