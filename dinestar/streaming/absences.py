"""Restaurants that are no longer in the snapshots.

A restaurant's snapshot days form runs: days that follow each other within some time
belong to one run, which is a session window over the days.  Once the watermark has
passed that time after a run's last day, nothing can prolong it any more, and the
absence is reported.  Which files arrived first makes no difference as long as none is
later than the watermark allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

DAY = 86400


def absences(sightings: DataFrame, absent_days: int, late_days: int) -> DataFrame:
    """``url_key, first_day, last_day`` of every run in ``sightings`` (``url_key,
    snapshot_day``).  On a stream only of runs that ended ``absent_days`` before the
    latest day less ``late_days``, each once: a restaurant that comes back and vanishes
    again has another row.  Rows without a day or restaurant are left out."""
    days = sightings.where("url_key IS NOT NULL AND snapshot_day IS NOT NULL").select(
        "url_key", F.timestamp_seconds(F.unix_date("snapshot_day") * DAY).alias("at"))
    runs = (days.withWatermark("at", f"{late_days} days")
            .groupBy("url_key", F.session_window("at", f"{absent_days} days"))
            .agg(F.min("at").alias("first"), F.max("at").alias("last")))
    day = lambda at: F.date_from_unix_date((F.unix_seconds(at) / DAY).cast("int"))
    return runs.select("url_key", day("first").alias("first_day"), day("last").alias("last_day"))
