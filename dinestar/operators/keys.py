"""Deterministic dense surrogate keys.

A global ``row_number()`` moves every row into one task, and
``monotonically_increasing_id()`` alone depends on the layout.  Instead:

1. range-partition and sort on the ordering columns (NULLs first, strings in
   code-point order, which is Spark's binary string order);
2. tag each row with its partition and position and write the result as a
   Parquet table in the shared checkpoint folder, so the sampled range
   boundaries and the positions are fixed even if an executor is lost and
   tasks rerun (partition and position are stored as columns, so the table
   may be read back in any layout);
3. count the rows of each partition (one small row per partition), turn the
   counts into offsets, and broadcast that table - its size is bounded by
   the number of partitions, not by the data;
4. key = start + partition offset + position within the partition.

Keys are therefore ``start .. start+n-1`` in the requested order however the
input is split, partitioned or rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from dinestar.sources.tables import materialize


def assign_keys(df: DataFrame, key: str, order_by: list[str], start: int = 1,
                num_partitions: int | None = None, stage_input: bool = False) -> DataFrame:
    """Add column ``key`` numbering the rows densely from ``start`` in
    ascending order of ``order_by`` (NULLs first).

    Range partitioning samples its input in a separate pass; with
    ``stage_input`` the input is first written to the checkpoint folder, so
    an expensive upstream plan (such as fan-out joins) runs once and the
    sampling pass only reads the sort columns back.
    """
    if stage_input:
        df = materialize(df, "key-input")
    orders = [F.col(f"`{c}`").asc_nulls_first() for c in order_by]
    # Without an explicit count, adaptive execution sizes the range partitions
    # from the data; it only merges neighbouring ranges, so order is kept.
    ranged = (df.repartitionByRange(num_partitions, *orders) if num_partitions
              else df.repartitionByRange(*orders))
    return number_rows(ranged.sortWithinPartitions(*orders), key, start)


def number_rows(df: DataFrame, key: str, start: int = 1) -> DataFrame:
    """Add column ``key`` numbering the rows densely from ``start`` in the
    order of their partitions, as written once to the checkpoint folder."""
    placed = df.withColumn("_part", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id())
    stable = materialize(placed, "keys")
    sizes = stable.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    keyed = stable.join(F.broadcast(offsets), "_part").withColumn(
        key, (F.lit(start) + F.col("_offset") + F.col("_pos") - F.col("_first")).cast("bigint"))
    return keyed.select(key, *[c for c in df.columns])


def next_key(df: DataFrame, key: str) -> int:
    """One above the largest ``key`` in ``df`` (1 when empty)."""
    top = df.agg(F.max(key)).first()[0]
    return int(top) + 1 if top is not None else 1
