"""Consistent sharding through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose
size is a prime number.  Shards take turns, each claiming the next free slot it
prefers, until the table is full.  A row's key is hashed to a slot, and the
broadcast table names its shard: one lookup, however many shards there are.
Shards get equal shares to within a slot or so, and when a shard is added or
removed few other rows move.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, functions as F

SLOTS = 65537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[str]:
    """The shard of each slot.  ``slots`` must be prime and well above the
    number of shards; the order in which shards are named doesn't matter."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("name at least one shard, none twice, and no more than there are slots")
    if slots < 2 or any(slots % n == 0 for n in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"{slots} is not a prime number")
    names = sorted(shards)
    digests = [hashlib.sha256(name.encode()).digest() for name in names]
    preferred = [int.from_bytes(d[:8]) % slots for d in digests]
    step = [int.from_bytes(d[8:16]) % (slots - 1) + 1 for d in digests]
    table: list[str] = [""] * slots
    taken = [False] * slots
    left = slots
    while True:
        for shard, name in enumerate(names):
            slot = preferred[shard]
            while taken[slot]:
                slot = (slot + step[shard]) % slots
            table[slot], taken[slot] = name, True
            preferred[shard] = slot
            left -= 1
            if not left:
                return table


def assign_shards(rows: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard``.  Equal keys share a shard, and null keys too;
    with unique keys no source or group of copies can fill one shard.  Columns
    already called ``slot`` or ``shard`` are replaced."""
    table = rows.sparkSession.createDataFrame(list(enumerate(lookup_table(shards, slots))), "slot int, shard string")
    return (rows.drop("shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
            .join(F.broadcast(table), "slot"))  # as many rows as slots
