"""A Bloom filter of 64-bit hashes that lives in column expressions.

Every hash sets its bits within one 64-bit block, so that a look-up reads one
block.  The filter has a largest size and may always be broadcast: with more
hashes than it has room for it lets more others pass, and never stops one of its
own.  Callers follow it with an exact step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from dinestar.sources.tables import materialize

#: Most blocks of a filter (8 bytes each).
MOST_BLOCKS = 1 << 20
BITS_PER_HASH = 32
BITS_SET = 5


def _bits(hashed: Column) -> Column:
    mixed = F.xxhash64(hashed)
    bits = F.lit(0).cast("long")
    for i in range(BITS_SET):
        place = F.shiftright(mixed, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


class BloomFilter:
    """The filter of the hashes in the first column of ``hashes``; nulls are left out."""

    def __init__(self, hashes: DataFrame, most_blocks: int = MOST_BLOCKS):
        hashed = F.col(hashes.columns[0])
        hashes = hashes.where(hashed.isNotNull())
        self.blocks = min(most_blocks, max(1, hashes.count() * BITS_PER_HASH // 64))
        self.words = materialize(hashes.groupBy(self._block(hashed).alias("_bloom_block"))
                                 .agg(F.bit_or(_bits(hashed)).alias("_bloom_word")), "bloom")

    def _block(self, hashed: Column) -> Column:
        return F.pmod(hashed, F.lit(self.blocks)).cast("int")

    def passing(self, rows: DataFrame, hashed: str) -> DataFrame:
        """The rows whose ``hashed`` may be in the filter."""
        found = rows.join(F.broadcast(self.words), self._block(F.col(hashed)) == F.col("_bloom_block"))
        return found.where(F.col("_bloom_word").bitwiseAND(_bits(F.col(hashed))) == _bits(F.col(hashed))).select(*rows.columns)

    def marked(self, rows: DataFrame, hashed: str, name: str) -> DataFrame:
        """All rows, and in ``name`` whether ``hashed`` may be in the filter."""
        found = rows.join(F.broadcast(self.words), self._block(F.col(hashed)) == F.col("_bloom_block"), "left")
        may = F.col("_bloom_word").bitwiseAND(_bits(F.col(hashed))) == _bits(F.col(hashed))
        return found.select(*(c for c in rows.columns if c != name), F.coalesce(may, F.lit(False)).alias(name))
