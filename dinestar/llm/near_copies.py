"""Near-duplicate documents by SimHash.

A document's 64-bit fingerprint has each bit set that is set in over half of
its shingles' hashes.  Documents are linked when their fingerprints differ in
at most three bits; linked documents, directly or through others, are one
group.

Three differing bits leave at least five of the eight bytes equal, each at
its own position.  The index therefore lists fingerprints under sets of four
positional bytes, chosen so that any two linked fingerprints meet under one of
fourteen sets (:data:`BYTE_SETS`).  Fingerprints that meet are tallied: only
pairs with a fifth byte in common go on to the comparison of bits.

Copies share a fingerprint and are linked as one.  A list that is long all the
same, as within a large group of near copies, is dealt out as pairs of blocks
of bounded size, and each task reports which fingerprints hang together
instead of every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from dinestar.llm.components import components
from dinestar.sources.tables import materialize

#: The sets of four byte positions under which fingerprints are listed: any
#: three positions avoid at least one of them.
BYTE_SETS = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]
#: Most fingerprints of one list that are compared as one block.
BLOCK = 1024
SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint as a signed 64-bit number; 0 without words.  A text
    with fewer words than a shingle is one shingle."""
    words = (text or "").encode().lower().split()  # A-Z and ASCII white space only
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], dtype=">u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def _fingerprints(shingle_words: int):
    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint(text.as_py(), shingle_words) for text in batch], pa.int64())
    return of


def _linked(prints: np.ndarray, free: int, max_bits: int) -> np.ndarray:
    """For each fingerprint of one list, the smallest one it hangs together
    with.  ``free`` has ones in the four bytes that may differ."""
    apart = prints[:, None] ^ prints[None, :]
    ones, tops = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
    masked = apart | ~np.uint64(free)
    fifth = (masked - ones) & ~masked & tops != 0
    near = fifth & (np.bitwise_count(apart) <= max_bits)
    label = np.arange(len(prints))
    while True:
        lower = np.where(near, label[None, :], len(prints)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return prints[label]
        label = lower


def _links(max_bits: int):
    every = (1 << 64) - 1
    free = [every ^ sum(0xFF << 8 * p for p in s) for s in BYTE_SETS]

    def of_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Lists come sorted; one may go on in the next batch."""
        held = None
        for batch in _with_end(batches):
            if batch is not None:
                rows = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(4)])
                held = rows if held is None else np.concatenate([held, rows], axis=1)
            if held is None or not held.shape[1]:
                continue
            edge = np.flatnonzero((held[:3, 1:] != held[:3, :-1]).any(axis=0)) + 1
            starts = np.concatenate([[0], edge])
            ends = np.concatenate([edge, [held.shape[1]]])
            if batch is not None:
                starts, ends, last = starts[:-1], ends[:-1], starts[-1]
            a, b = [], []
            for start, end in zip(starts, ends, strict=True):
                if end - start > 1:
                    prints = np.sort(held[3, start:end]).view(np.uint64)
                    root = _linked(prints, free[held[0, start]], max_bits)
                    a.append(prints[root != prints])
                    b.append(root[root != prints])
            held = held[:, last:] if batch is not None else None
            if a:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])
    return of_lists


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links between distinct fingerprints (column ``fingerprint``): columns
    ``a`` and ``b``, enough of them to connect all that differ in at most
    ``max_bits`` bits, directly or through others."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the index finds fingerprints that differ in at most 3 bits")
    signed = lambda s: int.from_bytes(sum(0xFF << 8 * p for p in s).to_bytes(8), signed=True)
    listed = prints.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(signed(s))) for s in BYTE_SETS])).alias("bytes", "key"))
    sizes = listed.groupBy("bytes", "key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = (listed.join(sizes, ["bytes", "key"]).withColumn("blocks", blocks).withColumn("own", own)
             .select("bytes", "key", "blocks", "own", "fingerprint",
                     F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("bytes", "key", (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other"))
                     .cast("long").alias("pair"), "fingerprint"))
    return (dealt.repartition("bytes", "key", "pair").sortWithinPartitions("bytes", "key", "pair")
            .mapInArrow(_links(max_bits), "a long, b long"))


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Columns ``key``, ``fingerprint`` (64 bits, signed) and ``component_id``,
    the smallest key of the document's group.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows stay; a null key stays too, and names a group only if the
    group has no other key."""
    rows = materialize(docs.select(F.col(key).alias("key"), _fingerprints(shingle_words)(F.col(text)).alias("fingerprint")),
                       "fingerprints")
    first = rows.groupBy("fingerprint").agg(F.min("key").alias("first"))
    groups = components(links(first.select("fingerprint"), max_bits))
    named = first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = named.groupBy("label").agg(F.min("first").alias("component_id"))
    grouped = named.join(smallest, "label").select("fingerprint", "component_id")
    of_print = (first.join(grouped, "fingerprint", "left")
                .select("fingerprint", F.coalesce("component_id", "first").alias("component_id")))
    return (rows.join(of_print, "fingerprint")
            .select(F.col("key").alias(key), "fingerprint", "component_id"))
