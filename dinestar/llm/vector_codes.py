"""Compressing vectors to a few bytes with codebooks, in exact whole numbers.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry of a codebook for that position.  Codebooks start from the first
vectors and move to the means of what they stand for (:func:`fit`).

The nearest entry is found by equal-average search.  Entries are sorted by the sum of
their components.  For two parts with ``d`` components whose sums differ by ``g``, the
squared distance is at least ``g * g / d``.  The search therefore begins at the part's
own sum and goes outward in both directions, and ends once that bound passes the best
distance found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from dinestar.sources.tables import materialize

#: Components are counted in steps of 1 / SCALE.
SCALE = 256
#: Scaled components beyond this are held here, so that all sums fit in 64 bits.
LARGEST = 1 << 23
#: More than any two sums of components differ by.
NO_GAP = 1 << 31


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part (row) the place of the nearest entry and its squared
    distance; of equally near ones the first."""
    width, sums = entries.shape[1], entries.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    sums = np.concatenate([[0], sums[order], [0]])  # so that both ends can be looked up
    best, code = np.full(len(parts), NO_GAP**2 // width), np.zeros(len(parts), np.int64)
    rows, own = np.arange(len(parts)), parts.sum(axis=1)
    above = np.searchsorted(sums[1:-1], own) + 1
    below = above - 1
    while len(rows):
        down = np.where(below > 0, own - sums[below], NO_GAP)
        up = np.where(above <= len(entries), sums[above] - own, NO_GAP)
        gap = np.minimum(down, up)
        near = (gap < NO_GAP) & (gap * gap <= width * best[rows])  # equal distances go on, for the first entry
        rows, own, below, above, lower = rows[near], own[near], below[near], above[near], (down <= up)[near]
        entry = order[np.where(lower, below, above) - 1]
        distance = ((parts[rows] - entries[entry]) ** 2).sum(axis=1)
        better = (distance < best[rows]) | (distance == best[rows]) & (entry < code[rows])
        best[rows[better]], code[rows[better]] = distance[better], entry[better]
        below, above = below - lower, above + ~lower
    return code, best


def _whole(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors of ``size`` components in whole steps, a row each."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    return np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is there and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    return vectors.where(F.col(vector).isNotNull() & finite)


def _codes(batch: pa.RecordBatch, column: int, books: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By position: the parts of a batch's vectors, their codes and squared distances."""
    positions, _, width = books.shape
    parts = _whole(batch.column(column), positions * width).reshape(-1, positions, width)
    for position in range(positions):
        yield parts[:, position], *nearest_entries(parts[:, position], books[position])


def fit(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", positions: int = 16, entries: int = 64,
        rounds: int = 2) -> np.ndarray | None:
    """Codebooks (position, entry, component) of the usable vectors, or None if
    there are none.

    They start as the parts of the vectors with the smallest keys (null keys come
    last, equal ones go by vector), and take the size of vectors from the first that
    ``positions`` divides.  In each round every entry moves to the mean of the parts
    nearest to it, rounded down; entries without any stay.  Tasks pass on sums alone."""
    rows = usable(vectors, vector).select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    rows = rows.where((F.size("vector") > 0) & (F.size("vector") % positions == 0))
    in_order = [F.asc_nulls_last("key"), "vector"]
    first = rows.orderBy(*in_order).select(F.size("vector")).first()
    if first is None:
        return None
    size = first[0]
    rows = rows.where(F.size("vector") == size)
    start = rows.orderBy(*in_order).limit(entries).select("vector").toArrow().column(0).combine_chunks()
    books = _whole(start, size).reshape(-1, positions, size // positions).transpose(1, 0, 2).copy()

    def sums_with(books: np.ndarray):
        def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                for position, (parts, code, _) in enumerate(_codes(batch, 0, books)):
                    np.add.at(sums[position], code, parts)
                    counts[position] += np.bincount(code, minlength=counts.shape[1])
            place = np.flatnonzero(counts)
            total = sums.reshape(-1, books.shape[2])[place]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(place, books.shape[2])), pa.array(np.tile(np.arange(books.shape[2]), len(place))),
                 pa.array(total.ravel()), pa.array(np.repeat(counts.ravel()[place], books.shape[2]))],
                ["place", "component", "total", "n"])
        return of_task

    for _ in range(rounds):
        moved = (rows.select("vector").mapInArrow(sums_with(books), "place long, component long, total long, n long")
                 .groupBy("place", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow())
        place, component, total, n = (moved.column(i).to_numpy() for i in range(4))
        books = books.copy()
        books.reshape(-1, books.shape[2])[place, component] = total // n
    return books


def encode(vectors: DataFrame, books: np.ndarray | None, key: str = "vec_id", vector: str = "embedding",
           label: str = "label") -> DataFrame:
    """Columns ``key``, ``label``, ``codes`` (a byte for each position) and ``error``
    (squared distance from what the codes stand for) for every usable vector.
    Vectors of another size than those of the codebooks have null codes and errors."""
    rows = usable(vectors, vector).select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    if books is None:
        return rows.select(F.col("key").alias(key), F.col("label").alias(label),
                           F.lit(None).cast("binary").alias("codes"), F.lit(None).cast("long").alias("error"))

    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            batch = pa.RecordBatch.from_arrays([vectors.drop_null()], ["vector"])
            found = list(_codes(batch, 0, books))
            codes = np.stack([code for _, code, _ in found], axis=1).astype(np.uint8)
            values = pa.StructArray.from_arrays([pa.array([row.tobytes() for row in codes], pa.binary()),
                                                 pa.array(sum(error for _, _, error in found))], ["codes", "error"])
            place = np.cumsum(vectors.is_valid().to_numpy(zero_copy_only=False)) - 1
            yield values.take(pa.array(place, mask=~vectors.is_valid().to_numpy(zero_copy_only=False)))

    fits = F.when(F.size("vector") == books.shape[0] * books.shape[2], F.col("vector"))
    result = F.arrow_udf(coded, "codes binary, error long")(fits)
    return rows.withColumn("coded", result).select(F.col("key").alias(key), F.col("label").alias(label), "coded.*")


def with_label_errors(codes: DataFrame, label: str = "label") -> DataFrame:
    """Add ``label_error``: the errors of all rows with the same label, nulls
    together; null where the sum passes 64 bits."""
    rows = materialize(codes, "codes")
    sums = rows.groupBy(F.col(label).alias("_label")).agg(F.try_sum("error").alias("label_error"))
    return rows.join(sums, F.col(label).eqNullSafe(F.col("_label"))).drop("_label")
