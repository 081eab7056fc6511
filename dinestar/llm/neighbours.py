"""Nearest neighbours by inner product, from one-bit codes.

Every vector is rotated at random (one rotation for all) and only the signs of
its components are kept, packed into bits, with two numbers that correct what
the signs lose: :func:`encode`.  A query's inner product with a vector is
estimated from the bits, together with a bound on the error.  Only vectors
whose bound reaches the best found are compared exactly.

Queries and vectors meet in blocks of bounded size, each pair of blocks in one
task; a task passes on only its best for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

#: Most vectors and queries of one block.
VECTORS, QUERIES = 8192, 4096
#: Width of the error bound, in standard deviations of the estimate.
DEVIATIONS = 2.0
SEED = 7


#: Rotations made so far.  (A cached function would travel to executors by name.)
_ROTATIONS: dict[int, np.ndarray] = {}


def rotation(size: int) -> np.ndarray:
    """The random rotation for vectors of ``size`` components."""
    if size not in _ROTATIONS:
        q, r = np.linalg.qr(np.random.default_rng(SEED).standard_normal((size, size)))
        _ROTATIONS[size] = q * np.sign(np.diag(r))
    return _ROTATIONS[size]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors (rows), the factor that turns a sum
    over signs into an inner product, and the estimate's standard deviation
    for a query of length 1."""
    size = vectors.shape[1]
    turned = vectors @ rotation(size)
    length = np.linalg.norm(vectors, axis=1)
    kept = np.abs(turned).sum(axis=1) / np.sqrt(size) / length  # cosine of a vector and its signs
    spread = np.sqrt(np.maximum(0, 1 - kept**2) / max(1, size - 1))
    return np.packbits(turned > 0, axis=1), length / kept / np.sqrt(size), length * spread / kept


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Codes of vectors without null or non-finite components that are not zero."""
    for batch in batches:
        lists = batch.column(1)
        offsets, values = lists.offsets.to_numpy(), lists.values.cast(pa.float64()).fill_null(np.nan).to_numpy()
        sizes = np.where(lists.is_valid().to_numpy(zero_copy_only=False), np.diff(offsets), 0)
        for size in np.unique(sizes[sizes > 0]):
            rows = np.flatnonzero(sizes == size)
            vectors = values[offsets[rows][:, None] + np.arange(size)]
            fine = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
            rows, vectors = rows[fine], vectors[fine]
            if len(rows):
                codes, factor, deviation = encode(vectors)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(np.full(len(rows), size, np.int32)),
                     *(pa.array([row.tobytes() for row in x], pa.binary()) for x in (vectors, codes)),
                     pa.array(factor), pa.array(deviation)], ["id", "size", "vector", "code", "factor", "deviation"])


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray,
                  factor: np.ndarray, deviation: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its place, the ids of its ``k`` best vectors and their
    exact inner products, best first, of equals the smaller id.  The vectors
    of the best estimates are compared first; of the others only those whose
    bound reaches these."""
    size = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32).T * 2 - 1
    factor, deviation = factor.astype(np.float32), deviation.astype(np.float32)
    room = np.empty_like(vectors)

    def exact(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        np.take(vectors, rows, axis=0, out=room[:len(rows)], mode="clip")
        return np.einsum("ij,j->i", room[:len(rows)], query)

    for start in range(0, len(queries), 256):
        some = queries[start:start + 256]
        estimate = (some @ rotation(size)).astype(np.float32) @ signs
        estimate *= factor
        likely = np.argpartition(estimate, -(k + 1), axis=1)[:, -(k + 1):] if len(ids) > k + 1 else None
        estimate += DEVIATIONS * np.linalg.norm(some, axis=1).astype(np.float32)[:, None] * deviation
        for i, query in enumerate(some):
            chosen = np.arange(len(ids))
            if likely is not None:  # k + 1 of them, as one may be the query itself
                reached = exact(likely[i], query).min()
                chosen = np.flatnonzero(~(estimate[i] < np.float32(reached) - 1e-6))
            chosen = chosen[ids[chosen] != query_ids[start + i]]
            scores = exact(chosen, query)
            first = np.lexsort((ids[chosen], -scores))[:k]
            yield start + i, ids[chosen[first]], scores[first]


def _search(k: int):
    def of_blocks(table: pa.Table) -> pa.Table:
        asked = table.column("asked").to_numpy()
        if asked.all() or not asked.any():
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        ids = table.column("id").to_numpy()
        matrix = lambda name, kind, where: np.frombuffer(
            b"".join(table.column(name).filter(pa.array(where)).to_pylist()), kind).reshape(where.sum(), -1)
        queries, vectors, codes = matrix("vector", float, asked), matrix("vector", float, ~asked), matrix("code", np.uint8, ~asked)
        out = [(np.full(len(found), ids[asked][i]), found, scores) for i, found, scores in best_of_block(
            ids[asked], queries, ids[~asked], vectors, codes, table.column("factor").to_numpy()[~asked],
            table.column("deviation").to_numpy()[~asked], k)]
        return pa.table(dict(zip(["query_id", "id", "score"], map(np.concatenate, zip(*out, strict=True)), strict=True)))
    return of_blocks


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: columns
    ``query_id``, ``rank`` (from 1), the key and ``score``.  Equal scores go to the
    smaller key; a vector with the query's own key is left out.

    Keys are whole numbers.  Vectors (and queries) that are null, zero or hold
    a null or non-finite component take no part; vectors of different sizes
    are never compared.  A repeated vector counts each time, a repeated query once."""
    coded = lambda rows: rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where(
        "id IS NOT NULL").mapInArrow(_usable, "id long, size int, vector binary, code binary, factor double, deviation double")
    vector_blocks = -(-vectors.count() // VECTORS) or 1
    query_blocks = -(-queries.count() // QUERIES) or 1
    dealt = lambda rows, own, blocks, other, others: (
        rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))
    both = (dealt(coded(vectors), "v", vector_blocks, "q", query_blocks).withColumn("asked", F.lit(False))
            .unionByName(dealt(coded(queries.dropDuplicates([key])), "q", query_blocks, "v", vector_blocks).withColumn("asked", F.lit(True))))
    found = both.groupBy("size", "v", "q").applyInArrow(_search(k), "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
