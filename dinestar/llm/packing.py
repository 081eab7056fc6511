"""Packing tokenised documents into training sequences of one length.

1. Executors tokenise every document, cut it into pieces and write one narrow
   row per piece (:func:`tokenised_pieces`); no token ids are kept or shuffled.
2. The lengths' histogram, at most one row per possible length, goes to the
   Spark driver, which packs shortest-pack-first (:func:`plan`): lengths are
   placed longest first, each into the sequences with most room, many equal
   sequences at a time.
3. The plan's ranges are joined back to the pieces by length and rank.

A piece's rank among those of its length is its place in the partition that
wrote it plus the counts of the partitions before, so a length that many
copies share needs no global sort.
"""

from __future__ import annotations

import base64
import heapq
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from types import MappingProxyType

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from dinestar.sources.tables import materialize

MAX_TOKENS = 2048
END_ID = 1
#: Texts between spaces whose ids a task keeps; beyond, it starts afresh.
REMEMBERED = 250_000

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_GAP = re.compile(r" (?=\S)")
_WIDE_GAP = re.compile(r" \s")


class Tokenizer:
    """Byte-level BPE ids, as little-endian unsigned 32-bit numbers.

    Tokens never reach across the space before a word, so the ids of each
    distinct word are computed once and remembered.  ``special`` texts have one
    id each, wherever they occur."""

    def __init__(self, ranks: bytes, special: Mapping[str, int] = MappingProxyType({})):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self._encode: Callable[[str], list[int]] = encoding.encode_ordinary
        self._words: dict[str, bytes] = {}
        self._special = {text: array("I", [token]).tobytes() for text, token in special.items()}
        longest_first = sorted(special, key=len, reverse=True)
        self._find_special = re.compile(f"({'|'.join(map(re.escape, longest_first))})" if special else r"(?!)")

    def _ids(self, text: str) -> bytes:
        return array("I", self._encode(text)).tobytes()

    def __call__(self, text: str) -> bytes:
        if self._find_special.search(text):
            return b"".join(self._special.get(part) or self._plain(part) for part in self._find_special.split(text))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        first, *words = _GAP.split(text) if _WIDE_GAP.search(text) else text.split(" ")
        known = self._words
        if len(known) > REMEMBERED:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._ids(" " + word)
        return self._ids(first) + b"".join(map(known.__getitem__, words))


def cut(tokens: int, max_tokens: int = MAX_TOKENS) -> list[int]:
    """Lengths of a document's pieces, in order."""
    full, rest = divmod(tokens, max_tokens)
    return [max_tokens] * full + [rest] * (rest > 0)


def tokenised_pieces(docs: DataFrame, key: str, text: str, ranks: bytes, special: Mapping[str, int],
                     max_tokens: int) -> DataFrame:
    """One row per piece: ``key, start, length, ids_crc32, doc_tokens``, the
    ``part`` that wrote it and its ``place`` there among pieces of its length."""
    shared = docs.sparkSession.sparkContext.broadcast((ranks, dict(special)))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, places, part = Tokenizer(*shared.value), Counter(), TaskContext.get().partitionId()
        end = array("I", [END_ID]).tobytes()
        for batch in batches:
            rows, out = [], []
            for row, text in enumerate(batch.column(1)):
                ids = memoryview(tokenizer(text.as_py() or "") + end)
                total, start = len(ids) // 4, 0
                for length in cut(total, max_tokens):
                    rows.append(row)
                    out.append((start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), total, part, places[length]))
                    places[length] += 1
                    start += length
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())),
                                              *(pa.array(column, pa.int64()) for column in zip(*out, strict=True))],
                                             ["key", *names])

    names = ["start", "length", "ids_crc32", "doc_tokens", "part", "place"]
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return materialize(source.mapInArrow(pieces, f"key {kind}, " + ", ".join(f"{n} long" for n in names)), "pieces")


def plan(histogram: dict[int, int], max_tokens: int = MAX_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Pack ``{length: count}`` into sequences, longest lengths first, each
    into the shortest sequences so far.

    Returns ranges ``(length, first_rank, end_rank, sequence, per_sequence,
    offset)``: pieces of that length and of the ranks from ``first_rank`` lie
    ``per_sequence`` in a row from ``offset`` in ``sequence`` and those after.
    Equal sequences are handled together, so the work depends on the number of
    lengths, not of pieces."""
    ranges = []
    open_packs: list[tuple[int, int, int]] = []  # used tokens, first sequence, sequences alike
    sequences = 0
    for length in sorted(histogram, reverse=True):
        rank, end = 0, histogram[length]
        while rank < end:
            if open_packs and open_packs[0][0] + length <= max_tokens:
                used, first, alike = heapq.heappop(open_packs)
                taken = min(alike, end - rank)
                if taken < alike:
                    heapq.heappush(open_packs, (used, first + taken, alike - taken))
                ranges.append((length, rank, rank + taken, first, 1, used))
                rank += taken
                heapq.heappush(open_packs, (used + length, first, taken))
                continue
            each = min(max_tokens // length, end - rank)
            alike = (end - rank) // each
            ranges.append((length, rank, rank + each * alike, sequences, each, 0))
            heapq.heappush(open_packs, (each * length, sequences, alike))
            sequences += alike
            rank += each * alike
    return ranges


def pack(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text",
         max_tokens: int = MAX_TOKENS, special: Mapping[str, int] = MappingProxyType({})) -> DataFrame:
    """One row per piece of each document: ``key, start, length, ids_crc32,
    doc_tokens, sequence_id, offset``.

    ``ranks`` is the content of a tiktoken vocabulary file, ``special`` the ids
    of texts that are one token each, such as ``<|endoftext|>``.  A null or empty
    text is the end id alone.  Documents of more than ``max_tokens`` are cut;
    others stay whole.
    Repeated rows are packed as often as they occur."""
    pieces = tokenised_pieces(docs, key, text, ranks, special, max_tokens)
    counts = materialize(pieces.groupBy("length", "part").count(), "lengths")
    histogram = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    ranges = docs.sparkSession.createDataFrame(
        plan(histogram, max_tokens), "length long, rank long, end long, sequence long, each long, at long")
    return (pieces.join(earlier, ["length", "part"]).withColumn("nth", F.col("earlier") + F.col("place"))
            .join(F.broadcast(ranges), "length")  # bounded by the number of lengths
            .where("nth >= rank AND nth < end")
            .select(F.col("key").alias(key), "start", "length", "ids_crc32", "doc_tokens",
                    F.expr("sequence + (nth - rank) div each").alias("sequence_id"),
                    F.expr("at + (nth - rank) % each * length").alias("offset")))
