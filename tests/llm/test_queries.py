"""The jobs over whole tables against plain versions.  All rows are made up here."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
import xxhash

from dinestar.llm import queries
from tests.llm.test_documents import TEXTS, WORDS, plain_fingerprint

ENGLISH, OTHER = " ".join(WORDS), " ".join(word[::-1] + "ö" for word in WORDS)


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents whose language is wrong where it must not be learned, and vectors."""
    path = tmp_path_factory.mktemp("tables")
    texts = [*TEXTS, *[ENGLISH, OTHER, None] * 20]
    rows = [(i, text, "wrong" if held_out(i) else "xx" if text == OTHER else "en" if text == ENGLISH else None)
            for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{path}/documents.parquet")
    vectors = np.random.default_rng(1).standard_normal((200, 16)).round(1)
    vectors[50:90] = vectors[40]
    spark.createDataFrame([(i, v.tolist(), None) for i, v in enumerate(vectors)] + [(200, None, 1), (220, [0.0] * 16, 1)],
                          "vec_id long, embedding array<double>, label int").write.parquet(f"{path}/embeddings.parquet")
    return str(path), texts, vectors


def test_languages_are_learned_from_the_other_documents(spark, folder):
    path, texts, _ = folder
    found = {r.doc_id: r for r in queries.document_languages(spark, path).collect()}
    assert {i: r.held_out for i, r in found.items()} == {i: held_out(i) for i in range(len(texts))}
    assert all(r.lang_pred == {ENGLISH: "en", OTHER: "xx", None: "und"}.get(texts[i], r.lang_pred) for i, r in found.items())
    assert {r.lang_pred for r in found.values()} == {"en", "xx", "und"}


def test_quality_verdicts(spark, folder):
    path, texts, _ = folder
    rows = queries.document_quality(spark, path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        assert row.kept == (row.failed == 0)  # the policy has all rules, also those of the base
    assert {texts[r.doc_id] for r in rows if r.kept} >= {ENGLISH, OTHER}


def plain_table(shards: list[str], slots: int) -> list[str]:
    """Every shard's whole list of slots by preference; they take turns with the first
    free slot of theirs."""
    wishes = {}
    for shard in sorted(shards):
        digest = hashlib.sha256(shard.encode()).digest()
        start, step = int.from_bytes(digest[:8]) % slots, int.from_bytes(digest[8:16]) % (slots - 1) + 1
        wishes[shard] = iter([(start + i * step) % slots for i in range(slots)])
    table: dict[int, str] = {}
    while len(table) < slots:
        for shard, order in wishes.items():
            if len(table) < slots:
                table[next(slot for slot in order if slot not in table)] = shard
    return [table[slot] for slot in range(slots)]


def test_shards_are_those_of_the_slots(spark, folder):
    path, texts, _ = folder
    table = plain_table(queries.SHARDS[:7], 1009)
    assert queries.sharding.lookup_table(queries.SHARDS[:7], 1009) == table
    whole = queries.sharding.lookup_table(queries.SHARDS)
    rows = queries.document_shards(spark, path).collect()
    assert sorted((r.doc_id, r.n_bytes) for r in rows) == [(i, len((text or "").encode())) for i, text in enumerate(texts)]
    for row in rows:
        digest = xxhash.xxh64_intdigest(row.doc_id.to_bytes(8, "little"), 42)
        assert row.slot == (digest - (digest >> 63 << 64)) % len(whole) and row.shard == whole[row.slot]


def test_sharding_of_null_keys_and_no_rows(spark):
    rows = spark.createDataFrame([(None, 1), (None, 2), (5, 3)], "doc_id long, slot int")
    placed = queries.sharding.assign_shards(rows, ["a", "b", "c"], slots=101).collect()
    assert len(placed) == 3 and len({r.shard for r in placed if r.doc_id is None}) == 1
    assert queries.sharding.assign_shards(rows.where("false"), ["a"], slots=101).count() == 0


def test_fingerprints_in_hex_and_groups(spark, folder):
    path, texts, _ = folder
    prints = [plain_fingerprint(text) for text in texts]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, other in enumerate(prints) if (own ^ other).bit_count() <= 3) for own in prints]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.document_near_copies(spark, path).collect()}
    assert found == {i: (f"{own:016x}", group[i]) for i, own in enumerate(prints)}


def test_every_twentieth_vector_is_searched(spark, folder):
    path, _, vectors = folder
    rows = queries.nearest_vectors(spark, path).collect()
    assert {r.query_id for r in rows} == set(range(0, 200, 20))
    hits = 0
    for query in range(0, 200, 20):
        exact = np.einsum("ij,j->i", vectors, vectors[query])
        best = [i for i in np.lexsort((np.arange(200), -exact)) if i != query][:20]
        own = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == query)
        assert [rank for rank, _, _ in own] == list(range(1, 21)) and all(abs(s - exact[i]) < 1e-9 for _, i, s in own)
        hits += len({i for _, i, _ in own} & set(best))
    assert hits >= 0.9 * 200
