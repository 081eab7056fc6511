"""Operators over documents against brute-force versions, on small rows made
up here: null, empty, repeated and very long texts, clashing column names."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tokenizers
import xxhash
from pyspark.sql import functions as F

from dinestar.llm import language_id, near_copies, packing, quality_rules, queries, sentence_pieces, sharding

WORDS = "the cat sat on a warm mat while rain fell over old roofs and nobody came to open that door".split()
LONG = " ".join(WORDS[(i * i + i // 7) % len(WORDS)] for i in range(30_000))
TEXTS = [None, "", " \n\t ", "one", "a b", " ".join(WORDS), " ".join(WORDS), " ".join(WORDS) + " again", LONG,
         "same line\nsame line\n\n same line\r\nsame line", "one two three four five six seven eight " * 5,
         "x\x0by\x0cz  #*$%&|<> !!!", "Čau světe 日本語 テキスト 😀 ﬁ ▁ 12345", "don't  stop\n now ", "<|endoftext|> <s>"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "kept", 0.5) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, language string, place double").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def test_quality_measurements(docs, empty):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for row in quality_rules.ledger(docs, ["doc_id", "place"]).collect():
        text = TEXTS[row.doc_id] or ""
        words = word.findall(text)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if word.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.place) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), 0.5), row.doc_id
    assert quality_rules.ledger(empty, ["doc_id"]).count() == 0


def test_ablation_counts_what_a_rule_alone_rejects(docs):
    rows = quality_rules.ledger(docs, ["doc_id"])
    bits = [r.failed for r in rows.collect()]
    for row in quality_rules.ablation(rows, "v1").collect():
        bit = quality_rules.mask([row.rule])
        assert (row.fail, row.only) == (sum(b & bit > 0 for b in bits), sum(b == bit for b in bits))
    assert quality_rules.apply_policy(rows, "base").count() == sum(not b & 3 for b in bits)


def test_packing_places_every_token_once(docs, empty):
    hf = tokenizers.Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    ranks = queries.tokenizer_file("byte_bpe_50k.tiktoken")
    rows = packing.pack(docs, ranks, special={"<|endoftext|>": 50256}).collect()
    sequences: dict[int, list] = {}
    for doc_id, text in enumerate(TEXTS):
        ids = [*hf.encode(text or "", add_special_tokens=False).ids, 1]
        at = 0
        for row in sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start):
            part = np.array(ids[at:at + row.length], "<u4")
            assert (row.start, row.ids_crc32, row.doc_tokens) == (at, zlib.crc32(part.tobytes()), len(ids))
            sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
            at += row.length
        assert at == len(ids)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= packing.MAX_TOKENS
    assert packing.pack(empty, ranks).count() == 0


def test_packing_plan_with_many_equal_lengths():
    histogram = {2048: 3, 1500: 10**9, 548: 10**9 - 5, 7: 12345, 1: 10}
    used: Counter = Counter()
    placed: Counter = Counter()
    for length, rank, end, _, each, _ in packing.plan(histogram):
        placed[length] += end - rank
        assert (end - rank) % each == 0
        used["tokens"] += (end - rank) * length
    assert placed == histogram and used["tokens"] == sum(k * n for k, n in histogram.items())


def test_pieces_equal_the_library(docs, empty):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    model = queries.tokenizer_file("piece_bpe_32k.model")
    for row in sentence_pieces.encode(docs, model).collect():
        ids = library.encode(TEXTS[row.doc_id] or "")
        assert tuple(row.pieces) == (len(ids), ",".join(map(str, ids)), library.decode(ids)), row.doc_id
        assert row.language == "kept"
    vocabulary = sentence_pieces.Vocabulary(model)
    unbroken = LONG.replace(" ", "")[:5000]
    assert vocabulary._merge_long(unbroken) == vocabulary._merge_short(unbroken)
    assert sentence_pieces.encode(empty, model).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs, empty):
    rows = near_copies.near_copies(docs).collect()
    prints = {i: plain_fingerprint(text) for i, text in enumerate(TEXTS)}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == {i: (prints[i], group[i]) for i in prints}
    assert near_copies.near_copies(empty).count() == 0


def test_links_connect_dense_lists(spark):
    """Chains and clouds of fingerprints, more than one block of them."""
    random = np.random.default_rng(3)
    base = int(random.integers(1 << 62))
    cloud = {base ^ sum(1 << int(b) for b in random.integers(0, 40, random.integers(0, 4))) for _ in range(3000)}
    far = {int(x) for x in random.integers(-(1 << 63), (1 << 63) - 1, 500)}
    prints = sorted(cloud | far)
    found = near_copies.links(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()
    assert all(((a ^ b) % 2**64).bit_count() <= 64 for a, b in found) and len(found) < 14 * 4 * len(prints)
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a, b in found:
        parent[root(a)] = root(b)
    array = np.array(prints, np.int64).view(np.uint64)
    near = np.argwhere(np.bitwise_count(array[:, None] ^ array[None, :]) <= 3)
    assert all(root(prints[a]) == root(prints[b]) for a, b in near)
    groups = len({root(p) for p in prints})
    label = np.arange(len(prints))
    for _ in range(50):
        np.minimum.at(label, near[:, 0], label[near[:, 1]])
    assert groups == len(set(label.tolist()))


def test_language_of_held_out_text(spark, docs, empty):
    english, pseudo = " ".join(WORDS), " ".join(word[::-1] + "ö" for word in WORDS)
    rows = [(english, "en"), (english, "en"), (pseudo, "xx"), (None, "en"), ("123", "xx"), (english, None)]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    asked = spark.createDataFrame([("nobody sat on that roof",), ("taröc",), (pseudo * 200,), (None,), ("12 !",), ("\u0301",)], "text string")
    found = [r.language for r in language_id.identify(asked, model).collect()]
    assert [r.lang_pred for r in found] == ["en", "xx", "xx", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found)
    assert language_id.identify(docs, language_id.fit(empty, lang="language")).where("language.lang_pred != 'und'").isEmpty()


def test_phrases_are_the_longest_found():
    sample, text = "abracadabra banana", "abrabananacadx cada"
    model = language_id.model_of({"en": sample})
    expected, rest = 0, text
    while rest:
        size = max([n for n in range(1, len(rest) + 1) if rest[:n] in sample], default=1)
        expected, rest = expected + 1, rest[size:]
    data = np.frombuffer(text.encode(), np.uint8)
    assert language_id.phrase_counts(model, data, np.array([0, len(data)])).tolist() == [[expected]]


def test_shards_are_even_and_stable(docs):
    before = sharding.lookup_table([f"s{i}" for i in range(10)], 10007)
    after = sharding.lookup_table([f"s{i}" for i in range(9)], 10007)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != "s9") < 0.1 * len(before)
    placed = sharding.assign_shards(docs.withColumn("shard", F.lit("old")), ["a", "b"], slots=101)
    assert placed.count() == len(TEXTS) and set(r.shard for r in placed.collect()) <= {"a", "b"}
    with pytest.raises(ValueError):
        sharding.lookup_table(["a"], 100)
