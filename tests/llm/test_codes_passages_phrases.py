"""Vector codes, benchmark passages and collocations against plain versions.  All
vectors and texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from dinestar.llm import bloom, collocations, contamination, queries, vector_codes
from pyspark.sql import functions as F

ODD_TEXTS = [None, "", " \t\n", "...", "É é ÀB b", "one", "a  b\tc\x00d", "x" * 50_000]


def plain_nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    apart = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    return apart.argmin(axis=1), apart.min(axis=1)


@pytest.mark.parametrize("spread", [2, 50, vector_codes.LARGEST])
def test_nearest_entries_with_ties(spread):
    rng = np.random.default_rng(spread)
    for width, entries in ((1, 1), (1, 64), (4, 64), (7, 5)):
        parts, book = rng.integers(-spread, spread, (500, width)), rng.integers(-spread, spread, (entries, width))
        for found, plain in zip(vector_codes.nearest_entries(parts, book), plain_nearest(parts, book), strict=True):
            assert (found == plain).all()


def test_codes_equal_plain_clustering(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.standard_normal((300, 8)), 2)
    values[50:150] = values[50]  # copies
    rows = [(i if i % 7 else i // 2, v.tolist(), [None, 1, 2][i % 3]) for i, v in enumerate(values)]  # keys repeat
    odd = [(-1, None, 1), (-2, [float("nan")] * 8, 1), (-3, [float("inf")] * 8, 1), (-4, [None] + [0.0] * 7, 1), (-5, [1.0], 1), (-6, [], None), (None, [0.0] * 8, 9)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("codes", F.lit(1))
    books = vector_codes.fit(table, positions=4, entries=16, rounds=3)
    kept = rows + [odd[-1]]
    whole = np.floor(np.array([r[1] for r in kept]) * 256).astype(int).reshape(len(kept), 4, 2)
    order = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, kept[i][0] or 0, kept[i][1]))[:16]
    expected = whole[order].transpose(1, 0, 2).copy()
    for _ in range(3):
        for p in range(4):
            code, _far = plain_nearest(whole[:, p], expected[p])
            for e in set(code):
                expected[p, e] = whole[code == e, p].sum(axis=0) // (code == e).sum()
    assert (books == expected).all()
    found = vector_codes.with_label_errors(vector_codes.encode(table, books)).collect()
    codes = [plain_nearest(whole[:, p], expected[p]) for p in range(4)]
    errors = sum(far for _, far in codes)
    by_label = Counter()
    for row, error in zip(kept, errors, strict=True):
        by_label[row[2]] += int(error)
    want = [(row[0], row[2], bytes(int(code[i]) for code, _ in codes), int(errors[i]), by_label[row[2]]) for i, row in enumerate(kept)]
    want += [(-5, 1, None, None, by_label[1]), (-6, None, None, None, by_label[None])]
    assert sorted(map(repr, want)) == sorted(repr((r.vec_id, r.label, r.codes and bytes(r.codes), r.error, r.label_error)) for r in found)


def test_codes_without_vectors(spark):
    none = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert vector_codes.fit(none) is None
    assert vector_codes.with_label_errors(vector_codes.encode(none, None)).count() == 0


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")


def plain_contamination(docs: list, items: list, window_words: int) -> list:
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for start in range(max(1, len(own) - window_words + 1) if own else 0):
            windows[tuple(own[start:start + window_words])].add("" if item is None else str(item))
    found = []
    for key, text in docs:
        own, hit, held = words(text), set(), set()
        for size in {len(window) for window in windows}:
            for start in range(len(own) - size + 1):
                if items_there := windows.get(tuple(own[start:start + size])):
                    hit.update(range(start, start + size))
                    held |= items_there
        found.append((key, len(own), len(hit), sorted(held)))
    return found


@pytest.mark.parametrize("most_blocks", [bloom.MOST_BLOCKS, 1])
def test_contamination_equals_plain_search(spark, monkeypatch, most_blocks):
    """Also with a Bloom filter so full that it lets nearly everything pass."""
    monkeypatch.setattr(bloom.BloomFilter.__init__, "__defaults__", (most_blocks,))
    rng = random.Random(4)
    text = lambda words, n: " ".join(rng.choice(words) for _ in range(n))
    items = [(i, text("AbC", n)) for i, n in enumerate([2, 3, 4, 6, 6, 7, 9, 30])] + [(3, "c B, a! c"), (None, "é É"), (20, None), (21, "?"), (22, "one")]
    items += [(i, "a a a a a a") for i in range(30, 40)]  # one window of many items
    docs = [(i, text("abc", n)) for i, n in enumerate([0, 1, 2, 5, 8, 40, 200, 3000])] + [(7, "a-b c"), (None, "A B c")]
    docs += [(100 + i, odd) for i, odd in enumerate(ODD_TEXTS)] + [(500, "a a a a a a a")] * 3
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({c: F.lit("x") for c in ("row", "word", "items", "n_words")})
    marks = spark.createDataFrame(items, "item_id long, text string").withColumn("window", F.lit(0))
    found = contamination.contamination(table, marks, window_words=6, shingle_words=3).collect()
    assert sorted(map(repr, plain_contamination(docs, items, 6))) == sorted(repr((r.doc_id, r.n_words, r.n_hit, r["items"])) for r in found)


def test_contamination_without_items_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert [tuple(r) for r in contamination.contamination(docs, items.where("false")).collect()] == [(1, 3, 0, [])]
    assert contamination.contamination(docs.where("false"), items).count() == 0


def plain_collocations(docs: list, longest: int, min_count: int, top: int) -> list:
    counts, n, found = defaultdict(Counter), Counter(), []
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n\v\f\r]", lower(text)):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            counts[lang].update(tuple(words[i:i + size]) for size in range(1, longest + 1) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and f[p[i:j]] <= a}
        scored = []
        for p, a in phrases.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, rank, p.decode(), -a, left, right, n[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return found


@pytest.mark.parametrize(("longest", "most_blocks"), [(5, bloom.MOST_BLOCKS), (3, 1), (2, 1)])
def test_collocations_equal_plain_counts(spark, monkeypatch, longest, most_blocks):
    monkeypatch.setattr(bloom.BloomFilter.__init__, "__defaults__", (most_blocks,))
    rng = random.Random(longest)
    words = ["the", "The", "of", "é", "É", "tea", "cup", "a b", "and", "so", "on"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" "] * 8 + ["\t", "  ", ", ", ".", "\n", " ! "]) for _ in range(n))
    docs = [(rng.choice(["en", "en", "de", None, "und", ""]), text(rng.randrange(60))) for _ in range(120)]
    docs += [("en", "and so on") for _ in range(40)] + [("en", "go go go go go go")] * 5 + [("fr", odd) for odd in ODD_TEXTS] + [(None, None)]
    table = spark.createDataFrame(docs, "lang string, text string").withColumns({c: F.lit("x") for c in ("w0", "words", "a", "n")})
    found = collocations.collocations(table, longest=longest, min_count=6, top=40)
    assert sorted(plain_collocations(docs, longest, 6, 40)) == sorted(tuple(r) for r in found.collect())
    assert collocations.collocations(table.where("false")).count() == 0


def test_queries_return_their_digests(spark, tmp_path):
    """Small tables where the digests can be worked out by hand."""
    import hashlib
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    spark.createDataFrame([(1, [0.5] * 16, 3), (2, [-0.001] * 16, 3)], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    spark.createDataFrame([(1, "Is it so?", "en"), (2, "no", "en")], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(10, "it so"), (9, "so")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    books = sha(",".join(["128,-1"] * 16))
    assert sorted(map(tuple, queries.coded_vectors(spark, str(tmp_path)).collect())) == [(1, "00" * 16, 0, 0, books), (2, "01" * 16, 0, 0, books)]
    assert sorted(map(tuple, queries.contaminated_documents(spark, str(tmp_path)).collect())) == [
        (1, 3, 2, 2, sha("10,9"), True), (2, 1, 0, 0, sha(""), False)]
    assert queries.document_collocations(spark, str(tmp_path)).count() == 0
