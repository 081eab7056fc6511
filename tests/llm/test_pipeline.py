"""Stages of the corpus pipeline on small documents made up for the tests."""

from __future__ import annotations

import tempfile

import corpus_pipeline

WORDS = "the cat sat on a warm mat while rain fell over old roofs and nobody came to open that green door today".split()
FIRST, SECOND = " ".join(WORDS), " ".join(reversed(WORDS))
SCHEMA = "doc_id long, text string, lang string, language string, n_words string, doc string, times int"


def rows_of(spark, *documents):
    """Documents with columns named like those that operators add."""
    return spark.createDataFrame([(*d, "kept", "many", "d", 7) for d in documents], SCHEMA)


def test_one_document_of_each_group_stays(spark):
    docs = rows_of(spark, (1, FIRST, "en"), (2, FIRST, "en"), (3, SECOND, "en"), (3, SECOND, "en"), (3, FIRST, "en"),
                   (None, "quite another text", None), (8, None, "en"), (9, "", "en"))
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.schema == docs.schema
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, FIRST), (3, SECOND), (None, "quite another text"), (8, None)}
    assert kept.count() == 4


def test_stages_keep_columns_and_clean_documents(spark):
    docs = rows_of(spark, (1, FIRST, "en"), (2, SECOND, None), (3, None, "en"), (4, "12", "en"), (5, "too short", "en"))
    found = corpus_pipeline.identify_language(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted((r.doc_id, r.lang, r.language) for r in found.collect()) == [(1, "en", "kept"), (2, "en", "kept"), (5, "en", "kept")]
    good = corpus_pipeline.apply_quality_rules(spark, found, "")
    assert good.columns == docs.columns
    assert sorted((r.doc_id, r.n_words) for r in good.collect()) == [(1, "many"), (2, "many")]


def test_all_stages_run_on_a_table(spark):
    folder = tempfile.mkdtemp(prefix="corpus-", dir="/tmp")
    docs = rows_of(spark, (1, FIRST, "en"), (2, FIRST, "en"), (3, SECOND, "en"), (4, None, None))
    docs.write.parquet(f"{folder}/documents.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, folder).collect()) == [1, 3]
    docs.where("false").write.parquet(f"{folder}/empty/documents.parquet")
    assert corpus_pipeline.run(spark, f"{folder}/empty").count() == 0
