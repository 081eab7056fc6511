"""Corpus operators with Python code in their tasks work on executors without the library."""

from __future__ import annotations

from tests.conftest import tables
from tests.workers import run_without_library


def test_operators_need_no_library_on_executors(tmp_path):
    names = ["document_languages", "packed_documents", "page_texts", "document_pieces", "document_near_copies",
             "nearest_vectors", "coded_vectors"]
    run_without_library([f"dinestar.llm.queries:{name}" for name in names], tables("sf0.001"), str(tmp_path))
