"""Helpers for the corpus operators' tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) pairs; other columns are fixed."""

    def build(rows, lang="en", source="s"):
        full = [(i, t, lang, source, None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(full, "doc_id bigint, text string, lang string, source string, n_chars bigint")

    return build
