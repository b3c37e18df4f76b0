"""Fixtures for the text operators: documents made of small rows."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts, or from (doc_id, text) pairs."""
    def build(rows, lang="en", source="web"):
        pairs = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in pairs], DOCUMENT)

    return build
