"""Small tables of odd documents for the corpus operators."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def make_docs(spark):
    """Builds documents from (doc_id, text, source) rows."""

    def make(rows):
        full = [(k, text, "en", source, len(text or "")) for k, text, source in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture()
def odd_docs(make_docs):
    """Null and empty texts, white space only, repeated rows, a very long text and a missing source."""
    long = " ".join(f"word{k % 9973}" for k in range(60_000))
    return make_docs([(1, None, "a"), (2, "", "a"), (3, " \t\n\x0b\f\r ", None), (4, "one", "b"), (4, "one", "b"),
                      (5, long, "b"), (6, "a b c d e f", "a"), (7, "A b c\nd e F", "c"), (8, "ünï cödé 😀 text", "c")])
