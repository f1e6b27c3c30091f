"""Small document tables for the corpus tools."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, sha256 string, row string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build documents from (doc_id, text) pairs, with null columns and names that operators might use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, t, None, None, None, "x", "y") for i, t in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Null, empty, blank and very long texts, a null id, ties and a repeated row; all made up for the tests."""
    long_text = " ".join(f"word{i % 997} and" for i in range(60_000))
    return make_docs([
        (1, None), (2, ""), (3, " \n\t "), (4, long_text), (5, long_text), (None, "no id here"), (7, "same  words"),
        (8, "same\nwords"), (8, "same\nwords"), (9, "Ünïcode ſtraße 日本 👍🏽 <|endoftext|>"), (10, "x" * 5000),
    ])
