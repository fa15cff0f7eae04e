"""Small documents with the odd cases that every corpus operator must take."""

from __future__ import annotations

import pytest

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    # columns whose names the operators might use for themselves
    "row string, size int, digest string, copies int, rank int, component long, label int, key string"
)
LONG = " ".join(f"word{i % 977}x{i % 1009}" for i in range(60_000))
ODD = [
    (1, "The quick brown fox jumps over the lazy dog near the river bank today", "en", "a"),
    (2, "the QUICK brown fox jumps over the lazy dog near the river bank today", "en", "a"),
    (3, None, "en", "a"),
    (4, "", None, "b"),
    (5, " \t\n", "de", None),
    (6, LONG, "en", "b"),
    (7, "ÄRGER ist ärger", "de", "b"),
    (8, "ärger ist ärger", "de", None),
    (None, "a text without an id", None, None),
    (9, "one row twice", "en", "b"),
    (9, "one row twice", "en", "b"),
]


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(rows):
        return spark.createDataFrame([(*r, len(r[1] or ""), "x", 1, "d", 2, 3, 4, 5, "k") for r in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    return make_docs(ODD)


@pytest.fixture(scope="session")
def no_docs(make_docs):
    return make_docs([])
