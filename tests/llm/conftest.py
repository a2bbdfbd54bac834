"""Small tables with odd rows for the training-data operations."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, words int"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (doc_id, text) pairs; the column ``words`` clashes with names used inside."""

    def build(*pairs):
        rows = [(i, t, "en", None, None if t is None else len(t), 7) for i, t in pairs]
        return spark.createDataFrame(rows, DOCUMENTS)

    return build


@pytest.fixture
def odd(documents):
    """Null, empty, repeated and very long texts, and a row without id."""
    long = " ".join(f"w{i * i % 9973}," for i in range(50_000))
    return documents((1, None), (2, ""), (3, "one two"), (3, "one two"), (None, "no id here"), (4, long), (5, long + " end"))
