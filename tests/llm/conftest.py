"""Small document tables for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import pytest

from made_up_texts import prose

FIELDS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Makes a documents table from texts, or from (doc_id, text) pairs."""

    def make(rows: list, partitions: int = 3):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        full = [(i, t, "en", f"s{k % 3}", len(t or "")) for k, (i, t) in enumerate(rows)]
        return spark.createDataFrame(full, FIELDS).repartition(partitions)

    return make


@pytest.fixture
def odd_rows() -> list:
    """Nulls, empty and blank texts, repeated rows, one id with two texts, one long text."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "twice here"), (5, "twice here"),
            (6, "first of two"), (6, "second of two"), (None, "no id"), (None, None),
            (7, prose(1, 30_000)), (8, "9" * 50_000), (9, "a" * 50_000)]
