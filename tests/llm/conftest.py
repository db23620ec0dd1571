from __future__ import annotations

import pytest

#: A document table with an extra column whose name clashes with columns the operators add.
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, n string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a document table from texts, or from (text, source) pairs; ids count from 0."""

    def build(texts):
        rows = []
        for i, x in enumerate(texts):
            text, source = x if isinstance(x, tuple) else (x, f"s{i % 2}")
            rows.append((i, text, None, source, len(text or ""), "extra"))
        return spark.createDataFrame(rows, DOCUMENT)

    return build
