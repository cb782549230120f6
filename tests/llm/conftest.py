"""Documents that the corpus tests build themselves."""

from __future__ import annotations

import pytest

# Columns that operators use inside, to show that those of the input do not get in their way.
CLASHING = "size long, part long, label string, score double, rank long, block long, words string, at long"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of (doc_id, text) rows with extra columns whose names clash."""

    def make(rows, **more):
        schema = "doc_id long, text string, lang string, source string, " + CLASHING
        full = [(i, t, more.get("lang", {}).get(i), more.get("source", {}).get(i), 1, 2, "x", 0.5, 3, 4, "y", 5) for i, t in rows]
        return spark.createDataFrame(full, schema)

    return make

