"""Small tables that the corpus tests build."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Makes a documents table from (doc_id, text) rows, with columns that could clash with internal ones."""

    def make(*rows):
        return spark.createDataFrame(
            [(i, text, "en", "s", 1, "x", 2) for i, text in rows],
            "doc_id long, text string, lang string, source string, n_chars long, words string, hits long",
        )

    return make
