"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest

from wattline.session import work_root


@pytest.fixture(scope="session")
def texts(spark):
    """Build ``documents`` rows from a list of texts, with ids in order and a clashing extra column."""

    def build(rows):
        return spark.createDataFrame([(k, text, "en", f"s{k % 3}", len(text or ""), "x") for k, text in enumerate(rows)],
                                     "doc_id long, text string, lang string, source string, n_chars long, size string").repartition(3)

    return build


@pytest.fixture(scope="session", autouse=True)
def work_folder(spark):
    """Operators checkpoint; a session without a work folder gets its own for the test."""
    return work_root(spark)
