"""Fixtures of the corpus operators' tests."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from finsheets.session import local_session

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def spark():
    yield local_session(cores=8, shuffle_partitions=8, app="finsheets-tests")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def documents(spark):
    """Makes a table of documents from (id, text) pairs."""
    return lambda rows: spark.createDataFrame([(i, text, "en", "a", None) for i, text in rows], DOCUMENT)
