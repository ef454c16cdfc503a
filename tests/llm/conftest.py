"""Data directory fixtures for the corpus tests."""

import pytest

from tests.llm import support


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    """Return the directory of the generated corpus."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    """Create a data directory with empty corpus tables."""
    return support.write_tables(str(tmp_path_factory.mktemp("empty-corpus")))
