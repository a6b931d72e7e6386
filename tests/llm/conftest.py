"""Sample corpus fixtures shared by the query tests."""

import pytest

from tests.llm.support import run_corpus_sql
from tests.support import Record, sample_dir


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def sample_documents(corpus_dir) -> dict[int, Record]:
    return {row["doc_id"]: row for row in run_corpus_sql("FROM documents", corpus_dir)}
