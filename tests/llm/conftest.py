import pytest

from tests.llm.corpora import write_edge_case_corpus, write_empty_corpus


@pytest.fixture(scope="session")
def corpus(small_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_corpus(
        small_tables, tmp_path_factory.mktemp("awkward-corpus")
    )


@pytest.fixture(scope="session")
def empty_corpus(small_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_corpus(small_tables, tmp_path_factory.mktemp("empty-corpus"))
