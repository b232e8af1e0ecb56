import pytest

from tests.llm.corpora import (
    BENCHMARK_ITEMS,
    EDGE_CASE_DOCS,
    EDGE_CASE_LABELS,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        EDGE_CASE_DOCS,
        EDGE_CASE_LABELS,
        BENCHMARK_ITEMS,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
