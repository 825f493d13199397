import pytest

from tests.llm.corpus import BENCHMARK_ITEM, make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    items = [
        (7, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (8, None),
        (9, ""),
        (10, "two words"),
    ]
    labels = [
        (0, 1),
        (0, 0),
        (1, 0),
        (2, None),
        (3, 1),
        (None, 1),
        (30, 0),
        (31, 1),
        (999, 1),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=make_edge_case_documents(),
        benchmark=[{"item_id": item_id, "text": text} for item_id, text in items],
        labels=[{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in labels],
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["tiny_dir", "odd_dir"])
def corpus_dir(request) -> str:
    """Parametrize tests over a realistic corpus and an edge-case corpus with conflicting column names."""
    return request.getfixturevalue(request.param)
