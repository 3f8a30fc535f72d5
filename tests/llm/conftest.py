import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_rows():
    return corpus.make_edge_case_rows()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return corpus.make_documents_df(spark, odd_rows)


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpus.make_documents_df(spark, [])
