"""Shared data fixtures for the corpus operator tests."""

import pytest

from tests.llm.texts import make_edge_case_records, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def awkward_docs(spark):
    return with_conflicting_columns(documents(spark, make_edge_case_records()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample(data_root):
    return str(data_root / "sf0.01")
