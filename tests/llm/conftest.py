"""Edge-case and empty corpus fixtures that every operator must handle."""

import pytest

from tests.llm.corpora import make_edge_case_rows, corpus, with_conflicting_columns


@pytest.fixture
def awkward(spark):
    return with_conflicting_columns(corpus(spark, make_edge_case_rows()))


@pytest.fixture
def empty(spark):
    return corpus(spark, [])
