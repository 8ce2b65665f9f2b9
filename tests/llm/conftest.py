"""Shared fixtures for the training-data operator tests."""

import pytest

from tallyweave.operators.skew import BROADCAST_ENTRIES
from tallyweave.session import temporary_settings
from tests.llm import corpora


@pytest.fixture(autouse=True)
def few_partitions(session):
    with temporary_settings(session, {"spark.sql.shuffle.partitions": "4"}):
        yield


@pytest.fixture
def without_broadcasts(session, as_if_large):
    """Force the code paths used when the corpus is too large to broadcast any lookup table."""
    with temporary_settings(session, {BROADCAST_ENTRIES.name: "0"}):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request):
    if request.param == "shuffled":
        request.getfixturevalue("without_broadcasts")


@pytest.fixture
def odd_docs(spark):
    return corpora.documents(spark, corpora.EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark):
    return corpora.documents(spark, [])
