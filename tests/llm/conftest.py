"""Fixtures that provide small datasets for the corpus tests."""

import pytest

from cardsignal.llm.jobs import read_table
from cardsignal.operators.small import create_small_df


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return lambda rows, schema: create_small_df(spark, rows, schema)


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that builds a DataFrame from texts, with document IDs starting at 0."""
    return lambda texts: table(enumerate(texts), "doc_id long, text string")


@pytest.fixture(scope="session")
def sample_texts(spark, sample_data):
    """Return the sample texts keyed by document ID."""
    return dict(
        read_table(spark, sample_data, "documents").select("doc_id", "text").collect()
    )
