"""Fixtures for small corpora and the edge-case rows that every operator must accept."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import odd_rows, to_frame


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the provided documents keyed by ``doc_id``."""
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="session")
def odd_docs(spark):
    return to_frame(spark, odd_rows())


@pytest.fixture(scope="session")
def no_docs(spark):
    return to_frame(spark, [])
