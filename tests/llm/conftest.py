"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pytest

from courtcast.llm.tokens import tokenizer_path
from courtcast.session import session_conf
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return tokenizer_path()


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture
def odd_docs(spark):
    return make_documents(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark):
    return make_documents(spark, [])


@pytest.fixture
def many_tasks(spark, as_if_huge):
    """Keep small tables spread over several partitions, with broadcast joins disabled and hot keys salted."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_conf(spark, conf):
        yield
