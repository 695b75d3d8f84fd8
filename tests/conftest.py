"""Fixtures shared by all tests: one Spark session, the sample tables and a generated edge-case league dataset."""

import os
from pathlib import Path

import pytest

from courtcast import settings
from courtcast.operators import skew
from courtcast.session import build_session, session_conf
from tests import worlds


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return worlds.write_tables(
        tmp_path_factory.mktemp("odd"), worlds.make_edge_case_dataset(seed=1)
    )


@pytest.fixture(scope="session")
def micro_dir(tmp_path_factory) -> str:
    return worlds.write_tables(
        tmp_path_factory.mktemp("micro"), worlds.make_tiny_dataset()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return worlds.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force the large-table code paths: disable automatic broadcast joins and treat nearly every key as a hot key."""
    monkeypatch.setattr(skew, "PIECES_PER_PARTITION", skew.MAX_SPLITS)
    with session_conf(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", settings.HOT_KEY_ROWS: "4"},
    ):
        yield
