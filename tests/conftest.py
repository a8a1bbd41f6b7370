"""Shared fixtures: the Spark session and the test tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests.made_up import write_empty_chain, write_edge_case_chain
from tillbook.plans.store import ChainStore
from tillbook.session import build_session
from tillbook.sources.tables import ChainTables

pytest.register_assert_rewrite("tests.comparing")


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Create the Spark session in a time zone with daylight saving time, which must not affect any result."""
    session = build_session(
        "tillbook-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-Duser.timezone=America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so that joins use the same plans as at cluster scale."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_chain(tmp_path_factory.mktemp("odd-chain"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_chain(tmp_path_factory.mktemp("empty-chain"))


@pytest.fixture(scope="session")
def chain(spark: SparkSession, odd_dir: str) -> ChainTables:
    return ChainTables(spark, odd_dir)


@pytest.fixture
def store(spark: SparkSession, chain: ChainTables, tmp_path) -> ChainStore:
    return ChainStore(spark, str(tmp_path / "store")).seed(
        ledger=chain.ledger, shops=chain.shops, tiers=chain.tiers
    )
