"""Shared fixtures for the Spark session, input directories and configuration."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tastemill import session
from tastemill.sources.tables import read_table
from tests.datasets import make_edge_case_tables, write_tables
from tests.settings import LARGE_SCALE_CONF, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    spark = session.build_session("tastemill-tests", "local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture(scope="session")
def tables_dir() -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return data_dir


@pytest.fixture(scope="session")
def small_dir(tables_dir) -> str:
    return f"{tables_dir}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(tables_dir) -> str:
    return f"{tables_dir}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    with configured(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def ratings_of(spark, tmp_path_factory) -> Callable[[list[tuple]], DataFrame]:
    """Return a factory that builds a ratings DataFrame from ``(user_id, item_id, rating[, rated_at])`` tuples."""

    def make_ratings(rows: list[tuple]) -> DataFrame:
        return read_table(
            spark,
            write_tables(tmp_path_factory.mktemp("rows"), ratings=rows),
            "ratings",
        )

    return make_ratings
