"""Shared fixtures for the Spark session, test datasets and query results."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import Row, SparkSession

from basketlens.queries.listing import QUERIES
from basketlens.session import session_builder
from tests import shop


class Result(NamedTuple):
    columns: list[str]
    rows: list[Row]


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # Disable the C2 JIT compiler: on tables this small it costs more time than it saves.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with daylight saving to expose unintended conversions of wall-clock timestamps.
        .config("spark.sql.session.timeZone", "Europe/Amsterdam")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


class _DatasetPaths(dict):
    def __missing__(self, name: str) -> str:
        return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def table_sets(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Map names to directories for a small edge-case dataset, an empty one, and those in ``TEST_DATA_DIR``."""
    return _DatasetPaths(
        awkward=shop.write_tables(
            tmp_path_factory.mktemp("awkward"), **shop.make_edge_case_tables()
        ),
        empty=shop.write_tables(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture(scope="module")
def running_queries(
    request: pytest.FixtureRequest, spark: SparkSession, table_sets: dict[str, str]
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the queries for a module's selected tests concurrently, since small queries are mostly idle."""

    def run_query(name: str, tables: str) -> Result:
        result_df = QUERIES[name](spark.newSession(), table_sets[tables])
        return Result(result_df.columns, result_df.collect())

    tests = (
        t
        for t in request.session.items
        if t.module is request.module and "result" in t.fixturenames
    )
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries: dict, name: str, tables: str) -> Result:
    """Return the result of query ``name`` on dataset ``tables``."""
    return running_queries[name, tables].result()
