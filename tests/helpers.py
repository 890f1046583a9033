"""Test helpers for comparing results and building input data."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from basketlens.runtime import session_option, create_small_table
from basketlens.sources.tables import SCHEMAS
from basketlens.sources.versions import Versions
from tests import shop

Rows = DataFrame | pa.Table | Iterable

DATASETS = ["awkward", "sf0.01", "empty"]

# Limits low enough for the edge-case dataset to exercise every code path for large catalogs and skewed groups.
TIGHT_LIMITS = {
    "band_width": 32,
    "block_width": 24,
    "group_rows": 16,
    "group_cells": 120,
    "fan_in": 2,
}


def frame(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the named input table."""
    return create_small_table(
        spark,
        (tuple(map(row.get, shop.SCHEMAS[table_name])) for row in rows),
        SCHEMAS[table_name],
    )


def purchases(spark: SparkSession, lines: list[dict]) -> DataFrame:
    """Create a ``purchases`` DataFrame from purchase lines."""
    return frame(spark, "purchases", shop.as_purchases(lines))


@contextmanager
def limits(spark: SparkSession, **values: int) -> Iterator[None]:
    """Temporarily override ``spark.basketlens.*`` size limits."""
    with ExitStack() as stack:
        for name, value in values.items():
            stack.enter_context(
                session_option(spark, f"spark.basketlens.{name}", str(value))
            )
        yield


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in shop.SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def collect_rows(result: Rows) -> list[tuple]:
    """Collect a DataFrame, Arrow table or iterable of rows into a list of tuples."""
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [
        tuple(row)
        for row in (result.collect() if isinstance(result, DataFrame) else result)
    ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(
            _values_match(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def _sort_rows(rows: list[tuple], approx_columns: set[int]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            str(value) for index, value in enumerate(row) if index not in approx_columns
        ]
        approx_values = (row[index] for index in sorted(approx_columns))
        return exact_values, [
            f"{value + 0.0:.5f}"
            for value in approx_values
            if isinstance(value, (int, float))
        ]

    return sorted(rows, key=sort_key)


def assert_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that both results contain the same rows in any order, comparing floats within ``tolerance``."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    approx_columns = {
        i
        for row in actual
        for i, value in enumerate(row)
        if isinstance(value, (float, list))
    }
    pairs = zip(
        _sort_rows(actual, approx_columns), _sort_rows(expected, approx_columns)
    )
    mismatches = [pair for pair in pairs if not _values_match(*pair, tolerance)]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ; (actual, expected): {mismatches[:3]}"


def assert_ranked_lists(rows: list[Row], expected_lengths: Mapping[int, int]) -> None:
    """Assert that ``(key, rank, item, score)`` rows form expected-length lists of unique items, top score first."""
    rows_by_key = defaultdict(list)
    for row in sorted(rows):
        rows_by_key[row[0]].append(row)
    assert {key: len(group) for key, group in rows_by_key.items()} == {
        k: n for k, n in expected_lengths.items() if n
    }
    for group in rows_by_key.values():
        _, ranks, items, scores, *_ = zip(*group)
        assert ranks == tuple(range(1, len(group) + 1))
        assert len(set(items)) == len(items)
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping(output_name: str, after_publishing: bool = False) -> Iterator[None]:
    """Simulate a job failure once the named output is written, just before or just after it is published."""
    original_publish = Versions.publish

    @contextmanager
    def failing_publish(store: Versions, label: str = "run") -> Iterator[str]:
        is_target = store.root.endswith(f"/{output_name}")
        with original_publish(store, label) as output_dir:
            yield output_dir
            if is_target and not after_publishing:
                raise Stopped
        if is_target:
            raise Stopped

    with mock.patch.object(Versions, "publish", failing_publish):
        yield
