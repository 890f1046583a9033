"""Check every query that can be expressed in SQL against its DuckDB result."""

from __future__ import annotations

import pytest

from basketlens.queries import (
    collaborative_sql,
    content_sql,
    exports_sql,
    preparation_sql,
    profiling_sql,
    streams_sql,
)
from basketlens.queries.listing import QUERIES
from tests.helpers import DATASETS, TIGHT_LIMITS, assert_rows, limits, run_sql

STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        collaborative_sql,
        content_sql,
        exports_sql,
        preparation_sql,
        profiling_sql,
        streams_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("tables", DATASETS)
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(result, table_sets, name, tables):
    expected = run_sql(STATEMENTS[name], table_sets[tables])
    assert result.columns == expected.column_names
    assert_rows(result.rows, expected)


@pytest.mark.parametrize(
    "name",
    [
        "bought_together",
        "content_top_products",
        "history_similarity",
        "item_similarity",
        "matrix_shape",
        "new_product_audience",
        "pivot_ratings",
        "user_neighbour_scores",
    ],
)
def test_query_matches_reference_sql_when_catalog_and_groups_are_split(
    spark, table_sets, name
):
    data_dir = table_sets["awkward"]
    with limits(spark, **TIGHT_LIMITS):
        assert_rows(QUERIES[name](spark, data_dir), run_sql(STATEMENTS[name], data_dir))
