"""Tests for column expressions and array helpers."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql.functions import col, struct

from basketlens.functions.arrays import SparseRows, top_n_per_row
from basketlens.functions.purchases import finite_or_null, purchase_strength
from basketlens.functions.scores import quantize_score, quantize_score_array
from basketlens.functions.text import ngrams, tokenize
from basketlens.functions.times import parse_event_time, truncate_to_hour, time_slots
from basketlens.runtime import create_small_table
from tests.shop import DST_GAP_TIME

mostly_zeros = st.sampled_from([0, 0, 0, 1, -2, 0.5])
matrices = arrays(float, array_shapes(min_dims=2, max_dims=2), elements=mostly_zeros)


def apply(spark, data_type, values, expression):
    """Evaluate ``expression`` on a column ``x`` containing ``values`` and collect the results."""
    return [
        row[0]
        for row in create_small_table(spark, zip(values), f"x {data_type}")
        .select(expression)
        .collect()
    ]


def to_sparse_rows(matrix):
    rows, columns = np.nonzero(matrix)
    return SparseRows(np.count_nonzero(matrix, axis=1), columns, matrix[rows, columns])


def test_tokens_are_runs_of_two_or_more_word_characters(spark):
    cases = {
        "T-LIGHT set_of_2, NO. 7": ["light", "set_of_2", "no"],
        "CRÈME cafés ПОДАРОК 手作り m² 🎁": [
            "crème",
            "cafe",
            "подарок",
            "手作り",
            "m²",
        ],
        "ΟΔΟΣ İZMIR": ["οδος", "zmir"],
        "": [],
        None: [],
    }
    assert apply(spark, "string", cases, tokenize(col("x"))) == list(cases.values())


def test_ngrams_of_short_lists(spark):
    token_lists = [[], ["a"], ["a", "b"], ["a", "b", "a"]]
    expected = [[], [], ["a b"], ["a b", "b a", "a b a"]]
    assert (
        apply(spark, "array<string>", token_lists, ngrams(col("x"), 2, 3)) == expected
    )


def test_parse_event_time_accepts_only_valid_timestamps_in_exact_format(spark):
    valid = ["2024-02-29T23:59:59", "0001-01-01T00:00:00", DST_GAP_TIME.isoformat()]
    invalid = [
        "2023-02-29T10:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01T10:00:60",
        "0000-01-01T10:00:00",
        "2024-01-01 10:00:00",
        "2024-1-01T10:00:00",
        "2024-01-01T10:00:00Z",
        "2024-01-01T10:00:00.5",
        "2024-01-01T10:00:00\n",
        "2024-01-01",
        None,
    ]
    parsed = apply(spark, "string", valid + invalid, parse_event_time(col("x")))
    assert parsed == [*map(datetime.fromisoformat, valid), *[None] * len(invalid)]


def test_wall_clock_times_ignore_daylight_saving(spark):
    time_fields = struct(truncate_to_hour("x"), *time_slots("x").values())
    assert apply(spark, "timestamp_ntz", [DST_GAP_TIME], time_fields) == [
        (datetime(2024, 3, 31, 2), 0, 7, 3)
    ]


def test_purchase_strength_is_null_when_log_is_undefined(spark):
    cases = {
        7.0: 3,
        0.0: 0,
        -0.5: -1,
        -1.0: None,
        -9.0: None,
        math.inf: None,
        math.nan: None,
        None: None,
    }
    assert apply(
        spark, "double", cases, purchase_strength(finite_or_null(col("x")))
    ) == list(cases.values())


def test_score_quantization_matches_between_spark_and_numpy(spark):
    scores = [0.1234564, 0.1234566, 1 / 128, -1 / 128, 1e-12, -1e-12, 1 + 2e-16]
    assert (
        apply(spark, "double", scores, quantize_score("x"))
        == quantize_score_array(np.array(scores)).tolist()
    )


@settings(deadline=None, database=None)
@given(matrices)
def test_sparse_matrix_multiplication_matches_dense(matrix):
    n_rows, n_cols = matrix.shape
    sparse = to_sparse_rows(matrix)
    row_indices = np.array([n_rows - 1, 0, 0])
    assert sparse.dot(matrix.T) == pytest.approx(matrix @ matrix.T)
    assert sparse.transpose(n_cols).dot(matrix) == pytest.approx(matrix.T @ matrix)
    assert sparse.take(row_indices).dot(np.eye(n_cols)) == pytest.approx(
        matrix[row_indices]
    )


def test_long_row_entry_pairs_are_generated_in_bounded_batches():
    sparse = to_sparse_rows(
        np.vstack([np.ones(2000), np.zeros(2000), np.arange(2000) < 3])
    )
    batch_sizes = []
    for left, right in sparse.meetings(sparse):
        assert (sparse.rows[left] == sparse.rows[right]).all()
        batch_sizes.append(len(left))
    assert sum(batch_sizes) == 2000**2 + 9 and max(batch_sizes) < 1_010_000


@settings(deadline=None, database=None)
@given(matrices, st.integers(1, 8))
def test_top_n_per_row_matches_stable_sort(matrix, n):
    scores = np.where(matrix == 0.5, -np.inf, matrix)
    expected = [
        (row, column, rank)
        for row, row_scores in enumerate(scores)
        for rank, column in enumerate(np.argsort(-row_scores, kind="stable")[:n], 1)
        if row_scores[column] > -np.inf
    ]
    assert list(zip(*top_n_per_row(scores.copy(), n))) == expected
