"""Tests for CSV score matrix and triple I/O. The corrupt files used here are synthetic."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from basketlens.operators import scorers
from basketlens.operators.grid import Grid
from basketlens.operators.matrix import RatingMatrix
from basketlens.operators.ordering import build_id_axis
from basketlens.runtime import checkpoint, session_option, create_small_table
from basketlens.sources.score_files import (
    MatrixError,
    StoredMatrix,
    read_score_triples,
    write_score_matrix,
    write_score_triples,
)
from tests.helpers import assert_rows, limits

CUSTOMERS = [-5, *range(2, 40), 2**40]
PRODUCTS = sorted(
    [
        "",
        " padded ",
        "007",
        "NULL",
        'say "hi", twice',
        "two\r\nlines\n",
        "back\\",
        "é",
        "#1",
    ]
)
VALUES = (
    np.random.default_rng(0).normal(size=(40, 9))
    * np.geomspace(1e-20, 1e3, 9)
    * (np.arange(9) != 4)
)


@pytest.fixture(scope="module")
def scores(spark):
    rows = [
        (CUSTOMERS[i], PRODUCTS[j], VALUES[i, j]) for i, j in np.ndindex(VALUES.shape)
    ]
    return create_small_table(
        spark, rows, "customer_id long, product_id string, score double"
    )


@pytest.fixture(scope="module")
def axes(scores):
    return build_id_axis(scores, "customer_id"), build_id_axis(scores, "product_id")


def read_part_lines(directory: Path) -> list[str]:
    return "".join(
        part.read_text() for part in sorted(directory.glob("part-*"))
    ).splitlines()


@pytest.mark.parametrize(
    "tight", [{}, {"broadcast_bytes": 1}, {"band_width": 4, "group_rows": 9}]
)
def test_matrix_round_trip_is_exact(spark, scores, axes, tmp_path, tight):
    customers, products = axes
    with limits(spark, **tight):
        sparse_matrix = RatingMatrix(
            scores.filter("score != 0").withColumnRenamed("score", "rating"), products
        )
        write_score_matrix(
            Grid.of_ratings(sparse_matrix), scorers.stored, customers, str(tmp_path)
        )

    assert (
        np.loadtxt(read_part_lines(tmp_path / "matrix"), delimiter=",") == VALUES
    ).all()
    with session_option(spark, "spark.sql.files.maxPartitionBytes", "700"):
        stored_matrix = StoredMatrix(spark, str(tmp_path))
        assert_rows(stored_matrix.scores_of(scores.drop("score")), scores, tolerance=0)
        expected_cells = [
            (PRODUCTS[j], j, CUSTOMERS[i], VALUES[i, j])
            for j, i in np.ndindex(VALUES.T.shape)
        ]
        assert stored_matrix.cells_by_product().collect() == expected_cells


@pytest.fixture(scope="module")
def compressed(spark, scores, axes, tmp_path_factory):
    output_dir, (customers, products) = tmp_path_factory.mktemp("compressed"), axes
    with limits(spark, plain_cells=100), mock.patch(
        "basketlens.sources.score_files._COMPRESSED_FILE_CELLS", 63
    ):
        sparse_matrix = RatingMatrix(
            scores.filter("score != 0").withColumnRenamed("score", "rating"), products
        )
        write_score_matrix(
            Grid.of_ratings(sparse_matrix), scorers.stored, customers, str(output_dir)
        )
    return output_dir


def test_large_matrix_compression_is_lossless(spark, compressed):
    parts = sorted(compressed.glob("matrix/part-*"))
    text = b"".join(
        pa.input_stream(part, compression="zstd").read() for part in parts
    ).decode()
    assert (np.loadtxt(text.splitlines(), delimiter=",") == VALUES).all()
    assert len(parts) >= 6 and sum(part.stat().st_size for part in parts) < 0.6 * len(
        text
    )
    with session_option(spark, "spark.sql.files.maxPartitionBytes", "200"):
        summary_df = (
            StoredMatrix(spark, str(compressed)).with_checked_shape().line_summaries()
        )
        assert_rows(
            summary_df.select("customer_id", "score_sum"),
            zip(CUSTOMERS, VALUES.sum(axis=1)),
            tolerance=0,
        )


@pytest.mark.parametrize(
    ("tight", "n_shuffles"), [({}, 1), ({"broadcast_bytes": 1}, 2)]
)
def test_large_matrix_transpose_uses_expected_shuffle_count(
    spark, compressed, capsys, tight, n_shuffles
):
    with limits(spark, **tight):
        cells_df = StoredMatrix(spark, str(compressed)).cells_by_product()
    cells_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("- Exchange ") == n_shuffles and "ExistingRDD" not in plan
    assert cells_df.collect() == [
        (PRODUCTS[j], j, CUSTOMERS[i], VALUES[i, j])
        for j, i in np.ndindex(VALUES.T.shape)
    ]


def write_matrix_fixture(
    output_dir: Path, parts: dict[int, str], customers_csv: str = "0,7\n1,8"
) -> str:
    files = {
        f"matrix/part-{part_number:05}.csv": text for part_number, text in parts.items()
    }
    files["customers/ids.csv"] = f"position,customer_id\n{customers_csv}"
    files["products/ids.csv"] = "position,product_id\n0,A\n1,B"
    for relative_path, text in files.items():
        (output_dir / relative_path).parent.mkdir(exist_ok=True)
        (output_dir / relative_path).write_text(f"{text}\n")
    return str(output_dir)


def test_part_files_sort_numerically_and_ties_resolve_to_first_column(spark, tmp_path):
    matrix_dir = write_matrix_fixture(
        tmp_path, {99_999: "1.0000001,1.0000002", 100_000: "-2,-1e0"}
    )
    expected = [(7, 0, 2, 2.0000003, "A", 1.0000001), (8, 1, 2, -3, "B", -1)]
    assert_rows(StoredMatrix(spark, matrix_dir).line_summaries(), expected)


@pytest.mark.parametrize(
    ("text", "customers", "complaint"),
    [
        ("1,2", "0,7\n1,8", "1 lines for 2 customers"),
        ("1,2\n3,4\n5,6", "0,7\n1,8", "3 lines for 2 customers"),
        ("1,2\n3,4,5", "0,7\n1,8", "line 1 .* 3 values for 2 products"),
        ("1,two\n3,4", "0,7\n1,8", "line 0 .* not a number"),
        ("1,2\n3,", "0,7\n1,8", "not a number"),
        ("1,2\nNaN,4", "0,7\n1,8", "not a number"),
        ("1,2\n3,4", "0,7\n2,8", "does not number"),
        ("1,2\n3,4", "0,7\n1,7", "does not number"),
    ],
)
def test_corrupt_matrix_raises_matrix_error(
    spark, tmp_path, text, customers, complaint
):
    with pytest.raises(MatrixError, match=complaint):
        StoredMatrix(
            spark, write_matrix_fixture(tmp_path, {0: text}, customers)
        ).lines()


@pytest.mark.parametrize(
    ("text", "complaint"),
    [("1,2", "1 lines for 2 customers"), ("1\n2,3,4", "2 lines .* not have 2 values")],
)
def test_shape_mismatch_is_detected_without_parsing(spark, tmp_path, text, complaint):
    with pytest.raises(MatrixError, match=complaint):
        StoredMatrix(
            spark, write_matrix_fixture(tmp_path, {0: text})
        ).with_checked_shape()


def test_triples_include_header_and_use_global_axis_positions(
    spark, scores, axes, tmp_path
):
    write_score_triples(scores.filter("customer_id = 3"), *axes, str(tmp_path))
    assert read_part_lines(tmp_path / "triples")[0] == "x,y,value"
    assert_rows(
        read_score_triples(spark, str(tmp_path)),
        [(2, *cell) for cell in enumerate(VALUES[2])],
        0,
    )
    assert read_part_lines(tmp_path / "customers")[:3] == [
        "position,customer_id",
        "0,-5",
        "1,2",
    ]
