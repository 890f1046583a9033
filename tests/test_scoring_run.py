"""End-to-end tests for the main job: interruption, resumption, reconfiguration and CLI usage."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pytest

from basketlens.cli import main
from basketlens.sources.tables import read_table
from basketlens.sources.versions import Versions, read_published
from tests.helpers import frame
from tests.shop import as_body, make_line


def published(output_dir: Path) -> dict[str, int]:
    version_counts = {
        stage.name: len(list(stage.glob("_published/v*")))
        for stage in output_dir.iterdir()
    }
    return {stage: count for stage, count in version_counts.items() if count}


def load_matrix(spark, output_dir: Path, name: str) -> np.ndarray:
    parts = sorted(
        Path(Versions(spark, f"{output_dir}/{name}").current()).glob("matrix/part-*")
    )
    return np.loadtxt(
        "".join(part.read_text() for part in parts).splitlines(), delimiter=",", ndmin=2
    )


def test_cli_runs_score_grade_and_transpose(spark, table_sets, tmp_path, capsys):
    lines = [
        make_line(5, "P1", description="OAK MUG"),
        make_line(6, "P2", description="THE OAK"),
    ]
    lines += [
        make_line(6, "P3", description="LAMP"),
        make_line(6, "P4", description="THE VASE"),
    ]
    (tmp_path / "events.txt").write_text(as_body(lines))
    output_dir = tmp_path / "out"

    main(
        [
            "score",
            "--exports",
            f"{tmp_path}/events.txt",
            "--output",
            str(output_dir),
            "--factors",
            "1",
        ]
    )
    main(["grade", "--data", table_sets["awkward"], "--output", str(output_dir)])
    main(["transpose", "--output", str(output_dir)])

    assert read_published(spark, f"{output_dir}/scores_by_product").count() == 8
    assert (load_matrix(spark, output_dir, "hybrid_filter")[0] > 0).tolist() == [
        True,
        True,
        False,
        False,
    ]
    stdout = capsys.readouterr().out
    assert "n_switched" in stdout and "auroc" in stdout


def test_cli_runs_query_and_stream(spark, table_sets, tmp_path):
    path_args = ["--data", table_sets["sf0.001"], "--output", str(tmp_path)]
    main(["query", "largest_lines", *path_args])
    main(["stream", "ratings_upsert", *path_args])
    assert read_published(spark, f"{tmp_path}/largest_lines").count() == 20
    assert published(tmp_path) == {"largest_lines": 1, "tables": 1}


@pytest.mark.parametrize(
    ("command", "outputs"),
    [
        (["triples"], ["score_triples"]),
        (["train", "segments"], ["segments", "segments_predictions"]),
        (["train", "logistic"], ["logistic_model", "logistic_predictions"]),
    ],
)
def test_cli_publishes_models_and_exports(
    spark, table_sets, tmp_path, command, outputs
):
    main([*command, "--data", table_sets["awkward"], "--output", str(tmp_path)])
    assert published(tmp_path) == dict.fromkeys(outputs, 1)
