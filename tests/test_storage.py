"""Tests for scratch storage, atomic publishing and versioned table stores."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest

from basketlens.runtime import (
    run_in_parallel,
    materialize,
    scoped_broadcast,
    scratch_scope,
    shared_folder,
    shared_property,
)
from basketlens.sources.versions import Versions, publish_table, read_published
from tests.helpers import Stopped, limits, stopping

SCHEMA = "name string, n int"


def mock_cluster_session(checkpoint_dir):
    session = mock.Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def first_input_file(df):
    return Path(df.inputFiles()[0].removeprefix("file://"))


def test_cluster_requires_checkpoint_dir():
    assert (
        shared_folder(mock_cluster_session("hdfs://cluster/scratch/"))
        == "hdfs://cluster/scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session(None))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_file = first_input_file(materialize(spark.range(3), "outside"))
    with scratch_scope(spark):
        (inner_file,) = run_in_parallel(
            spark, lambda: first_input_file(materialize(spark.range(3), "inside"))
        )
        assert inner_file.exists()
    assert outer_file.exists() and not inner_file.exists()


def test_scratch_scope_destroys_only_its_own_broadcasts(spark):
    with mock.patch.object(
        spark.sparkContext, "broadcast", side_effect=lambda _: mock.Mock()
    ):
        outer_broadcast = scoped_broadcast(spark, "outside")
        with scratch_scope(spark):
            (inner_broadcast,) = run_in_parallel(
                spark, lambda: scoped_broadcast(spark, "inside")
            )
            assert not inner_broadcast.destroy.called
    assert inner_broadcast.destroy.called and not outer_broadcast.destroy.called


def test_concurrent_jobs_share_one_materialized_table(spark):
    class Inputs:
        @shared_property
        def table(self):
            return materialize(spark.range(3), "shared")

    inputs = Inputs()
    assert (
        len(set(run_in_parallel(spark, *[lambda: first_input_file(inputs.table)] * 4)))
        == 1
    )


def test_shared_property_is_recomputed_after_failure():
    compute = mock.Mock(side_effect=[Stopped, 7], __name__="number")
    owner = type("Owner", (), {"number": shared_property(compute)})()
    with pytest.raises(Stopped):
        assert owner.number
    assert (owner.number, owner.number, compute.call_count) == (7, 7, 2)


def test_publish_table_is_atomic(spark, tmp_path):
    root = f"{tmp_path}/table"
    with pytest.raises(FileNotFoundError):
        read_published(spark, root)
    first_version_df = publish_table(spark.range(3), root)

    with stopping("table"), pytest.raises(Stopped):
        publish_table(spark.range(9), root)
    assert len(list(Path(root).glob("v*"))) == 1
    # Simulate a killed process, which leaves data files without a commit marker.
    spark.range(9).write.parquet(f"{root}/v000002-0badcafe-run/table")
    assert read_published(spark, root).count() == 3

    publish_table(spark.range(2), root)
    assert (read_published(spark, root).count(), first_version_df.count()) == (2, 3)


def test_version_is_reused_only_when_latest_label_matches(spark, tmp_path):
    written_paths = []
    for label in ("a", "a", "b", "a"):
        assert (
            Versions(spark, str(tmp_path)).ensure(label, written_paths.append)
            == written_paths[-1]
        )
    assert len(written_paths) == 3


def test_only_recent_commit_markers_are_listed(spark, tmp_path):
    with mock.patch("basketlens.sources.versions._MARKERS_PER_FOLDER", 3):
        for run_number in range(1, 11):
            with Versions(spark, str(tmp_path)).publish(f"run{run_number}"):
                pass
        assert [
            version.number for version in Versions(spark, str(tmp_path)).published
        ] == [6, 7, 8, 9, 10]
