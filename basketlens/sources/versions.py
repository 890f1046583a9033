"""Publish versioned output atomically, so an interrupted job never exposes a partial result.

A job writes to a new directory and then creates an empty commit marker under ``_published``. Readers
discover versions only through the markers. No rename is needed, so this is as safe on an object store as
on HDFS. Earlier versions are kept for active readers, and cleanup is left to the storage retention policy.
Only one job may write to a directory at a time. Every thousand versions, the markers roll over to
``_published1``, ``_published2`` and so on.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from basketlens.runtime import hadoop_path

_MARKERS_PER_FOLDER = 1000


class Version(NamedTuple):
    """A published version directory, named ``v<number>-<random>-<label>``."""

    number: int
    label: str
    path: str


class Versions:
    """Manages the published versions of one output."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _version(self, name: str) -> Version:
        number, _, label = name.split("-", 2)
        return Version(int(number[1:]), label, f"{self.root}/{name}")

    def _markers(self, page: int) -> str:
        return f"{self.root}/_published{page or ''}"

    @cached_property
    def published(self) -> list[Version]:
        """The latest thousand or more committed versions, oldest first. The listing is cached on first access."""
        marker_dirs = (
            hadoop_path(self.spark, self._markers(page)) for page in itertools.count()
        )
        latest_dirs = list(
            itertools.takewhile(
                lambda fs_path: fs_path[0].exists(fs_path[1]), marker_dirs
            )
        )[-2:]
        markers = (
            marker
            for fs, marker_dir in latest_dirs
            for marker in fs.listStatus(marker_dir)
        )
        return sorted(self._version(marker.getPath().getName()) for marker in markers)

    def current(self) -> str:
        """Return the path of the latest committed version."""
        if not self.published:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return self.published[-1].path

    @contextmanager
    def publish(self, label: str = "run") -> Iterator[str]:
        """Yield a new directory and commit it as the current version if the block succeeds."""
        number = self.published[-1].number + 1 if self.published else 1
        name = f"v{number:06d}-{uuid.uuid4().hex[:8]}-{label}"
        version = self._version(name)
        fs, version_dir = hadoop_path(self.spark, version.path)
        fs.mkdirs(version_dir)
        try:
            yield version.path
        except BaseException:
            # Delete only the uncommitted directory created above, which no reader has seen.
            fs.delete(version_dir, True)
            raise
        _, marker = hadoop_path(
            self.spark, f"{self._markers(number // _MARKERS_PER_FOLDER)}/{name}"
        )
        fs.create(marker, False).close()
        self.published[:] = [*self.published[-_MARKERS_PER_FOLDER:], version]

    def ensure(self, label: str, write: Callable[[str], object]) -> str:
        """Return the current version's path, first publishing a new one via ``write`` unless it has ``label``."""
        if not self.published or self.published[-1].label != label:
            with self.publish(label) as version_dir:
                write(version_dir)
        return self.current()


def publish_table(df: DataFrame, root: str, **options: str) -> DataFrame:
    """Atomically replace the table at ``root`` and return a DataFrame that reads the new version."""
    with Versions(df.sparkSession, root).publish() as version_dir:
        df.write.options(**options).parquet(f"{version_dir}/table")
    return df.sparkSession.read.schema(df.schema).parquet(f"{version_dir}/table")


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Read the current version of a table written by ``publish_table``."""
    return spark.read.parquet(f"{Versions(spark, root).current()}/table")
