"""Materialize intermediate results for jobs whose shuffle partitions are sized for the full corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketlens.runtime import materialize, session_option

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_FILES_PER_CORE = 4


def materialize_stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` and have Spark clean up its shuffle files.

    They are no longer needed once the table is written, so executor disks hold one step's shuffle data at a time.
    """
    with session_option(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df, label, compression="zstd")


def reduce_partitions(df: DataFrame) -> DataFrame:
    """Repartition a narrow or small DataFrame to one partition per core if shuffle partitions far outnumber cores.

    Shuffle partitions are sized for full document text. Writing little data with that many partitions produces
    small files, which cost more to create, list and open than an extra shuffle does.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(n_cores) if n_partitions > _MAX_FILES_PER_CORE * n_cores else df
    )


def materialize_narrow_stage(df: DataFrame, label: str) -> DataFrame:
    """Apply ``reduce_partitions`` and ``materialize_stage`` to shuffled narrow rows, such as ids and counts."""
    return materialize_stage(reduce_partitions(df), label)
