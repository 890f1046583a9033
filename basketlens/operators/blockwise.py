"""Arrow-based block operations: cogrouping, replication and tree aggregation of partial results."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from basketlens.functions.draws import explode_shard_ids
from basketlens.runtime import compute_num_parts
from basketlens.settings import Limits

_SLICE_CELLS = 262_144
_PASSES_PER_LIMIT = 20


def apply_cogrouped(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    n_tasks: int,
    func: Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``keys`` and apply ``func`` to each group present on both sides.

    Callers must choose keys that bound the group size. They also set the task count, because it
    depends on each group's compute cost rather than its size in bytes.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_group(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        batches = (
            func(left_rows, right_rows) if len(left_rows) and len(right_rows) else []
        )
        return pa.Table.from_batches(batches, arrow_schema)

    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    left_groups, right_groups = (
        side.toDF(*side.columns).repartition(n_tasks, *keys).groupBy(*keys)
        for side in (left, right)
    )
    return left_groups.cogroup(right_groups).applyInArrow(process_group, schema)


def replicate_across_shards(df: DataFrame, n_shards: int) -> DataFrame:
    """Replicate each row once per ``shard``, repartitioning first to balance the work across tasks."""
    if n_shards > 1:
        df = df.repartition(
            min(n_shards, df.sparkSession.sparkContext.defaultParallelism)
        )
    return df.withColumn("shard", explode_shard_ids(n_shards))


def merge_in_stages(
    partials: DataFrame,
    keys: Sequence[str],
    merge: Callable[[pa.Table], pa.Table],
    n_parts: int,
    until: int | None = None,
) -> DataFrame:
    """Tree-aggregate each key's ``n_parts`` partial results until at most ``until`` remain.

    Rows must have a ``part`` index, and ``merge`` must preserve the schema. By default, merging stops
    once a key's remaining results fit within a single task's fan-in limit.
    """
    fan_in = Limits.of(partials.sparkSession).fan_in
    while n_parts > (until or fan_in):
        n_parts = compute_num_parts(n_parts, fan_in)
        groups = partials.withColumn("part", col("part") % n_parts).groupBy(
            *keys, "part"
        )
        partials = groups.applyInArrow(merge, partials.schema)
    return partials


def _decode_cells(cells: pa.Scalar) -> np.ndarray:
    return np.frombuffer(cells.as_buffer())


def _sum_slices(group: pa.Table) -> pa.Table:
    total = sum(_decode_cells(cells) for cells in group["cells"])
    return (
        group.slice(0, 1)
        .drop_columns("cells")
        .append_column("cells", [[total.tobytes()]])
    )


def sum_over_batches(
    df: DataFrame,
    parameters: np.ndarray,
    batch_func: Callable[[pa.RecordBatch, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum ``batch_func(batch, parameters)`` over all batches of ``df``, as one pass of an iterative fit.

    ``parameters`` is broadcast, so callers must bound its size; each result must have the same shape. A fit runs
    many passes, so partial sums are merged on the executors down to a small fraction of the broadcast limit.
    """
    spark = df.sparkSession
    broadcast_params = spark.sparkContext.broadcast(parameters)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(broadcast_params.value.size)
        for batch in batches:
            total += batch_func(batch, broadcast_params.value).ravel()
        partition_id = TaskContext.get().partitionId()
        for start in range(0, total.size if total.any() else 0, _SLICE_CELLS):
            cells = total[start : start + _SLICE_CELLS].tobytes()
            yield pa.record_batch(
                {"start": [start], "part": [partition_id], "cells": [cells]}
            )

    partials = df.mapInArrow(sum_partition, "start long, part long, cells binary")
    max_partials = max(
        1, Limits.of(spark).broadcast_bytes // (_PASSES_PER_LIMIT * parameters.nbytes)
    )
    merged = merge_in_stages(
        partials, ["start"], _sum_slices, df.rdd.getNumPartitions(), max_partials
    )
    try:
        slices = merged.toArrow()
    finally:
        broadcast_params.destroy()
    result = np.zeros(parameters.size)
    for start, cells in zip(slices["start"].to_pylist(), slices["cells"]):
        result[start : start + _SLICE_CELLS] += _decode_cells(cells)
    return result.reshape(parameters.shape)
