"""Compute ranks, row indices and running totals without moving a whole table or group to one partition."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from basketlens.operators.sets import join_null_safe
from basketlens.runtime import materialize, create_small_table

Order = Sequence[str | Column]

# monotonically_increasing_id stores the row number in this many low bits and the partition id above them.
_ROW_BITS = 33


@dataclass(frozen=True)
class Axis:
    """A DataFrame of ``size`` rows indexed by a contiguous, zero-based ``position`` column."""

    frame: DataFrame
    size: int

    def positions(self, key: str, alias: str = "position") -> DataFrame:
        """Return the mapping from ``key`` to position, with the position column named ``alias``."""
        return self.frame.select(key, col("position").alias(alias))


def build_axis(df: DataFrame, order_by: Order) -> Axis:
    """Assign zero-based positions to rows sorted by ``order_by``, which must have no ties.

    Rows are range-partitioned and numbered within each partition, then offset by cumulative partition sizes.
    """
    numbered = materialize(
        df.orderBy(*order_by).withColumn("position", monotonically_increasing_id()),
        "numbered",
    )
    partition_id = shiftright("position", _ROW_BITS).cast("int")
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    partition_ids = sorted(sizes)
    offsets = zip(
        partition_ids,
        itertools.accumulate((sizes[index] for index in partition_ids), initial=0),
    )
    position = col("position").bitwiseAND(2**_ROW_BITS - 1)
    if len(partition_ids) > 1:
        # Safe to broadcast: one row per shuffle partition, and the session has a fixed number of those.
        starts = broadcast(
            create_small_table(df.sparkSession, offsets, "_part int, _start long")
        )
        numbered = numbered.withColumn("_part", partition_id).join(starts, "_part")
        position = col("_start") + position
    return Axis(
        numbered.withColumn("position", position).drop("_part", "_start"),
        sum(sizes.values()),
    )


def build_id_axis(df: DataFrame, key: str) -> Axis:
    """Index the distinct non-null values of ``key`` in ascending order."""
    return build_axis(df.select(key).filter(col(key).isNotNull()).distinct(), [key])


def rank_by_measure(
    df: DataFrame, measure: str, keys: Sequence[str], ascending: bool = False
) -> DataFrame:
    """Add a global, one-based ``rank`` ordered by ``measure``, with ``keys`` breaking ties."""
    ranked = build_axis(df, [asc(measure) if ascending else desc(measure), *keys]).frame
    return ranked.select(*df.columns, (col("position") + 1).alias("rank"))


def top_n_rows(df: DataFrame, order_by: Order, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``; each task keeps only its local top ``n``."""
    return df.orderBy(*order_by).limit(n)


def top_per_group(df: DataFrame, keys: Order, order_by: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based ``rank``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``n`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def rank_in_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add each row's one-based ``rank`` within its group, and the group's ``size``.

    Uses a range-partitioned sort instead of a window, so large groups are distributed across tasks.
    """
    numbered = build_axis(df, [*keys, *order_by]).frame
    group_stats = numbered.groupBy(*keys).agg(
        F.min("position").alias("first"), count("*").alias("size")
    )
    rank = col("position") - col("first") + 1
    joined = join_null_safe(numbered, materialize(group_stats, "groups"), keys)
    return joined.select(*df.columns, rank.alias("rank"), "size")


def add_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Order, weight: Column
) -> DataFrame:
    """Add ``before``, the exclusive running sum of ``weight`` within each group, and the group's ``total``.

    ``order_by`` must have no ties. Range partitioning splits large groups across partitions, so each
    window covers only a single partition's rows or the per-partition subtotals.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumns(
        {"_whole": lit(0), "_slice": spark_partition_id(), "_weight": weight}
    )
    partitioned_df = materialize(partitioned_df, "slices")
    group_keys = [*keys] or ["_whole"]
    slice_keys = [*group_keys, "_slice"]

    def sum_preceding(window_keys: Sequence[str], window_order: Order) -> Column:
        window = Window.partitionBy(*window_keys).orderBy(*window_order)
        running_total = F.sum("_weight").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return running_total - col("_weight")

    subtotals = partitioned_df.groupBy(*slice_keys).agg(
        F.sum("_weight").alias("_weight")
    )
    offsets = subtotals.select(
        *slice_keys,
        sum_preceding(group_keys, ["_slice"]).alias("_offset"),
        F.sum("_weight").over(Window.partitionBy(*group_keys)).alias("total"),
    )
    prefix_sum = col("_offset") + sum_preceding(slice_keys, order_by)
    return join_null_safe(partitioned_df, offsets, slice_keys).select(
        *df.columns, prefix_sum.alias("before"), "total"
    )
