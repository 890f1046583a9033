"""Exact and approximate column statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_distinct,
    first,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from basketlens.functions.purchases import finite_or_null
from basketlens.operators.ordering import add_running_total
from basketlens.runtime import bounded_tasks, materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# 2^15 registers give a standard error of about 0.6%.
_SKETCH_BITS = 15
# Approximate quantiles have a rank error of at most 1 / 1000 of the group size.
_QUANTILE_ACCURACY = 1000


def distinct_counts(
    df: DataFrame, columns: Mapping[str, str], *extra_aggs: Column
) -> DataFrame:
    """Return one row with ``n_rows``, exact distinct counts aliased by their ``columns`` key, and ``extra_aggs``."""
    counts = (count_distinct(column).alias(name) for name, column in columns.items())
    return df.agg(F.count("*").alias("n_rows"), *counts, *extra_aggs)


def approx_distinct_counts(
    df: DataFrame, period: Column, columns: Mapping[str, str]
) -> DataFrame:
    """Compute ``n_lines`` and approximate distinct counts per ``period``, plus an overall 'all' row.

    The input is scanned once; 'all' is the union of the per-period HyperLogLog sketches.
    """

    def build_sketch(column: str) -> Column:
        # Hash first so that the empty string counts as a value.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_agg(hashed, _SKETCH_BITS)

    period_sketches = df.groupBy(period.alias("period")).agg(
        F.count("*").alias("n_lines"),
        *(build_sketch(column).alias(name) for name, column in columns.items()),
    )
    period_sketches = materialize(period_sketches, "sketches")
    overall = period_sketches.agg(
        lit("all").alias("period"),
        coalesce(F.sum("n_lines"), lit(0)).alias("n_lines"),
        *(hll_union_agg(name).alias(name) for name in columns),
    )
    estimates = {name: hll_sketch_estimate(name) for name in columns}
    return period_sketches.unionByName(overall).withColumns(estimates)


def _finite_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {name: finite_or_null(col(name).cast("double")) for name in columns}
    )


def finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``(column_name, number)`` rows, keeping only finite values."""
    return (
        _finite_doubles(df, columns)
        .unpivot([], [*columns], "column_name", "number")
        .dropna()
    )


def _exact_quantile(probability: float) -> Column:
    """Build an aggregate for the linearly interpolated quantile of distinct values with cumulative counts."""
    position = probability * (col("total") - 1)

    def get_value_at(index: Column) -> Column:
        return F.max(when(col("before") <= index, col("number")))

    low = get_value_at(floor(position))
    high = get_value_at(ceil(position))
    return low + (high - low) * F.max(position - floor(position))


def describe_values(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of ``number`` per group.

    Operates on value counts, so no task holds a group's values in memory. All stages, including those
    that compute ``values``, run in tasks of bounded size.
    """
    with bounded_tasks(values):
        counts = materialize(values.groupBy(*keys, "number").count(), "value-counts")
        return materialize(_describe_counts(counts, keys), "summary")


def _describe_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    count, number = col("count"), col("number")
    means = counts.groupBy(*keys).agg(
        (F.sum(number * count) / F.sum(count)).alias("mean")
    )
    cumulative_counts = add_running_total(counts, keys, ["number"], count).join(
        means, [*keys]
    )
    sum_of_squares = F.sum(count * (number - col("mean")) ** 2)
    return cumulative_counts.groupBy(*keys).agg(
        F.sum(count).alias("n"),
        first("mean").alias("mean"),
        sqrt(try_divide(sum_of_squares, F.sum(count) - 1)).alias("std"),
        F.min(number).alias("minimum"),
        *(
            _exact_quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ),
        F.max(number).alias("maximum"),
    )


def approx_quartiles(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute approximate quartiles and exact count, min and max for each key and ``measure`` with finite values."""

    def summarize_column(name: str) -> Column:
        return struct(
            lit(name).alias("measure"),
            F.count(name).alias("n"),
            F.min(name).alias("minimum"),
            percentile_approx(name, [*QUARTILES.values()], _QUANTILE_ACCURACY).alias(
                "quartiles"
            ),
            F.max(name).alias("maximum"),
        )

    by_key = _finite_doubles(df, columns).groupBy(key)
    summaries = by_key.agg(array(*map(summarize_column, columns)).alias("all")).select(
        key, inline("all")
    )
    quartiles = (
        col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    )
    return summaries.filter(col("n") > 0).select(
        key, "measure", "n", "minimum", *quartiles, "maximum"
    )
