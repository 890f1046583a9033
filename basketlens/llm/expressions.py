"""Helpers for building column expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    ifnull,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; Spark does no subexpression elimination in lambdas."""
    return transform(array(value), body)[0]


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division of non-negative numbers, rounding down."""
    return call_function("div", dividend.cast("long"), lit(divisor).cast("long"))


def merge_by_key(
    items: Column,
    key: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
) -> Column:
    """Sort an array of structs and reduce those with the same ``key`` from left to right using ``merge``.

    The key must come first in each struct. Spark sorts structs with TimSort, so a concatenation of
    sorted arrays is merged rather than sorted from scratch.
    """

    def merge_sorted(sorted_items: Column) -> Column:
        def reduce_group(start: Column, end: Column) -> Column:
            tail_indices = sequence(start + 1, end - 1)
            merged = aggregate(
                tail_indices,
                sorted_items[start],
                lambda acc, i: merge(acc, sorted_items[i]),
            )
            return when(end == start + 1, sorted_items[start]).otherwise(merged)

        def reduce_all_groups(starts: Column) -> Column:
            return transform(
                starts,
                lambda i, n: reduce_group(
                    i, ifnull(get(starts, n + 1), size(sorted_items))
                ),
            )

        indices = transform(sorted_items, lambda _, i: i)
        return bind(
            F.filter(
                indices,
                lambda i: ~key(sorted_items[i]).eqNullSafe(
                    key(get(sorted_items, i - 1))
                ),
            ),
            reduce_all_groups,
        )

    return bind(sort_array(items), merge_sorted)
