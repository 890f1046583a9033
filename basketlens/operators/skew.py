"""A salted join that mitigates data skew by distributing hot keys across tasks."""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    when,
)

from basketlens.functions.draws import explode_shard_ids, assign_shard
from basketlens.runtime import compute_num_parts

_MIN_ROWS_PER_SALT = 500
_MAX_HOT_KEYS = 100_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup_df``, salting skewed join keys.

    ``lookup_df`` has one row per key, and its ``count_col`` holds that key's row count in ``df``.

    Rows with a hot key are distributed by ``salt_by`` over as many salts as needed, and the lookup row
    is replicated for each salt. A hot key must account for more than 1/100,000 of all rows, which bounds
    the size of the hot key broadcast. Rows with a null key never match and are spread across all tasks.

    ``how`` must be an inner join or any kind of left join. The counts never affect the result.
    """
    total_rows, max_count = lookup_df.agg(F.sum(count_col), F.max(count_col)).first()
    rows_per_salt = max(
        _MIN_ROWS_PER_SALT, compute_num_parts(total_rows or 0, _MAX_HOT_KEYS)
    )
    n_salts = greatest(ceil(col(count_col) / rows_per_salt), lit(1))
    has_null_key = functools.reduce(operator.or_, map(isnull, keys))
    salt_range = when(has_null_key, _MAX_HOT_KEYS).otherwise(1)
    if (max_count or 0) > rows_per_salt:
        hot_keys = lookup_df.filter(col(count_col) > rows_per_salt).select(
            *keys, n_salts.alias("_salts")
        )
        df = df.join(broadcast(hot_keys), list(keys), "left")
        salt_range = coalesce("_salts", salt_range)
    salted = df.withColumn("_salt", assign_shard(salt_range, salt_by)).drop("_salts")
    return salted.join(
        lookup_df.withColumn("_salt", explode_shard_ids(n_salts)), [*keys, "_salt"], how
    ).drop("_salt")
