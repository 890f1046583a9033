"""Unions and joins by column name."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return functools.reduce(DataFrame.unionByName, dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply ``union_all``, adding a leading column that identifies each row's source DataFrame."""
    return union_all(
        *(df.select(lit(name).alias(label_col), "*") for name, df in dfs.items())
    )


def join_null_safe(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so null keys match as they do in ``groupBy``."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = expr(
        " and ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(other.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
