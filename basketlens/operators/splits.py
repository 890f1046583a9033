"""Deterministic train/test splits. Each adds a ``split`` column set to 'train' or 'test'."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    when,
    xxhash64,
)

from basketlens.functions.draws import uniform_draw
from basketlens.operators.ordering import rank_in_group
from basketlens.operators.ratings import drop_null_ids
from basketlens.settings import DEFAULT_SEED
from basketlens.sources.tables import PAIR

TEST_SIZE = 0.2

_SPLIT_NAMES = ("train", "test")


def _split_label(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")


def random_split(
    df: DataFrame,
    keys: Sequence[str],
    test_size: float = TEST_SIZE,
    seed: int = DEFAULT_SEED,
    fold: int = 0,
) -> DataFrame:
    """Assign each key to the test set with probability ``test_size``. Folds have disjoint test sets."""
    draw = uniform_draw(seed, *keys)
    return df.withColumn(
        "split",
        _split_label((draw >= fold * test_size) & (draw < (fold + 1) * test_size)),
    )


def stratified_split(
    ratings_df: DataFrame,
    group_col: str = "customer_id",
    test_size: float = TEST_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out a ``test_size`` fraction of each group's ratings, keeping at least one for training.

    Also adds the group size, ``n_ratings``, and the group's test row count, ``n_test``.
    """
    hashed = ratings_df.withColumn("_draw", xxhash64(lit(seed), *PAIR))
    ranked = rank_in_group(hashed, [group_col], ["_draw", *PAIR])
    n_test = least(col("size") - 1, floor(test_size * col("size") + 0.5))
    return ranked.select(
        *ratings_df.columns,
        col("size").alias("n_ratings"),
        n_test.alias("n_test"),
        _split_label(col("rank") <= n_test).alias("split"),
    )


def split_ratings(split_lines: DataFrame) -> DataFrame:
    """Compute overall, train and test ratings for each customer-product pair.

    Both splits share one row per pair, and therefore the same axes. A split with no lines gets a rating of 0.
    """
    split_values = {
        split: when(col("split") == split, col("value")) for split in _SPLIT_NAMES
    }
    valid_lines = drop_null_ids(split_lines).filter(col("value").isNotNull())
    return valid_lines.groupBy(*PAIR).agg(
        avg("value").alias("rating"),
        count("*").alias("n_lines"),
        *(
            count(value).alias(f"{split}_lines")
            for split, value in split_values.items()
        ),
        *(
            coalesce(avg(value), lit(0.0)).alias(f"{split}_rating")
            for split, value in split_values.items()
        ),
    )


def split_summary(split_df: DataFrame) -> DataFrame:
    """Return one row with row and customer counts per split, and the count of customers with no training rows."""
    counts = (count_if(col("split") == split).alias(split) for split in _SPLIT_NAMES)
    has_customer_id = col("customer_id").isNotNull()
    by_customer = split_df.groupBy("customer_id").agg(*counts)
    return by_customer.agg(
        *(
            coalesce(F.sum(split), lit(0)).alias(f"{split}_rows")
            for split in _SPLIT_NAMES
        ),
        *(
            count_if(has_customer_id & (col(split) > 0)).alias(f"{split}_customers")
            for split in _SPLIT_NAMES
        ),
        count_if(has_customer_id & (col("train") == 0)).alias("untrained_customers"),
    )
