"""Implicit ratings, the product catalog and cold-start customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnull, lit, struct, try_divide

from basketlens.operators.cleaning import drop_returns
from basketlens.operators.sets import join_null_safe, union_all
from basketlens.runtime import materialize
from basketlens.settings import ModelSettings
from basketlens.sources.tables import PAIR

RATINGS_SCHEMA = "customer_id bigint, product_id string, rating double, n_lines bigint"


def drop_null_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null customer id or product id."""
    return df.filter(col("customer_id").isNotNull() & col("product_id").isNotNull())


def distinct_pairs(df: DataFrame) -> DataFrame:
    """Return the distinct customer-product pairs with non-null ids."""
    return drop_null_ids(df).select(*PAIR).distinct()


def pair_totals(cleaned: DataFrame, strength: str | Column = "value") -> DataFrame:
    """Aggregate lines by customer and product for downstream steps, keeping null product ids.

    ``n_cleaned`` counts all lines, ``n_lines`` counts non-null strengths, and ``rating`` is the mean strength.
    """
    by_pair = cleaned.filter(col("customer_id").isNotNull()).groupBy(*PAIR)
    return by_pair.agg(
        avg(strength).alias("rating"),
        F.count(strength).alias("n_lines"),
        F.count("*").alias("n_cleaned"),
    )


def merge_pair_totals(*totals: DataFrame) -> DataFrame:
    """Merge partial ``pair_totals`` aggregates into the totals for their combined lines."""
    weighted_mean = try_divide(F.sum(col("rating") * col("n_lines")), F.sum("n_lines"))
    sums = (F.sum(name).alias(name) for name in ("n_lines", "n_cleaned"))
    return union_all(*totals).groupBy(*PAIR).agg(weighted_mean.alias("rating"), *sums)


def is_rated() -> Column:
    """Return a predicate matching the ``pair_totals`` rows that have a product id and a rating."""
    return col("product_id").isNotNull() & (col("n_lines") > 0)


def ratings(cleaned: DataFrame, strength: str | Column = "value") -> DataFrame:
    """Compute each customer-product pair's implicit rating as the mean strength of its lines.

    Repeat purchases are averaged, not summed. Zero and negative ratings are retained.
    """
    return pair_totals(cleaned, strength).filter(is_rated()).drop("n_cleaned")


def products_per_customer(ratings_df: DataFrame) -> DataFrame:
    """Count the products rated by each customer."""
    return ratings_df.groupBy("customer_id").agg(F.count("*").alias("n_products"))


def customer_history(ratings_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Filter ratings to the customer ids in ``customers``, which may contain duplicates."""
    return ratings_df.join(
        customers.select("customer_id").distinct(), "customer_id", "left_semi"
    )


def binarize_labels(ratings_df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add a ``label`` to each pair: 1 if it has a rating of any value, otherwise 0."""
    positives = ratings_df.select(*PAIR, lit(1).alias("label"))
    return pairs.join(positives, PAIR, "left").fillna({"label": 0})


def first_descriptions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the description and sort columns of each product's first row, ordered by ``order_by``."""
    df = df.filter(col("product_id").isNotNull())
    *file_cols, row_col = order_by
    if file_cols:
        # The aggregation below does not combine rows across files, so filter to each product's first file.
        files = df.groupBy("product_id", *file_cols[:-1], isnull(file_cols[-1])).agg(
            F.min(file_cols[-1]).alias(file_cols[-1])
        )
        files = materialize(files.select("product_id", *file_cols), "first-files")
        df = join_null_safe(df, files, files.columns, "left_semi")
    # Selecting a string requires a sort aggregate, so first hash-aggregate to one row per description.
    descriptions = df.groupBy("product_id", "description", *file_cols).agg(
        F.min(row_col).alias(row_col)
    )
    first_rows = descriptions.groupBy("product_id").agg(
        F.min(struct(*order_by, "description")).alias("row")
    )
    return first_rows.select(
        "product_id", "row.description", *(f"row.{name}" for name in order_by)
    )


def product_catalog(
    lines: DataFrame, order_by: Sequence[str] = ("line_no",)
) -> DataFrame:
    """Return every purchased product with the description from its first purchase."""
    return first_descriptions(drop_returns(lines), order_by)


def cold_start_customers(
    cleaned: DataFrame,
    threshold: int = ModelSettings.cold_threshold,
    count: str = "lines",
) -> DataFrame:
    """Return customers with fewer than ``threshold`` cleaned ``"lines"`` or distinct ``"products"``."""
    if count not in ("lines", "products"):
        raise ValueError(f"count must be 'lines' or 'products', got {count!r}")
    by_customer = pair_totals(cleaned).groupBy("customer_id")
    counts = by_customer.agg(
        F.sum("n_cleaned").alias("n_lines"), F.count("product_id").alias("n_products")
    )
    return counts.filter(col(f"n_{count}") < threshold)
