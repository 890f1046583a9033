"""Pivot actual and predicted ratings of selected products into wide tables for analysts and spreadsheets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, desc, explode, lit

from basketlens.models.history import History
from basketlens.models.svd import SvdModel
from basketlens.operators.matrix import pivot_columns
from basketlens.operators.ordering import top_n_rows
from basketlens.operators.sets import union_with_label
from basketlens.runtime import materialize, session_option, write_tables
from basketlens.sources.versions import Versions

# Product ids that differ only in case are different products, and so must be different columns.
_CASE_SENSITIVE = ("spark.sql.caseSensitive", "true")


def best_sellers(history: History, n: int = 20) -> list[str]:
    """Return the ids of the ``n`` products with the most ratings, breaking ties by ascending id."""
    top_products = top_n_rows(
        history.popularity(), [desc("popularity"), "product_id"], n
    )
    return [row["product_id"] for row in top_products.collect()]


def publish_wide_views(
    history: History, model: SvdModel, product_ids: Sequence[str], output: str
) -> DataFrame:
    """Publish the 'ratings' and 'svd' tables, with a row per customer with ratings and a column per given product.

    Returns the tables read back from storage: ``matrix, customer_id`` and arrays of column names and cell values.
    """
    spark = history.spark
    pivot_ids = sorted(set(product_ids))
    pairs = history.matrix.customers.withColumn(
        "product_id", explode(lit(pivot_ids).cast("array<string>"))
    )
    long_tables = {
        "ratings": history.ratings,
        "svd": model.score(history.gathered_ratings, pairs, "rating"),
    }
    with session_option(spark, *_CASE_SENSITIVE):
        with Versions(spark, f"{output}/wide_views").publish() as path:
            write_tables(
                path,
                **{
                    name: pivot_columns(table, pivot_ids)
                    for name, table in long_tables.items()
                },
            )
        tables = {
            name: _pack_columns_as_arrays(spark.read.parquet(f"{path}/{name}"))
            for name in long_tables
        }
        return materialize(union_with_label("matrix", tables), "wide-views")


def _pack_columns_as_arrays(wide_table: DataFrame) -> DataFrame:
    product_ids = wide_table.columns[1:]
    value_cols = [f"cell{i}" for i in range(len(product_ids))]
    return wide_table.toDF("customer_id", *value_cols).select(
        "customer_id",
        lit(product_ids).cast("array<string>").alias("product_ids"),
        array(*value_cols).cast("array<double>").alias("cell_values"),
    )
