"""Profiling reports on the purchase history by product, customer, country and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_format, lit

from basketlens.operators import context, profiling, statistics
from basketlens.operators.ratings import ratings
from basketlens.queries import inputs
from basketlens.runtime import bounded_tasks, materialize
from basketlens.sources.tables import PAIR, read_table

_MEASURES = ["quantity", "unit_price", "value"]
_DISTINCT = {**profiling.LINE_COUNTS, "n_invoices": "invoice_no"}


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of raw lines and distinct customers, products, descriptions and invoices."""
    return statistics.distinct_counts(
        read_table(spark, data_dir, "purchases"), _DISTINCT
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ``distinct_counts`` per month, for undated lines ('unknown') and overall ('all')."""
    month = coalesce(date_format("invoice_date", "yyyy-MM"), lit("unknown"))
    return statistics.approx_distinct_counts(
        read_table(spark, data_dir, "purchases"), month, _DISTINCT
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the numeric columns of raw lines, cleaned lines and ratings."""
    purchases = read_table(spark, data_dir, "purchases")
    with bounded_tasks(purchases):
        cleaned = materialize(
            inputs.load_cleaned_lines(spark, data_dir).select(*PAIR, *_MEASURES),
            "cleaned",
        )
    return profiling.describe_numeric(
        {
            "raw": (purchases, ["quantity", "unit_price"]),
            "cleaned": (cleaned, _MEASURES),
            "ratings": (ratings(cleaned), ["rating"]),
        }
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-product quartiles of quantity, price and strength for outlier detection."""
    lines = inputs.load_cleaned_lines(spark, data_dir).filter(
        col("product_id").isNotNull()
    )
    return statistics.approx_quartiles(lines, "product_id", _MEASURES)


def product_net_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by net quantity (units purchased minus units returned)."""
    return profiling.net_quantity(
        read_table(spark, data_dir, "purchases"), "product_id"
    )


def customer_net_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by net quantity (units purchased minus units returned)."""
    return profiling.net_quantity(
        read_table(spark, data_dir, "purchases"), "customer_id"
    )


def customer_quantity_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per customer and quantity, ranked least frequent first to expose unusual orders."""
    return profiling.customer_quantity_frequency(
        read_table(spark, data_dir, "purchases")
    )


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and distinct products per customer, ranked by descending line count."""
    return profiling.customer_activity(inputs.load_cleaned_lines(spark, data_dir))


def cold_start_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer counts and lines per customer for the cold and warm segments."""
    return profiling.cold_start_summary(inputs.load_cleaned_lines(spark, data_dir))


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases, distinct customers and repeat customers per product."""
    return profiling.product_popularity(inputs.load_cleaned_lines(spark, data_dir))


def largest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten purchases and top ten returns by quantity, to help spot matching pairs."""
    return profiling.largest_lines(read_table(spark, data_dir, "purchases"))


def reversed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases that the same customer returned in full."""
    return profiling.reversed_purchases(read_table(spark, data_dir, "purchases"))


def description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with multiple descriptions and flag the one used in the catalog."""
    return profiling.description_conflicts(
        inputs.load_cleaned_lines(spark, data_dir, "line_no")
    )


def purchases_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count, customer count, quantity and amount by country."""
    return context.purchases_by_country(inputs.load_cleaned_lines(spark, data_dir))


def purchases_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of purchase lines by hour of day."""
    return context.purchases_by_hour(inputs.load_cleaned_lines(spark, data_dir))


def context_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products per country and time slot, to recommend to unknown visitors."""
    return context.context_top_products(read_table(spark, data_dir, "purchases"))


def customer_time_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's share of lines per time slot and its lift over the overall share."""
    return context.customer_time_preferences(inputs.load_cleaned_lines(spark, data_dir))
