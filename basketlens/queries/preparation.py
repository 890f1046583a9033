"""Data preparation queries: cleaned purchase lines, ratings, product catalog and train/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.functions.purchases import quantity_strength
from basketlens.operators import matrix, profiling, ratings, splits
from basketlens.operators.sets import union_with_label
from basketlens.queries import inputs
from basketlens.sources.tables import PAIR, read_table


def flatten_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each feed delivery into a typed purchase line; unparseable dates become null."""
    return inputs.load_feed_lines(spark, data_dir)


def clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop returns and duplicates, and add the amount and strength of each purchase."""
    return inputs.load_cleaned_lines(spark, data_dir, "line_no")


def purchase_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating of each purchased customer-product pair as the mean of log2(1 + amount)."""
    return ratings.ratings(inputs.load_cleaned_lines(spark, data_dir))


def quantity_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price-independent ratings as the mean of ln(quantity)."""
    return ratings.ratings(
        inputs.load_cleaned_lines(spark, data_dir), quantity_strength()
    )


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchased product with the description and line number of its first purchase."""
    catalog = ratings.product_catalog(read_table(spark, data_dir, "purchases"))
    return catalog.withColumnRenamed("line_no", "first_line_no")


def id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map customer and product IDs to matrix indices, in both ID order and first-purchase order."""
    return profiling.id_index(read_table(spark, data_dir, "purchases"))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings of the customers in ``score_requests``."""
    requests = read_table(spark, data_dir, "score_requests")
    return ratings.customer_history(purchase_ratings(spark, data_dir), requests).drop(
        "n_lines"
    )


def binarize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each requested pair 1 if the customer has rated the product, otherwise 0."""
    pairs = inputs.load_requested_pairs(spark, data_dir)
    return ratings.binarize_labels(purchase_ratings(spark, data_dir), pairs)


def cold_start_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with fewer than five cleaned lines, too few for collaborative filtering."""
    return ratings.cold_start_customers(inputs.load_cleaned_lines(spark, data_dir))


def cold_start_by_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with fewer than five distinct products, a broader definition of cold start."""
    return ratings.cold_start_customers(
        inputs.load_cleaned_lines(spark, data_dir), count="products"
    )


def pivot_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-filled rating matrix as one sparse vector per customer."""
    return matrix.pivot_ratings(inputs.history(spark, data_dir).matrix)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ratings 80/20, stratified by customer so that every customer has training data."""
    return splits.stratified_split(purchase_ratings(spark, data_dir).drop("n_lines"))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the cleaned lines 80/20; the split is reproducible across runs."""
    lines = clean_purchases(spark, data_dir).select("line_no", *PAIR)
    return splits.random_split(lines, ["line_no"])


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test ratings per customer-product pair from the ``random_split`` lines."""
    return splits.split_ratings(
        splits.random_split(clean_purchases(spark, data_dir), ["line_no"])
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report train/test sizes and the number of customers without training data per split method."""
    methods = {
        "stratified": stratified_split(spark, data_dir),
        "random": random_split(spark, data_dir),
    }
    return union_with_label(
        "method", {name: splits.split_summary(df) for name, df in methods.items()}
    )
