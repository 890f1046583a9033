"""Purchase history aggregated into model inputs: ratings, line counts and the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when

from basketlens.operators.cleaning import clean_lines
from basketlens.operators.matrix import RatingMatrix
from basketlens.operators.ordering import Axis, build_axis
from basketlens.operators.ratings import (
    RATINGS_SCHEMA,
    is_rated,
    pair_totals,
    product_catalog,
)
from basketlens.operators.splits import TEST_SIZE, random_split
from basketlens.runtime import (
    run_in_parallel,
    materialize,
    shared_property,
    compute_num_tasks,
    write_tables,
)
from basketlens.settings import DEFAULT_SEED, ModelSettings
from basketlens.sources.tables import PAIR

_TABLE_SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "line_counts": "customer_id bigint, n_lines bigint",
    "catalog": "product_id string, description string, position bigint",
}
_GATHERED_RATINGS_PER_TASK = (40_000, 250_000)
_JOINED_ROWS_PER_TASK = (200_000, 500_000)


def catalog_axis(lines: DataFrame, order_by: Sequence[str] = ("line_no",)) -> Axis:
    """Build the column axis of every matrix: the catalog from raw purchase lines, indexed in product id order."""
    catalog = product_catalog(lines, order_by).select("product_id", "description")
    return build_axis(catalog, ["product_id"])


def materialize_pair_totals(cleaned_lines: DataFrame) -> DataFrame:
    """Materialize the ``pair_totals`` of cleaned lines so that downstream steps do not rescan the lines."""
    return materialize(pair_totals(cleaned_lines), "pair-totals")


class History:
    """Aggregated customer purchase history.

    Attributes:
        ratings: ``(customer_id, product_id, rating, n_lines)``, for catalog products only.
        line_counts: ``(customer_id, n_lines)``, the cleaned line count of each customer with a rating.
        catalog: ``(product_id, description)``, indexed in product id order.
    """

    def __init__(self, ratings: DataFrame, line_counts: DataFrame, catalog: Axis):
        self.spark = ratings.sparkSession
        self.ratings = ratings
        self.line_counts = line_counts
        self.catalog = catalog

    @classmethod
    def of(cls, lines: DataFrame, order_by: Sequence[str] = ("line_no",)) -> History:
        """Build a history from raw purchase lines; ``order_by`` defines their file order."""
        totals, catalog = run_in_parallel(
            lines.sparkSession,
            lambda: materialize_pair_totals(clean_lines(lines)),
            lambda: catalog_axis(lines, order_by),
        )
        return cls.of_totals(totals, catalog)

    @classmethod
    def on_catalog(cls, totals: DataFrame, catalog: Axis) -> History:
        """Build a history from the ``pair_totals`` of later purchases, for models fitted on ``catalog``.

        Lines for products outside the catalog yield no ratings but still count toward the cold-start threshold.
        """
        indexed = totals.join(catalog.positions("product_id"), "product_id", "left")
        known_product_id = when(col("position").isNotNull(), col("product_id"))
        totals = indexed.withColumn("product_id", known_product_id).select(
            *totals.columns
        )
        return cls.of_totals(materialize(totals, "pair-totals"), catalog)

    @classmethod
    def of_totals(cls, totals: DataFrame, catalog: Axis) -> History:
        """Build a history from materialized ``pair_totals`` whose products are all in ``catalog``."""
        counts = totals.groupBy("customer_id").agg(
            F.sum("n_cleaned").alias("n_lines"), bool_or(is_rated()).alias("rated")
        )
        ratings = totals.filter(is_rated()).drop("n_cleaned")
        return cls(ratings, counts.filter("rated").drop("rated"), catalog)

    def save(self, folder: str) -> None:
        """Write the ratings, line counts and catalog tables to ``folder``."""
        write_tables(
            folder,
            ratings=self.ratings,
            line_counts=self.line_counts,
            catalog=self.catalog.frame,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> History:
        """Load a history written by ``save``."""
        ratings, line_counts, catalog = (
            spark.read.schema(schema).parquet(f"{folder}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        )
        return cls(ratings, line_counts, Axis(catalog, catalog.count()))

    @shared_property
    def matrix(self) -> RatingMatrix:
        """The ratings as a matrix over the catalog."""
        return RatingMatrix(self.ratings, self.catalog)

    @shared_property
    def gathered_ratings(self) -> DataFrame:
        """The ratings, partitioned for joining wide product rows and summing them by customer.

        A single-band catalog bounds the ratings per customer, so they are repartitioned by customer while
        the rows are still narrow. With more bands they stay distributed, and only partial sums are combined.

        The size of the narrow input is a poor predictor of the size of the sums, so partitions are sized by
        row count rather than bytes.
        """
        if self.matrix.n_bands > 1:
            return self.ratings
        n_tasks = compute_num_tasks(
            self.spark, self.ratings.count(), *_GATHERED_RATINGS_PER_TASK
        )
        return self.ratings.repartition(n_tasks, "customer_id")

    def gathered_for(self, entries: DataFrame) -> DataFrame:
        """Partition like ``gathered_ratings``, sized by the row count after a product join to ``entries``.

        ``entries`` may have any number of rows per product.
        """
        if self.matrix.n_bands > 1:
            return self.ratings
        n_joined = (
            entries.join(self.popularity(), "product_id")
            .agg(F.sum("popularity"))
            .first()[0]
            or 0
        )
        return self.ratings.repartition(
            compute_num_tasks(self.spark, n_joined, *_JOINED_ROWS_PER_TASK),
            "customer_id",
        )

    def customers(
        self, cold_threshold: int = ModelSettings.cold_threshold
    ) -> DataFrame:
        """Return ``(customer_id, cold)``, the cold-start flag of each customer with a rating."""
        is_cold = col("n_lines") < cold_threshold
        return self.line_counts.select("customer_id", is_cold.alias("cold"))

    def customer_axis(self) -> Axis:
        """Build the row axis of every output matrix: customers with a rating, indexed in id order."""
        return build_axis(self.line_counts.select("customer_id"), ["customer_id"])

    def popularity(self) -> DataFrame:
        """Return ``(product_id, popularity)``, the customer count of each rated product."""
        return self.ratings.groupBy("product_id").agg(count("*").alias("popularity"))

    def known_pairs(
        self, pairs: DataFrame, cold_threshold: int = ModelSettings.cold_threshold
    ) -> DataFrame:
        """Filter ``pairs`` to catalog products and customers with a rating, and add the ``cold`` flag."""
        catalog_pairs = pairs.join(self.catalog.frame, "product_id", "left_semi")
        return materialize(
            catalog_pairs.join(self.customers(cold_threshold), "customer_id"), "pairs"
        )

    def hold_out(
        self, test_size: float = TEST_SIZE, seed: int = DEFAULT_SEED, fold: int = 0
    ) -> tuple[History, DataFrame]:
        """Split into a training history on the same catalog and the held-out ratings.

        Splitting by customer-product pair prevents a test pair's lines from leaking into training.
        """
        split = materialize(
            random_split(self.ratings, PAIR, test_size, seed, fold), "holdout"
        )
        train, test = (
            split.filter(col("split") == subset).drop("split")
            for subset in ("train", "test")
        )
        return (
            self.of_totals(train.withColumn("n_cleaned", col("n_lines")), self.catalog),
            test,
        )
