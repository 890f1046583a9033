"""Collaborative filtering using a truncated SVD of the zero-filled rating matrix R.

Given the product factors V, the best rank-k approximation of R is (R V) V^T. The model therefore only
needs V: any customer, including one unseen in training, is scored by folding in their ratings.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, zip_with

from basketlens.functions.vectors import dot, weighted_sum, zeros
from basketlens.operators.lanczos import right_singular_vectors
from basketlens.operators.matrix import RatingMatrix
from basketlens.operators.ratings import customer_history
from basketlens.runtime import materialize, create_small_table, write_tables
from basketlens.settings import ModelSettings

# Singular values below this fraction of the largest are rounding noise from a rank-deficient matrix.
_ZERO_TOLERANCE = 1e-6

_FACTORS_SCHEMA = "product_id string, factors array<double>"
_VALUES_SCHEMA = "component int, singular_value double"


@dataclass(frozen=True)
class SvdModel:
    """A fitted SVD: singular values in descending order and ``(product_id, factors)`` for every product."""

    singular_values: tuple[float, ...]
    product_factors: DataFrame

    @property
    def n_factors(self) -> int:
        """The model rank, which is lower than requested if the rating matrix has a lower rank."""
        return len(self.singular_values)

    def fold_in(self, ratings: DataFrame) -> DataFrame:
        """Project ratings into the latent space, returning the rows of R V as ``(customer_id, factors)``.

        These vectors preserve the norms of, and angles between, the customers' full score vectors.
        """
        factors = weighted_sum("factors", "rating", self.n_factors).alias("factors")
        return (
            ratings.join(self.product_factors, "product_id")
            .groupBy("customer_id")
            .agg(factors)
        )

    def customer_factors(self, ratings: DataFrame) -> DataFrame:
        """Return ``(customer_id, factors)``; for the training ratings, these are the left singular vectors."""
        values = array(*map(lit, self.singular_values)).cast("array<double>")
        scaled = zip_with("factors", values, lambda factor, value: factor / value)
        return self.fold_in(ratings).withColumn("factors", scaled)

    def score(
        self, ratings: DataFrame, pairs: DataFrame, output_col: str = "score"
    ) -> DataFrame:
        """Add the reconstructed rating to each pair whose customer has ratings and whose product is known."""
        embeddings = self.fold_in(customer_history(ratings, pairs)).withColumnRenamed(
            "factors", "taste"
        )
        joined = pairs.join(embeddings, "customer_id").join(
            self.product_factors, "product_id"
        )
        return joined.select(
            *pairs.columns, dot("taste", "factors", self.n_factors).alias(output_col)
        )

    def spectrum(self, ratings: DataFrame) -> DataFrame:
        """Return each singular value with its cumulative share of the energy (sum of squared ratings)."""
        total_energy = ratings.agg(F.sum(col("rating") ** 2)).first()[0]
        cumulative_energy = itertools.accumulate(
            value**2 for value in self.singular_values
        )
        shares = (min(1.0, energy / total_energy) for energy in cumulative_energy)
        rows = zip(itertools.count(1), self.singular_values, shares)
        return create_small_table(
            ratings.sparkSession, rows, f"{_VALUES_SCHEMA}, energy_share double"
        )

    def save(self, folder: str, ratings: DataFrame) -> None:
        """Write the singular values, product factors and customer factors, given the training ratings."""
        values = create_small_table(
            ratings.sparkSession, enumerate(self.singular_values, 1), _VALUES_SCHEMA
        )
        write_tables(
            folder,
            singular_values=values,
            product_factors=self.product_factors,
            customer_factors=self.customer_factors(ratings),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SvdModel:
        """Load a model written by ``save``."""
        values = (
            spark.read.schema(_VALUES_SCHEMA)
            .parquet(f"{folder}/singular_values")
            .collect()
        )
        factors = spark.read.schema(_FACTORS_SCHEMA).parquet(
            f"{folder}/product_factors"
        )
        return cls(tuple(value for _, value in sorted(values)), factors)


def truncated_svd(matrix: RatingMatrix, k: int = ModelSettings.n_factors) -> SvdModel:
    """Fit the top ``k`` factors of the rating matrix, without centring or scaling it."""
    values, vectors = right_singular_vectors(matrix, k, _ZERO_TOLERANCE)
    products = matrix.products.positions("product_id")
    factors = zeros(len(values))
    if vectors is not None:
        products = products.join(vectors, "position", "left")
        factors = coalesce("vector", factors)
    product_factors = materialize(
        products.select("product_id", factors.alias("factors")), "product-factors"
    )
    return SvdModel(tuple(values.tolist()), product_factors)
