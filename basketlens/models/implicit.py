"""Matrix factorization for implicit feedback (Hu, Koren and Volinsky, 2008), using Spark's ALS.

Unlike SVD, it does not treat an unpurchased product as a rating of 0. Each purchase is a positive signal
whose confidence grows with its rating, and an unpurchased product is only a weak negative signal.

ALS uses 32-bit ids, so with more than two billion customers or products some ids collide while the product
factors are learned. Customer factors are then solved from the product factors using the full customer ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log1p

from basketlens.functions.arrays import to_lists, to_matrix
from basketlens.functions.draws import assign_shard
from basketlens.functions.scores import SCORE_SCALE, quantize_score
from basketlens.functions.vectors import zeros
from basketlens.operators import scorers
from basketlens.operators.blockwise import sum_over_batches
from basketlens.operators.grid import Grid, Tile
from basketlens.operators.matrix import RatingMatrix
from basketlens.operators.ordering import Axis, build_id_axis
from basketlens.operators.ranking import top_products
from basketlens.runtime import (
    run_in_parallel,
    materialize,
    compute_num_parts,
    compute_num_tasks,
    write_tables,
)
from basketlens.settings import DEFAULT_SEED

_RATINGS_PER_BLOCK = (40_000, 5_000_000)
_ALS_NUMBERS = 2**31
_FACTORS_SCHEMA = "customer_id long, factors array<double>"


@dataclass(frozen=True)
class ImplicitModel:
    """Customer and product ``(id, factors)`` tables, plus the product axis."""

    customer_factors: DataFrame
    product_factors: DataFrame
    products: Axis

    def recommend(self, ratings: DataFrame, n: int = 10) -> DataFrame:
        """Return each customer's top ``n`` unrated products; ``ratings`` must be the training ratings."""
        grid = Grid.of_ratings(RatingMatrix(ratings, self.products))
        grid = grid.with_customers(self.customer_factors).with_products(
            self.product_factors
        )
        # ALS uses single precision, so digits beyond the ranking precision are noise.
        return top_products(grid, scorers.svd, n).withColumn(
            "score", quantize_score("score") / SCORE_SCALE
        )

    def save(self, folder: str) -> None:
        """Write both factor tables to ``folder``."""
        write_tables(
            folder,
            customer_factors=self.customer_factors,
            product_factors=self.product_factors,
        )


def _outer_product_sum(batch: pa.RecordBatch, _shape: np.ndarray) -> np.ndarray:
    factors = to_matrix(batch["factors"])
    return factors.T @ factors


def _solve_customers(
    confidence_matrix: RatingMatrix,
    product_factors: DataFrame,
    k: int,
    regularization: float,
) -> DataFrame:
    """Solve each customer's factors by least squares, holding ``(product_id, factors)`` fixed.

    Normal equations are accumulated per band, so no task has to hold all of a long row. They are much larger
    than the input ratings, so with a single band they are solved in the same task to avoid a shuffle.
    """
    gram_matrix = sum_over_batches(
        product_factors.select("factors"), np.zeros((k, k)), _outer_product_sum
    )

    def build_partial_equations(tiles: Iterator[Tile]) -> Iterator[pa.RecordBatch]:
        for tile in tiles:
            cells = tile.cells()
            columns, weights = (
                np.split(entries, cells.starts[1:])
                for entries in (cells.columns, cells.values)
            )
            rows = zip((tile.band.factors[indices] for indices in columns), weights)
            sums = [
                np.append(
                    y.T * w @ y + regularization * len(w) * np.eye(k), (1 + w) @ y
                )
                for y, w in rows
            ]
            yield pa.record_batch(
                {
                    "customer_id": tile.customers["customer_id"],
                    "sums": to_lists(np.array(sums)),
                }
            )

    def solve(partials: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
        ids, customer_indices = np.unique(
            partials["customer_id"].to_numpy(), return_inverse=True
        )
        sums = np.zeros((len(ids), k + 1, k))
        np.add.at(
            sums, customer_indices, to_matrix(partials["sums"]).reshape(-1, k + 1, k)
        )
        factors = np.linalg.solve(gram_matrix + sums[:, :k], sums[:, k, :, None])[
            ..., 0
        ]
        return pa.record_batch({"customer_id": ids, "factors": to_lists(factors)})

    rows = confidence_matrix.rows.withColumnRenamed("cells", "rated")
    grid = Grid(
        rows, confidence_matrix.n_customers, confidence_matrix.products
    ).with_products(product_factors)
    if grid.n_bands == 1:
        return grid.scan(
            lambda tiles: map(solve, build_partial_equations(tiles)), _FACTORS_SCHEMA
        )
    partials = grid.scan(
        build_partial_equations, "customer_id long, sums array<double>"
    )
    n_shards = compute_num_parts(grid.n_customers * k * k, grid.limits.group_cells)
    shards = partials.withColumn(
        "shard", assign_shard(n_shards, "customer_id")
    ).groupBy("shard")
    return shards.applyInArrow(lambda group: pa.table(solve(group)), _FACTORS_SCHEMA)


def fit_implicit(
    ratings: DataFrame,
    n_factors: int = 25,
    confidence: float = 1.0,
    regularization: float = 0.1,
    max_iter: int = 6,
    seed: int = DEFAULT_SEED,
) -> ImplicitModel:
    """Fit ``n_factors`` latent factors for each customer and product in ``ratings``."""
    spark = ratings.sparkSession
    customers, products = run_in_parallel(
        spark,
        lambda: build_id_axis(ratings, "customer_id"),
        lambda: build_id_axis(ratings, "product_id"),
    )
    if customers.size == 0:
        empty = ratings.withColumn("factors", zeros(n_factors))
        return ImplicitModel(
            empty.select("customer_id", "factors"),
            empty.select("product_id", "factors"),
            products,
        )

    # Softplus keeps zero and negative ratings as positive signals with the lowest confidence.
    weights = greatest("rating", lit(0.0)) + log1p(exp(-F.abs("rating")))
    weights = ratings.select(
        "customer_id", "product_id", (confidence * weights).alias("evidence")
    )

    def assign_als_ids(axis: Axis, key: str, output_col: str) -> DataFrame:
        return axis.frame.select(
            key, (col("position") % _ALS_NUMBERS).alias(output_col)
        )

    observations = (
        weights.join(assign_als_ids(products, "product_id", "item"), "product_id")
        .join(assign_als_ids(customers, "customer_id", "user"), "customer_id")
        .select("user", "item", col("evidence").alias("rating"))
    )
    n_blocks = compute_num_tasks(spark, ratings.count(), *_RATINGS_PER_BLOCK)
    als_model = ALS(
        rank=n_factors,
        implicitPrefs=True,
        regParam=regularization,
        maxIter=max_iter,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
        seed=seed,
    ).fit(observations)

    item_factors = als_model.itemFactors.join(
        assign_als_ids(products, "product_id", "id"), "id"
    )
    factors_col = col("features").cast("array<double>").alias("factors")
    product_factors = materialize(
        item_factors.select("product_id", factors_col), "product-factors"
    )
    matrix = RatingMatrix(weights.withColumnRenamed("evidence", "rating"), products)
    customer_factors = _solve_customers(
        matrix, product_factors, n_factors, regularization
    )
    return ImplicitModel(
        materialize(customer_factors, "customer-factors"), product_factors, products
    )
