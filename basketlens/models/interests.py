"""Model shopping interests with probabilistic latent semantic analysis (Hofmann, 1999), fitted by EM.

Each rated pair is one observation. P(product | customer) is the sum over interests of P(interest | customer),
the customer's mixture weights (``mix``), times P(product | interest), the product's ``appeal``.

Only the appeals are kept between passes. Each pass refits every customer's mixture in a few steps from a
uniform initialization, then updates the appeals. If the appeals fit in a broadcast, each task runs a full pass
for its customers; otherwise every step is a join. Both strategies use the same initialization and arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, zip_with

from basketlens.functions.arrays import SparseRows, to_lists, to_matrix
from basketlens.functions.vectors import dot, elementwise
from basketlens.operators.blockwise import sum_over_batches
from basketlens.operators.matrix import RatingMatrix
from basketlens.operators.ordering import build_id_axis
from basketlens.operators.sets import union_with_label
from basketlens.operators.skew import salted_join
from basketlens.runtime import materialize, scoped_broadcast, create_small_table
from basketlens.settings import DEFAULT_SEED

_MIXTURE_STEPS_PER_PASS = 5
_FINAL_MIXTURE_STEPS = 30
# Added to expected counts so that no probability underflows to zero.
_EPSILON = 1e-12


def _fit_mixtures(
    ratings: SparseRows, appeal: np.ndarray, n_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit customer mixtures with ``appeal`` fixed; return them and the likelihood of each observation."""
    n_interests = appeal.shape[1]
    mixtures = np.full((len(ratings.lengths), n_interests), 1 / n_interests)
    likelihoods = np.empty(len(ratings.columns))
    for rows, entries in ratings.equal_length_groups(n_interests):
        appeals = appeal[ratings.columns[entries]]
        mixture = mixtures[rows, :, None]
        for _ in range(n_steps):
            mixture *= (
                appeals.transpose(0, 2, 1)
                @ (1 / (appeals @ mixture))
                / entries.shape[1]
            )
        mixtures[rows], likelihoods[entries] = (
            mixture[..., 0],
            (appeals @ mixture)[..., 0],
        )
    return mixtures, likelihoods


def _expected_counts(batch: pa.RecordBatch, appeal: np.ndarray) -> np.ndarray:
    ratings = SparseRows.from_arrow(batch["cells"])
    mixtures, likelihoods = _fit_mixtures(ratings, appeal, _MIXTURE_STEPS_PER_PASS)
    inverse_likelihoods = SparseRows(ratings.lengths, ratings.columns, 1 / likelihoods)
    return appeal * inverse_likelihoods.transpose(len(appeal)).dot(mixtures)


def _fit_by_broadcast(
    matrix: RatingMatrix, initial_counts: DataFrame, passes: int
) -> tuple[DataFrame, DataFrame]:
    counts = to_matrix(initial_counts.toArrow().sort_by("position")["counts"])
    cells = matrix.rows.select("cells")
    for _ in range(passes):
        counts = (
            sum_over_batches(cells, counts / counts.sum(axis=0), _expected_counts)
            + _EPSILON
        )
    appeal = counts / counts.sum(axis=0)
    broadcast_appeal = scoped_broadcast(matrix.spark, appeal)

    def fit_final_mixtures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mixtures, _ = _fit_mixtures(
                SparseRows.from_arrow(batch["cells"]),
                broadcast_appeal.value,
                _FINAL_MIXTURE_STEPS,
            )
            yield pa.record_batch(
                {"customer_id": batch["customer_id"], "mix": to_lists(mixtures)}
            )

    appeals = pa.table({"position": np.arange(len(appeal)), "appeal": to_lists(appeal)})
    return (
        matrix.rows.mapInArrow(
            fit_final_mixtures, "customer_id long, mix array<double>"
        ),
        matrix.spark.createDataFrame(appeals),
    )


def _fit_by_joins(
    matrix: RatingMatrix, initial_counts: DataFrame, passes: int, n_interests: int
) -> tuple[DataFrame, DataFrame]:
    def build_vector(template: str) -> Column:
        return elementwise(template, n_interests)

    def normalize_counts(counts: DataFrame) -> DataFrame:
        counts = materialize(counts, "interest-counts")
        totals = counts.agg(build_vector("sum(counts[{i}])")).scalar()
        probabilities = zip_with("counts", "totals", lambda count, total: count / total)
        return counts.withColumn("totals", totals).select(
            "position", "n_buyers", probabilities.alias("appeal")
        )

    def build_observations(appeals: DataFrame) -> DataFrame:
        pairs = matrix.entries.select("customer_id", "position")
        return materialize(
            salted_join(pairs, appeals, ["position"], "n_buyers", "customer_id"),
            "observations",
        )

    def with_likelihood(observations: DataFrame, mixtures: DataFrame) -> DataFrame:
        joined = observations.join(mixtures, "customer_id")
        return joined.withColumn("chance", dot("mix", "appeal", n_interests))

    def fit_mixtures(observations: DataFrame, n_steps: int) -> DataFrame:
        mixtures = matrix.customers.withColumn(
            "mix", build_vector(f"1D / {n_interests}")
        )
        for _ in range(n_steps):
            by_customer = with_likelihood(observations, mixtures).groupBy("customer_id")
            mixtures = materialize(
                by_customer.agg(build_vector(f"avg({posterior})").alias("mix")), "mixes"
            )
        return mixtures

    posterior = "mix[{i}] * appeal[{i}] / chance"
    n_buyers = F.count("*").alias("n_buyers")
    appeals = normalize_counts(
        initial_counts.join(
            matrix.entries.groupBy("position").agg(n_buyers), "position"
        )
    )
    for _ in range(passes):
        observations = build_observations(appeals)
        by_product = with_likelihood(
            observations, fit_mixtures(observations, _MIXTURE_STEPS_PER_PASS)
        ).groupBy("position")
        appeals = normalize_counts(
            by_product.agg(
                build_vector(f"sum({posterior}) + {_EPSILON}").alias("counts"), n_buyers
            )
        )
    return fit_mixtures(build_observations(appeals), _FINAL_MIXTURE_STEPS), appeals


def fit_latent_interests(
    ratings: DataFrame,
    n_interests: int = 25,
    passes: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit the PLSA model and return it as ``(side, id, interest, probability)``.

    Rows with side 'customer' hold P(interest | customer); rows with side 'product' hold P(product | interest).
    """
    matrix = RatingMatrix(ratings, build_id_axis(ratings, "product_id"))
    if matrix.products.size == 0:
        return create_small_table(
            matrix.spark, [], "side string, id string, interest int, probability double"
        )
    noise = elementwise(
        f"-ln((pmod(xxhash64({seed}, position, {{i}}), 1000000) + 0.5D) / 1000000)",
        n_interests,
    )
    initial_counts = matrix.products.frame.select("position", noise.alias("counts"))
    if matrix.can_broadcast(n_interests):
        mixtures, appeals = _fit_by_broadcast(matrix, initial_counts, passes)
    else:
        mixtures, appeals = _fit_by_joins(matrix, initial_counts, passes, n_interests)
    distributions = {
        "customer": mixtures.select(
            col("customer_id").cast("string"), posexplode("mix")
        ),
        "product": appeals.join(matrix.products.frame, "position").select(
            "product_id", posexplode("appeal")
        ),
    }
    return union_with_label(
        "side",
        {
            side: df.toDF("id", "interest", "probability")
            for side, df in distributions.items()
        },
    )
