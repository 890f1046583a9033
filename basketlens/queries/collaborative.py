"""Collaborative filtering queries: latent factors, nearest neighbours and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.models import tastes
from basketlens.models.recommender import build_scoring_grid
from basketlens.models.svd import truncated_svd as fit_svd
from basketlens.operators import scorers, similarity
from basketlens.operators.ranking import top_products
from basketlens.plans import deliveries, wide_views
from basketlens.queries import inputs
from basketlens.runtime import run_in_parallel, scratch_folder
from basketlens.sources.tables import PAIR, read_table


def truncated_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the top 25 latent factors of the rating matrix, and report how much each explains."""
    history = inputs.history(spark, data_dir)
    model = deliveries.publish_factors(history, scratch_folder(spark, "factors"))
    return model.spectrum(history.ratings)


def svd_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each requested pair of known ids using the rank-25 approximation of the rating matrix."""
    history = inputs.history(spark, data_dir)
    model, pairs = run_in_parallel(
        spark,
        lambda: fit_svd(history.matrix),
        lambda: history.known_pairs(inputs.load_requested_pairs(spark, data_dir)),
    )
    return model.score(history.gathered_ratings, pairs.select(*PAIR))


def svd_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top five unpurchased products by collaborative score."""
    history = inputs.history(spark, data_dir)
    return top_products(
        build_scoring_grid(history, svd=fit_svd(history.matrix)), scorers.svd
    )


def best_seller_wide_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all customers' ratings and collaborative scores for the twenty best sellers as wide tables."""
    history = inputs.history(spark, data_dir)
    output = scratch_folder(spark, "views")
    return wide_views.publish_wide_views(
        history, fit_svd(history.matrix), wide_views.best_sellers(history), output
    )


def svd_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products to each new customer in the feed by folding them into the saved SVD model."""
    history = inputs.history(spark, data_dir)
    output = scratch_folder(spark, "factors")
    deliveries.publish_factors(history, output)
    saved_factors = deliveries.published_factors(spark, output)
    return deliveries.recommend_to_newcomers(
        saved_factors, history, inputs.load_feed_lines(spark, data_dir)
    )


def approx_svd_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``svd_top_products`` by scoring only a small subset of the catalog for each customer."""
    history = inputs.history(spark, data_dir)
    return tastes.approx_svd_top_products(fit_svd(history.matrix), history)


def approx_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's ten approximate nearest neighbours without an all-pairs comparison."""
    history = inputs.history(spark, data_dir)
    return tastes.approx_similar_customers(
        fit_svd(history.matrix), history.gathered_ratings
    )


def user_neighbour_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requested pairs using other customers' ratings, weighted by customer similarity."""
    history = inputs.history(spark, data_dir)
    pairs = history.known_pairs(inputs.load_requested_pairs(spark, data_dir))
    return similarity.user_neighbour_scores(history.matrix, pairs.select(*PAIR))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products that most often co-occur with each product on an invoice."""
    return similarity.bought_together(read_table(spark, data_dir, "purchases"))
