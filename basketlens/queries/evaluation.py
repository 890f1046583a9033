"""Model evaluation and hyperparameter tuning queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.models import evaluation, tuning
from basketlens.operators import grid_metrics
from basketlens.operators.scorers import MODELS
from basketlens.queries import inputs
from basketlens.sources.tables import read_table


def matrix_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four scorers' mean squared error over the full matrix, for cold-start, warm and all customers."""
    return grid_metrics.matrix_mse_by_segment(
        inputs.fit_default_recommender(spark, data_dir).grid(), MODELS
    )


def matrix_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four scorers' exact AUROC over the full matrix, with purchased pairs as positives."""
    return grid_metrics.matrix_auroc(
        inputs.fit_default_recommender(spark, data_dir).grid(), MODELS
    )


def approx_matrix_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ``matrix_auroc`` for grids too large to score exhaustively."""
    return evaluation.approx_matrix_auroc(
        inputs.fit_default_recommender(spark, data_dir)
    )


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the models on 80% of the ratings, and report error and AUROC on pairs outside the training set."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return evaluation.evaluate_holdout(inputs.history(spark, data_dir), stop_words)


def customer_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-customer AUROC of the final scores on offers, with accepted offers as positives."""
    offers = read_table(spark, data_dir, "offer_outcomes")
    return evaluation.customer_auroc(
        inputs.fit_default_recommender(spark, data_dir), offers
    )


def next_purchase_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the next-basket hit rate of the recommendations with a best-seller baseline."""
    future_purchases = inputs.load_feed_lines(spark, data_dir)
    return evaluation.next_purchase_hit_rate(
        inputs.fit_default_recommender(spark, data_dir), future_purchases
    )


def tune_svd_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the SVD rank from 5, 10, 25 and 50 using held-out ratings."""
    return tuning.tune_svd_rank(inputs.history(spark, data_dir))


def cross_validate_svd_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the SVD rank by three-fold cross-validation, and report the variation across folds."""
    return tuning.cross_validate_svd_rank(inputs.history(spark, data_dir))


def tune_content_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the content model's n-gram length and minimum document frequency using held-out ratings."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return tuning.tune_content_settings(inputs.history(spark, data_dir), stop_words)


def cross_validate_content_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the content model's settings by three-fold cross-validation, with one row per setting and fold."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return tuning.cross_validate_content_settings(
        inputs.history(spark, data_dir), stop_words
    )
