"""Hybrid model queries, including the recommendations served to the app."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.models import merchants
from basketlens.operators.ranking import recommend_top_n
from basketlens.plans import deliveries
from basketlens.queries import inputs
from basketlens.runtime import scratch_folder
from basketlens.sources.tables import read_table


def recommend_next_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five unpurchased products that each customer is most likely to buy next."""
    recommender = inputs.fit_default_recommender(spark, data_dir)
    return deliveries.publish_recommendations(
        recommender, scratch_folder(spark, "published")
    )


def hybrid_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requested pairs by multiplying the collaborative and content scores."""
    return inputs.fit_default_recommender(spark, data_dir).hybrid_product(
        inputs.load_requested_pairs(spark, data_dir)
    )


def hybrid_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requested pairs with the content model for cold-start customers, and the collaborative model otherwise."""
    return inputs.fit_default_recommender(spark, data_dir).hybrid_switch(
        inputs.load_requested_pairs(spark, data_dir)
    )


def hybrid_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requested pairs with a weighted blend: 80% content for cold-start customers, 20% otherwise."""
    return inputs.fit_default_recommender(spark, data_dir).hybrid_weighted(
        inputs.load_requested_pairs(spark, data_dir)
    )


def rank_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top five viewed but unpurchased products, for use in reminders."""
    recommender = inputs.fit_default_recommender(spark, data_dir)
    viewed_scores = recommender.hybrid_switch(
        inputs.load_requested_pairs(spark, data_dir)
    )
    return recommend_top_n(viewed_scores, exclude=recommender.history.ratings)


def write_score_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``hybrid_switch`` results to a CSV file of matrix indices and scores, and read it back."""
    return deliveries.deliver_score_triples(
        inputs.fit_default_recommender(spark, data_dir),
        read_table(spark, data_dir, "score_requests"),
        scratch_folder(spark, "triples"),
    )


def merchant_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the catalog coverage and customer reach of the recommendations for each merchant."""
    listings = read_table(spark, data_dir, "merchant_listings")
    return merchants.merchant_exposure(
        inputs.fit_default_recommender(spark, data_dir).recommend(), listings
    )
