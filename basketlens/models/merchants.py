"""Merchant analytics: recommendation exposure and target audiences for new products."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, explode, try_divide

from basketlens.models.content import ContentModel, pack_term_vectors
from basketlens.models.history import History
from basketlens.operators import scorers
from basketlens.operators.grid import Grid
from basketlens.operators.ordering import build_axis
from basketlens.operators.ranking import top_customers
from basketlens.operators.ratings import first_descriptions
from basketlens.operators.tfidf import description_terms, term_counts, tfidf
from basketlens.runtime import materialize
from basketlens.settings import TextSettings


def merchant_exposure(recommendations: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute each merchant's catalog coverage, recommendation count and customer reach."""
    merchant_products = materialize(
        listings.select("merchant_id", "product_id").distinct(), "ranges"
    )
    listed_counts = merchant_products.groupBy("merchant_id").agg(
        count("product_id").alias("n_listed")
    )
    by_merchant = recommendations.join(merchant_products, "product_id").groupBy(
        "merchant_id"
    )
    recommended_counts = by_merchant.agg(
        count_distinct("product_id").alias("n_recommended"),
        count("*").alias("n_slots"),
        count_distinct("customer_id").alias("n_customers"),
    )
    exposure = listed_counts.join(recommended_counts, "merchant_id", "left").fillna(0)
    return exposure.withColumn("coverage", try_divide("n_recommended", "n_listed"))


def new_product_audience(
    history: History,
    content: ContentModel,
    listings: DataFrame,
    stop_words: DataFrame,
    settings: TextSettings = TextSettings(),
    n: int = 10,
) -> DataFrame:
    """Return the top ``n`` customers for each listed product with no purchases.

    These products have no ratings, so the text of their first listing is scored against every customer
    profile. ``stop_words`` and ``settings`` must match those used to fit ``content``.
    """
    unsold = listings.join(history.catalog.frame, "product_id", "left_anti")
    terms = description_terms(
        first_descriptions(unsold, ["listing_id"]), stop_words, settings
    )
    vectors = pack_term_vectors(
        tfidf(term_counts(terms), content.vocabulary), "product_id"
    )
    products = build_axis(vectors, ["product_id"])

    used_terms = products.frame.select(explode("terms.columns").alias("term_index"))
    filtered_vectors = materialize(
        content.vectors.join(used_terms, "term_index", "left_semi"), "shared-terms"
    )
    weights = replace(content, vectors=filtered_vectors).customer_profiles(
        history.gathered_for(filtered_vectors), "term_index"
    )
    profiles = pack_term_vectors(
        weights, "customer_id", gathered=history.matrix.n_bands == 1
    )
    return top_customers(
        Grid.of(profiles, history.line_counts.count(), products), scorers.content, n
    )
