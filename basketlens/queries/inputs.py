"""Input loading and model setup helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.models.history import History
from basketlens.models.recommender import Recommender
from basketlens.operators.cleaning import clean_lines, flatten_properties
from basketlens.operators.ratings import distinct_pairs
from basketlens.sources.tables import read_table


def load_cleaned_lines(
    spark: SparkSession, data_dir: str, sequence_col: str | None = None
) -> DataFrame:
    """Load and clean the historical purchase lines."""
    return clean_lines(read_table(spark, data_dir, "purchases"), sequence_col)


def history(spark: SparkSession, data_dir: str) -> History:
    """Build the ratings and product catalog from the purchase history."""
    return History.of(read_table(spark, data_dir, "purchases"))


def fit_default_recommender(spark: SparkSession, data_dir: str) -> Recommender:
    """Fit the recommender on the purchase history with default settings."""
    return Recommender.fit(
        history(spark, data_dir), read_table(spark, data_dir, "stop_words")
    )


def load_requested_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct customer-product pairs from the app's score requests."""
    return distinct_pairs(read_table(spark, data_dir, "score_requests"))


def load_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the live feed events received so far and flatten them into purchase lines."""
    return flatten_properties(read_table(spark, data_dir, "purchase_events"))


def load_retraining_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    """Load the purchases, exports, feed lines, stop words and offers, in ``retrain_and_promote`` argument order."""
    purchases, exports, stop_words, offers = (
        read_table(spark, data_dir, name)
        for name in ("purchases", "event_exports", "stop_words", "offer_outcomes")
    )
    return purchases, exports, load_feed_lines(spark, data_dir), stop_words, offers
