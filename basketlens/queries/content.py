"""Content-based filtering queries, from tokenization to recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketlens.models import evaluation, merchants
from basketlens.models.content import ContentModel, fit_content
from basketlens.models.history import History, catalog_axis, materialize_pair_totals
from basketlens.models.recommender import build_scoring_grid
from basketlens.operators import scorers, similarity, tfidf
from basketlens.operators.ordering import Axis
from basketlens.operators.ranking import top_products
from basketlens.operators.ratings import product_catalog
from basketlens.queries import inputs
from basketlens.runtime import run_in_parallel
from basketlens.settings import COLOUR_WORDS, TextSettings
from basketlens.sources.tables import PAIR, read_table


def _catalog_and_model(
    spark: SparkSession, data_dir: str, settings: TextSettings = TextSettings()
) -> tuple[Axis, ContentModel]:
    catalog = catalog_axis(read_table(spark, data_dir, "purchases"))
    return catalog, fit_content(
        catalog, read_table(spark, data_dir, "stop_words"), settings
    )


def _history_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[History, ContentModel]:
    totals, (catalog, model) = run_in_parallel(
        spark,
        lambda: materialize_pair_totals(inputs.load_cleaned_lines(spark, data_dir)),
        lambda: _catalog_and_model(spark, data_dir),
    )
    return History.of_totals(totals, catalog), model


def description_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's lowercase tokens, words after stop word removal, and unigram and bigram terms."""
    catalog = product_catalog(read_table(spark, data_dir, "purchases"))
    return tfidf.description_terms(catalog, read_table(spark, data_dir, "stop_words"))


def term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms with a document frequency of 0.03% to 50%, indexed alphabetically, with their IDF."""
    catalog = catalog_axis(read_table(spark, data_dir, "purchases"))
    terms = tfidf.description_terms(
        catalog.frame, read_table(spark, data_dir, "stop_words")
    )
    vocabulary = tfidf.vocabulary(tfidf.term_counts(terms), catalog.size).frame
    return vocabulary.select("term", col("position").alias("term_index"), "df", "idf")


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's L2-normalized TF-IDF vector, one row per term."""
    _, model = _catalog_and_model(spark, data_dir)
    return model.vectors.drop("term_index")


def tfidf_extra_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``tfidf_vectors`` without colour words, so that colour variants of a product get similar vectors."""
    _, model = _catalog_and_model(
        spark, data_dir, TextSettings(extra_stop_words=COLOUR_WORDS)
    )
    return model.vectors.drop("term_index")


def item_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vectors of the catalog products in ``score_requests``, as arrays of terms and weights."""
    catalog, model = _catalog_and_model(spark, data_dir)
    requested_products = (
        read_table(spark, data_dir, "score_requests").select("product_id").distinct()
    )
    return model.item_profiles(
        catalog.frame.join(requested_products, "product_id", "left_semi")
    )


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's content profile: the mean TF-IDF vector of the products they rated."""
    history, model = _history_and_model(spark, data_dir)
    return model.customer_profiles(history.gathered_for(model.vectors))


def content_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each requested pair of known ids by the product's similarity to the customer's purchases."""
    history, model = _history_and_model(spark, data_dir)
    pairs = history.known_pairs(inputs.load_requested_pairs(spark, data_dir))
    return model.score(history.gathered_for(model.vectors), pairs.select(*PAIR))


def history_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each requested pair's score with the three most similar products that the customer purchased."""
    history, model = _history_and_model(spark, data_dir)
    pairs = inputs.load_requested_pairs(spark, data_dir)
    return similarity.history_similarity(
        model.vectors, history.ratings, history.catalog, pairs
    )


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ten most similar products by description."""
    catalog, model = _catalog_and_model(spark, data_dir)
    return similarity.item_similarity(model.vectors, catalog)


def content_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top five unpurchased products by content score."""
    return top_products(
        build_scoring_grid(*_history_and_model(spark, data_dir)), scorers.content
    )


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dimensions and density of the rating, TF-IDF, profile and content score matrices."""
    return evaluation.matrix_shape(*_history_and_model(spark, data_dir))


def new_product_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by content score for each listed product with no sales yet."""
    return merchants.new_product_audience(
        *_history_and_model(spark, data_dir),
        read_table(spark, data_dir, "merchant_listings"),
        read_table(spark, data_dir, "stop_words"),
    )
