"""L2-normalized TF-IDF vectors for product descriptions, stored as one row per product and term."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    log,
    posexplode_outer,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from basketlens.functions.text import ngrams, tokenize
from basketlens.operators.ordering import Axis, build_axis, rank_by_measure
from basketlens.runtime import create_small_table
from basketlens.settings import TextSettings


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's English stop words, for use when no custom list is provided.

    Contractions are tokenized the same way as descriptions, so "don't" filters out the token "don".
    """
    words = StopWordsRemover.loadDefaultStopWords("english")
    words_df = create_small_table(spark, ((word,) for word in words), "word string")
    return words_df.select(explode(tokenize(col("word"))).alias("word")).distinct()


def remove_stop_words(tokenized: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add a ``words`` column to ``(product_id, tokens)`` with stop words removed and token order preserved."""
    stop_tokens = stop_words.select(
        col("word").alias("token"), lit(True).alias("stop")
    ).distinct()
    tokens = tokenized.select(
        "product_id", posexplode_outer("tokens").alias("place", "token")
    )
    indexed_token = when(col("token").isNotNull(), struct("place", "token"))
    by_product = tokens.join(stop_tokens, "token", "left").groupBy("product_id")
    return by_product.agg(
        sort_array(collect_list(indexed_token))["token"].alias("tokens"),
        sort_array(collect_list(when(isnull("stop"), indexed_token)))["token"].alias(
            "words"
        ),
    )


def description_terms(
    products: DataFrame, stop_words: DataFrame, settings: TextSettings = TextSettings()
) -> DataFrame:
    """Extract ``(product_id, tokens, words, terms)`` from a DataFrame with one description per product.

    N-grams are built after stop word removal, so "box of tea" yields the term "box tea".
    """
    if settings.extra_stop_words:
        extra_rows = ((word,) for word in settings.extra_stop_words)
        stop_words = stop_words.unionByName(
            create_small_table(products.sparkSession, extra_rows, "word string")
        )
    tokens = tokenize(col("description"), settings.lowercase).alias("tokens")
    filtered = remove_stop_words(products.select("product_id", tokens), stop_words)
    return filtered.withColumn("terms", ngrams(col("words"), *settings.ngram_range))


def term_counts(terms: DataFrame) -> DataFrame:
    """Return the term frequencies of each description as ``(product_id, term, count)``."""
    occurrences = terms.select("product_id", explode("terms").alias("term"))
    return occurrences.groupBy("product_id", "term").count()


def vocabulary(
    counts: DataFrame, n_products: int, settings: TextSettings = TextSettings()
) -> Axis:
    """Build an alphabetical ``(term, df, idf)`` vocabulary of terms within the document frequency bounds."""
    # Use exact fractions so that a bound equal to a whole number of products stays inclusive.
    min_doc_count = math.ceil(Fraction(str(settings.min_df)) * n_products)
    max_doc_count = math.floor(Fraction(str(settings.max_df)) * n_products)
    terms = counts.groupBy("term").agg(
        count("*").alias("df"), F.sum("count").alias("uses")
    )
    terms = terms.filter(col("df").between(min_doc_count, max_doc_count))
    if settings.max_features is not None:
        terms = rank_by_measure(terms, "uses", ["term"]).filter(
            col("rank") <= settings.max_features
        )
    idf = log((1 + n_products) / (1 + col("df"))) + 1
    return build_axis(terms.select("term", "df", idf.alias("idf")), ["term"])


def l2_normalize(vectors: DataFrame, key: str = "product_id") -> DataFrame:
    """Scale each key's ``weight`` values to unit L2 norm, leaving zero vectors unchanged."""
    norm = sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy(key)))
    return vectors.withColumn("weight", coalesce(try_divide("weight", norm), lit(0.0)))


def tfidf(counts: DataFrame, terms: Axis) -> DataFrame:
    """Return L2-normalized TF-IDF vectors over the vocabulary as ``(product_id, term, term_index, weight)``."""
    weighted = counts.join(terms.frame, "term").select(
        "product_id",
        "term",
        col("position").alias("term_index"),
        (col("count") * col("idf")).alias("weight"),
    )
    return l2_normalize(weighted)
