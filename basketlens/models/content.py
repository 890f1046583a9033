"""Content-based filtering: score products by the similarity of their descriptions to past purchases.

The score is the mean cosine similarity between the product and each product the customer rated. Vectors
are L2-normalized, so this reduces to one dot product with the customer's profile (the mean of those
vectors), which avoids pairwise comparisons.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from basketlens.operators.matrix import pack_cells
from basketlens.operators.ordering import Axis
from basketlens.operators.ratings import customer_history, products_per_customer
from basketlens.operators.tfidf import description_terms, term_counts, tfidf, vocabulary
from basketlens.runtime import materialize, write_tables
from basketlens.settings import TextSettings
from basketlens.sources.tables import PAIR

_VOCABULARY_SCHEMA = "term string, df bigint, idf double, position bigint"
_VECTORS_SCHEMA = "product_id string, term string, term_index bigint, weight double"


def pack_term_vectors(
    vectors: DataFrame, key: str, gathered: bool = False
) -> DataFrame:
    """Pack each vector into one sparse ``(key, terms)`` row, no longer than the vocabulary.

    The vocabulary size is at most the mean number of terms per description divided by ``min_df``,
    regardless of the number of products.
    """
    return pack_cells(vectors, [key], col("term_index"), "weight", gathered).toDF(
        key, "terms"
    )


@dataclass(frozen=True)
class ContentModel:
    """The vocabulary and the product TF-IDF vectors as ``(product_id, term, term_index, weight)``."""

    vocabulary: Axis
    vectors: DataFrame

    def item_profiles(self, products: DataFrame) -> DataFrame:
        """Return the ``terms`` and ``weights`` arrays of the given products; empty for a zero vector."""
        entry = when(col("term").isNotNull(), struct("term", "weight"))
        joined = products.select("product_id").join(self.vectors, "product_id", "left")
        packed = joined.groupBy("product_id").agg(
            sort_array(collect_list(entry)).alias("entry")
        )
        return packed.select(
            "product_id",
            col("entry.term").alias("terms"),
            col("entry.weight").alias("weights"),
        )

    def customer_profiles(
        self, ratings: DataFrame, term_col: str = "term"
    ) -> DataFrame:
        """Return the unweighted mean of each customer's product vectors as ``(customer_id, term, weight)``.

        Rating values are ignored, and products without terms count in the denominator.
        ``term_col`` may also be "term_index".
        """
        rated_pairs = ratings.select(*PAIR)
        by_term = rated_pairs.join(self.vectors, "product_id").groupBy(
            "customer_id", term_col
        )
        sums = by_term.agg(F.sum("weight").alias("weight"))
        mean = (col("weight") / col("n_products")).alias("weight")
        return sums.join(products_per_customer(rated_pairs), "customer_id").select(
            "customer_id", term_col, mean
        )

    def score(
        self, ratings: DataFrame, pairs: DataFrame, output_col: str = "score"
    ) -> DataFrame:
        """Add the content score, from 0 to 1, to each of the distinct ``pairs``."""
        pair_terms = pairs.join(self.vectors, "product_id").select(
            *PAIR, "term_index", col("weight").alias("asked_weight")
        )
        profiles = self.customer_profiles(
            customer_history(ratings, pairs), "term_index"
        )
        # The pairs need only a few of each profile's terms, so prune the rest before the shuffle.
        required_terms = pair_terms.groupBy("customer_id").agg(
            collect_set("term_index").alias("wanted")
        )
        pruned = profiles.join(required_terms, "customer_id").filter(
            array_contains("wanted", col("term_index"))
        )
        by_pair = pair_terms.join(
            pruned.drop("wanted"), ["customer_id", "term_index"]
        ).groupBy(*PAIR)
        scores = by_pair.agg(
            F.sum(col("asked_weight") * col("weight")).alias(output_col)
        )
        clipped_score = least(coalesce(output_col, lit(0.0)), lit(1.0))
        return pairs.join(scores, PAIR, "left").withColumn(output_col, clipped_score)

    def save(self, folder: str) -> None:
        """Write the vocabulary and the term weights as tables in ``folder``."""
        write_tables(
            folder, vocabulary=self.vocabulary.frame, term_weights=self.vectors
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ContentModel:
        """Load a model written by ``save``."""
        terms = spark.read.schema(_VOCABULARY_SCHEMA).parquet(f"{folder}/vocabulary")
        vectors = spark.read.schema(_VECTORS_SCHEMA).parquet(f"{folder}/term_weights")
        return cls(Axis(terms, terms.count()), vectors)


def fit_content(
    catalog: Axis, stop_words: DataFrame, settings: TextSettings = TextSettings()
) -> ContentModel:
    """Fit the vocabulary and TF-IDF vectors on a catalog, treating each product as one document."""
    terms = description_terms(catalog.frame, stop_words, settings)
    counts = materialize(term_counts(terms), "term-counts")
    vocab = vocabulary(counts, catalog.size, settings)
    return ContentModel(vocab, materialize(tfidf(counts, vocab), "vectors"))
