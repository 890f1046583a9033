"""Product similarity based on descriptions, basket co-occurrence and shared customers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, sqrt, when

from basketlens.functions.arrays import SparseRows
from basketlens.functions.scores import quantize_score, quantize_score_array
from basketlens.operators.cleaning import drop_returns
from basketlens.operators.gram import BlockedRows, Gram, GramTile
from basketlens.operators.matrix import RatingMatrix
from basketlens.operators.ordering import Axis, build_axis, top_per_group
from basketlens.operators.ratings import customer_history
from basketlens.runtime import run_in_parallel, materialize
from basketlens.sources.tables import PAIR


def _build_cosine_gram(vectors: DataFrame, products: Axis) -> Gram:
    indexed = vectors.join(products.positions("product_id"), "product_id")
    return Gram(BlockedRows.of(indexed, "term_index", "weight"))


def _build_incidence_matrix(df: DataFrame, row_key: str, products: Axis) -> BlockedRows:
    """Build a matrix with a 1 for each row of ``df``, which must be unique on ``row_key`` and product id."""
    indexed = df.select(row_key, "product_id").join(
        products.positions("product_id"), "product_id"
    )
    return BlockedRows.of(indexed.withColumn("one", lit(1.0)), row_key, "one")


def _join_product_ids(df: DataFrame, products: Axis, partner_id_col: str) -> DataFrame:
    ids = products.positions("product_id")
    return df.join(ids, "position").join(ids.toDF(partner_id_col, "partner"), "partner")


def item_similarity(vectors: DataFrame, products: Axis, n: int = 10) -> DataFrame:
    """Return each product's ``n`` nearest neighbours by cosine similarity, among products sharing a term."""
    top_n = _join_product_ids(
        _build_cosine_gram(vectors, products).top_partners(n),
        products,
        "similar_product_id",
    )
    cosine = least("score", lit(1.0)).alias("cosine")
    return top_n.select("product_id", "rank", "similar_product_id", cosine)


def history_similarity(
    vectors: DataFrame, ratings: DataFrame, products: Axis, pairs: DataFrame, n: int = 3
) -> DataFrame:
    """Explain each distinct pair by returning the customer's ``n`` rated products most similar to its product."""

    def select_top_in_tile(
        tile: GramTile, blocks: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        queries = SparseRows.from_arrow(blocks["left"])
        history = SparseRows.from_arrow(blocks["right"])
        for i, j in queries.meetings(history):
            cosine = tile.at(queries.columns[i], history.columns[j])
            positive_idx = np.flatnonzero(cosine > 0)
            # The sort is stable and the history is in ascending product order, which breaks ties.
            sorted_idx = positive_idx[
                np.lexsort(
                    (-quantize_score_array(cosine[positive_idx]), i[positive_idx])
                )
            ]
            top_idx = sorted_idx[
                np.arange(len(sorted_idx))
                - np.searchsorted(i[sorted_idx], i[sorted_idx])
                < n
            ]
            yield pa.record_batch(
                {
                    "customer_id": blocks["row"].to_numpy()[queries.rows[i[top_idx]]],
                    "position": tile.first_row + queries.columns[i[top_idx]],
                    "partner": tile.first_column + history.columns[j[top_idx]],
                    "cosine": np.minimum(cosine[top_idx], 1.0),
                }
            )

    gram, query_matrix, history_matrix = run_in_parallel(
        ratings.sparkSession,
        lambda: _build_cosine_gram(vectors, products),
        lambda: _build_incidence_matrix(pairs, "customer_id", products),
        lambda: _build_incidence_matrix(
            customer_history(ratings, pairs), "customer_id", products
        ),
    )
    schema = "customer_id long, position long, partner long, cosine double"
    candidates = gram.look_up(query_matrix, history_matrix, select_top_in_tile, schema)
    top_n = top_per_group(
        candidates,
        ["customer_id", "position"],
        [quantize_score("cosine").desc(), "partner"],
        n,
    )
    with_ids = _join_product_ids(top_n, products, "bought_product_id")
    return with_ids.select(*PAIR, "rank", "bought_product_id", "cosine")


def bought_together(lines: DataFrame, n: int = 5) -> DataFrame:
    """Return each product's top ``n`` co-purchased products by invoice count, with confidence and lift."""
    items = drop_returns(lines).select("invoice_no", "product_id").dropna().distinct()
    items = materialize(items, "basket-items")
    products, n_baskets = run_in_parallel(
        lines.sparkSession,
        lambda: build_axis(items.groupBy("product_id").count(), ["product_id"]),
        items.select("invoice_no").distinct().count,
    )
    top_n = Gram(_build_incidence_matrix(items, "invoice_no", products)).top_partners(n)
    other_products = products.frame.toDF("other_product_id", "other_count", "partner")
    confidence = col("score") / col("count")
    return (
        top_n.join(products.frame, "position")
        .join(other_products, "partner")
        .select(
            "product_id",
            "rank",
            "other_product_id",
            col("score").cast("long").alias("n_together"),
            confidence.alias("confidence"),
            (confidence * n_baskets / col("other_count")).alias("lift"),
        )
    )


def _weighted_sums(tile: GramTile, blocks: pa.Table) -> Iterator[pa.RecordBatch]:
    queries = SparseRows.from_arrow(blocks["left"])
    history = SparseRows.from_arrow(blocks["right"])
    sums = np.zeros(len(queries.columns))
    for i, j in queries.meetings(history):
        np.add.at(
            sums, i, tile.at(queries.columns[i], history.columns[j]) * history.values[j]
        )
    yield pa.record_batch(
        {
            "customer_id": blocks["row"].to_numpy()[queries.rows],
            "position": tile.first_row + queries.columns,
            "votes": sums,
        }
    )


def user_neighbour_scores(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Score distinct known pairs by summing other customers' ratings, weighted by cosine similarity.

    The sum over neighbours v of cos(u, v) * R[v, j] equals dot(R[u] / |R[u]|, G[j]), where G is the Gram
    matrix of the rows R[v] / sqrt|R[v]|. This includes every neighbour without pairwise customer
    comparisons. The customer's own contribution is then subtracted.
    """
    entries = matrix.entries
    norms = entries.groupBy("customer_id").agg(
        sqrt(F.sum(col("rating") ** 2)).alias("length")
    )
    scaled = entries.join(norms.filter(col("length") > 0), "customer_id").select(
        "customer_id",
        "position",
        (col("rating") / col("length")).alias("unit"),
        (col("rating") / sqrt("length")).alias("damped"),
    )
    scaled = materialize(scaled, "scaled-ratings")
    gram, query_matrix, history_matrix = run_in_parallel(
        matrix.spark,
        lambda: Gram(BlockedRows.of(scaled, "customer_id", "damped")),
        lambda: _build_incidence_matrix(pairs, "customer_id", matrix.products),
        lambda: BlockedRows.of(customer_history(scaled, pairs), "customer_id", "unit"),
    )
    join_keys = ["customer_id", "position"]
    partial_sums = gram.look_up(
        query_matrix,
        history_matrix,
        _weighted_sums,
        "customer_id long, position long, votes double",
    )
    rater_counts = entries.groupBy("position").agg(count("*").alias("n_raters"))
    joined = (
        pairs.join(matrix.products.positions("product_id"), "product_id")
        .join(rater_counts, "position", "left")
        .join(
            partial_sums.groupBy(*join_keys).agg(F.sum("votes").alias("votes")),
            join_keys,
            "left",
        )
        .join(
            entries.select(*join_keys, "rating", lit(1).alias("own")), join_keys, "left"
        )
        .fillna(0, ["n_raters", "votes", "rating", "own"])
    )
    n_raters = col("n_raters") - col("own")
    score = when(n_raters > 0, col("votes") - col("rating")).otherwise(0.0)
    return joined.select(*PAIR, score.alias("score"), n_raters.alias("n_raters"))
