"""Similarity search, segmentation and approximate retrieval on SVD customer embeddings.

The embeddings preserve the norms of, and angles between, the customers' full score vectors, so these
jobs process a few factors per customer instead of one score per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, least, lit, sqrt, when

from basketlens.functions.vectors import dot, elementwise
from basketlens.models.history import History
from basketlens.models.svd import SvdModel
from basketlens.operators.ordering import top_per_group
from basketlens.operators.ranking import LIST_LENGTH
from basketlens.operators.vector_search import (
    approximate_top_n,
    fit_centroids,
    assign_cells,
)
from basketlens.runtime import materialize
from basketlens.settings import DEFAULT_SEED, SearchSettings

# An embedding with a norm below this threshold has no meaningful direction.
MIN_EMBEDDING_NORM = 0.001


def normalized_customer_embeddings(model: SvdModel, ratings: DataFrame) -> DataFrame:
    """Return L2-normalized embeddings as ``(customer_id, taste)``, with null where the norm is too small."""
    with_norm = model.fold_in(ratings).withColumn(
        "length", sqrt(dot("factors", "factors", model.n_factors))
    )
    embedding = when(
        col("length") >= MIN_EMBEDDING_NORM,
        elementwise("factors[{i}] / length", model.n_factors),
    )
    return materialize(
        with_norm.select("customer_id", embedding.alias("taste")), "tastes"
    )


def approx_similar_customers(
    model: SvdModel,
    ratings: DataFrame,
    n: int = 10,
    search: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find ``n`` approximate nearest neighbours per customer with an embedding, with exact cosine scores."""
    embeddings = normalized_customer_embeddings(model, ratings).dropna()
    # Keeping n + 1 customers per identical embedding is enough to fill any top-n list without self-matches.
    embedding_key = elementwise("cast(rint(taste[{i}] * 1e9) as long)", model.n_factors)
    candidates = top_per_group(
        embeddings, [embedding_key], ["customer_id"], n + 1
    ).drop("rank")
    self_pairs = embeddings.select("customer_id", "customer_id").toDF("query", "item")
    items = materialize(candidates.toDF("item", "vector"), "candidates")
    neighbours = approximate_top_n(
        embeddings.toDF("query", "vector"), items, self_pairs, n, search
    )
    clipped = neighbours.withColumn("score", least("score", lit(1.0)))
    return clipped.toDF("customer_id", "rank", "similar_customer_id", "cosine")


def approx_svd_top_products(
    model: SvdModel,
    history: History,
    n: int = LIST_LENGTH,
    search: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each customer's approximate top ``n`` unrated products, searching a small catalog subset."""
    positions = history.catalog.positions("product_id", "item")
    top_items = approximate_top_n(
        materialize(
            model.fold_in(history.gathered_ratings).toDF("query", "vector"),
            "customer-factors",
        ),
        positions.join(model.product_factors, "product_id").select(
            "item", col("factors").alias("vector")
        ),
        history.matrix.entries.select("customer_id", "position").toDF("query", "item"),
        n,
        search,
    )
    top_products = top_items.join(positions, "item").withColumnRenamed(
        "query", "customer_id"
    )
    return top_products.select("customer_id", "rank", "product_id", "score")


def customer_segments(
    model: SvdModel, ratings: DataFrame, n_segments: int = 20, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Cluster the normalized customer embeddings with k-means.

    Returns each customer's ``segment`` and ``distance`` to its centroid (both null if the embedding is
    null), and each segment's ``n_customers`` and ``centre``.
    """
    embeddings = normalized_customer_embeddings(model, ratings)
    points = embeddings.dropna().toDF("customer_id", "vector")
    if points.isEmpty():
        members = points.withColumn("segment", lit(0))
    else:
        centroids = fit_centroids(points, n_segments, seed, maxIter=30, tol=1e-3)
        assigned = assign_cells(points, centroids, 1, nearest=True)
        members = assigned.withColumn("segment", col("cells")[0].cast("int"))

    mean = elementwise("avg(vector[{i}])", model.n_factors)
    segments = members.groupBy("segment").agg(
        count("*").alias("n_customers"), mean.alias("centre")
    )
    segments = materialize(segments, "centres")
    assigned = members.join(segments, "segment").withColumn(
        "offset", elementwise("vector[{i}] - centre[{i}]", model.n_factors)
    )
    distance = sqrt(dot("offset", "offset", model.n_factors)).alias("distance")
    unassigned = embeddings.filter(col("taste").isNull()).select("customer_id")
    assignments = assigned.select("customer_id", "segment", distance)
    return assignments.unionByName(unassigned, allowMissingColumns=True), segments
