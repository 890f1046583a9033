"""Evaluate models on training ratings, held-out ratings and subsequent purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from basketlens.functions.draws import explode_shard_ids, uniform_draw
from basketlens.models.content import ContentModel
from basketlens.models.history import History
from basketlens.models.recommender import Recommender, build_scoring_grid
from basketlens.operators import scorers
from basketlens.operators.cleaning import drop_returns
from basketlens.operators.grid import Grid
from basketlens.operators.grid_metrics import HELD_OUT, count_nonzero, held_out_measures
from basketlens.operators.matrix import RatingMatrix
from basketlens.operators.metrics import auroc, offer_labels
from basketlens.operators.ranking import LIST_LENGTH, top_products_by_model
from basketlens.operators.ratings import drop_null_ids
from basketlens.operators.sets import union_all
from basketlens.runtime import (
    run_in_parallel,
    materialize,
    compute_num_parts,
    create_small_table,
)
from basketlens.settings import DEFAULT_SEED, ModelSettings
from basketlens.sources.tables import PAIR

# Cells sampled per class to estimate AUROC; this keeps the standard error below 0.0023.
_SAMPLE_PER_CLASS = 100_000


def matrix_shape(history: History, content: ContentModel) -> DataFrame:
    """Report the dimensions and density of the rating, TF-IDF, profile and content score matrices."""
    nonzero_counts = run_in_parallel(
        history.spark,
        history.ratings.filter(col("rating") != 0).count,
        content.vectors.count,
        lambda: content.customer_profiles(
            history.gathered_for(content.vectors), "term_index"
        ).count(),
        lambda: count_nonzero(build_scoring_grid(history, content), scorers.content),
    )
    m = history.matrix.n_customers
    n = history.catalog.size
    t = content.vocabulary.size
    shapes = [("ratings", m, n), ("tfidf", n, t), ("profiles", m, t), ("content", m, n)]
    report = create_small_table(
        history.spark,
        ((*shape, n_nonzero) for shape, n_nonzero in zip(shapes, nonzero_counts)),
        "matrix string, n_rows bigint, n_columns bigint, n_nonzero bigint",
    )
    n_cells = col("n_rows").cast("double") * col("n_columns")
    return report.withColumn("density", try_divide("n_nonzero", n_cells))


def with_held_out(grid: Grid, held_out: RatingMatrix) -> Grid:
    """Attach held-out ratings to a training grid so it can be evaluated against ``HELD_OUT``."""
    return grid.with_cells(HELD_OUT.cells, held_out)


def evaluate_holdout(
    history: History, stop_words: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Fit on 80% of the ratings and compute MSE and AUROC on every pair outside the training set."""
    train, test = history.hold_out()
    grid = Recommender.fit(train, stop_words, settings).grid()
    grid = with_held_out(grid, RatingMatrix(test, history.catalog))
    models = {name: scorers.MODELS[name] for name in ("content", "svd", "switch")}
    return held_out_measures(grid, models).select(
        "model", "n_positive", "n_negative", "mse", "auroc"
    )


def customer_auroc(recommender: Recommender, offers: DataFrame) -> DataFrame:
    """Compute the switching hybrid's per-customer AUROC on accepted versus unaccepted offers."""
    scored = materialize(
        recommender.hybrid_switch(offer_labels(offers)), "scored-offers"
    )
    return auroc(scored, ["customer_id", "source"])


def next_baskets(later_lines: DataFrame) -> DataFrame:
    """Return ``(customer_id, product_id)`` for the products bought at each customer's earliest purchase time."""
    valid_lines = drop_null_ids(drop_returns(later_lines)).filter(
        col("invoice_date").isNotNull()
    )
    min_date = F.min("invoice_date").alias("invoice_date")
    first_purchases = valid_lines.groupBy(*PAIR).agg(min_date)
    first_visits = first_purchases.groupBy("customer_id").agg(min_date)
    return first_purchases.join(first_visits, first_visits.columns, "left_semi").select(
        *PAIR
    )


def next_purchase_hit_rate(
    recommender: Recommender, later_lines: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Compute the top-``n`` hit rate on customers' next baskets for each model and a popularity baseline."""
    history = recommender.history
    baskets = next_baskets(later_lines).join(
        history.matrix.customers, "customer_id", "left_semi"
    )
    baskets = materialize(baskets, "next-baskets")
    returning_customers = baskets.select("customer_id").distinct()
    grid = (
        recommender.grid()
        .with_products(history.popularity())
        .with_customers(returning_customers, "inner")
    )
    models = {name: scorers.MODELS[name] for name in ("content", "svd", "switch")}
    models["popular"] = scorers.popular
    hits = top_products_by_model(grid, models, n).join(baskets, PAIR, "left_semi")
    hit_counts = hits.groupBy("model").agg(
        count_distinct("customer_id").alias("n_hits")
    )
    n_customers = returning_customers.count()
    customer_counts = create_small_table(
        history.spark,
        ((model, n_customers) for model in models),
        "model string, n_customers bigint",
    )
    report = customer_counts.join(hit_counts, "model", "left").fillna({"n_hits": 0})
    return report.withColumn("hit_rate", try_divide("n_hits", "n_customers"))


def _sample_unrated(matrix: RatingMatrix, stratum_size: int, seed: int) -> DataFrame:
    """Sample unrated cells with probability 1 / ``stratum_size`` without enumerating the full grid.

    Each customer's row is split into strata of ``stratum_size`` cells, and one cell is drawn from each.
    """
    strata = matrix.customers.withColumn(
        "stretch",
        explode_shard_ids(compute_num_parts(matrix.products.size, stratum_size)),
    )
    offset = pmod(xxhash64(lit(seed), "customer_id", "stretch"), lit(stratum_size))
    sampled = strata.withColumn(
        "position", col("stretch").cast("long") * stratum_size + offset
    )
    cells = sampled.filter(col("position") < matrix.products.size).join(
        matrix.products.frame, "position"
    )
    return cells.select(*PAIR).join(matrix.entries, PAIR, "left_anti")


def approx_matrix_auroc(
    recommender: Recommender,
    sample_size: int = _SAMPLE_PER_CLASS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each scorer's AUROC over the full grid from uniform samples of rated and unrated cells.

    About ``sample_size`` cells of each class are scored, regardless of grid size. The class counts
    are exact.
    """
    history = recommender.history
    n_positive = history.ratings.count()
    n_negative = history.matrix.n_customers * history.catalog.size - n_positive
    positives = history.ratings.filter(
        uniform_draw(seed, *PAIR) * n_positive < sample_size
    )
    negatives = _sample_unrated(history.matrix, max(1, n_negative // sample_size), seed)
    sample = union_all(
        positives.select(*PAIR, lit(1).alias("label")),
        negatives.withColumn("label", lit(0)),
    )
    sample = materialize(sample, "sample")
    content = col("content_score")
    svd = col("svd_score")
    scores = {
        "content": content,
        "svd": svd,
        "product": svd * content,
        "switch": when(col("cold"), content).otherwise(svd),
    }
    scored = recommender.both_scores(sample).join(sample, PAIR).withColumns(scores)
    estimates = auroc(scored.unpivot("label", [*scores], "model", "score"), ["model"])
    class_counts = create_small_table(
        history.spark,
        ((model, n_positive, n_negative) for model in scores),
        "model string, n_positive bigint, n_negative bigint",
    )
    return class_counts.join(estimates.select("model", "auroc"), "model", "left")
