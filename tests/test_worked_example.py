"""Tests on a dataset of 19 purchase lines, with every intermediate result computed independently."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.models.content import fit_content
from basketlens.models.history import History
from basketlens.models.recommender import Recommender, build_scoring_grid
from basketlens.models.svd import truncated_svd
from basketlens.operators import profiling, scorers
from basketlens.operators.cleaning import clean_lines, drop_returns
from basketlens.operators.grid import Grid, densify_scores
from basketlens.operators.matrix import pivot_columns
from basketlens.operators.ratings import cold_start_customers, products_per_customer
from basketlens.operators.splits import stratified_split
from basketlens.runtime import create_small_table
from basketlens.settings import ModelSettings, TextSettings
from tests.helpers import assert_rows, purchases
from tests.shop import make_line

# Invoice, customer, product, description, quantity and unit price.
LINES = [
    ("I1", 1, "A", "RED GIFT MUG", 1, 1.0),
    ("I1", 1, "B", "RED GIFT BOX OF TEA", 3, 1.0),
    ("I1", 1, "C", "BLUE GIFT MUG", 2, 3.5),
    ("I2", 1, "A", "RENAMED CUP", 7, 1.0),
    ("I2", 1, "D", "RED T-LIGHT GIFT", 5, 3.0),
    ("I3", 2, "B", "RED GIFT BOX OF TEA", 1, 1.0),
    ("I3", 2, "C", "BLUE GIFT MUG", 6, 2.5),
    ("I3", 2, "D", "RED T-LIGHT GIFT", 1, 3.0),
    ("I3", 2, "E", "TEA TEA POT", 31, 1.0),
    ("I3", 2, "F", "THE", 2, 0.0),
    ("I4", 3, "A", "RED GIFT MUG", 3, 1.0),
    ("I4", 3, "A", "RED GIFT MUG", 3, 1.0),
    ("I4", 3, "E", "TEA TEA POT", 1, 1.0),
    ("I4", 3, "F", "THE", 1, 7.0),
    ("I5", 3, "E", "TEA TEA POT", 7, 1.0),
    ("I6", 4, "C", "BLUE GIFT MUG", 2, 3.5),
    ("I6", 4, "B", "RED GIFT BOX OF TEA", 0, 1.0),
    ("R1", 1, "D", "RED T-LIGHT GIFT", -5, 3.0),
    ("R2", 5, "G", "GREEN VASE", -2, 4.0),
]
RATINGS = [
    [2, 2, 3, 4, 0, 0],
    [0, 1, 4, 2, 5, 0],
    [2, 0, 0, 0, 2, 3],
    [0, 0, 3, 0, 0, 0],
]
CONTENT = [
    [0.489970, 0.362214, 0.366346, 0.319904, 0.064174, 0],
    [0.191976, 0.274737, 0.200000, 0.223398, 0.251339, 0],
    [0.333333, 0.196188, 0.155129, 0.054208, 0.333333, 0],
    [0.465386, 0, 1, 0, 0, 0],
]
SVD = [
    [0.915348, 1.704420, 3.701123, 3.408841, 0.265875, -0.919872],
    [1.120007, 1.086493, 3.850340, 2.172987, 4.442579, 1.152537],
    [0.228309, -0.229069, 0.478967, -0.458138, 2.762452, 1.262335],
    [0.378036, 0.597783, 1.456488, 1.195567, 0.547230, -0.137877],
]
ERRORS = {"content": 3.541353, "svd": 0.743209, "product": 2.505021, "switch": 1.033860}
AUROCS = {"content": 0.818182, "svd": 0.916084, "product": 0.895105, "switch": 0.895105}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        make_line(
            customer,
            product,
            quantity,
            invoice_no=invoice,
            description=description,
            unit_price=price,
        )
        for invoice, customer, product, description, quantity, price in LINES
    ]
    return purchases(spark, rows)


@pytest.fixture(scope="module")
def stop_words(spark):
    return create_small_table(spark, [("of",), ("the",)], "word string")


@pytest.fixture(scope="module")
def model(lines, stop_words):
    return Recommender.fit(History.of(lines), stop_words, ModelSettings(n_factors=2))


def collect_dense_scores(grid, scorer):
    return np.array(
        [row.scores for row in sorted(densify_scores(grid, scorer).collect())]
    )


def test_cleaning_drops_returns_then_duplicates_and_is_idempotent(lines):
    cleaned_df = clean_lines(lines, "line_no")
    assert (drop_returns(lines).count(), cleaned_df.count()) == (16, 15)
    assert_rows(clean_lines(cleaned_df, "line_no"), cleaned_df)


def test_net_quantity_includes_returns_and_duplicates(lines):
    expected = zip("EACBFDG", (39, 14, 10, 4, 3, 1, -2), range(1, 8))
    assert_rows(profiling.net_quantity(lines, "product_id"), expected)


def test_ratings_are_mean_of_log_values(model):
    assert collect_dense_scores(
        Grid.of_ratings(model.history.matrix), scorers.stored
    ) == pytest.approx(np.array(RATINGS))
    assert_rows(
        products_per_customer(model.history.ratings), [(1, 4), (2, 5), (3, 3), (4, 1)]
    )
    summary_df = profiling.describe_numeric(
        {"ratings": (model.history.ratings, ["rating"])}
    )
    assert_rows(
        summary_df, [("ratings", "rating", 13, 2.538462, 1.330124, 0, 2, 2, 3, 5)], 1e-6
    )


def test_pivot_on_selected_products_distinguishes_zero_from_missing(model):
    pivoted_df = pivot_columns(model.history.ratings, ["F", "A", "no.such"], fill=-1.0)
    assert pivoted_df.columns == ["customer_id", "F", "A", "no.such"]
    assert_rows(
        pivoted_df, [(1, -1, 2, -1), (2, 0, -1, -1), (3, 3, 2, -1), (4, -1, -1, -1)]
    )


def test_cold_start_customers_by_line_or_product_count(lines):
    cleaned_df = clean_lines(lines)
    assert_rows(cold_start_customers(cleaned_df), [(3, 4, 3), (4, 1, 1)])
    assert_rows(
        cold_start_customers(cleaned_df, count="products"),
        [(1, 5, 4), (3, 4, 3), (4, 1, 1)],
    )
    with pytest.raises(ValueError, match="count must be"):
        cold_start_customers(cleaned_df, count="invoices")


def test_vocabulary_keeps_bigram_containing_pruned_unigram(model):
    terms = {row.term for row in model.content.vocabulary.frame.collect()}
    assert (
        len(terms) == 16
        and "gift" not in terms
        and {"red", "red gift", "box tea"} <= terms
    )


def test_tfidf_weights_reflect_term_frequency(model):
    weights_df = model.content.vectors.filter("product_id in ('E', 'F')").select(
        "term", "weight"
    )
    expected = [
        ("tea", 0.687554),
        ("pot", 0.419233),
        ("tea pot", 0.419233),
        ("tea tea", 0.419233),
    ]
    assert_rows(weights_df, expected, 1e-6)


@pytest.mark.parametrize(
    ("settings", "terms"),
    [
        (TextSettings(min_df=0.2), ["gift mug", "mug", "red", "red gift", "tea"]),
        (TextSettings(max_features=3), ["gift mug", "red", "tea"]),
        (
            TextSettings(min_df=0.3, ngram_range=(1, 1), lowercase=False),
            ["MUG", "RED", "TEA"],
        ),
    ],
)
def test_text_settings_restrict_vocabulary(model, stop_words, settings, terms):
    vocabulary = fit_content(model.history.catalog, stop_words, settings).vocabulary
    assert_rows(vocabulary.frame.select("position", "term"), enumerate(terms))


def test_full_rank_svd_reconstructs_ratings(model):
    full_rank_svd = truncated_svd(model.history.matrix, 25)
    assert full_rank_svd.n_factors == 4
    scores = collect_dense_scores(
        build_scoring_grid(model.history, svd=full_rank_svd), scorers.svd
    )
    assert scores == pytest.approx(np.array(RATINGS), abs=1e-9)


def test_recommend_returns_fewer_than_k_only_when_candidates_are_exhausted(model):
    expected = [
        (1, 1, "E", 0.265875, "svd"),
        (1, 2, "F", -0.919872, "svd"),
        (2, 1, "A", 1.120007, "svd"),
        (3, 1, "B", 0.196188, "content"),
        (3, 2, "C", 0.155129, "content"),
        (4, 1, "A", 0.465386, "content"),
        (4, 2, "B", 0, "content"),
    ]
    assert_rows(model.recommend(2), expected, 1e-6)


def test_save_and_load_preserves_recommendations(spark, model, tmp_path):
    model.save(str(tmp_path))
    assert_rows(Recommender.load(spark, str(tmp_path)).recommend(), model.recommend())


def test_weighted_hybrid_matches_switching_hybrid_with_binary_weights(model):
    pairs_df = model.history.ratings.select("customer_id", "product_id")
    weighted_df = model.hybrid_weighted(pairs_df, w_cold=1, w_warm=0)
    assert_rows(
        weighted_df.drop("content_weight"), model.hybrid_switch(pairs_df).drop("source")
    )


def test_single_rating_customers_are_excluded_from_test_split(model):
    test_df = stratified_split(model.history.ratings).filter("split = 'test'")
    assert_rows(test_df.select("customer_id"), [(1,), (2,), (3,)])
