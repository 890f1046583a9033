"""Check every exact query that depends on the factorization against a dense NumPy reference."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import Dense, Shop, auroc, mean_square
from tests.helpers import DATASETS, assert_rows

EXPECTED = {}


def expected(function):
    EXPECTED[function.__name__] = function
    return function


def requested(shop: Shop, *models: str) -> list[tuple]:
    dense = shop.history
    return [
        (*pair, *(dense.scores[model][dense.cell(pair)] for model in models))
        for pair in shop.requested
    ]


def summarize_scores(
    scores: np.ndarray, row_ids: list, column_ids: list
) -> Iterable[tuple]:
    for index, (row_id, row) in enumerate(zip(row_ids, scores)):
        best = np.round(row, 6).argmax()
        yield row_id, index, len(row), row.sum(), column_ids[best], row[best]


def flag_best_row(rows: list[tuple], metric_index: int) -> list[tuple]:
    candidates = [row for row in rows if row[metric_index] is not None]
    best = min(
        candidates, key=lambda row: (-round(row[metric_index], 4), row[0]), default=None
    )
    return [(*row, row is best) for row in rows]


def holdout_metrics(split: tuple, scores: np.ndarray) -> tuple:
    train, ratings, held_out = split
    unseen = ~train.rated
    return mean_square((ratings - scores)[unseen]), auroc(
        scores[unseen], held_out[unseen]
    )


def svd_rank_metrics(split: tuple, k: int) -> tuple:
    scores = split[0].svd(k)
    return mean_square(split[0].ratings - scores), *holdout_metrics(split, scores)


@expected
def truncated_svd(shop: Shop):
    singular_values = shop.history.decomposition[1]
    top_values = singular_values[:25][singular_values[:25] > 1e-6 * singular_values[:1]]
    return zip(
        range(1, 26), top_values, np.cumsum(top_values**2) / np.sum(singular_values**2)
    )


@expected
def svd_scores(shop: Shop):
    return requested(shop, "svd")


@expected
def svd_top_products(shop: Shop):
    return shop.history.top(shop.history.scores["svd"])


@expected
def svd_fold_in(shop: Shop):
    lines = [line for line in shop.feed if line["customer_id"] not in shop.history.row]
    fold_in_model = Dense.of(lines, shop.stops, shop.history)
    return fold_in_model.top(fold_in_model.svd())


@expected
def recommend_next_products(shop: Shop):
    return shop.history.recommendations()


@expected
def hybrid_product(shop: Shop):
    return requested(shop, "svd", "content", "product")


@expected
def hybrid_switch(shop: Shop):
    return [(*row, shop.history.source(row[0])) for row in requested(shop, "switch")]


@expected
def hybrid_weighted(shop: Shop):
    for customer, product, content, svd in requested(shop, "content", "svd"):
        weight = 0.8 if shop.history.source(customer) == "content" else 0.2
        yield customer, product, weight, weight * content + (1 - weight) * svd


@expected
def rank_viewed_products(shop: Shop):
    dense = shop.history
    viewed_scores = np.full(dense.rated.shape, -np.inf)
    for *pair, score in requested(shop, "switch"):
        viewed_scores[dense.cell(pair)] = score
    return [row for row in dense.top(viewed_scores) if row[3] > -np.inf]


@expected
def write_score_triples(shop: Shop):
    return [(*shop.history.cell(row), row[2]) for row in requested(shop, "switch")]


@expected
def merchant_exposure(shop: Shop):
    products_by_merchant = defaultdict(set)
    recommendations = shop.history.recommendations()
    for row in shop.rows("merchant_listings"):
        products_by_merchant[row["merchant_id"]] |= {row["product_id"]} - {None}
    for merchant, products in products_by_merchant.items():
        slots = [row for row in recommendations if row[2] in products]
        n_recommended = len({row[2] for row in slots})
        coverage = n_recommended / len(products) if products else None
        yield merchant, len(products), n_recommended, len(slots), len(
            {row[0] for row in slots}
        ), coverage


@expected
def matrix_mse(shop: Shop):
    dense = shop.history
    for model, scores in dense.scores.items():
        for segment, rows in {
            "cold": dense.cold,
            "warm": ~dense.cold,
            "all": slice(None),
        }.items():
            errors = (dense.ratings - scores)[rows]
            yield model, segment, errors.size, mean_square(errors)


@expected
def matrix_auroc(shop: Shop):
    rated = shop.history.rated
    for model, scores in shop.history.scores.items():
        yield model, rated.sum(), (~rated).sum(), auroc(scores, rated)


@expected
def holdout_evaluation(shop: Shop):
    train, _, held_out = split = shop.history.hold_out()
    counts = held_out.sum(), (~held_out & ~train.rated).sum()
    return [
        (m, *counts, *holdout_metrics(split, train.scores[m]))
        for m in ("content", "svd", "switch")
    ]


@expected
def tune_svd_rank(shop: Shop):
    split = shop.history.hold_out()
    return flag_best_row([(k, *svd_rank_metrics(split, k)) for k in (5, 10, 25, 50)], 3)


@expected
def cross_validate_svd_rank(shop: Shop):
    splits = [shop.history.hold_out(fold / 3, (fold + 1) / 3) for fold in range(3)]
    rows = []
    for k in (5, 10, 25, 50):
        folds = np.array([svd_rank_metrics(split, k) for split in splits])
        metrics = (
            (*folds.mean(axis=0), folds[:, 2].std(ddof=1))
            if shop.history.customers
            else [None] * 4
        )
        rows.append((k, *metrics))
    return flag_best_row(rows, 3)


@expected
def tune_content_settings(shop: Shop):
    split, rows = shop.history.hold_out(), []
    for terms in ("pairs", "words"):
        for min_df_label, min_df in {"wide": 0.0003, "narrow": 0.003}.items():
            settings = {"pairs": terms == "pairs", "min_df": min_df}
            _, auc = holdout_metrics(split, split[0].content(**settings))
            rows.append(
                (f"{terms}_{min_df_label}", split[0].vectors(**settings).shape[1], auc)
            )
    return flag_best_row(rows, 2)


@expected
def cross_validate_content_settings(shop: Shop):
    splits = [shop.history.hold_out(fold / 3, (fold + 1) / 3) for fold in range(3)]
    results = []
    for terms in ("pairs", "words"):
        for min_df_label, min_df in {"wide": 0.0003, "narrow": 0.003}.items():
            vectors, folds = (
                shop.history.vectors(pairs=terms == "pairs", min_df=min_df),
                [],
            )
            for split in splits:
                train, _, held_out = split
                scores = (
                    train.rated
                    @ vectors
                    @ vectors.T
                    / train.rated.sum(axis=1, keepdims=True)
                )
                counts = (
                    vectors.shape[1],
                    held_out.sum(),
                    (~held_out & ~train.rated).sum(),
                )
                folds.append((*counts, *holdout_metrics(split, scores)))
            aucs = [fold[-1] for fold in folds if fold[-1] is not None]
            summary = (np.mean(aucs), np.std(aucs, ddof=1)) if aucs else (None, None)
            results.append((f"{terms}_{min_df_label}", folds, *summary))
    flagged_results = flag_best_row(results, 2)
    return [
        (name, n, *fold, *summary)
        for name, folds, *summary in flagged_results
        for n, fold in enumerate(folds)
    ]


@expected
def best_seller_wide_view(shop: Shop):
    dense = shop.history
    by_popularity = sorted(zip(-dense.rated.sum(axis=0), dense.products))[:20]
    best_sellers = sorted(product for count, product in by_popularity if count)
    for name, matrix in {"ratings": dense.ratings, "svd": dense.scores["svd"]}.items():
        for customer, row in zip(dense.customers, matrix):
            yield name, customer, best_sellers, [
                row[dense.column[product]] for product in best_sellers
            ]


@expected
def retrain_and_promote(shop: Shop):
    rows = []
    for version, dense in shop.versions.items():
        scores = [
            dense.scores["switch"][dense.cell(pair)] if dense.knows(pair) else 0
            for pair in shop.labels
        ]
        n_unknown = sum(not dense.knows(pair) for pair in shop.labels)
        rows.append(
            (
                version,
                *dense.rated.shape,
                n_unknown,
                auroc(scores, [*shop.labels.values()]),
            )
        )
    promoted = flag_best_row(rows, 4)[1][-1]
    return [(*rows[0], not promoted), (*rows[1], promoted)]


def evaluate_pairs(shop: Shop, dense: Dense, pairs: list[tuple]) -> tuple:
    labels = [shop.labels[pair] for pair in pairs]
    scores = [dense.scores["switch"][dense.cell(pair)] for pair in pairs]
    return sum(labels), len(labels) - sum(labels), auroc(scores, labels)


@expected
def customer_auroc(shop: Shop):
    dense, offers = shop.history, defaultdict(list)
    for pair in filter(dense.knows, shop.labels):
        offers[pair[0]].append(pair)
    return [
        (customer, dense.source(customer), *evaluate_pairs(shop, dense, pairs))
        for customer, pairs in offers.items()
    ]


@expected
def grade_score_matrix(shop: Shop):
    known_pairs = list(filter(shop.exported.knows, shop.labels))
    n_positive, n_negative, auc = evaluate_pairs(shop, shop.exported, known_pairs)
    return [(n_positive, n_negative, len(shop.labels) - len(known_pairs), auc)]


@expected
def next_purchase_hit_rate(shop: Shop):
    dense = shop.history
    baskets = defaultdict(lambda: defaultdict(set))
    for line in brute_force.clean(shop.feed):
        if line["customer_id"] in dense.row and None not in (
            line["product_id"],
            line["invoice_date"],
        ):
            baskets[line["customer_id"]][line["invoice_date"]].add(line["product_id"])
    next_baskets = {
        customer: by_date[min(by_date)] for customer, by_date in baskets.items()
    }
    scores = {
        **dense.scores,
        "popular": np.broadcast_to(dense.rated.sum(axis=0), dense.rated.shape),
    }
    for model in ("content", "svd", "switch", "popular"):
        hits = {
            row[0]
            for row in dense.top(scores[model])
            if row[2] in next_baskets.get(row[0], ())
        }
        yield model, len(next_baskets), len(hits), (
            len(hits) / len(next_baskets) if next_baskets else None
        )


@expected
def collab_filter_matrix(shop: Shop):
    dense = shop.exported
    return summarize_scores(dense.scores["svd"], dense.customers, dense.products)


@expected
def hybrid_filter_matrix(shop: Shop):
    dense = shop.exported
    rows = summarize_scores(dense.scores["switch"], dense.customers, dense.products)
    return [(*row[:2], dense.source(row[0]), *row[2:]) for row in rows]


@expected
def transpose_scores(shop: Shop):
    dense = shop.exported
    return summarize_scores(dense.scores["svd"].T, dense.products, dense.customers)


@expected
def full_scoring_run(shop: Shop):
    dense = shop.exported
    for model, scores in dense.scores.items():
        n_switched = dense.cold.sum() if model == "switch" else 0
        yield model, *scores.shape, n_switched, mean_square(dense.ratings - scores)


@expected
def stream_refresh_recommendations(shop: Shop):
    return Dense.of(
        shop.rows("purchases") + shop.feed, shop.stops, shop.history
    ).recommendations()


@expected
def stream_serve_recommendations(shop: Shop):
    dense = shop.history
    recommendations = defaultdict(list)
    for customer, _, product, _, source in dense.recommendations():
        recommendations[customer].append((product, source))
    by_popularity = sorted(zip(-dense.rated.sum(axis=0), dense.products))
    best_sellers = [(product, "popular") for count, product in by_popularity if count]
    for request in {
        row["request_id"]: row for row in shop.rows("score_requests")
    }.values():
        candidates = (
            c
            for c in recommendations[request["customer_id"]] + best_sellers
            if c[0] != request["product_id"]
        )
        yield request["request_id"], request["customer_id"], *next(
            candidates, (None, "popular")
        )


@pytest.mark.parametrize("tables", DATASETS)
@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_dense_reference(result, table_sets, name, tables):
    assert_rows(
        result.rows,
        EXPECTED[name](brute_force.load(table_sets[tables])),
        tolerance=1e-7,
    )
