"""Tests for the published outputs of training jobs and the training steps that can be verified exactly."""

from __future__ import annotations

import numpy as np
import pytest
from basketlens.models.evaluation import evaluate_holdout
from basketlens.models.history import History
from basketlens.models.implicit import fit_implicit
from basketlens.operators.tfidf import english_stop_words
from basketlens.plans.retraining import retrain_and_promote
from basketlens.queries import inputs
from basketlens.settings import ModelSettings
from basketlens.sources.tables import read_table
from basketlens.sources.versions import Versions, read_published
from tests import brute_force
from tests.helpers import Stopped, assert_rows, frame, limits, purchases, stopping
from tests.shop import make_line


def test_customers_with_colliding_als_ids_get_their_own_factors(spark, monkeypatch):
    monkeypatch.setattr("basketlens.models.implicit._ALS_NUMBERS", 20)
    lines = [
        make_line(customer, f"{p:02}")
        for customer in range(30)
        for p in range(12)
        if (customer * p + p) % 7 < 3
    ]
    model = fit_implicit(
        History.of(purchases(spark, lines)).ratings, n_factors=3, regularization=0.1
    )
    product_factors = np.array(
        [row.factors for row in sorted(model.product_factors.collect())]
    )
    customer_rows = sorted(model.customer_factors.collect())
    assert len(customer_rows) == 30
    for customer, factors in customer_rows:
        purchased = (customer * np.arange(12) + np.arange(12)) % 7 < 3
        gradient = (
            (1 + purchased * np.log1p(np.e))
            * (product_factors @ factors - purchased)
            @ product_factors
        )
        assert gradient + 0.1 * purchased.sum() * np.array(factors) == pytest.approx(
            np.zeros(3), abs=1e-9
        )


def test_interrupted_retraining_preserves_recommendations_and_rerun_selects_live_model(
    spark, table_sets, tmp_path
):
    reference = brute_force.load(table_sets["sf0.001"])
    retrain_args = (
        *inputs.load_retraining_tables(spark, reference.folder),
        str(tmp_path),
    )
    with stopping("grades"), pytest.raises(Stopped):
        retrain_and_promote(*retrain_args)
    assert_rows(
        read_published(spark, f"{tmp_path}/recommendations"),
        reference.history.recommendations(),
        1e-7,
    )

    live_version = retrain_and_promote(*retrain_args).filter("live").first().version
    expected = reference.versions[live_version].recommendations()
    assert_rows(read_published(spark, f"{tmp_path}/recommendations"), expected, 1e-7)
    assert all(
        Versions(spark, f"{tmp_path}/models/{version}").published
        for version in reference.versions
    )


def test_models_recover_synthetic_preferences_on_holdout_set(spark):
    rng = np.random.default_rng(0)
    categories = ["GARDEN", "KITCHEN", "TOY", "OFFICE"]
    lines = [
        make_line(
            customer,
            f"{customer % 4}-{n}",
            description=f"{categories[customer % 4]} THING{n}{customer % 4}",
        )
        for customer in range(200)
        for n in rng.choice(25, 10, replace=False)
    ]
    history = History.of(purchases(spark, lines))
    metrics = evaluate_holdout(
        history, english_stop_words(spark), ModelSettings(n_factors=4)
    ).collect()
    assert len(metrics) == 3 and all(row.auroc > 0.85 for row in metrics)
