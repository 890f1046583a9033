"""Retrain the recommender on all available data, and promote it only if it outperforms the current model.

Under ``<output>``, ``models/current`` and ``models/retrained`` store both models to allow a rollback.
``grades`` records the promotion decision, and ``recommendations`` always holds one version's complete output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from basketlens.models.history import History
from basketlens.models.recommender import Recommender
from basketlens.operators.metrics import auroc, offer_labels
from basketlens.operators.sets import union_all, union_with_label
from basketlens.plans.deliveries import publish_recommendations
from basketlens.plans.ingest import load_exports
from basketlens.runtime import run_in_parallel, materialize
from basketlens.settings import ModelSettings
from basketlens.sources.tables import PURCHASE_FIELDS
from basketlens.sources.versions import Versions, publish_table

_ORDER = ("source", "key", "position")


def _union_sources(
    purchases: DataFrame, exported: DataFrame, feed: DataFrame
) -> DataFrame:
    """Union the purchase lines of all three sources, with the ``_ORDER`` columns that define their sequence."""
    sources = (
        purchases.withColumns({"key": col("line_no"), "position": lit(0)}),
        exported.withColumn("key", col("export_id")),
        feed.withColumns({"key": col("delivery_no"), "position": lit(0)}),
    )
    tagged_sources = (
        df.withColumn("source", lit(source_id)) for source_id, df in enumerate(sources)
    )
    return union_all(*(df.select(*_ORDER, *PURCHASE_FIELDS) for df in tagged_sources))


def _evaluate_model(model: Recommender, labels: DataFrame) -> DataFrame:
    """Return the model's size and its AUROC on all labelled pairs. Pairs unknown to the model score 0."""
    scored = materialize(
        model.hybrid_switch(labels).select("label", "score"), "scored-labels"
    )
    total_counts, known_counts = (
        dict(pairs.groupBy("label").count().collect()) for pairs in (labels, scored)
    )
    unknown_counts = {
        label: n - known_counts.get(label, 0) for label, n in total_counts.items()
    }
    default_scores = (
        labels.sparkSession.range(n).select(
            lit(label).alias("label"), lit(0.0).alias("score")
        )
        for label, n in unknown_counts.items()
    )
    counts = {
        "n_customers": model.history.matrix.n_customers,
        "n_products": model.history.catalog.size,
        "n_unknown": sum(unknown_counts.values()),
    }
    count_cols = (lit(count).cast("long").alias(name) for name, count in counts.items())
    return auroc(union_all(scored, *default_scores)).select(*count_cols, "auroc")


def retrain_and_promote(
    purchases: DataFrame,
    exports: DataFrame,
    feed: DataFrame,
    stop_words: DataFrame,
    offers: DataFrame,
    output: str,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Compare a model trained on ``purchases`` with one also trained on ``exports`` and ``feed``.

    The retrained model is promoted to ``live`` only if its AUROC on the offers is higher at four decimal places.
    """
    spark = purchases.sparkSession
    labels = materialize(offer_labels(offers), "labels")

    def fit_and_evaluate(version: str) -> tuple[Recommender, DataFrame]:
        if version == "current":
            history = History.of(purchases)
        else:
            history = History.of(
                _union_sources(purchases, load_exports(exports, output), feed), _ORDER
            )
        model = Recommender.fit(history, stop_words, settings)
        with Versions(spark, f"{output}/models/{version}").publish() as path:
            model_metrics, _ = run_in_parallel(
                spark, lambda: _evaluate_model(model, labels), lambda: model.save(path)
            )
        # A rerun must not overwrite promoted recommendations with the older model's, even temporarily.
        if (
            version == "current"
            and not Versions(spark, f"{output}/recommendations").published
        ):
            publish_recommendations(model, output)
        return model, model_metrics

    versions = ("current", "retrained")
    models, metrics = zip(
        *run_in_parallel(
            spark, *(partial(fit_and_evaluate, version) for version in versions)
        )
    )
    metrics = materialize(
        union_with_label("version", dict(zip(versions, metrics))), "grades"
    )
    aurocs = dict(metrics.select("version", F.round("auroc", 4)).collect())
    live_version = (
        "retrained"
        if None not in aurocs.values() and aurocs["retrained"] > aurocs["current"]
        else "current"
    )
    decision = publish_table(
        metrics.withColumn("live", col("version") == live_version), f"{output}/grades"
    )
    publish_recommendations(models[versions.index(live_version)], output)
    return decision
