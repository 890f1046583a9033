"""Hyperparameter tuning by AUROC on holdout ratings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, min_by, stddev, struct

from basketlens.models.content import fit_content
from basketlens.models.evaluation import with_held_out
from basketlens.models.history import History
from basketlens.models.recommender import build_scoring_grid
from basketlens.models.svd import truncated_svd
from basketlens.operators import scorers
from basketlens.operators.grid_metrics import HELD_OUT, held_out_measures, matrix_auroc
from basketlens.operators.matrix import RatingMatrix
from basketlens.operators.sets import union_all
from basketlens.runtime import run_in_parallel, materialize
from basketlens.settings import TextSettings

RANKS = (5, 10, 25, 50)
TEXT_SETTINGS = {
    "pairs_wide": TextSettings(),
    "pairs_narrow": TextSettings(min_df=0.003),
    "words_wide": TextSettings(ngram_range=(1, 1)),
    "words_narrow": TextSettings(ngram_range=(1, 1), min_df=0.003),
}


def _flag_best_candidate(
    candidates: DataFrame, key: str, metric: str = "auroc"
) -> DataFrame:
    """Add a ``chosen`` flag for the highest ``metric`` rounded to four decimals, breaking ties by smallest key."""
    candidates = materialize(candidates, "candidates")
    evaluated = candidates.filter(col(metric).isNotNull())
    best_key = evaluated.agg(min_by(key, struct(-F.round(metric, 4), key))).first()[0]
    return candidates.withColumn("chosen", col(key).eqNullSafe(best_key))


def _evaluate_ranks(train: History, test: DataFrame, ranks: Sequence[int]) -> DataFrame:
    # Truncated SVDs are nested, so a single fit at the highest rank covers all lower ranks.
    grid = build_scoring_grid(train, svd=truncated_svd(train.matrix, max(ranks)))
    grid = with_held_out(grid, RatingMatrix(test, train.catalog))
    rank_scorers = {str(rank): partial(scorers.svd, n_factors=rank) for rank in ranks}
    n_factors = col("model").cast("int").alias("n_factors")
    return held_out_measures(grid, rank_scorers).select(
        n_factors, "train_mse", "mse", "auroc"
    )


def tune_svd_rank(history: History, ranks: Sequence[int] = RANKS) -> DataFrame:
    """Compute training MSE, holdout MSE and holdout AUROC for each rank, and flag the best rank.

    More factors always fit the training ratings better; the holdout metrics reveal overfitting.
    """
    return _flag_best_candidate(
        _evaluate_ranks(*history.hold_out(), ranks), "n_factors"
    )


def cross_validate_svd_rank(
    history: History, ranks: Sequence[int] = RANKS, n_folds: int = 3
) -> DataFrame:
    """Average the ``tune_svd_rank`` metrics over folds that hold out each rating exactly once.

    ``auroc_std``, the standard deviation across folds, shows whether the best rank's margin exceeds noise.
    """

    def evaluate_fold(fold: int) -> DataFrame:
        return _evaluate_ranks(*history.hold_out(1 / n_folds, fold=fold), ranks)

    fold_metrics = union_all(
        *run_in_parallel(
            history.spark, *(partial(evaluate_fold, fold) for fold in range(n_folds))
        )
    )
    mean_metrics = fold_metrics.groupBy("n_factors").agg(
        *(avg(name).alias(name) for name in ("train_mse", "mse", "auroc")),
        stddev("auroc").alias("auroc_std"),
    )
    return _flag_best_candidate(mean_metrics, "n_factors")


def tune_content_settings(
    history: History,
    stop_words: DataFrame,
    candidates: Mapping[str, TextSettings] = TEXT_SETTINGS,
) -> DataFrame:
    """Compute the content model's vocabulary size and holdout AUROC per setting, and flag the best one."""
    train, test = history.hold_out()
    holdout = RatingMatrix(test, history.catalog)

    def evaluate_setting(name: str) -> DataFrame:
        content = fit_content(history.catalog, stop_words, candidates[name])
        grid = with_held_out(build_scoring_grid(train, content), holdout)
        return matrix_auroc(grid, {name: scorers.content}, HELD_OUT).select(
            col("model").alias("setting"),
            lit(content.vocabulary.size).cast("long").alias("n_terms"),
            "auroc",
        )

    setting_metrics = run_in_parallel(
        history.spark, *(partial(evaluate_setting, name) for name in candidates)
    )
    return _flag_best_candidate(union_all(*setting_metrics), "setting")


def cross_validate_content_settings(
    history: History,
    stop_words: DataFrame,
    candidates: Mapping[str, TextSettings] = TEXT_SETTINGS,
    n_folds: int = 3,
) -> DataFrame:
    """Compute content model holdout metrics per setting and fold, on the same folds as ``cross_validate_svd_rank``.

    Term vectors come from the full catalog, so they are fitted once per setting and reused across folds.
    """
    spark = history.spark
    fit_tasks = (
        partial(fit_content, history.catalog, stop_words, settings)
        for settings in candidates.values()
    )
    models = dict(zip(candidates, run_in_parallel(spark, *fit_tasks)))

    def evaluate_fold(fold: int) -> DataFrame:
        train, test = history.hold_out(1 / n_folds, fold=fold)
        holdout = RatingMatrix(test, history.catalog)

        def evaluate_setting(name: str) -> DataFrame:
            grid = with_held_out(build_scoring_grid(train, models[name]), holdout)
            return held_out_measures(grid, {name: scorers.content}).select(
                col("model").alias("setting"),
                lit(fold).alias("fold"),
                lit(models[name].vocabulary.size).cast("long").alias("n_terms"),
                *("n_positive", "n_negative", "mse", "auroc"),
            )

        return materialize(
            union_all(*map(evaluate_setting, candidates)), "fold-measures"
        )

    fold_metrics = union_all(
        *run_in_parallel(
            spark, *(partial(evaluate_fold, fold) for fold in range(n_folds))
        )
    )
    setting_window = Window.partitionBy("setting")
    summary = {
        "mean_auroc": avg("auroc").over(setting_window),
        "std_auroc": stddev("auroc").over(setting_window),
    }
    return _flag_best_candidate(
        fold_metrics.withColumns(summary), "setting", "mean_auroc"
    )
