"""Hybrid recommender that combines content and SVD scores by product, switch or weighted blend.

Collaborative scores are more accurate but require some purchase history. The final model, the
switching hybrid, therefore uses the content model for cold-start customers and the SVD for the rest.
Neither score is rescaled, so switch scores are only comparable within a customer.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from basketlens.models.content import ContentModel, fit_content, pack_term_vectors
from basketlens.models.history import History
from basketlens.models.svd import SvdModel, truncated_svd
from basketlens.operators import scorers
from basketlens.operators.grid import Grid, score_pairs
from basketlens.operators.ranking import LIST_LENGTH, top_products_by_model
from basketlens.operators.sets import union_all
from basketlens.runtime import run_in_parallel
from basketlens.settings import ModelSettings
from basketlens.sources.tables import PAIR


def score_source() -> Column:
    """Return a ``source`` column naming the model selected by the ``cold`` flag."""
    return when(col("cold"), "content").otherwise("svd").alias("source")


def build_scoring_grid(
    history: History, content: ContentModel | None = None, svd: SvdModel | None = None
) -> Grid:
    """Build the customer-product grid with the features required by the given models' scorers."""
    grid = Grid.of_ratings(history.matrix)
    # Tiles with full rating rows compute profiles and factors locally, which avoids shuffling them.
    has_full_rows = grid.n_bands == 1
    if content is not None:
        grid = grid.with_products(pack_term_vectors(content.vectors, "product_id"))
        if not has_full_rows:
            profiles = content.customer_profiles(history.gathered_ratings, "term_index")
            grid = grid.with_customers(pack_term_vectors(profiles, "customer_id"))
    if svd is not None:
        grid = grid.with_products(svd.product_factors)
        if not has_full_rows:
            grid = grid.with_customers(svd.fold_in(history.gathered_ratings))
    return grid


@dataclass(frozen=True)
class Recommender:
    """Fitted content and SVD models, with the purchase history of the customers to score."""

    history: History
    content: ContentModel
    svd: SvdModel
    cold_threshold: int = ModelSettings.cold_threshold

    @classmethod
    def fit(
        cls,
        history: History,
        stop_words: DataFrame,
        settings: ModelSettings = ModelSettings(),
    ) -> Recommender:
        """Fit both models on the full history, including ratings from cold-start customers."""
        content, svd = run_in_parallel(
            history.spark,
            lambda: fit_content(history.catalog, stop_words, settings.text),
            lambda: truncated_svd(history.matrix, settings.n_factors),
        )
        return cls(history, content, svd, settings.cold_threshold)

    def save(self, folder: str) -> None:
        """Write the history and both models as tables in ``folder``."""
        run_in_parallel(
            self.history.spark,
            lambda: self.history.save(folder),
            lambda: self.content.save(folder),
            lambda: self.svd.save(folder, self.history.matrix.row_entries()),
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        cold_threshold: int = ModelSettings.cold_threshold,
    ) -> Recommender:
        """Load a recommender written by ``save``."""
        components = (
            component_cls.load(spark, folder)
            for component_cls in (History, ContentModel, SvdModel)
        )
        return cls(*components, cold_threshold)

    def applied_to(self, totals: DataFrame) -> Recommender:
        """Return a copy that scores the customers in another ``pair_totals`` result, without refitting."""
        return replace(self, history=History.on_catalog(totals, self.history.catalog))

    def customers(self) -> DataFrame:
        """Return ``(customer_id, cold)`` for every customer who can be scored."""
        return self.history.customers(self.cold_threshold)

    def grid(self) -> Grid:
        """Build the grid of customers with ratings by catalog products, with inputs for all four scorers."""
        return build_scoring_grid(self.history, self.content, self.svd).with_customers(
            self.customers()
        )

    def recommend(self, n: int = LIST_LENGTH) -> DataFrame:
        """Return each customer's top ``n`` unrated products by switch score, with the ``source`` model."""
        top_products = top_products_by_model(self.grid(), {"switch": scorers.switch}, n)
        return top_products.select(
            "customer_id", "rank", "product_id", "score", score_source()
        )

    def both_scores(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct pairs with known IDs, adding ``cold``, ``content_score`` and ``svd_score``."""
        pairs, history = pairs.select(*PAIR), self.history
        if history.matrix.n_bands == 1:
            pair_scorers = {
                "content_score": scorers.content_at,
                "svd_score": scorers.svd_at,
            }
            return score_pairs(self.grid(), pairs, pair_scorers)
        known_pairs = history.known_pairs(pairs, self.cold_threshold)
        ratings = history.gathered_ratings
        svd_scores = self.svd.score(ratings, known_pairs.select(*PAIR), "svd_score")
        return self.content.score(ratings, known_pairs, "content_score").join(
            svd_scores, PAIR
        )

    def hybrid_product(self, pairs: DataFrame) -> DataFrame:
        """Score distinct pairs by multiplying the SVD and content scores."""
        score = (col("svd_score") * col("content_score")).alias("score")
        return self.both_scores(pairs).select(
            *PAIR, "svd_score", "content_score", score
        )

    def hybrid_switch(self, pairs: DataFrame) -> DataFrame:
        """Score distinct pairs with the switching hybrid, evaluating only one model per pair."""
        if self.history.matrix.n_bands == 1:
            scored = score_pairs(self.grid(), pairs, {"score": scorers.switch_at})
            return scored.select(*pairs.columns, "score", score_source())
        ratings = self.history.gathered_ratings
        known_pairs = self.history.known_pairs(pairs, self.cold_threshold)
        scored = union_all(
            self.content.score(ratings, known_pairs.filter("cold")),
            self.svd.score(ratings, known_pairs.filter("not cold")),
        )
        return scored.select(*pairs.columns, "score", score_source())

    def hybrid_weighted(
        self, pairs: DataFrame, w_cold: float = 0.8, w_warm: float = 0.2
    ) -> DataFrame:
        """Score distinct pairs by a weighted average, with content weight ``w_cold`` or ``w_warm``."""
        weight = when(col("cold"), float(w_cold)).otherwise(float(w_warm))
        score = weight * col("content_score") + (1 - weight) * col("svd_score")
        return self.both_scores(pairs).select(
            *PAIR, weight.alias("content_weight"), score.alias("score")
        )
