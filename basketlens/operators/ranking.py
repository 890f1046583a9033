"""Top-N recommendations, computed from a score table or directly from a grid."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketlens.functions.arrays import top_n_per_row
from basketlens.functions.scores import quantize_score, quantize_score_array
from basketlens.operators.grid import Grid, Scorer, Tile
from basketlens.operators.ordering import top_per_group
from basketlens.sources.tables import PAIR

LIST_LENGTH = 5


def recommend_top_n(
    scores: DataFrame, n: int = LIST_LENGTH, exclude: DataFrame | None = None
) -> DataFrame:
    """Return the ``n`` highest-scoring rows per customer, omitting the pairs in ``exclude``."""
    if exclude is not None:
        scores = scores.join(exclude, PAIR, "left_anti")
    top_n = top_per_group(
        scores, ["customer_id"], [quantize_score("score").desc(), "product_id"], n
    )
    return top_n.select("customer_id", "rank", "product_id", "score")


def top_products_by_model(
    grid: Grid,
    scorers: Mapping[str, Scorer],
    n: int = LIST_LENGTH,
    include_rated: bool = False,
) -> DataFrame:
    """Return the top ``n`` unrated products per model and customer in a single scan.

    With ``include_rated``, previously purchased products are also ranked. Ties are broken by ascending
    product id. The grid's ``cold`` flag is passed through if present.
    """
    passthrough_cols = [
        name for name in ("customer_id", "cold") if name in grid.rows.columns
    ]

    def select_top_per_tile(tiles: Iterator[Tile]) -> Iterator[pa.RecordBatch]:
        for tile in tiles:
            rated = tile.cells()
            for model, scorer in scorers.items():
                scores = tile.scores(scorer)
                ranking_scores = quantize_score_array(scores)
                if not include_rated:
                    ranking_scores[rated.rows, rated.columns] = -np.inf
                customer_idx, product_idx, rank = top_n_per_row(ranking_scores, n)
                yield pa.record_batch(
                    {
                        "model": pa.repeat(model, len(customer_idx)),
                        **{
                            name: tile.customers[name].take(customer_idx)
                            for name in passthrough_cols
                        },
                        "rank": rank,
                        "product_id": tile.band.ids.take(product_idx),
                        "score": scores[customer_idx, product_idx],
                    }
                )

    customer_ddl = (
        "customer_id bigint, cold boolean"
        if "cold" in passthrough_cols
        else "customer_id bigint"
    )
    candidates = grid.scan(
        select_top_per_tile,
        f"model string, {customer_ddl}, rank int, product_id string, score double",
    )
    if grid.n_bands == 1:
        return candidates
    return top_per_group(
        candidates,
        ["model", "customer_id"],
        [quantize_score("score").desc(), "product_id"],
        n,
    )


def top_products(
    grid: Grid, scorer: Scorer, n: int = LIST_LENGTH, include_rated: bool = False
) -> DataFrame:
    """Return each customer's top ``n`` unrated products as ``(customer_id, rank, product_id, score)``."""
    return top_products_by_model(grid, {"": scorer}, n, include_rated).drop(
        "model", "cold"
    )


def top_customers(grid: Grid, scorer: Scorer, n: int) -> DataFrame:
    """Return each product's top ``n`` customers with a positive score, breaking ties by ascending id."""

    def select_top_per_tile(tiles: Iterator[Tile]) -> Iterator[pa.RecordBatch]:
        # Customers arrive in id order, so later ones lose ties and must exceed the product's n-th best score.
        thresholds = None
        for tile in tiles:
            thresholds = (
                np.full(tile.band.width, -np.inf) if thresholds is None else thresholds
            )
            scores = np.ascontiguousarray(tile.scores(scorer).T)
            ranking_scores = quantize_score_array(scores)
            ranking_scores[(scores <= 0) | (ranking_scores <= thresholds[:, None])] = (
                -np.inf
            )
            product_idx, customer_idx, rank = top_n_per_row(ranking_scores, n)
            top_scores = scores[product_idx, customer_idx]
            thresholds[product_idx[rank == n]] = quantize_score_array(
                top_scores[rank == n]
            )
            yield pa.record_batch(
                {
                    "product_id": tile.band.ids.take(product_idx),
                    "customer_id": tile.customers["customer_id"].take(customer_idx),
                    "score": top_scores,
                }
            )

    candidates = grid.scan(
        select_top_per_tile, "product_id string, customer_id bigint, score double"
    )
    top_n = top_per_group(
        candidates, ["product_id"], [quantize_score("score").desc(), "customer_id"], n
    )
    return top_n.select("product_id", "rank", "customer_id", "score")
