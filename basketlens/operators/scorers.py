"""Scorers that return a dense score array for a grid tile. The ``*_at`` variants score selected cells only."""

from __future__ import annotations

import numpy as np

from basketlens.functions.arrays import SparseRows, to_matrix
from basketlens.operators.grid import Scorer, Tile


def stored(tile: Tile) -> np.ndarray:
    """Return the tile's stored sparse values as a dense array, filling missing cells with 0."""
    cells, dense = tile.cells(), np.zeros(tile.shape)
    dense[cells.rows, cells.columns] = cells.values
    return dense


def _get_customer_factors(tile: Tile) -> np.ndarray:
    """Return the precomputed customer factors, or compute them by fold-in.

    When factors are not precomputed, the tile contains each customer's full ratings row.
    """
    if "factors" in tile.customers.column_names:
        return to_matrix(tile.customers["factors"])
    return tile.cells().dot(tile.band.factors)


def svd(tile: Tile, n_factors: int | None = None) -> np.ndarray:
    """Compute dot products of customer and product factors, optionally using only the first ``n_factors``."""
    return (
        _get_customer_factors(tile)[:, :n_factors] @ tile.band.factors[:, :n_factors].T
    )


def svd_at(tile: Tile, cells: SparseRows) -> np.ndarray:
    """Compute ``svd`` scores for the given cells only."""
    return np.einsum(
        "ij,ij->i",
        _get_customer_factors(tile)[cells.rows],
        tile.band.factors[cells.columns],
    )


def _profile_entries(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
    """Return flat indices into a term-by-customer matrix and the weights that sum to the customer profiles.

    When profiles are not precomputed, the tile contains each customer's full ratings row, so they are built here.
    """
    band_terms = tile.band.term_indices
    if "terms" in tile.customers.column_names:
        profiles = tile.cells("terms")
        in_band = np.isin(profiles.columns, band_terms)
        term_idx = np.searchsorted(band_terms, profiles.columns[in_band])
        customer_idx = profiles.rows[in_band]
        weights = profiles.values[in_band]
    else:
        rated = tile.cells()
        rated_vectors = tile.band.vectors.take(rated.columns)
        term_idx = rated_vectors.columns
        customer_idx = rated.rows[rated_vectors.rows]
        weights = rated_vectors.values / rated.lengths[customer_idx]
    return term_idx * tile.shape[0] + customer_idx, weights


def content(tile: Tile) -> np.ndarray:
    """Compute the mean cosine similarity between each product and the customer's rated products."""
    shape = (len(tile.band.term_indices), tile.shape[0])
    profiles = np.bincount(*_profile_entries(tile), shape[0] * shape[1]).reshape(shape)
    return np.minimum(tile.band.vectors.dot(profiles).T, 1.0, order="C")


def content_at(tile: Tile, cells: SparseRows) -> np.ndarray:
    """Compute ``content`` scores for the given cells only."""
    (profile_idx, weights), vectors = _profile_entries(tile), tile.band.vectors.take(
        cells.columns
    )
    query_idx = vectors.columns * tile.shape[0] + cells.rows[vectors.rows]
    unique_idx, inverse = np.unique(
        np.concatenate([profile_idx, query_idx]), return_inverse=True
    )
    profiles = np.bincount(inverse[: len(profile_idx)], weights, len(unique_idx))
    return np.minimum(
        np.bincount(
            vectors.rows,
            vectors.values * profiles[inverse[len(profile_idx) :]],
            len(cells.rows),
        ),
        1.0,
    )


def product(tile: Tile) -> np.ndarray:
    """Multiply the collaborative filtering score by the content score."""
    return tile.scores(svd) * tile.scores(content)


def switch(tile: Tile) -> np.ndarray:
    """Return content scores for cold-start customers and collaborative filtering scores for the rest."""
    scores = tile.scores(svd).copy()
    is_cold = tile.cold()
    if is_cold.any():
        scores[is_cold] = content(Tile(tile.customers.filter(is_cold), tile.band))
    return scores


def switch_at(tile: Tile, cells: SparseRows) -> np.ndarray:
    """Compute ``switch`` scores for the given cells only."""
    scores = np.empty(len(cells.rows))
    is_cold = tile.cold()
    for mask, scorer in ((is_cold, content_at), (~is_cold, svd_at)):
        if mask.any():
            subtile = Tile(tile.customers.filter(mask), tile.band)
            scores[mask[cells.rows]] = scorer(subtile, cells.take(np.flatnonzero(mask)))
    return scores


def count_content_fallbacks(tile: Tile, scores: np.ndarray) -> int:
    """Count fallback rows in ``scores``: cold rows matching content scores and warm rows differing from SVD."""
    is_cold = tile.cold()
    content_scores = (
        content(Tile(tile.customers.filter(is_cold), tile.band))
        if is_cold.any()
        else scores[is_cold]
    )
    differs_from_svd = (scores != tile.scores(svd)).any(axis=1)
    return int(
        np.isclose(scores[is_cold], content_scores).all(axis=1).sum()
        + differs_from_svd[~is_cold].sum()
    )


def popular(tile: Tile) -> np.ndarray:
    """Score products by popularity, giving every customer the same scores."""
    popularity = tile.band.products["popularity"].fill_null(0).to_numpy()
    return np.broadcast_to(popularity.astype(float), tile.shape)


MODELS: dict[str, Scorer] = {
    "content": content,
    "svd": svd,
    "product": product,
    "switch": switch,
}
