"""Compute the leading right singular vectors of the rating matrix R using restarted block Lanczos.

Each iteration is one Spark pass that multiplies a block of vectors by R^T R, so about fifteen passes
reach a precision that takes a single-vector solver hundreds of scans of the ratings. Blocks are
wider than the number of requested vectors, which also handles repeated singular values.

The basis has one row per product, regardless of the number of customers. It is an in-memory array if it
fits in one band and within the broadcast limit, and a DataFrame of slices otherwise. The algorithm is
the same for both.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from basketlens.operators.basis import ArrayBasis, SlicedBasis
from basketlens.operators.matrix import RatingMatrix

Basis = ArrayBasis | SlicedBasis

_OVERSAMPLING_VECTORS = 11
_BASIS_BLOCKS = 10
_BLOCKS_KEPT_AT_RESTART = 4
_MAX_PASSES = 500
# Convergence tolerance for a vector's residual, relative to its eigenvalue.
_TOLERANCE = 1e-9
# Additional tolerance relative to the largest eigenvalue, reflecting the limit of double precision.
_NOISE_FLOOR = 1e-14


def _eigenpairs(symmetric_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    eigvals, eigvecs = np.linalg.eigh(symmetric_matrix)
    return eigvals[::-1], np.ascontiguousarray(eigvecs[:, ::-1])


def _orthonormalize(basis: Basis, inner_products: np.ndarray) -> tuple[int, np.ndarray]:
    """Orthonormalize the last block of ``basis`` against the preceding columns.

    ``inner_products`` holds the block's inner products with all columns. Returns the new block width and
    the Gram matrix of the block's component orthogonal to the preceding columns. Each sweep both projects
    and normalizes. The first leaves rounding errors as large as the block's smallest components, which
    later sweeps remove.
    """
    n_previous = len(inner_products) - inner_products.shape[1]
    width = inner_products.shape[1]
    inverse_scaling = residual_gram = None
    while True:
        overlap = inner_products[:n_previous]
        gram = inner_products[n_previous:] - overlap.T @ overlap
        eigvals, eigvecs = _eigenpairs(gram)
        if inverse_scaling is None:
            eigvals = np.maximum(
                eigvals, _NOISE_FLOOR * (np.trace(inner_products[n_previous:]) or 1)
            )
            inverse_scaling = eigvecs * np.sqrt(eigvals)
        else:
            residual_gram = (
                inverse_scaling @ gram @ inverse_scaling.T
                if residual_gram is None
                else residual_gram
            )
            width = min(
                int(np.count_nonzero(eigvals > 10 * _NOISE_FLOOR)),
                basis.height - n_previous,
            )
        scaling = eigvecs[:, :width] / np.sqrt(eigvals[:width])
        basis.recombine(n_previous, np.vstack([-overlap @ scaling, scaling]))
        if residual_gram is not None and (width == 0 or eigvals[width - 1] > 0.5):
            return width, residual_gram
        inner_products = basis.inner_products(width)


def right_singular_vectors(
    matrix: RatingMatrix, k: int, cutoff: float
) -> tuple[np.ndarray, DataFrame | None]:
    """Return the top ``k`` singular values above ``cutoff`` times the largest, and their right singular vectors.

    The vectors are a ``(position, vector)`` DataFrame, or None if the matrix is all zeros.
    """
    block_width = min(k + _OVERSAMPLING_VECTORS, matrix.products.size)
    if block_width == 0:
        return np.empty(0), None
    can_broadcast = matrix.can_broadcast((_BASIS_BLOCKS + 1) * block_width)
    basis = (ArrayBasis if can_broadcast else SlicedBasis)(matrix, block_width)
    width, _ = _orthonormalize(basis, basis.inner_products(block_width))
    projected = np.empty((0, 0))

    for _ in range(_MAX_PASSES):
        inner_products = basis.append_image(width)
        overlap = inner_products[:-width]
        projected = np.pad(projected, (0, width))
        projected[:, -width:], projected[-width:, :] = overlap, overlap.T
        eigvals, eigvecs = _eigenpairs(projected)
        if eigvals[0] <= 0:
            return np.empty(0), None

        # Only the last block's image extends beyond the span of the basis, so it alone determines the residuals.
        last_block_coeffs = eigvecs[-width:, :k]
        width, residual_gram = _orthonormalize(basis, inner_products)
        residuals = np.sqrt(
            np.abs(
                np.sum(last_block_coeffs * (residual_gram @ last_block_coeffs), axis=0)
            )
        )
        eigvecs = np.pad(eigvecs, ((0, width), (0, 0)))
        if width == 0 or np.all(
            residuals <= _TOLERANCE * eigvals[:k] + _NOISE_FLOOR * eigvals[0]
        ):
            n_retained = np.count_nonzero(eigvals[:k] > cutoff**2 * eigvals[0])
            basis.recombine(0, eigvecs[:, :n_retained])
            return np.sqrt(eigvals[:n_retained]), basis.as_table()

        if len(projected) + width > _BASIS_BLOCKS * block_width:
            n_retained = _BLOCKS_KEPT_AT_RESTART * block_width
            basis.recombine(
                0,
                np.hstack([eigvecs[:, :n_retained], np.eye(len(eigvecs))[:, -width:]]),
            )
            projected = np.diag(eigvals[:n_retained])
    raise RuntimeError(f"the factorization did not converge in {_MAX_PASSES} passes")
