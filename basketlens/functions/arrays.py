"""NumPy views of Arrow columns for per-batch computation inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

_CACHE_CELLS = 65_536
_PAIRS_PER_STEP = 1_000_000


def flat(list_column: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a 1-D array in row order."""
    return pc.list_flatten(list_column).to_numpy(zero_copy_only=False)


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a 2-D array."""
    values = flat(vectors)
    return values.reshape(len(vectors), len(values) // len(vectors))


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a 2-D array to a list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def top_n_per_row(
    scores: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and rank of the top ``n`` scores per row, breaking ties by lowest column index.

    Scores of ``-inf`` are excluded. ``scores`` is modified in place.
    """
    rows = np.arange(len(scores))
    top_columns = np.empty((len(scores), min(n, scores.shape[1])), dtype=np.int64)
    eligible = np.empty(top_columns.shape, dtype=bool)
    for rank_idx in range(top_columns.shape[1]):
        best_columns = top_columns[:, rank_idx] = scores.argmax(axis=1)
        eligible[:, rank_idx] = scores[rows, best_columns] > -np.inf
        scores[rows, best_columns] = -np.inf
    row_idx, rank_idx = np.nonzero(eligible)
    return row_idx, top_columns[row_idx, rank_idx], (rank_idx + 1).astype(np.int32)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


class SparseRows:
    """A CSR-style sparse matrix in which row ``i`` has ``lengths[i]`` entries in ``columns`` and ``values``."""

    def __init__(self, lengths: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.rows = np.repeat(np.arange(len(lengths)), lengths)
        self.columns = columns
        self.values = values

    @classmethod
    def from_arrow(cls, struct_column: ArrowColumn) -> SparseRows:
        """Build a matrix from a ``struct<columns, values>`` column, treating nulls as empty rows."""
        columns = pc.struct_field(struct_column, "columns")
        values = pc.struct_field(struct_column, "values")
        lengths = pc.list_value_length(columns).fill_null(0).to_numpy()
        return cls(lengths, flat(columns).astype(np.int64), flat(values))

    def take(self, rows: np.ndarray) -> SparseRows:
        """Select rows by index. Indices may repeat."""
        entry_indices = concat_ranges(self.starts[rows], self.lengths[rows])
        return SparseRows(
            self.lengths[rows], self.columns[entry_indices], self.values[entry_indices]
        )

    def transpose(self, n_columns: int) -> SparseRows:
        """Return the transposed matrix."""
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(n_columns)), kind="stable"
        )
        lengths = np.bincount(self.columns, minlength=n_columns)
        return SparseRows(lengths, self.rows[order], self.values[order])

    def equal_length_groups(
        self, width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and an entry index matrix for cache-sized batches of equal-length, non-empty rows."""
        order = np.argsort(self.lengths, kind="stable")
        lengths, group_starts = np.unique(self.lengths[order], return_index=True)
        for length, rows in zip(lengths, np.split(order, group_starts[1:])):
            if length:
                batch_size = max(1, _CACHE_CELLS // (length * max(width, 1)))
                for start in range(0, len(rows), batch_size):
                    batch_rows = rows[start : start + batch_size]
                    yield batch_rows, self.starts[batch_rows, None] + np.arange(length)

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Multiply this matrix by a dense matrix."""
        product = np.zeros((len(self.lengths), dense.shape[1]))
        for rows, entry_indices in self.equal_length_groups(dense.shape[1]):
            gathered = dense.take(self.columns[entry_indices], axis=0)
            product[rows] = (self.values[entry_indices][:, None, :] @ gathered)[:, 0]
        return product

    def meetings(self, other: SparseRows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Join with ``other`` on row index, yielding pairs of entry indices in bounded batches."""
        match_counts = other.lengths[self.rows]
        batch_ids = np.cumsum(match_counts) // _PAIRS_PER_STEP
        for batch in np.split(
            np.arange(len(match_counts)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            yield np.repeat(batch, match_counts[batch]), concat_ranges(
                other.starts[self.rows[batch]], match_counts[batch]
            )
