"""Blockwise Gram matrix computation that avoids materializing a row per product pair.

For a sparse matrix A with one column per product, A^T A holds co-purchase counts when its rows are
baskets, cosine similarities when they are terms, and neighbourhood weights when they are customers.
Rows are split into product blocks, which are self-joined. Each task computes a tile of A^T A and reduces
it locally, so a basket of n products shuffles (n / block width)^2 rows instead of n^2. Sparse tiles use
sort-based aggregation, so cost scales with the observed pairs rather than the square of the catalog size.

Skewed tiles, such as those containing a best seller, are pre-aggregated in parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    inline,
    lit,
    size,
    struct,
    when,
)

from basketlens.functions.arrays import SparseRows, top_n_per_row
from basketlens.functions.draws import explode_shard_ids, assign_shard
from basketlens.functions.scores import quantize_score, quantize_score_array
from basketlens.operators.blockwise import (
    apply_cogrouped,
    replicate_across_shards,
    merge_in_stages,
)
from basketlens.operators.matrix import CELLS_TYPE, pack_banded_rows
from basketlens.operators.ordering import top_per_group
from basketlens.runtime import materialize, compute_num_parts, compute_num_tasks
from basketlens.settings import Limits

_TILE = ["left_band", "right_band"]
_PARTS_SCHEMA = (
    f"left_band int, right_band int, part int, left {CELLS_TYPE}, right {CELLS_TYPE}"
)
_TILES_PER_TASK = 256
# Use dense aggregation when a tile has at least one pair per this many cells.
_CELLS_PER_DENSE_PAIR = 8


@dataclass(frozen=True)
class BlockedRows:
    """A sparse matrix materialized as ``(row, band, cells)``.

    ``n_bands`` is the number of non-empty column blocks, and ``load`` is the entry count of the largest.
    """

    frame: DataFrame
    n_bands: int
    load: int

    @classmethod
    def of(cls, entries: DataFrame, row_col: str, value_col: str) -> BlockedRows:
        """Build the matrix from entries that are unique by ``row_col`` and product ``position``."""
        width = Limits.of(entries.sparkSession).block_width
        rows = pack_banded_rows(entries, row_col, value_col, width).toDF(
            "row", "band", "cells"
        )
        rows = materialize(rows, "blocked-rows")
        band_loads = rows.groupBy("band").agg(
            F.sum(size("cells.columns")).alias("load")
        )
        n_bands, max_load = band_loads.agg(count("*"), F.max("load")).first()
        return cls(rows, n_bands, max_load or 0)

    def paired_with(self, other: BlockedRows) -> DataFrame:
        """Join this matrix's blocks (``left``) with those of ``other`` (``right``) on ``row``.

        Rows with many blocks are salted so that each join key has about ``fan_in`` left blocks.
        """
        left = self.frame.toDF("row", "left_band", "left")
        right = other.frame.toDF("row", "right_band", "right")
        fan_in = Limits.of(left.sparkSession).fan_in
        if self.n_bands <= fan_in:
            return left.join(right, "row")
        salt_counts = left.groupBy("row").agg(
            ceil(count("*") / fan_in).alias("n_salts")
        )
        skewed_rows = materialize(salt_counts.filter(col("n_salts") > 1), "long-rows")
        n_salts = coalesce("n_salts", lit(1))
        left = left.join(skewed_rows, "row", "left").withColumn(
            "salt", assign_shard(n_salts, "left_band")
        )
        right = right.join(skewed_rows, "row", "left").withColumn(
            "salt", explode_shard_ids(n_salts)
        )
        # Force a sort-merge join: a broadcast join would generate all pairs in the few tasks that read the blocks.
        return left.hint("merge").join(right, ["row", "salt"]).drop("salt", "n_salts")


class GramTile:
    """One tile of A^T A, with the product positions of its first row and column."""

    def __init__(self, parts: pa.Table, width: int):
        self.first_row, self.first_column = (
            parts[band_col][0].as_py() * width for band_col in _TILE
        )
        self.width = width
        self._left = SparseRows.from_arrow(parts["left"])
        self._right = SparseRows.from_arrow(parts["right"])
        self.is_sparse = (
            self._left.lengths @ self._right.lengths * _CELLS_PER_DENSE_PAIR
            < width * width
        )

    @cached_property
    def sums(self) -> np.ndarray:
        """The tile as a dense ``width`` by ``width`` array."""
        left = self._left
        right = self._right
        sums = np.zeros(self.width**2)
        for i, j in left.meetings(right):
            np.add.at(
                sums,
                left.columns[i] * self.width + right.columns[j],
                left.values[i] * right.values[j],
            )
        return sums.reshape(self.width, self.width)

    def at(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the values at the given row and column indices within the tile."""
        if not self.is_sparse:
            return self.sums[rows, columns]
        flat_indices, sums = _sparse_pair_sums(self._left, self._right, self.width)
        query_indices = rows * self.width + columns
        offsets = np.minimum(
            np.searchsorted(flat_indices, query_indices), len(flat_indices) - 1
        )
        return np.where(flat_indices[offsets] == query_indices, sums[offsets], 0.0)


def _sparse_pair_sums(
    left: SparseRows, right: SparseRows, n_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted flat indices ``row * n_columns + column`` of the observed pairs, and their sums."""
    i, j = map(np.concatenate, zip(*left.meetings(right)))
    flat_indices, inverse = np.unique(
        left.columns[i] * n_columns + right.columns[j], return_inverse=True
    )
    return flat_indices, np.bincount(inverse, left.values[i] * right.values[j])


def _top_n_from_sparse_tiles(parts: pa.Table, width: int, n: int) -> pa.Table:
    """Return the top ``n`` partners of each product in one block, across any number of its tiles."""
    left = SparseRows.from_arrow(parts["left"])
    right = SparseRows.from_arrow(parts["right"])
    right.columns += parts["right_band"].to_numpy().astype(np.int64)[right.rows] * width
    n_columns = right.columns.max() + 1
    flat_indices, sums = _sparse_pair_sums(left, right, n_columns)
    positions = parts["left_band"][0].as_py() * width + flat_indices // n_columns
    partners = flat_indices % n_columns
    eligible = np.flatnonzero((sums > 0) & (positions != partners))
    ranked = eligible[
        np.lexsort((-quantize_score_array(sums[eligible]), positions[eligible]))
    ]
    top_indices = ranked[
        np.arange(len(ranked)) - np.searchsorted(positions[ranked], positions[ranked])
        < n
    ]
    return pa.table(
        {
            "position": positions[top_indices],
            "partner": partners[top_indices],
            "score": sums[top_indices],
        }
    )


def _top_n_from_tile(parts: pa.Table, width: int, n: int) -> pa.Table:
    tile = GramTile(parts, width)
    if tile.is_sparse:
        return _top_n_from_sparse_tiles(parts, width, n)
    ranking_scores = np.where(tile.sums > 0, quantize_score_array(tile.sums), -np.inf)
    if tile.first_row == tile.first_column:
        np.fill_diagonal(ranking_scores, -np.inf)
    row, column, _ = top_n_per_row(ranking_scores, n)
    positions = {
        "position": tile.first_row + row,
        "partner": tile.first_column + column,
    }
    return pa.table({**positions, "score": tile.sums[row, column]})


def _to_sparse_column(dense: np.ndarray) -> pa.StructArray:
    rows, columns = np.nonzero(dense)
    offsets = np.searchsorted(rows, np.arange(len(dense) + 1)).astype(np.int32)
    field_arrays = (columns.astype(np.int32), dense[rows, columns])
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, values) for values in field_arrays],
        ["columns", "values"],
    )


def _merge_parts(group: pa.Table, width: int) -> pa.Table:
    """Compact a tile T to at most ``width`` rows by expressing it as the sum of ``outer(e_i, T[i])``."""
    sums = GramTile(group, width).sums
    nonzero_mask = sums.any(axis=1)
    keys = group.select([*_TILE, "part"]).take(np.zeros(nonzero_mask.sum(), dtype=int))
    with_left = keys.append_column(
        "left", _to_sparse_column(np.eye(width)[nonzero_mask])
    )
    return with_left.append_column("right", _to_sparse_column(sums[nonzero_mask]))


def _with_transposed_tiles(parts: DataFrame) -> DataFrame:
    """Expand the upper triangle to the full matrix by adding the transpose of each off-diagonal tile."""
    names = [*_TILE, "left", "right"]
    swapped = [*reversed(_TILE), "right", "left"]
    upper = struct(*names)
    transposed = struct(*(col(old).alias(new) for old, new in zip(swapped, names)))
    on_diagonal = col("left_band") == col("right_band")
    return parts.select(
        inline(when(on_diagonal, array(upper)).otherwise(array(upper, transposed)))
    )


class Gram:
    """The Gram matrix A^T A of the matrix A in ``rows``. Tiles are computed only in the tasks that use them."""

    def __init__(self, rows: BlockedRows):
        self.rows = rows
        self.spark = rows.frame.sparkSession
        self.limits = Limits.of(self.spark)
        self.n_tiles = rows.n_bands**2

    def _parts(self, max_parts: int) -> DataFrame:
        """Return the block pairs whose outer products sum to each tile, in at most ``max_parts`` parts."""
        pairs = self.rows.paired_with(self.rows)
        width = self.limits.block_width
        n_parts = compute_num_parts(2 * self.rows.load, self.limits.group_cells)
        if n_parts == 1:
            return pairs.drop("row")

        def merge(group: pa.Table) -> pa.Table:
            return _merge_parts(group, width)

        # The Gram matrix is symmetric, so only the upper triangle needs to be shuffled.
        upper = pairs.filter(col("left_band") <= col("right_band"))
        salted = upper.select(
            *_TILE, assign_shard(n_parts, "row").alias("part"), "left", "right"
        )
        partials = salted.groupBy(*_TILE, "part").applyInArrow(merge, _PARTS_SCHEMA)
        return _with_transposed_tiles(
            merge_in_stages(partials, _TILE, merge, n_parts, max_parts)
        )

    def top_partners(self, n: int) -> DataFrame:
        """Return each product's ``n`` highest positive sums as ``(position, partner, score, rank)``.

        Self-pairs are excluded, and ties are broken by ascending partner position.
        """
        width = self.limits.block_width
        blocks = self.rows.frame
        row_lengths = blocks.groupBy("row").agg(
            F.sum(size("cells.columns")).alias("length")
        )
        by_block = blocks.join(row_lengths, "row").groupBy(
            col("band").alias("left_band")
        )
        n_pairs = F.sum(size("cells.columns") * col("length"))
        sparse_flags = materialize(
            by_block.agg((n_pairs * _CELLS_PER_DENSE_PAIR < width**2).alias("light")),
            "blocks",
        )

        def select_top_n(parts: pa.Table) -> pa.Table:
            return (
                _top_n_from_sparse_tiles
                if parts["light"][0].as_py()
                else _top_n_from_tile
            )(parts, width, n)

        # When a block has few pairs in total, process all of its tiles as one group.
        parts = self._parts(self.limits.fan_in).join(sparse_flags, "left_band")
        parts = parts.withColumn("tile", when(~col("light"), col("right_band")))
        n_groups = (
            sparse_flags.agg(
                F.sum(when(col("light"), 1).otherwise(self.rows.n_bands))
            ).first()[0]
            or 0
        )
        n_tasks = compute_num_tasks(self.spark, n_groups, 1, _TILES_PER_TASK)
        tiles = parts.repartition(n_tasks, "left_band", "tile").groupBy(
            "left_band", "tile"
        )
        candidates = tiles.applyInArrow(
            select_top_n, "position long, partner long, score double"
        )
        return top_per_group(
            candidates, ["position"], [quantize_score("score").desc(), "partner"], n
        )

    def look_up(
        self,
        left: BlockedRows,
        right: BlockedRows,
        visitor: Callable[[GramTile, pa.Table], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Cogroup each row's ``left`` and ``right`` block pairs with the matching Gram tiles.

        ``visitor`` receives a tile and a bounded shard of the ``(row, left, right)`` blocks that query it.
        """
        width = self.limits.block_width
        n_shards = compute_num_parts(left.load + right.load, self.limits.group_cells)
        # Sharded groups may be at the size limit, so scale with more tasks rather than larger per-task sorts.
        groups_per_task = (
            _TILES_PER_TASK
            if n_shards == 1
            else min(max(self.rows.n_bands, 1), _TILES_PER_TASK)
        )
        return apply_cogrouped(
            left.paired_with(right).withColumn("shard", assign_shard(n_shards, "row")),
            replicate_across_shards(self._parts(1), n_shards),
            [*_TILE, "shard"],
            compute_num_tasks(self.spark, self.n_tiles * n_shards, 1, groups_per_task),
            lambda queries, parts: visitor(GramTile(parts, width), queries),
            schema,
        )
