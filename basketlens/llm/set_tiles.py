"""Tiled similarity join between two lists of shingle sets, without materializing a row per pair.

Each tile holds a bounded shard of each list. Its task intersects the prefix filters of all token orderings,
verifies the candidate pairs, and returns one row per matched set: its component root and match count.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, when

from basketlens.functions.arrays import flat
from basketlens.functions.draws import explode_shard_ids, assign_shard
from basketlens.llm.scratch import materialize_narrow_stage
from basketlens.operators.skew import salted_join

# Fixed overhead added to each set's token count, which also bounds the number of small sets in a tile.
_LOAD_PER_SET = 256
_CELLS_PER_STEP = 1 << 21


def load() -> Column:
    """Return the tile capacity used by a set: its ``size`` in tokens plus a fixed overhead."""
    return col("size") + _LOAD_PER_SET


def compare_in_tiles(
    seats: DataFrame, sets: DataFrame, threshold: Fraction, tile_load: int
) -> DataFrame:
    """Compare every probe-side set with every index-side set in its candidate group, excluding self-matches.

    Args:
        seats: materialized group memberships, ``meeting, set_id, size, asking, guest``. ``meeting`` identifies the
            candidate group, ``asking`` marks the probe side, and ``guest`` marks sets that are only on that side.
        sets: ``set_id, n_docs, tokens`` and ``prefixes``, which holds a list of keys per token ordering.
        tile_load: the target ``load`` on each side of a tile.

    Returns one row per tile and matched set: ``meeting, set_id``, the ``root`` of its component in the tile, and
    ``n_links``, the number of matching documents that no other row counts for that set.
    """
    is_probe = col("asking")
    grid_shapes = seats.groupBy("meeting").agg(
        count("*").alias("n_seats"),
        ceil(F.sum(when(is_probe, load())) / tile_load).alias("n_rows"),
        ceil(F.sum(when(~is_probe, load())) / tile_load).alias("n_columns"),
    )
    members = salted_join(
        seats,
        materialize_narrow_stage(grid_shapes.dropna(), "meetings"),
        ["meeting"],
        "n_seats",
        "set_id",
    )

    def select_by_side(probe_col: str, index_col: str) -> Column:
        return when(is_probe, col(probe_col)).otherwise(col(index_col))

    replicated = members.join(
        sets.select("set_id", "n_docs", "tokens", "prefixes"), "set_id"
    ).select(
        "*",
        assign_shard(select_by_side("n_rows", "n_columns"), "set_id", "meeting").alias(
            "own"
        ),
        explode_shard_ids(select_by_side("n_columns", "n_rows")).alias("across"),
    )
    tiles = replicated.select(
        *(
            "meeting",
            "set_id",
            "size",
            "asking",
            "guest",
            "n_docs",
            "tokens",
            "prefixes",
        ),
        select_by_side("own", "across").alias("row"),
        select_by_side("across", "own").alias("column"),
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, threshold)

    return tiles.groupBy("meeting", "row", "column").applyInArrow(
        compare, "meeting bigint, set_id bigint, root bigint, n_links bigint"
    )


def _compare_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    ids, sizes, n_docs, is_probe, is_probe_only = (
        tile[name].to_numpy()
        for name in ("set_id", "size", "n_docs", "asking", "guest")
    )
    left = np.flatnonzero(is_probe)
    right = np.flatnonzero(~is_probe)
    right = right[np.argsort(ids[right])]
    is_self_pair = ids[left, None] == ids[right]
    # Jaccard similarity meets the threshold if and only if the overlap is at least this large.
    min_overlap = -(
        -(sizes[left, None] + sizes[right])
        * threshold.numerator
        // sum(threshold.as_integer_ratio())
    )

    matches = ~is_self_pair & (
        np.minimum(sizes[left, None], sizes[right]) >= min_overlap
    )
    prefixes = tile["prefixes"].combine_chunks()
    for ordering in range(len(prefixes[0])):
        matches = (
            _count_overlaps(pc.list_element(prefixes, ordering), left, right, matches)
            > 0
        )
    matches = (
        _count_overlaps(tile["tokens"].combine_chunks(), left, right, matches)
        >= min_overlap
    )

    roots = np.full(len(ids), -1)
    n_links = np.zeros(len(ids), np.int64)
    roots[left], roots[right] = _first_connected_column(matches | is_self_pair)
    n_links[left], n_links[right] = (
        matches @ n_docs[right],
        (n_docs * is_probe_only)[left] @ matches,
    )
    matched_rows = np.concatenate(
        [left[matches.any(axis=1)], right[matches.any(axis=0)]]
    )
    columns = {
        "set_id": ids[matched_rows],
        "root": ids[right[roots[matched_rows]]],
        "n_links": n_links[matched_rows],
    }
    return pa.table({"meeting": tile["meeting"].take(matched_rows), **columns})


def _count_overlaps(
    lists: pa.Array, left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the intersection size of lists ``left[i]`` and ``right[j]`` where ``mask[i, j]`` is true, otherwise 0."""
    rows = np.flatnonzero(mask.any(axis=1))
    columns = np.flatnonzero(mask.any(axis=0))
    overlaps = np.zeros(mask.shape, np.int64)
    if not len(rows):
        return overlaps
    candidates = lists.take(np.concatenate([left[rows], right[columns]]))
    values = flat(candidates)
    order = np.argsort(values)
    list_indices = pc.list_parent_indices(candidates).to_numpy()[order]
    codes = np.zeros(len(order), np.int64)
    np.cumsum(np.diff(values[order]) != 0, out=codes[1:])

    chunk_width = min(max(1, _CELLS_PER_STEP // len(candidates)), codes[-1] + 1)
    for min_code in range(0, codes[-1] + 1, chunk_width):
        start, end = np.searchsorted(codes, [min_code, min_code + chunk_width])
        incidence = np.zeros((len(candidates), chunk_width), np.float32)
        incidence[list_indices[start:end], codes[start:end] - min_code] = 1
        overlaps[np.ix_(rows, columns)] += (
            incidence[: len(rows)] @ incidence[len(rows) :].T
        ).astype(np.int64)
    return overlaps * mask


def _first_connected_column(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label the rows and columns of a bipartite graph by their component's first column, or -1 if isolated."""
    row_roots = np.full(adjacency.shape[0], -1)
    column_roots = np.full(adjacency.shape[1], -1)
    for root in np.flatnonzero(adjacency.any(axis=0)):
        frontier = [root] if column_roots[root] < 0 else []
        while len(frontier):
            column_roots[frontier] = root
            new_rows = adjacency[:, frontier].any(axis=1) & (row_roots < 0)
            row_roots[new_rows] = root
            frontier = np.flatnonzero(
                adjacency[new_rows].any(axis=0) & (column_roots < 0)
            )
    return row_roots, column_roots
