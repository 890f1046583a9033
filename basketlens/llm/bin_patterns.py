"""Bin packing on a histogram of sizes: Martello-Toth dominance reduction, then best fit decreasing.

Items of the same size are interchangeable, so both steps process identical bins in bulk. Their runtime
and the number of patterns they return depend on the capacity, not on the number of items.

Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem", 1990.
"""

from __future__ import annotations

import bisect
from collections import Counter
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A group of ``n_bins`` identical bins whose ``contents`` are ``(size, item count)`` pairs."""

    contents: tuple[tuple[int, int], ...]
    n_bins: int


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[BinPattern], np.ndarray]:
    """Return bins of one to three items that belong to an optimal packing, and the remaining item counts.

    ``counts[size]`` is the number of items of each size from 0 to the capacity; ``counts[0]`` must be 0.
    A dominant set stays dominant as items are removed, so each pattern is applied as many times as possible.
    """
    remaining = counts.astype(np.int64)
    patterns = []
    prev_n_patterns = -1
    while len(patterns) > prev_n_patterns:
        prev_n_patterns = len(patterns)
        for size in np.flatnonzero(remaining)[::-1].tolist():
            while (
                remaining[size]
                and (partners := _find_dominant_partners(size, remaining)) is not None
            ):
                contents = Counter([size, *partners])
                n_bins = min(
                    int(remaining[item_size]) // n for item_size, n in contents.items()
                )
                for item_size, n in contents.items():
                    remaining[item_size] -= n * n_bins
                patterns.append(BinPattern(tuple(contents.items()), n_bins))
    return patterns, remaining


def _find_dominant_partners(size: int, counts: np.ndarray) -> list[int] | None:
    """Return the dominant set of item sizes to pack with an item of ``size``, or None if the rules find none.

    Set A dominates set B if B can be partitioned into subsets that each fit within a distinct item of A.
    """
    free_space = len(counts) - 1 - size
    other_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == size)
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(other_counts, 3))
    if not len(candidates):
        return []
    largest = int(candidates[-1])
    max_partners = np.count_nonzero(np.cumsum(candidates[:3]) <= free_space)
    if largest == free_space or max_partners == 1:
        return [largest]
    if max_partners > 2:
        return None

    best_fit_indices = (
        np.searchsorted(candidates, free_space - candidates, side="right") - 1
    )
    if (candidates + candidates[best_fit_indices])[
        best_fit_indices > np.arange(len(candidates))
    ].max() <= largest:
        return [largest]
    if (second_idx := min(best_fit_indices[-1], len(candidates) - 2)) < 0:
        return None
    larger_sizes = candidates[candidates > candidates[second_idx]]
    return (
        [largest, int(candidates[second_idx])]
        if len(larger_sizes) < 2 or larger_sizes[:2].sum() > free_space
        else None
    )


def best_fit_decreasing(counts: np.ndarray) -> list[BinPattern]:
    """Pack each item, largest first, into the fullest bin that fits it, opening a new bin if none does."""
    capacity = len(counts) - 1
    bins: list[tuple[int, BinPattern]] = []
    for size in np.flatnonzero(counts)[::-1].tolist():
        n_remaining = int(counts[size])
        while n_remaining:
            best_idx = bisect.bisect_left(bins, (size,))
            free_space, (contents, n_bins) = (
                bins.pop(best_idx)
                if best_idx < len(bins)
                else (capacity, ((), n_remaining))
            )
            # The chosen bin remains the best fit for this size until it runs out of space.
            items_per_bin = min(free_space // size, n_remaining)
            n_filled = min(n_bins, n_remaining // items_per_bin)
            bisect.insort(
                bins,
                (
                    free_space - items_per_bin * size,
                    BinPattern((*contents, (size, items_per_bin)), n_filled),
                ),
            )
            if contents and n_filled < n_bins:
                bisect.insort(
                    bins, (free_space, BinPattern(contents, n_bins - n_filled))
                )
            n_remaining -= items_per_bin * n_filled
    return [pattern for _, pattern in bins]
