"""Bin packing on a histogram of item sizes: dominance reduction, then best fit decreasing.

The histogram has at most one entry per size, and identical bins are stored once with a count, so the
running time depends only on the bin capacity, not on the number of items.

See Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem" (1990).
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinGroup(NamedTuple):
    """A group of ``count`` identical bins. ``content`` holds (item size, items per bin) pairs."""

    content: tuple[tuple[int, int], ...]
    count: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Pack all items in a size-to-count histogram, heuristically minimising the number of bins."""
    fixed_bins, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], dict[int, int]]:
    """Return the bins guaranteed to be in some optimal packing, and a histogram of the remaining items.

    Item set A dominates B if B can be partitioned into subsets that are each no larger than a distinct item
    of A. A set that dominates every other feasible set containing a given one of its items can be fixed as a bin.
    Removing items only eliminates competing sets, so the bin is repeated as often as the item counts allow.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_bins, prev_num_fixed = [], None
    while prev_num_fixed != len(fixed_bins):
        prev_num_fixed = len(fixed_bins)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while counts[size] and (
                items := _find_dominant_set(counts, size, capacity)
            ):
                content = Counter(items)
                num_bins = int(
                    min(counts[item] // per_bin for item, per_bin in content.items())
                )
                np.subtract.at(counts, items, num_bins)
                fixed_bins.append(
                    BinGroup(tuple(sorted(content.items(), reverse=True)), num_bins)
                )
    return fixed_bins, {
        size: int(counts[size]) for size in np.flatnonzero(counts).tolist()
    }


def _find_dominant_set(counts: np.ndarray, size: int, capacity: int) -> list[int]:
    """Return up to three items that dominate all feasible sets with an item of ``size``, or ``[]`` if unproven."""
    free_space = capacity - size
    available = counts[: free_space + 1] - (np.arange(free_space + 1) == size)
    # The checks below need at most three items of each size.
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(available, 3))
    if not len(candidates):
        return [size]
    largest = int(candidates[-1])
    if largest == free_space:
        return [size, largest]
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return []

    # At most two more items fit. Pair each candidate with the largest preceding one that still fits.
    pair_idx = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    larger = candidates[pair_idx >= 0]
    smaller = candidates[pair_idx[pair_idx >= 0]]
    competing_sizes = smaller[larger + smaller > largest]
    if not len(competing_sizes):
        return [size, largest]
    if pair_idx[-1] >= 0 and competing_sizes.max() <= smaller[-1]:
        return [size, largest, int(smaller[-1])]
    return []


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins_by_free_space: list[tuple[int, BinGroup]] = [
        (capacity, BinGroup((), sum(histogram.values())))
    ]
    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, (content, num_bins) = bins_by_free_space.pop(
                bisect_left(bins_by_free_space, (size,))
            )
            # The selected bin remains the best fit until it cannot hold another item of this size.
            per_bin = min(free_space // size, remaining)
            num_filled = min(num_bins, remaining // per_bin)
            insort(
                bins_by_free_space,
                (
                    free_space - per_bin * size,
                    BinGroup((*content, (size, per_bin)), num_filled),
                ),
            )
            if num_filled < num_bins:
                insort(
                    bins_by_free_space,
                    (free_space, BinGroup(content, num_bins - num_filled)),
                )
            remaining -= per_bin * num_filled
    return [group for _, group in bins_by_free_space if group.content]
