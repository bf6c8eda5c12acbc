"""Bin packing on a histogram of item lengths.

Items of equal length are interchangeable, so the input is a count per length and the solution is
a list of bin patterns with their counts. Runtime and output size depend only on the bin capacity,
not on the number of items.
"""

import bisect
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A pattern shared by ``bins`` identical bins. ``contents`` holds ``(length, count)`` pairs."""

    contents: tuple[tuple[int, int], ...]
    bins: int


def _find_dominant_items(counts: np.ndarray, free_space: int) -> list[int] | None:
    """Return a dominant set of up to two items for ``free_space``, or None if none can be proven.

    ``counts`` holds the number of unpacked items per length. Set A dominates set B if B's items can
    be partitioned so that each group fits in the space of a distinct item of A. Swapping them then
    turns any optimal packing into one that uses the dominant set.
    """
    lengths = np.flatnonzero(counts[: free_space + 1])
    if not len(lengths):
        return []
    largest = int(lengths[-1])
    if largest == free_space:
        return [largest]
    items = np.repeat(lengths, np.minimum(counts[lengths], 3))
    if len(items) >= 3 and items[:3].sum() <= free_space:
        return None

    # At most two items fit, so only pairs need checking. A pair is not dominated if its total
    # length exceeds `largest` and both of its items are longer than `second`.
    second = int(items[:-1][items[:-1] <= free_space - largest].max(initial=0))
    longer = items[items > second]
    best_fit_idx = np.searchsorted(longer, free_space - longer, side="right") - 1
    if np.any(
        (best_fit_idx > np.arange(len(longer)))
        & (longer + longer[best_fit_idx] > largest)
    ):
        return None
    return [largest, second] if second else [largest]


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Apply the dominance reduction of Martello and Toth (1990).

    Return the bins proven to be part of an optimal packing, and the remaining item counts.
    A set stays dominant as items are removed, so its pattern is repeated as often as counts allow.
    Lengths are scanned in descending order, repeatedly, until no further bins can be fixed.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    patterns: list[BinPattern] = []
    prev_num_patterns = None
    while prev_num_patterns != len(patterns):
        prev_num_patterns = len(patterns)
        for length in np.flatnonzero(remaining)[::-1].tolist():
            while remaining[length]:
                candidate_counts = remaining.copy()
                candidate_counts[length] -= 1
                dominant_items = _find_dominant_items(
                    candidate_counts, capacity - length
                )
                if dominant_items is None:
                    break
                contents = tuple(Counter([length, *dominant_items]).items())
                num_bins = min(
                    int(remaining[item]) // count for item, count in contents
                )
                for item, count in contents:
                    remaining[item] -= count * num_bins
                patterns.append(BinPattern(contents, num_bins))
    return patterns, {
        int(length): int(remaining[length]) for length in np.flatnonzero(remaining)
    }


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack items in descending length order, placing each in the fullest bin it fits in.

    A bin that receives an item remains the best fit for that length until no more fit, so
    identical bins are filled in bulk.
    """
    open_bins = [(capacity, BinPattern((), sum(counts.values())))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_fit_idx = bisect.bisect_left(
                open_bins, length, key=lambda entry: entry[0]
            )
            space, pattern = open_bins.pop(best_fit_idx)
            items_per_bin = min(space // length, remaining)
            num_bins = min(pattern.bins, remaining // items_per_bin)
            remaining -= items_per_bin * num_bins
            new_pattern = BinPattern(
                (*pattern.contents, (length, items_per_bin)), num_bins
            )
            bisect.insort(open_bins, (space - items_per_bin * length, new_pattern))
            if num_bins < pattern.bins:
                bisect.insort(
                    open_bins, (space, pattern._replace(bins=pattern.bins - num_bins))
                )
    return [pattern for _, pattern in open_bins if pattern.contents]


def solve_bin_packing(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Apply dominance reduction, then pack the remaining items with best-fit decreasing."""
    fixed_patterns, remaining_counts = reduce_by_dominance(counts, capacity)
    return fixed_patterns + best_fit_decreasing(remaining_counts, capacity)
