"""Best-fit-decreasing bin packing (Johnson, 1973) over a histogram of item sizes.

The packing depends only on the item count per size. The best-fit bin for one item remains the best
fit for the next item of that size while it has room, so equal-sized items are placed in batches.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

from coachlake.llm.balanced_tree import BalancedTree

# The capacity search stops at a relative tolerance of 1 / _RESOLUTION.
_RESOLUTION = 10_000


class Placement(NamedTuple):
    """An assignment of `count` items of one size to a bin, starting at 1-based index `first`."""

    size: int
    first: int
    count: int
    bin: int


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Assign each item, largest first, to the bin with the least free space that still fits it.

    Bins are opened as needed and numbered from 0. An item larger than `capacity` gets its own bin.
    """
    open_bins, num_bins = BalancedTree(), 0
    for size in sorted(counts, reverse=True):
        num_placed = 0
        while num_placed < counts[size]:
            free_space, bin_id = open_bins.pop_ceiling((size, 0)) or (
                capacity,
                num_bins,
            )
            num_bins = max(num_bins, bin_id + 1)
            count = min(counts[size] - num_placed, max(free_space // size, 1))
            yield Placement(size, num_placed + 1, count, bin_id)
            num_placed += count
            if free_space > count * size:
                open_bins.add((free_space - count * size, bin_id))


def smallest_capacity(counts: Mapping[int, int], num_bins: int) -> int:
    """Search for an approximately minimal capacity that needs at most `num_bins` bins."""

    def fits(capacity: int) -> bool:
        return all(
            placement.bin < num_bins
            for placement in best_fit_decreasing(counts, capacity)
        )

    lower_bound = _balanced_load(counts, num_bins) - 1
    tolerance = step = lower_bound // _RESOLUTION + 1
    while not fits(lower_bound + step):
        lower_bound, step = lower_bound + step, 2 * step
    while step > tolerance:
        step //= 2
        if not fits(lower_bound + step):
            lower_bound += step
    return lower_bound + step


def _balanced_load(counts: Mapping[int, int], num_bins: int) -> int:
    """Return the mean load of the remaining bins after each item above that mean gets its own."""
    remaining_load = sum(size * count for size, count in counts.items())
    for size in sorted(counts, reverse=True):
        if size * num_bins <= remaining_load:
            break
        remaining_load = remaining_load - size * counts[size]
        num_bins = num_bins - counts[size]
    return max(-(-remaining_load // num_bins), 1)
