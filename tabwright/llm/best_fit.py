"""Best-fit-decreasing bin packing over a histogram of item sizes.

The best-fit bin for an item remains the best fit for items of that size until no more fit. Runs of equal-sized
items can therefore be placed in one step, with exactly the same result as placing them individually. Runtime
scales with the number of distinct sizes and bins rather than the number of items.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass, field

# (size, item count) pairs with distinct positive sizes, in descending order of size.
Histogram = Sequence[tuple[int, int]]
# Run-length encoded bin assignments: (item count, bin id) pairs, in descending order of item size.
BinRuns = list[tuple[int, int]]

# The capacity search stops once the possible saving across all bins is below this fraction of one bin.
_CAPACITY_TOLERANCE = 0.002


@dataclass(slots=True)
class _TreapNode:
    key: tuple[int, int]
    priority: float = field(default_factory=random.random)
    left: _TreapNode | None = None
    right: _TreapNode | None = None


def _split(
    node: _TreapNode | None, key: tuple[int, int]
) -> tuple[_TreapNode | None, _TreapNode | None]:
    """Split a treap into one with keys less than ``key`` and one with the remaining keys."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _merge_treaps(
    left: _TreapNode | None, right: _TreapNode | None
) -> _TreapNode | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge_treaps(left.right, right)
        return left
    right.left = _merge_treaps(left, right.left)
    return right


class OpenBins:
    """A treap of bins ordered by remaining capacity. Random priorities keep it balanced without affecting results."""

    def __init__(self) -> None:
        self._root: _TreapNode | None = None

    def add(self, free_space: int, bin_id: int) -> None:
        left, right = _split(self._root, (free_space, bin_id))
        self._root = _merge_treaps(
            _merge_treaps(left, _TreapNode((free_space, bin_id))), right
        )

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the fullest bin that fits ``size`` as ``(free_space, bin_id)``, if any. Ties go to the lowest id."""
        left, candidates = _split(self._root, (size, 0))
        best_fit = candidates
        while best_fit and best_fit.left:
            best_fit = best_fit.left
        if best_fit:
            free_space, bin_id = best_fit.key
            _, candidates = _split(candidates, (free_space, bin_id + 1))
        self._root = _merge_treaps(left, candidates)
        return best_fit and best_fit.key


def pack_best_fit(histogram: Histogram, capacity: int) -> BinRuns:
    """Assign each item to its best-fit bin, opening a new one if none fits. Each oversized item gets its own bin."""
    open_bins, num_bins, runs = OpenBins(), 0, []
    for size, count in histogram:
        while count:
            free_space, bin_id = open_bins.take_tightest(size) or (capacity, num_bins)
            num_bins = max(num_bins, bin_id + 1)
            num_placed = min(count, max(free_space // size, 1))
            runs.append((num_placed, bin_id))
            count -= num_placed
            if free_space > num_placed * size:
                open_bins.add(free_space - num_placed * size, bin_id)
    return runs


def _balanced_bin_load(histogram: Histogram, num_bins: int) -> int:
    """Return the mean load of the remaining bins after giving each item larger than that mean its own bin."""
    total_size = sum(size * count for size, count in histogram)
    for size, count in histogram:
        if size * num_bins <= total_size or size * count == total_size:
            return max(-(-total_size // num_bins), size)
        total_size = total_size - size * count
        num_bins = num_bins - count
    return 1


def pack_into_bins(histogram: Histogram, num_bins: int) -> BinRuns:
    """Balance loads by running ``pack_best_fit`` at roughly the smallest capacity that fits in ``num_bins`` bins."""

    def try_pack(capacity: int) -> BinRuns | None:
        runs = pack_best_fit(histogram, capacity)
        return runs if all(bin_id < num_bins for _, bin_id in runs) else None

    lower_bound = _balanced_bin_load(histogram, num_bins) - 1
    step = precision = max(int(lower_bound * _CAPACITY_TOLERANCE / num_bins), 1)
    while (best_runs := try_pack(lower_bound + step)) is None:
        lower_bound, step = lower_bound + step, 2 * step
    while step > precision:
        step //= 2
        if (runs := try_pack(lower_bound + step)) is None:
            lower_bound += step
        else:
            best_runs = runs
    return best_runs
