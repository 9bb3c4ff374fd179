"""Best-fit decreasing bin packing, with a segment tree over the bins' remaining capacities.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Items of equal length are
interchangeable, as are bins with equal remaining capacity. The algorithm therefore needs only a
histogram of lengths, and places a whole run of items per tree lookup. It fills bins exactly as
item-by-item placement does, at a cost bounded by the capacity.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from barlytics.llm.arrays import concat_ranges


class CapacityTree:
    """A segment tree whose leaf `r` holds `r` if any bin has remaining capacity `r`, otherwise 0.

    Each internal node holds the maximum of its subtree.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)

    def mark(self, free_space: int, available: bool) -> None:
        """Record whether any bin has exactly this much free space."""
        node = self._leaves + free_space
        self._most[node] = free_space if available else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])

    def tightest(self, length: int) -> int | None:
        """Return the smallest remaining capacity that fits `length`, or None, in O(log n) time."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        return node - self._leaves


class Placement(NamedTuple):
    """An assignment of `items` equal-length items to consecutive bins, `per_bin` in each.

    Items start at rank `first_rank` and bins at index `first_bin`. `filled` is the space already
    used in each bin.
    """

    length: int
    first_rank: int
    items: int
    first_bin: int
    per_bin: int
    filled: int


def plan_placements(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute best-fit decreasing placements from a histogram of item lengths."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(
            f"Lengths must lie between 1 and {capacity}; cut longer items first."
        )
    tree = CapacityTree(capacity)
    open_bins: list[list[range]] = [[] for _ in range(capacity + 1)]
    placements, num_bins = [], 0

    def register_bins(bins: range, free_space: int) -> None:
        if bins:
            open_bins[free_space].append(bins)
        tree.mark(free_space, bool(open_bins[free_space]))

    for length in sorted(histogram, reverse=True):
        rank = 0
        while num_unplaced := histogram[length] - rank:
            free_space = tree.tightest(length) or capacity
            per_bin = min(free_space // length, num_unplaced)
            if free_space == capacity:
                bins = range(num_bins, num_bins := num_bins + num_unplaced // per_bin)
            else:
                bins = open_bins[free_space].pop()
            used = min(len(bins), num_unplaced // per_bin)
            placements.append(
                Placement(
                    length,
                    rank,
                    used * per_bin,
                    bins.start,
                    per_bin,
                    capacity - free_space,
                )
            )
            register_bins(bins[used:], free_space)
            register_bins(bins[:used], free_space - per_bin * length)
            rank += used * per_bin
    return placements


def assign_bins(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset within it. Equal lengths are placed in input order."""
    values, counts = np.unique(lengths, return_counts=True)
    placements = plan_placements(dict(zip(values.tolist(), counts.tolist())), capacity)
    plan = Placement(
        *np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T
    )
    run = np.repeat(np.arange(len(placements)), plan.items)
    step, slot = np.divmod(
        concat_ranges(np.zeros_like(plan.items), plan.items), plan.per_bin[run]
    )
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    order = np.argsort(-lengths, kind="stable")
    bins[order] = plan.first_bin[run] + step
    offsets[order] = plan.filled[run] + slot * plan.length[run]
    return bins, offsets
