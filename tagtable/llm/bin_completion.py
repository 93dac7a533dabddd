"""Bin completion search, run by each packing task on its own pool of items.

The method is from Korf, "A New Algorithm for Optimal Bin Packing" (AAAI 2002). Best-fit decreasing gives the initial
incumbent. The search then fills one bin at a time, starting from the largest remaining item. It tries only undominated
completions and prunes a branch once it wastes too much space to beat the incumbent. Items of equal size are
interchangeable, so only the count per size is tracked.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

Bin = tuple[int, ...]

# Fraction of the remaining step budget that one bin may use before its best completion so far is tried.
_STEP_BUDGET_FRACTION = 1 / 256


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the open bin where it leaves the least residual capacity."""
    bins = []
    residuals = []
    bins_by_residual = defaultdict(list)
    for size in sorted(sizes, reverse=True):
        index = bisect_left(residuals, size)
        if index == len(residuals):
            residual, best_bin = capacity, []
            bins.append(best_bin)
        else:
            residual = residuals[index]
            best_bin = bins_by_residual[residuals[index]].pop()
            if not bins_by_residual[residual]:
                del residuals[index]
        best_bin.append(size)
        if not bins_by_residual[residual - size]:
            insort(residuals, residual - size)
        bins_by_residual[residual - size].append(best_bin)
    return [tuple(items) for items in bins]


def bin_count_lower_bound(sizes: Iterable[int], capacity: int) -> int:
    """Return a lower bound on the bin count, treating space beside large items as waste unless small items fill it."""
    counts, waste, carryover = Counter(sizes), 0, 0
    for residual in range(1, (capacity + 1) // 2):
        carryover += residual * (counts[residual] - counts[capacity - residual])
        waste = waste + max(0, -carryover)
        carryover = max(0, carryover)
    return -(-(sum(counts.elements()) + waste) // capacity)


def pack_bins(sizes: Sequence[int], capacity: int, steps: int) -> list[Bin]:
    """Return the best packing found within ``steps``: optimal if the search completes, never worse than best fit."""
    incumbent = best_fit_decreasing(sizes, capacity)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    total_size = sum(sizes)
    if len(incumbent) == lower_bound:
        return incumbent
    pool = _UnpackedItems(sizes, capacity, steps)
    path = []
    waste = 0
    branches, deepest_path = [pool.fillings()], []
    while branches and pool.steps > 0 and len(incumbent) > lower_bound:
        completion = next(branches[-1], None)
        # Completions are ordered fullest first, so if one wastes too much, its remaining siblings can be pruned too.
        if (
            completion is None
            or waste + capacity - sum(completion)
            > (len(incumbent) - 1) * capacity - total_size
        ):
            branches.pop()
            if len(path) > len(deepest_path):
                deepest_path = list(path)
            if path:
                waste -= capacity - sum(path[-1])
                pool.add(path.pop(), +1)
            continue
        path.append(completion)
        waste += capacity - sum(completion)
        pool.add(completion, -1)
        if not pool.present:
            incumbent = list(path)
        branches.append(pool.fillings_after(completion))
    unpacked_counts = Counter(sizes) - Counter(
        size for items in deepest_path for size in items
    )
    return min(
        incumbent,
        deepest_path + best_fit_decreasing(unpacked_counts.elements(), capacity),
        key=len,
    )


class _UnpackedItems:
    """Multiset of unpacked items. Bit ``s`` of ``present`` is set if an item of size ``s`` remains."""

    def __init__(self, sizes: Iterable[int], capacity: int, steps: int) -> None:
        self.capacity, self.steps = capacity, steps
        self.counts = [0] * (capacity + 1)
        self.present = 0
        self.add(sizes, +1)

    def add(self, sizes: Iterable[int], sign: int) -> None:
        for size in sizes:
            self.counts[size] += sign
            if self.counts[size] == max(sign, 0):
                self.present ^= 1 << size

    def fillings_after(self, previous_bin: Bin) -> Iterator[Bin]:
        """Yield completions, repeating ``previous_bin`` first if possible, since fuller ones were already explored."""
        if all(
            self.counts[size] >= count for size, count in Counter(previous_bin).items()
        ):
            self.steps -= 1
            yield previous_bin
        yield from (items for items in self.fillings() if items != previous_bin)

    def fillings(self) -> Iterator[Bin]:
        """Yield the undominated completions containing the largest item, fullest first.

        The caller must restore the pool's state before resuming the generator.
        """
        if not self.present:
            return
        underfull_bins = []
        step_budget = self.steps * _STEP_BUDGET_FRACTION
        for items, remaining_mask in self._maximal_bins():
            self.steps, step_budget = self.steps - 1, step_budget - 1
            slack = self.capacity - sum(items)
            if slack:
                underfull_bins.append((slack, items, remaining_mask))
            elif not _is_dominated(items[1:], slack, remaining_mask):
                yield items
            if step_budget < 0:
                break
        underfull_bins.sort(key=lambda candidate: (candidate[0], len(candidate[1])))
        yield from (
            items
            for slack, items, remaining_mask in underfull_bins
            if not _is_dominated(items[1:], slack, remaining_mask)
        )

    def _maximal_bins(self) -> Iterator[tuple[Bin, int]]:
        """Yield each bin that holds the largest item and cannot fit another, with a bitmask of the remaining sizes."""
        items, remaining_mask = [], self.present
        residual = max_size = self.capacity
        while True:
            size = (
                remaining_mask & ((2 << min(residual, max_size)) - 1)
            ).bit_length() - 1
            if size > 0:
                n_copies = min(residual // size, self.counts[size])
                items += [size] * n_copies
                remaining_mask ^= (n_copies == self.counts[size]) << size
                residual = residual - n_copies * size
                max_size = size - 1
                continue
            if not remaining_mask & ((2 << residual) - 1):
                yield tuple(items), remaining_mask
            else:
                self.steps -= 1
            if len(items) == 1 or self.steps <= 0:
                return
            size = items.pop()
            remaining_mask |= 1 << size
            residual, max_size = residual + size, size - 1


def _is_dominated(added_items: Bin, slack: int, remaining_mask: int) -> bool:
    """Return whether one remaining item could replace a subset of ``added_items`` and fill the bin at least as well."""
    subset_sums_mask, dominating_mask = 0, 0
    for size in added_items:
        dominating_mask |= subset_sums_mask << size
        subset_sums_mask |= (subset_sums_mask | 1) << size
    # A single item is dominated only by a larger one; multiple items are also dominated by one equal to their sum.
    for gain in range(1, slack + 1):
        dominating_mask |= subset_sums_mask << gain
    return bool(dominating_mask & remaining_mask)
