"""Bin packing for one shard: best-fit decreasing, then branch and bound to use fewer bins.

The search uses bin completion from Korf, "A New Algorithm for Optimal Bin Packing" (2002). It
branches on whole bins instead of single items: the largest remaining item opens a bin, and each
undominated completion of that bin is one branch.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence

Bin = tuple[int, ...]


def pack_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack items of positive size into the fewest bins found within ``max_steps`` search steps.

    The result is optimal if the search completes, and never worse than best-fit decreasing.
    """
    best = best_fit_decreasing(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    while len(best) > min_bins:
        search = _BinCompletionSearch(sizes, capacity, max_steps)
        improved = search.into_at_most(len(best) - 1)
        if improved is None:
            break
        best, max_steps = improved, search.steps_left
    return best


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the fullest bin with enough residual capacity."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        idx = bisect_left(open_bins, (size, 0))
        if idx == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        residual, bin_idx = open_bins.pop(idx)
        bins[bin_idx].append(size)
        if residual > size:
            insort(open_bins, (residual - size, bin_idx))
    return [tuple(items) for items in bins]


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count from the total size plus unavoidable waste.

    Each item larger than half the capacity needs its own bin. Those bins are scanned by increasing
    residual capacity, and any space that the items small enough to fit cannot fill, even
    fractionally, counts as waste.
    """
    sorted_sizes = sorted(sizes)
    num_small = bisect_right(sorted_sizes, capacity // 2)
    waste = carry = num_used = 0
    for residual in (capacity - size for size in reversed(sorted_sizes[num_small:])):
        num_fitting = bisect_right(sorted_sizes, residual, hi=num_small)
        carry += sum(sorted_sizes[num_used:num_fitting]) - residual
        waste = waste + max(-carry, 0)
        carry = max(carry, 0)
        num_used = num_fitting
    return -(-(sum(sorted_sizes) + waste) // capacity)


class _BinCompletionSearch:
    """Depth-first search over the remaining items, tracked as counts per size."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int) -> None:
        self.steps_left = max_steps
        self._capacity, self._total = capacity, sum(sizes)
        self._left = Counter(sizes)
        self._sizes = sorted(self._left)

    def into_at_most(self, max_bins: int) -> list[Bin] | None:
        """Return a packing into at most ``max_bins`` bins, or None if infeasible or out of steps.

        The bin count fixes the total slack, and any branch that wastes more is pruned.
        """
        slack = max_bins * self._capacity - self._total
        bins: list[Bin] = []
        stack = [self._completions(slack)]
        while stack and self.steps_left > 0:
            if len(bins) == len(stack):
                slack += self._capacity - sum(bins.pop())
            completion = next(stack[-1], None)
            if completion is None:
                stack.pop()
                continue
            bins.append(completion)
            if not self._sizes:
                return bins
            slack -= self._capacity - sum(completion)
            stack.append(self._completions(slack))
        return None

    def _completions(self, slack: int) -> Iterator[Bin]:
        """Yield undominated bins containing the largest item, doubling the waste range each pass.

        A yielded bin's items are excluded from the remaining items until the generator resumes.
        """
        largest = self._sizes[-1]
        residual = self._capacity - largest
        self._take(largest)
        min_waste = 0
        while min_waste <= min(slack, residual) and self.steps_left > 0:
            max_waste = min(2 * min_waste, slack)
            for subset in self._fillings(residual - max_waste, residual - min_waste):
                if not self._is_dominated(subset, residual - sum(subset)):
                    yield (largest, *subset)
            min_waste = max_waste + 1
        self._put_back(largest)

    def _fillings(self, min_sum: int, max_sum: int) -> Iterator[list[int]]:
        """Yield every multiset of items with a sum in [min_sum, max_sum], larger items first."""
        subset: list[int] = []
        total, max_size = 0, max_sum
        if min_sum <= 0:
            yield subset
        while self.steps_left > 0:
            self.steps_left -= 1
            stop = bisect_right(self._sizes, min(max_size, max_sum - total))
            if stop and self._can_reach(min_sum - total, stop):
                max_size = self._sizes[stop - 1]
                self._take(max_size)
                subset.append(max_size)
                total += max_size
                if total >= min_sum:
                    yield subset
            elif subset:
                size = subset.pop()
                self._put_back(size)
                total, max_size = total - size, size - 1
            else:
                return

    def _can_reach(self, target: int, stop: int) -> bool:
        """Check whether the items of the ``stop`` smallest sizes sum to at least ``target``."""
        while target > 0 and stop:
            stop -= 1
            target -= self._sizes[stop] * self._left[self._sizes[stop]]
        return target <= 0

    def _is_dominated(self, subset: list[int], waste: int) -> bool:
        """Check whether adding or swapping in a remaining item gives a dominating completion.

        The item may replace one smaller item, or several whose sum does not exceed its size.
        """
        single_sums, multi_sums = {0}, set()
        for size in subset:
            multi_sums |= {total + size for total in single_sums | multi_sums if total}
            single_sums.add(size)
        self.steps_left -= len(multi_sums)
        swap_ranges = [(total + 1, total + waste) for total in single_sums]
        swap_ranges += [(total, total + waste) for total in multi_sums]
        sizes = self._sizes
        return any(
            bisect_left(sizes, low) < bisect_right(sizes, high)
            for low, high in swap_ranges
        )

    def _take(self, size: int) -> None:
        self._left[size] -= 1
        if not self._left[size]:
            del self._sizes[bisect_left(self._sizes, size)]

    def _put_back(self, size: int) -> None:
        if not self._left[size]:
            insort(self._sizes, size)
        self._left[size] += 1
