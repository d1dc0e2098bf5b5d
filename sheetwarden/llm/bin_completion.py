"""Pack a single pool of item lengths into bins using the bin completion algorithm.

The branch-and-bound search fills one bin at a time, always the one holding the largest remaining
item. It branches on undominated completions in order of increasing waste, and prunes a branch once
its waste rules out improving on the incumbent (Korf, "An improved algorithm for optimal bin
packing", 2003). Best-fit decreasing provides the initial incumbent, and completes the current
branch if the step budget runs out.

Sets of lengths are represented as integer bitmasks with one bit per length.
"""

from __future__ import annotations

import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, into the fullest bin that has room for it."""
    bins_by_residual: dict[int, list[Bin]] = defaultdict(list)
    residual_mask = 0
    for length in sorted(lengths, reverse=True):
        residual, items = capacity, ()
        if feasible_mask := residual_mask >> length:
            residual = length + (feasible_mask & -feasible_mask).bit_length() - 1
            items = bins_by_residual[residual].pop()
            residual_mask ^= (not bins_by_residual[residual]) << residual
        bins_by_residual[residual - length].append((*items, length))
        residual_mask |= 1 << residual - length
    return [items for bins in bins_by_residual.values() for items in bins]


def pack_by_bin_completion(
    lengths: Sequence[int], capacity: int, steps: int
) -> list[Bin]:
    """Pack `lengths`, each from 1 to `capacity`, into the fewest bins found within `steps` steps.

    The result never uses more bins than `best_fit_decreasing`, and is optimal if the search
    finishes within the step budget.
    """
    state = _SearchState(lengths, capacity, steps)
    total_length = sum(lengths)
    incumbent = best_fit_decreasing(lengths, capacity)
    lower_bound = -(-(total_length + state.certain_waste()) // capacity)

    filled_bins: list[Bin] = []
    branches, waste = [state.fillings()], 0
    while branches and len(incumbent) > lower_bound and state.steps > 0:
        if len(filled_bins) == len(branches):
            waste -= capacity - sum(filled_bins[-1])
            state.add(filled_bins.pop(), 1)
        waste_budget = (len(incumbent) - 1) * capacity - total_length - waste
        completion = (
            next(branches[-1], None) if state.certain_waste() <= waste_budget else None
        )
        if completion is None or capacity - sum(completion) > waste_budget:
            branches.pop()
            continue
        state.add(completion, -1)
        filled_bins.append(completion)
        waste += capacity - sum(completion)
        if state.present:
            branches.append(state.fillings())
        else:
            incumbent = list(filled_bins)
    return min(
        incumbent, filled_bins + best_fit_decreasing(state.items(), capacity), key=len
    )


class _SearchState:
    """Tracks the unpacked items and the remaining step budget."""

    def __init__(self, lengths: Iterable[int], capacity: int, steps: int) -> None:
        self.capacity = capacity
        self.steps = steps
        self.present = 0
        self._counts = array.array("q", [0]) * (capacity + 1)
        self._count_view = np.frombuffer(self._counts, np.int64)
        self._small = np.arange((capacity + 1) // 2)
        self.add(lengths, 1)

    def add(self, lengths: Iterable[int], delta: int) -> None:
        for length in lengths:
            old_count = self._counts[length]
            self._counts[length] = old_count + delta
            if not (old_count and old_count + delta):
                self.present ^= 1 << length

    def items(self) -> list[int]:
        return np.repeat(np.arange(self.capacity + 1), self._count_view).tolist()

    def certain_waste(self) -> int:
        """Return a lower bound on the space wasted by any packing of the remaining items.

        Items larger than half the capacity cannot share a bin, and only items that fit their
        residual capacity can fill it. This is the bound of Martello and Toth, "Lower bounds and
        reduction procedures for the bin packing problem" (1990), expressed as wasted space.
        """
        if not self.present >> self.capacity // 2 + 1:
            return 0
        half = len(self._small)
        unmatched = self._count_view[::-1][:half] - self._count_view[:half]
        return int((self._small * unmatched).cumsum().max())

    def fillings(self) -> Iterator[Bin]:
        """Yield the undominated bin completions for the largest item, by increasing waste.

        The caller must restore the unpacked items before resuming the generator.
        """
        largest = self.present.bit_length() - 1
        residual = self.capacity - largest
        infeasible_limits = {}
        if self._counts[residual] > (residual == largest):
            yield largest, residual
            return
        for waste in range(residual + 1):
            for others in self._sums(
                residual - waste, largest, largest, infeasible_limits
            ):
                if not self._is_dominated(largest, others, waste):
                    yield largest, *others

    def _sums(
        self, target: int, limit: int, largest: int, infeasible_limits: dict[int, int]
    ) -> Iterator[Bin]:
        """Yield the combinations of items no longer than `limit` that sum to `target`.

        One item of length `largest` is excluded. `infeasible_limits` memoizes, for each target,
        the highest limit known to have no solution.
        """
        if not target:
            yield ()
            return
        limit = min(limit, target)
        failed_limit = infeasible_limits.get(target, 0)
        found = False
        smallest = (self.present & -self.present).bit_length() - 1
        feasible_mask = (2 << max(target - smallest, 0)) - 1 | 1 << target
        candidates = self.present & feasible_mask & (2 << limit) - 1
        while (length := candidates.bit_length() - 1) > failed_limit and self.steps > 0:
            candidates ^= 1 << length
            max_copies = min(
                self._counts[length] - (length == largest), target // length
            )
            for copies in range(max_copies, 0, -1):
                self.steps -= 1
                for rest in self._sums(
                    target - copies * length, length - 1, largest, infeasible_limits
                ):
                    found = True
                    yield (length,) * copies + rest
        if not found:
            infeasible_limits[target] = max(limit, failed_limit)

    def _is_dominated(self, largest: int, others: Bin, waste: int) -> bool:
        """Return whether an excluded item could be added or replace a subset that it dominates."""
        subset_sums, multi_item_sums = 1, 0
        for length in others:
            multi_item_sums |= subset_sums - 1 << length
            subset_sums |= subset_sums << length
        improving_mask = subset_sums << 1 if waste else 0
        span = 1
        while span < waste:
            improving_mask |= improving_mask << min(span, waste - span)
            span *= 2
        self.add((largest, *others), -1)
        excluded_mask = self.present
        self.add((largest, *others), 1)
        return bool((multi_item_sums | improving_mask) & excluded_mask)
