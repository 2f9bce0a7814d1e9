"""Bin packing by bin completion (Korf, AAAI 2002; Fukunaga and Korf, JAIR 2007), for the items in one shard."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence

Bins = list[list[int]]

# Maximum number of candidate fillings that a search node sorts by waste before generating more.
_FILLING_BATCH_SIZE = 256


def pack_lengths(lengths: Sequence[int], capacity: int, effort: int) -> Bins:
    """Pack `lengths`, each from 1 to `capacity`, into the fewest bins found within a budget of `effort` fillings.

    Best-fit decreasing gives the initial incumbent, so the result is never worse. With enough budget, it is optimal.
    """
    return _BinCompletionSearch(lengths, capacity, effort).run()


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> Bins:
    """Assign each item, longest first, to the fullest bin that can hold it."""
    bins: Bins = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        best_fit = bisect_left(open_bins, (length, 0))
        free_space, bin_index = (
            open_bins.pop(best_fit)
            if best_fit < len(open_bins)
            else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return bins


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count from the total length plus unfillable space beside items over half a bin."""
    ascending = sorted(lengths)
    waste = carry = num_consumed = 0
    for length in reversed(ascending[bisect_right(ascending, capacity // 2) :]):
        free_space = capacity - length
        num_fitting = bisect_right(ascending, free_space)
        carry = carry + sum(ascending[num_consumed:num_fitting])
        num_consumed = num_fitting
        waste = waste + max(free_space - carry, 0)
        carry = max(carry - free_space, 0)
    return -(-(sum(ascending) + waste) // capacity)


class _BinCompletionSearch:
    """Depth-first branch and bound. Each level completes the bin containing the longest remaining item."""

    def __init__(self, lengths: Sequence[int], capacity: int, effort: int):
        self._capacity = capacity
        self._effort = effort
        self._total = sum(lengths)
        self._left = sorted(map(int, lengths))
        self._copies = Counter(self._left)
        self._available = sum(1 << length for length in self._copies)
        self._best = best_fit_decreasing(lengths, capacity)
        self._bins: Bins = []
        self._waste = 0

    def run(self) -> Bins:
        lower_bound = bin_count_lower_bound(self._left, self._capacity)
        stack = [self._branches()]
        while stack and len(self._best) > lower_bound:
            if len(self._bins) == len(stack):
                self._reopen_last_bin()
            filling = next(stack[-1], None)
            if filling is None:
                stack.pop()
                continue
            self._close_bin(filling)
            if self._left:
                stack.append(self._branches())
            else:
                self._best = list(self._bins)
        return self._best

    def _close_bin(self, filling: list[int]) -> None:
        self._bins.append(filling)
        self._waste += self._capacity - sum(filling)
        for length in filling:
            del self._left[bisect_right(self._left, length) - 1]
            self._copies[length] -= 1
            if not self._copies[length]:
                self._available ^= 1 << length

    def _reopen_last_bin(self) -> None:
        filling = self._bins.pop()
        self._waste -= self._capacity - sum(filling)
        for length in filling:
            insort(self._left, length)
            self._copies[length] += 1
            self._available |= 1 << length

    def _affordable_waste(self) -> int:
        """Return the maximum additional waste allowed in a packing that improves on the incumbent."""
        return (len(self._best) - 1) * self._capacity - self._total - self._waste

    def _branches(self) -> Iterator[list[int]]:
        """Yield the next bin's undominated fillings within the waste limit, least waste first in each batch."""
        fillings = self._fillings()
        while batch := _next_batch(fillings):
            for free_space, filling in sorted(
                batch, key=lambda candidate: candidate[0]
            ):
                if free_space > self._affordable_waste():
                    break
                if not self._is_dominated(filling, free_space):
                    yield filling

    def _fillings(self) -> Iterator[tuple[int, list[int]]]:
        """Yield (free space, filling) for each filling with the longest item, until the search budget runs out."""
        remaining, selected = self._left, []
        free_space = self._capacity - remaining[-1]
        hi = len(remaining) - 1
        while self._effort > 0:
            while (num_fitting := bisect_right(remaining, free_space, 0, hi)) > 0:
                hi = num_fitting - 1
                selected.append(remaining[hi])
                free_space -= remaining[hi]
            self._effort -= 1
            yield free_space, [remaining[-1], *selected]
            hi = 0
            while selected and not hi:
                # Backtrack. Replacing the last item with a shorter one only helps if an additional item then fits.
                last = selected.pop()
                free_space += last
                hi = bisect_right(remaining, min(last - 1, free_space - remaining[0]))
            if not hi:
                return

    def _is_dominated(self, filling: list[int], free_space: int) -> bool:
        """Return whether an excluded item can be added, or replace some added items, and fill the bin at least as well.

        Sets of lengths are stored as integer bitsets, so one shift adds a length to every subset sum so far.
        """
        added = subset_sums = multi_item_sums = 0
        for length in filling[1:]:
            added |= 1 << length
            multi_item_sums |= subset_sums << length
            subset_sums = multi_item_sums | added
        candidates = (
            multi_item_sums | _expand_bitset(subset_sums | 1, free_space)
        ) & self._available
        if candidates & ~(added | 1 << filling[0]):
            return True
        return any(
            candidates >> length & 1 and self._copies[length] > filling.count(length)
            for length in set(filling)
        )


def _next_batch(
    fillings: Iterator[tuple[int, list[int]]],
) -> list[tuple[int, list[int]]]:
    """Return the next batch of fillings. An exact fit cannot be improved on, so it ends the batch early."""
    batch = []
    for free_space, filling in fillings:
        batch.append((free_space, filling))
        if not free_space or len(batch) == _FILLING_BATCH_SIZE:
            break
    return batch


def _expand_bitset(bitset: int, max_offset: int) -> int:
    """Return the bitset of all sums of a value in `bitset` and an offset from 1 to `max_offset`."""
    expanded = bitset << 1 if max_offset else 0
    offset = 1
    while offset < max_offset:
        step = min(offset, max_offset - offset)
        expanded = expanded | expanded << step
        offset = offset + step
    return expanded
