"""Bin packing for the lengths in one shard: exact complements first, then best-fit decreasing for the rest."""

from bisect import bisect_left, insort

import numpy as np

# Maximum number of lengths combined to fill a bin's free space exactly.
MAX_COMPLEMENT = 3


class ComplementIndex:
    """Subset-sum index over the `available` lengths: `ways[n, total]` counts the subsets of size n that sum to total.

    Removing a length updates the table in place, so lookups never return an exhausted length. Duplicates of a
    length beyond `MAX_COMPLEMENT` add no new totals and are excluded from the table.
    """

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.available = np.zeros(capacity + 1, np.int64)
        self.ways = np.zeros((MAX_COMPLEMENT + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length in lengths.tolist():
            self._add(length)

    def take_longest(self, free_space: int) -> list[int]:
        """Remove and return the longest length that fits in `free_space`, if any."""
        longest_fit = np.flatnonzero(self.available[: free_space + 1] > 0)[-1:].tolist()
        for length in longest_fit:
            self._take(length)
        return longest_fit

    def take_complement(self, free_space: int) -> list[int]:
        """Remove and return the fewest lengths that sum to exactly `free_space`, if any.

        Ties go to the most evenly sized combination, which saves short lengths for later bins with little free space.
        """
        subset_sizes = np.flatnonzero(self.ways[:, free_space])
        if free_space == 0 or len(subset_sizes) == 0:
            return []
        num_remaining = subset_sizes[0] - 1
        candidates = np.arange(-(-free_space // subset_sizes[0]), free_space + 1)
        for length in candidates[
            (self.available[candidates] > 0)
            & (self.ways[num_remaining, free_space - candidates] > 0)
        ].tolist():
            self._take(length)
            if self.ways[num_remaining, free_space - length]:
                return [length, *self.take_complement(free_space - length)]
            self._add(length)
        raise AssertionError(
            f"the index lists a complement of {free_space} that does not exist"
        )

    def _add(self, length: int) -> None:
        self.available[length] += 1
        if self.available[length] <= MAX_COMPLEMENT:
            for subset_size in range(MAX_COMPLEMENT, 0, -1):
                self.ways[subset_size, length:] += self.ways[subset_size - 1, :-length]

    def _take(self, length: int) -> None:
        if self.available[length] <= MAX_COMPLEMENT:
            for subset_size in range(1, MAX_COMPLEMENT + 1):
                self.ways[subset_size, length:] -= self.ways[subset_size - 1, :-length]
        self.available[length] -= 1


def pack_lengths(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack each length into exactly one bin of size `capacity`. Lengths must be between 1 and `capacity`.

    Each bin is filled with the longest lengths that fit until its free space has an exact complement. Bins that
    cannot be filled exactly are repacked at the end with best-fit decreasing.
    """
    index = ComplementIndex(lengths, capacity)
    full_bins = []
    leftover_lengths = []
    while current_bin := index.take_longest(capacity):
        free_space = capacity - current_bin[0]
        while added_lengths := index.take_complement(free_space) or index.take_longest(
            free_space
        ):
            current_bin += added_lengths
            free_space -= sum(added_lengths)
        if free_space:
            leftover_lengths += current_bin
        else:
            full_bins.append(current_bin)
    return full_bins + _pack_best_fit(leftover_lengths, capacity)


def _pack_best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    bins, free_list = [], []
    for length in sorted(lengths, reverse=True):
        best_fit = bisect_left(free_list, (length, 0))
        if best_fit == len(free_list):
            free_list.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = free_list.pop(best_fit)
        bins[bin_index].append(length)
        insort(free_list, (free_space - length, bin_index))
    return bins
