"""Split a table of adjacent intervals into contiguous parts, minimizing the size of the largest part.

Binary search finds the minimum capacity, checking each candidate by filling the parts greedily. A greedy pass
needs only the boundary nearest to each step, so the table stays in Spark. Each pass runs over a coarse boundary
summary twice, using lower and then upper bounds for the unknown boundaries. Spark refines the summary only where
the two results disagree, so the answer is exact.
"""

import operator
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

# Each scan of the intervals adds at most 2**SCAN_BITS buckets to the summary.
SCAN_BITS = 14
# Refining a range splits it into at least 2**_MIN_BITS buckets.
_MIN_BITS = 4

# Lower and upper bounds on a boundary's offset. A pass uses the same `bound` (0 = lower, 1 = upper) throughout.
_Bracket = tuple[int, int]
_Walk = Callable[[int], list[int]]


def find_minimax_splits(
    intervals: DataFrame, start: int, end: int, n_parts: int
) -> list[int]:
    """Split the intervals between `start` and `end` optimally into `n_parts` and return each part's end offset.

    Each row of `intervals` spans from its `start` to the next row's and must be non-empty. Among the splits that
    achieve the minimum capacity, each part takes the one closest above an even share of the remaining range.
    """
    summary = _BoundarySummary(intervals.filter(f"start >= {start}"), start, end)

    def is_feasible(capacity: int) -> bool:
        def split_greedily(bound: int) -> list[int]:
            splits = [start]
            for _ in range(n_parts):
                splits.append(summary.floor(splits[-1] + capacity)[bound])
            return splits

        return (
            summary.settle(
                split_greedily, lambda lower, upper: lower[-1] == end or upper[-1] < end
            )[-1]
            == end
        )

    min_capacity = bisect_left(range(end - start), True, key=is_feasible)

    def split_from_end(bound: int) -> list[int]:
        splits = [end]
        for _ in range(n_parts - 1):
            splits.append(summary.ceiling(splits[-1] - min_capacity)[bound])
        return splits[::-1]

    earliest_splits = summary.settle(split_from_end)

    def split_evenly(bound: int) -> list[int]:
        splits = [start]
        for remaining, earliest_split in zip(range(n_parts, 0, -1), earliest_splits):
            even_split = summary.ceiling(splits[-1] - (splits[-1] - end) // remaining)[
                bound
            ]
            splits.append(
                max(
                    earliest_split,
                    min(even_split, summary.floor(splits[-1] + min_capacity)[bound]),
                )
            )
        return splits[1:]

    return summary.settle(split_evenly)


class _BoundarySummary:
    """The known interval boundaries, and the unresolved ranges between them that may contain more."""

    def __init__(self, intervals: DataFrame, start: int, end: int):
        self._intervals = intervals
        self._known = sorted({start, end})
        # Maps each unresolved range's start to the number of low bits in which its interval starts may differ.
        self._vague = {start: end.bit_length()} if start < end else {}

    def floor(self, offset: int) -> _Bracket:
        """Return lower and upper bounds on the last boundary at or before `offset`."""
        boundary = self._known[bisect_right(self._known, offset) - 1]
        return boundary, offset if boundary in self._vague else boundary

    def ceiling(self, offset: int) -> _Bracket:
        """Return lower and upper bounds on the first boundary at or after `offset`."""
        index = bisect_left(self._known, offset)
        boundary = self._known[index]
        return (
            offset if index and self._known[index - 1] in self._vague else boundary
        ), boundary

    def settle(
        self,
        split_fn: _Walk,
        has_converged: Callable[[list[int], list[int]], bool] = operator.eq,
    ) -> list[int]:
        """Refine the summary until the lower- and upper-bound splits converge, then return the lower-bound splits."""
        while not has_converged(lower := split_fn(0), upper := split_fn(1)):
            unresolved = (
                range_start
                for low, high in zip(lower, upper)
                for range_start in self._vague_within(low, high)
            )
            self._look_into(set(islice(unresolved, 2 ** (SCAN_BITS - _MIN_BITS))))
        return lower

    def _vague_within(self, low: int, high: int) -> Iterable[int]:
        range_starts = self._known[
            bisect_right(self._known, low) - 1 : bisect_left(self._known, high)
        ]
        return filter(self._vague.__contains__, range_starts)

    def _look_into(self, range_starts: set[int]) -> None:
        refine_bits = SCAN_BITS - (len(range_starts) - 1).bit_length()
        buckets_by_bits = {}
        for range_start in range_starts:
            bits = self._vague.pop(range_start)
            buckets_by_bits.setdefault(bits, []).append(f"{range_start >> bits}L")
        cases = [
            f"WHEN shiftright(start, {bits}) IN ({', '.join(buckets)}) THEN {max(bits - refine_bits, 0)}"
            for bits, buckets in buckets_by_bits.items()
        ]
        in_range = self._intervals.selectExpr(
            "start", f"CASE {' '.join(cases)} END AS bits"
        ).dropna()
        bucket_stats = in_range.groupBy("bits", expr("shiftright(start, bits)")).agg(
            F.min("start"), F.max("start"), F.count("*")
        )
        boundaries = set(self._known)
        for bits, _, first, last, count in bucket_stats.collect():
            boundaries |= {first, last}
            if count > 2:
                self._vague[first] = bits
        self._known = sorted(boundaries)
