"""Pre-filter rows, without a shuffle, against the join keys of a table that is too large to broadcast.

The table's keys are hashed into a blocked Bloom filter of bounded size: each key sets a few bits within one
64-bit word. Spark aggregates and broadcasts the words, so testing a row takes one lookup. The filter has no
false negatives, so the exact join that follows gives the same result from fewer rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from courtcast import settings
from courtcast.operators.skew import HotKeys, fits_broadcast, key_hash_sql

# Gives a false positive rate of about 1%.
KEYS_PER_WORD = 5
# Above this load the filter passes most rows and is not worth building.
MAX_KEYS_PER_WORD = 24
_BITS_PER_KEY = 4


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter of `size` words. `words` holds the non-zero ones; if it is None, every row passes."""

    size: int = 0
    words: DataFrame | None = None

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> "KeyFilter":
        """Build a filter on the `keys` of `table`, capped at the session's maximum word count."""
        row_count = table.count()
        size = min(
            math.ceil((row_count + 1) / KEYS_PER_WORD),
            settings.max_filter_words(table.sparkSession),
        )
        if row_count > MAX_KEYS_PER_WORD * size:
            return cls()
        word_index, mask = _word_and_mask_sql(table, keys, size)
        return cls(
            size,
            table.groupBy(expr(f"{word_index} AS _word")).agg(
                expr(f"bit_or({mask}) AS _bits")
            ),
        )

    def passing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose `keys` may be in the table. Key order must match that used to build the filter."""
        return df if self.words is None else self._tested(df, keys, "left_semi")

    def failing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows rejected by the filter, whose `keys` are definitely not in the table."""
        return (
            df.limit(0) if self.words is None else self._tested(df, keys, "left_anti")
        )

    def _tested(self, df: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        word_index, mask = _word_and_mask_sql(df, keys, self.size)
        return df.join(
            broadcast(self.words),
            expr(f"{word_index} = _word AND (~_bits & {mask}) = 0"),
            how,
        )


@dataclass(frozen=True)
class Members:
    """A table's join `keys`, with a Bloom filter (`key_filter`) if there are too many to broadcast."""

    keys: DataFrame
    key_filter: KeyFilter | None

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> "Members":
        """Build the key set of `table`, for filtering DataFrames with the same key column names."""
        table = table.select(*keys)
        return cls(table, None if fits_broadcast(table) else KeyFilter.of(table, keys))

    def thin(self, df: DataFrame) -> DataFrame:
        """Pre-filter `df` without a shuffle, keeping all matching rows and possibly some false positives."""
        if self.key_filter is None:
            return df.join(self.keys, self.keys.columns, "left_semi")
        return self.key_filter.passing(df, self.keys.columns)

    def restrict(self, df: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Semi-join `df` to the keys. Only rows that pass `thin` are shuffled; see `skew_join` for `like`."""
        candidates = self.thin(df)
        if self.key_filter is None:
            return candidates
        hot_keys = HotKeys.find(candidates if like is None else like, self.keys.columns)
        return hot_keys.join(
            candidates, self.keys, self.keys.columns, "left_semi", may_broadcast=False
        )


def _word_and_mask_sql(
    df: DataFrame, keys: Sequence[str], size: int
) -> tuple[str, str]:
    """Return SQL expressions for a key's word index and its bit mask within that word."""
    key_hash = key_hash_sql(df, keys)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    return f"pmod(shiftright({key_hash}, {6 * _BITS_PER_KEY}), {size})", f"({mask})"
