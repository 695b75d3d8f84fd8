"""Skew-resistant joins and windows for tables where a few keys hold a large share of the rows.

The placeholder ID for all external opponents, a placeholder coach name or one very large input file can each
account for a third of a table. Adaptive Query Execution cannot split such a key when the other side of the join
is an aggregate on the same key, which is the usual case here, so hot keys are detected and salted explicitly.
Salting only affects partitioning, never the join result.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import IntegralType

from courtcast import settings

SALT_COLUMN = "_salt"
# Hot keys are split so that this many splits add up to an average shuffle partition.
PIECES_PER_PARTITION = 4
# Upper bound on the number of splits per table, regardless of the partition count.
MAX_SPLITS = 8192
# Keys are counted by hash bucket. Use enough buckets that a typical one is a small fraction of a split.
BUCKETS_PER_SPLIT = 16


def will_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark would auto-broadcast `rows`, in which case the join has no shuffle to skew."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Check both the size and row limits for a broadcast, since Spark's size estimate reflects compressed files."""
    return will_broadcast(rows) and rows.count() <= settings.max_broadcast_rows(
        rows.sparkSession
    )


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Force a sort-merge join for `rows`, however small its estimated size is after column pruning."""
    return rows.hint("merge")


def find_oversized_groups(rows: DataFrame, key: str, limit: float = math.inf) -> list:
    """Return the values of `key` whose exact row count exceeds `limit` or the per-task row limit."""
    limit = min(limit, settings.max_group_rows(rows.sparkSession))
    return sorted(
        row[key]
        for row in rows.groupBy(key).count().filter(f"count > {limit}").collect()
    )


@dataclass(frozen=True)
class HotKeys:
    """The skewed hash buckets of a table's keys, with the number of splits for each.

    Counting buckets rather than keys needs one scan and a minimal shuffle. Each hot bucket is larger than
    one split, so the broadcast `pieces` table has fewer than `MAX_SPLITS` rows. Key columns may have
    different names across tables, but must be in the same order.
    """

    buckets: int = 1
    pieces: DataFrame | None = None

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys by row count. Size in bytes is misleading because hot keys compress best."""
        spark = rows.sparkSession
        max_splits = min(
            PIECES_PER_PARTITION * settings.shuffle_partitions(spark), MAX_SPLITS
        )
        buckets = BUCKETS_PER_SPLIT * max_splits
        counts = dict(
            rows.groupBy(expr(_bucket_sql(rows, keys, buckets))).count().collect()
        )
        split_size = max(
            settings.hot_key_rows(spark), sum(counts.values()) / max_splits
        )
        splits = [
            (bucket, math.ceil(count / split_size))
            for bucket, count in counts.items()
            if count > split_size
        ]
        if not splits:
            return cls()
        return cls(
            buckets,
            spark.sql(
                f"VALUES {', '.join(map(str, splits))} AS hot (_bucket, _pieces)"
            ),
        )

    def scatter(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across its splits.

        The salt is a hash of the row and its partition ID, so exact duplicates are also distributed and a
        retried task produces the same salts.
        """
        row_hash_sql = f"xxhash64(spark_partition_id(), {', '.join(rows.columns)})"
        return self._salted(
            rows, keys, f"int(pmod({row_hash_sql}, coalesce(_pieces, 1)))"
        )

    def replicate(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add a salt column, replicating each hot key's rows once per split."""
        return self._salted(
            rows, keys, "explode(sequence(0, coalesce(_pieces, 1) - 1))"
        )

    def split(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows in hot buckets and the remaining rows as separate DataFrames."""
        if self.pieces is None:
            return rows.limit(0), rows
        splits = broadcast(self.pieces)
        is_hot = expr(f"{_bucket_sql(rows, keys, self.buckets)} = _bucket")
        return rows.join(splits, is_hot, "left_semi"), rows.join(
            splits, is_hot, "left_anti"
        )

    def join(
        self,
        rows: DataFrame,
        other: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        may_broadcast: bool = True,
    ) -> DataFrame:
        """Join the skewed `rows` with `other`. Supports inner, left, semi and anti joins."""
        if self.pieces is not None:
            rows = self.scatter(rows, keys)
            other = self.replicate(other, keys)
            keys = [*keys, SALT_COLUMN]
        joined = rows.join(
            other if may_broadcast else never_broadcast(other), list(keys), how
        )
        return joined if self.pieces is None else joined.drop(SALT_COLUMN)

    @contextmanager
    def arranged(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Salt, partition, sort and cache `rows` once, and yield a function that joins them with a table.

        Each of these inner joins shuffles only the other table. Materialize results before the context exits.
        """
        if self.pieces is None:
            join_keys, prepare = list(keys), lambda other: other
        else:
            rows, join_keys, prepare = (
                self.scatter(rows, keys),
                [*keys, SALT_COLUMN],
                partial(self.replicate, keys=keys),
            )
        partitioned = rows.repartition(
            settings.shuffle_partitions(rows.sparkSession), *join_keys
        )
        cached = partitioned.sortWithinPartitions(*join_keys).persist()
        try:
            yield lambda other: cached.join(prepare(other), join_keys)
        finally:
            cached.unpersist()

    def _salted(self, rows: DataFrame, keys: Sequence[str], salt_sql: str) -> DataFrame:
        if self.pieces is None:
            return rows.selectExpr("*", f"0 AS {SALT_COLUMN}")
        is_hot = expr(f"{_bucket_sql(rows, keys, self.buckets)} = _bucket")
        with_splits = rows.join(broadcast(self.pieces), is_hot, "left")
        return with_splits.selectExpr(*rows.columns, f"{salt_sql} AS {SALT_COLUMN}")


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join the possibly skewed `rows` with `other`, broadcasting `other` if it is small and salting otherwise.

    `like` is an optional proxy table that has the same hot keys as `rows` but is cheaper to count.
    """
    hot_keys = (
        HotKeys()
        if will_broadcast(other)
        else HotKeys.find(rows if like is None else like, keys)
    )
    return hot_keys.join(rows, other, keys, how)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two tables that may both be skewed. Keys that are hot in both get a two-dimensional salt."""
    hot_left = HotKeys.find(left, keys)
    hot_right = HotKeys.find(right, keys)
    if hot_left.pieces is None:
        return hot_right.join(right, left, keys)
    left = hot_left.scatter(left, keys).withColumnRenamed(SALT_COLUMN, "_row")
    right = hot_left.replicate(right, keys).withColumnRenamed(SALT_COLUMN, "_row")
    joined = hot_right.scatter(right, keys).join(
        hot_right.replicate(left, keys), [*keys, "_row", SALT_COLUMN]
    )
    return joined.drop("_row", SALT_COLUMN)


def key_hash_sql(rows: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL for a 64-bit key hash. Integers are cast to bigint so that equal join keys hash equally."""
    key_exprs = [
        f"bigint({key})" if isinstance(rows.schema[key].dataType, IntegralType) else key
        for key in keys
    ]
    return f"xxhash64({', '.join(key_exprs)})"


def _bucket_sql(rows: DataFrame, keys: Sequence[str], buckets: int) -> str:
    return f"pmod({key_hash_sql(rows, keys)}, {buckets})"
