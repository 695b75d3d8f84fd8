"""Partition a corpus into byte-balanced shards that co-locate identical texts, using only Spark SQL.

Identical texts form one indivisible group. Groups are ordered by minimum id, assigned cumulative byte offsets and
split by `find_minimax_splits`. A group larger than the average shard would dictate the capacity of all shards, so
oversized groups go first, one per shard, and the search balances the rest. Planning shuffles only digests and sizes.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, struct, when

from courtcast.llm.corpus import ID_ORDER, TEXT_BYTES, workspace
from courtcast.llm.minimax import find_minimax_splits
from courtcast.llm.prefix_sums import with_prefix_sum, with_rank
from courtcast.operators.skew import skew_join
from courtcast.sources.scratch import materialize

# Storage overhead per record, in addition to its text.
RECORD_BYTES = 16

_DIGEST_EXPR = f"unhex(sha2({TEXT_BYTES}, 256)) AS digest"


def plan_shards(
    docs: DataFrame, num_shards: int, record_bytes: int = RECORD_BYTES
) -> DataFrame:
    """Return `doc_id`, `size`, `text_crc32` and the contiguous, zero-based `shard` and `slot` for every row.

    A row's size is the UTF-8 byte length of its text plus `record_bytes`. Null text is treated as empty. Rows in a
    group are sorted by id, nulls last, and duplicate rows each get a slot. Long texts are never split.
    Trailing shards stay empty if there are fewer groups than shards. Empty input returns an empty result.
    """
    with workspace(docs.sparkSession) as persist:
        metadata = _materialize_row_metadata(docs, record_bytes)
        assigned = materialize(
            skew_join(
                metadata, _assign_groups_to_shards(metadata, num_shards), ["digest"]
            ).drop("digest")
        )
        ranked = with_rank(assigned, ["start", "id_order"], ["shard"])
        return persist(
            ranked.selectExpr("doc_id", "size", "text_crc32", "shard", "rank AS slot")
        )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, record_bytes: int = RECORD_BYTES
) -> None:
    """Write all rows as Parquet to new `<path>/shard=<n>` partitions, in `plan_shards` order.

    A large shard is written by several tasks, as part files ordered by name. Any existing `shard` column is replaced.
    """
    with workspace(docs.sparkSession):
        groups = materialize(
            _assign_groups_to_shards(
                _materialize_row_metadata(docs, record_bytes), num_shards
            )
        )
        rows = docs.select(expr(_DIGEST_EXPR), expr(ID_ORDER), struct("*").alias("row"))
        # The groups are materialized so that adaptive query execution can split a skewed group across tasks.
        sorted_rows = rows.join(groups, "digest").orderBy("shard", "start", "id_order")
        sharded = sorted_rows.select(
            col("row").withField("shard", col("shard")).alias("row")
        ).select("row.*")
        sharded.write.partitionBy("shard").parquet(path)


def _materialize_row_metadata(docs: DataFrame, record_bytes: int) -> DataFrame:
    if record_bytes < 1:
        raise ValueError(f"a record takes at least one byte, not {record_bytes}")
    size_expr = f"length({TEXT_BYTES}) + {int(record_bytes)}L AS size"
    return materialize(
        docs.selectExpr(
            "doc_id",
            ID_ORDER,
            _DIGEST_EXPR,
            size_expr,
            f"crc32({TEXT_BYTES}) AS text_crc32",
        )
    )


def _assign_groups_to_shards(metadata: DataFrame, num_shards: int) -> DataFrame:
    """Return each group's `digest`, cumulative byte offset (`start`) and assigned `shard`."""
    if num_shards < 1:
        raise ValueError(f"need at least one shard, not {num_shards}")
    groups = materialize(
        metadata.groupBy("digest").agg(
            F.sum("size").alias("size"), F.min("id_order").alias("first")
        )
    )
    total_bytes = groups.agg(F.sum("size")).first()[0] or 0
    oversized = _get_oversized_group_sizes(groups, total_bytes, num_shards)
    precedence = when(
        col("size") >= min(oversized, default=total_bytes + 1), -col("size")
    ).otherwise(0)
    prefix_sums = with_prefix_sum(
        groups.withColumn("precedence", precedence),
        "size",
        ["precedence", "first", "digest"],
    )
    intervals = materialize(prefix_sums.selectExpr("digest", "before AS start"))
    ends = [
        *accumulate(oversized),
        *find_minimax_splits(
            intervals, sum(oversized), total_bytes, num_shards - len(oversized)
        ),
    ]
    return intervals.withColumn(
        "shard", _find_shard_for_offset(col("start"), ends, 0, num_shards)
    )


def _get_oversized_group_sizes(
    groups: DataFrame, remaining_bytes: int, num_shards: int
) -> list[int]:
    """Return the group sizes, descending, that exceed the average shard size once larger groups have their own shards."""
    oversized = []
    for (size,) in groups.select("size").orderBy(desc("size")).take(num_shards):
        if size * (num_shards - len(oversized)) <= remaining_bytes:
            break
        oversized.append(size)
        remaining_bytes -= size
    return oversized


def _find_shard_for_offset(
    offset: Column, ends: Sequence[int], low: int, high: int
) -> Column:
    """Build a binary search over the shard `ends` to find the shard in [`low`, `high`) that contains `offset`."""
    if high - low == 1:
        return lit(low)
    mid = (low + high) // 2
    lower = _find_shard_for_offset(offset, ends, low, mid)
    upper = _find_shard_for_offset(offset, ends, mid, high)
    return when(offset < ends[mid - 1], lower).otherwise(upper)
