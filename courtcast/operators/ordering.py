"""Assign row numbers in a total order without shuffling a whole group into one partition."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from courtcast.frames import create_local_df
from courtcast.sources.scratch import pin


def with_position(
    rows: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, the zero-based row number in each `within` group, and `group_rows`, the group's size.

    `row_number` would sort each group in one task. Instead, rows are range-partitioned and numbered in
    parallel, and each partition is offset by the row counts of those before it. The ranges are contiguous,
    so the offset table has fewer rows than the number of partitions plus the number of groups.
    `order_by` must be unique within a group.
    """
    sort_columns = [*within, *order_by]
    partitioned = pin(
        rows.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = partitioned.groupBy(*within, "_slice").agg(
        expr("min(_serial) AS _shift"), expr("count(*) AS group_rows")
    )

    group_sizes, offsets = Counter(), []
    for *group, partition_id, first_row_id, row_count in sorted(
        partition_stats.collect(), key=lambda row: row["_slice"]
    ):
        offsets.append(
            (tuple(group), partition_id, group_sizes[tuple(group)] - first_row_id)
        )
        group_sizes[tuple(group)] += row_count
    offset_rows = [
        (*group, partition_id, offset, group_sizes[group])
        for group, partition_id, offset in offsets
    ]

    joined = partitioned.join(
        broadcast(
            create_local_df(rows.sparkSession, offset_rows, partition_stats.schema)
        ),
        [*within, "_slice"],
    )
    return joined.selectExpr(
        *rows.columns, "_serial + _shift AS position", "group_rows"
    )
