"""Compute ranks and running totals over groups of any size using only Spark SQL.

A plain window would sort each group in a single task. Instead, rows are range-partitioned and ranked or summed in
parallel, then offset by the totals of the preceding partitions. The `within` columns must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from courtcast.sources.scratch import materialize


def with_rank(
    df: DataFrame, order_by: Sequence[str | Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add `rank`, the zero-based row number within each group, and `total`, the group's row count."""
    partitioned = _range_partition(df, [*within, *order_by])
    partition_keys = [*within, "slice"]
    partition_totals = partitioned.groupBy(*partition_keys).agg(
        count("*").alias("subtotal"), F.min("serial").alias("base")
    )
    with_offsets = partitioned.join(
        _with_partition_offsets(partition_totals, within), partition_keys
    )
    return with_offsets.selectExpr(
        *df.columns, "serial - base + shift AS rank", "total"
    )


def with_prefix_sum(
    df: DataFrame, value_col: str, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of the integer column `value_col` within each group."""
    partitioned = _range_partition(df, [*within, *order_by])
    partition_keys = [*within, "slice"]
    partition_totals = partitioned.groupBy(*partition_keys).agg(
        F.sum(value_col).alias("subtotal")
    )
    running_totals = partitioned.withColumn(
        "through",
        F.sum(value_col).over(Window.partitionBy(*partition_keys).orderBy("serial")),
    )
    with_offsets = running_totals.join(
        _with_partition_offsets(partition_totals, within), partition_keys
    )
    return with_offsets.selectExpr(
        *df.columns, f"through - {value_col} + shift AS before"
    )


def _range_partition(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {"slice": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )


def _with_partition_offsets(
    partition_totals: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Add each partition's offset within its group (`shift`) and the group's `total`.

    A group has at most one input row per partition, so these windows are small.
    """
    group_window = Window.partitionBy(*within)
    subtotal_sum = F.sum("subtotal")
    offset = subtotal_sum.over(group_window.orderBy("slice")) - col("subtotal")
    return partition_totals.withColumns(
        {"shift": offset, "total": subtotal_sum.over(group_window)}
    )
