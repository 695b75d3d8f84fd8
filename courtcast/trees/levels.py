"""Grow many trees by one level in a single Spark pass.

Each task builds partial histograms of its rows per candidate, fold, tree and open node. A tree aggregation merges
them and the final reducers select the best split for each node, so only the splits are collected to the driver. When
the histograms are few and small, the driver merges them directly to avoid the shuffle. All sums are exact, so the
resulting trees do not depend on partitioning or task retries.
"""

import math
import pickle
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from courtcast import settings
from courtcast.session import broadcast_by_value
from courtcast.trees.bins import BinnedRows, Block, iter_blocks
from courtcast.trees.nodes import SPLIT

# Approximate limit on histogram cells per task; trees over the limit are deferred to the next pass.
TASK_CELLS = 2**23
# Approximate limit on the partial histograms that one reducer merges per tree.
FAN_IN = 64
# Partial histograms totalling at most this many cells are collected directly to the driver.
DIRECT_CELLS = 2**21

_PARTIAL_SCHEMA = "grower int, packed binary"


class Grower(Protocol):
    """A tree in training. It is broadcast to the executors, where any method except `accept` may run."""

    @property
    def cells(self) -> int:
        """The number of histogram cells needed for the next pass, or zero once the tree is finished."""

    def histograms(self, block: Block) -> np.ndarray:
        """Compute the open nodes' histograms for one block, skipping those derivable from earlier histograms."""

    def completed(self, histograms: np.ndarray) -> np.ndarray:
        """Derive all open nodes' histograms from the aggregated `histograms`. May cache them for later levels."""

    def choose(self, histograms: np.ndarray) -> np.ndarray:
        """Return the best `SPLIT` for each open node, given histograms aggregated over all rows."""

    def accept(self, splits: np.ndarray) -> None:
        """Apply the chosen splits to the tree."""


def grow_level(rows: BinnedRows, growers: Sequence[Grower]) -> bool:
    """Run one pass for the unfinished growers and return whether there were any. Each grower has a fixed lane."""
    active_growers, cells_by_lane = {}, Counter()
    for grower_id, grower in enumerate(growers):
        if cells_by_lane[grower_id % rows.lanes] < TASK_CELLS and grower.cells:
            active_growers[grower_id] = grower
            cells_by_lane[grower_id % rows.lanes] += grower.cells
    if not active_growers:
        return False
    growers_bc = broadcast_by_value(rows.table.sparkSession, active_growers)
    num_lanes = rows.lanes

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for block in map(Block.of, iter_blocks(batches)):
            for grower_id, grower in growers_bc.value.items():
                if grower_id % num_lanes == block.lane:
                    totals[grower_id] = totals.get(grower_id, 0) + grower.histograms(
                        block
                    )
        yield _as_batch(
            {grower_id: _downcast_counts(sums) for grower_id, sums in totals.items()}
        )

    partials_df = rows.table.filter(col("lane").isin(list(cells_by_lane))).mapInArrow(
        sum_partition, _PARTIAL_SCHEMA
    )
    num_partials = rows.partitions
    try:
        if (
            num_partials <= FAN_IN
            and num_partials * cells_by_lane.total() <= DIRECT_CELLS
        ):
            splits_by_grower = {
                grower_id: _choose_splits(active_growers[grower_id], sums)
                for grower_id, sums in _sum_partials(partials_df.collect()).items()
            }
        else:
            while num_partials > FAN_IN:
                num_partials = math.ceil(num_partials / FAN_IN)
                partials_df = _reduce_histograms(
                    partials_df,
                    len(active_growers),
                    num_partials,
                    lambda grower_id, sums: _downcast_counts(sums),
                )
            splits_df = _reduce_histograms(
                partials_df,
                len(active_growers),
                1,
                lambda grower_id, sums: _choose_splits(
                    growers_bc.value[grower_id], sums
                ),
            )
            splits_by_grower = {
                grower_id: pickle.loads(splits)
                for grower_id, splits in splits_df.collect()
            }
    finally:
        growers_bc.destroy()
    for grower_id, splits in splits_by_grower.items():
        active_growers[grower_id].accept(splits)
    return True


def sum_histograms(
    bins: np.ndarray,
    width: int,
    rows: np.ndarray,
    node_indices: np.ndarray,
    candidate_predictors: np.ndarray,
    row_stats: Sequence,
) -> np.ndarray:
    """Build histograms indexed by statistic, node, candidate predictor and bin. `node_indices` maps `rows` to nodes.

    `rows` must be ascending, `candidate_predictors` has one row per node, and None in `row_stats` gives row counts.
    """
    sums = np.empty((len(row_stats), *candidate_predictors.shape, width))
    flat_bins = bins.ravel()
    cell_offsets = node_indices * width if len(candidate_predictors) > 1 else None
    same_candidates = (candidate_predictors == candidate_predictors[0]).all()
    for candidate_idx, offsets in enumerate(candidate_predictors.T * bins.shape[1]):
        row_bins = (
            bins[candidate_predictors[0, candidate_idx]]
            if same_candidates
            else flat_bins.take(offsets.take(node_indices) + rows)
        )
        row_bins = row_bins if len(row_bins) == len(rows) else row_bins.take(rows)
        cells = (
            row_bins.astype(np.int64)
            if cell_offsets is None
            else cell_offsets + row_bins
        )
        for stat_idx, weights in enumerate(row_stats):
            sums[stat_idx, :, candidate_idx] = np.bincount(
                cells, weights, len(candidate_predictors) * width
            ).reshape(-1, width)
    return sums


def best_splits(
    histograms: np.ndarray,
    candidate_predictors: np.ndarray,
    gain_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    statistics_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
) -> np.ndarray:
    """Return the `SPLIT` per node that maximizes `gain_fn(left_sums, right_sums)`; ties go to the first candidate."""
    left_sums = histograms.cumsum(axis=-1)
    gains = gain_fn(left_sums, left_sums[..., -1:] - left_sums).reshape(
        len(candidate_predictors), -1
    )
    nodes = np.arange(len(candidate_predictors))
    best_indices = gains.argmax(axis=1)
    candidate_indices, bins = np.divmod(best_indices, histograms.shape[-1])
    totals = left_sums[:, :, 0, -1]
    best_left = left_sums[:, nodes, candidate_indices, bins]
    splits = np.empty(len(candidate_predictors), SPLIT)
    splits["predictor"], splits["bin"], splits["gain"] = (
        candidate_predictors[nodes, candidate_indices],
        bins,
        gains[nodes, best_indices],
    )
    splits["statistics"] = np.stack(
        statistics_fn(np.stack([totals, best_left, totals - best_left], axis=-1)),
        axis=1,
    )
    return splits


def _choose_splits(grower: Grower, sums: np.ndarray) -> np.ndarray:
    return grower.choose(grower.completed(sums))


def _reduce_histograms(
    partials_df: DataFrame,
    growers: int,
    num_reducers: int,
    finalize_fn: Callable[[int, np.ndarray], np.ndarray],
) -> DataFrame:
    """Shuffle each grower's partial histograms to `num_reducers` reducers, which sum them and apply `finalize_fn`."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = _sum_partials(
            (row["grower"], row["packed"])
            for batch in batches
            for row in batch.to_pylist()
        )
        yield _as_batch(
            {
                grower_id: finalize_fn(grower_id, sums)
                for grower_id, sums in totals.items()
            }
        )

    num_partitions = min(
        growers * num_reducers,
        max(num_reducers, settings.shuffle_partitions(partials_df.sparkSession)),
    )
    keyed_df = partials_df.withColumn(
        "receiver", expr(f"pmod(hash(spark_partition_id()), {num_reducers})")
    )
    return keyed_df.repartition(num_partitions, "grower", "receiver").mapInArrow(
        reduce_partition, _PARTIAL_SCHEMA
    )


def _sum_partials(partials: Iterable[tuple[int, bytes]]) -> dict[int, np.ndarray]:
    totals = {}
    for grower_id, serialized in partials:
        totals[grower_id] = np.add(
            totals.get(grower_id, 0), pickle.loads(serialized), dtype=np.float64
        )
    return totals


def _downcast_counts(sums: np.ndarray) -> np.ndarray:
    """Downcast to uint16 when lossless, which cuts the serialized size to a quarter."""
    downcast = sums.clip(0, 2**16 - 1).astype(np.uint16)
    return downcast if np.array_equal(downcast, sums) else sums


def _as_batch(arrays: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    serialized = pa.array(
        [pickle.dumps(array) for array in arrays.values()], pa.binary()
    )
    return pa.record_batch(
        {"grower": pa.array(list(arrays), pa.int32()), "packed": serialized}
    )
