"""Binned training data for tree models: one byte per predictor, computed once and shared by all fits and folds."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from courtcast.frames import create_local_df
from courtcast.operators.ordering import with_position
from courtcast.packed import column_to_numpy, pack
from courtcast.sources.scratch import pin

BINS = 255
MAX_LANES = 16
# Target rows per block, chosen so that a block's working arrays fit in the CPU cache.
BLOCK_ROWS = 40_000
# Approximate maximum number of binned rows per task. Each row takes 22 bytes with twelve predictors.
TASK_ROWS = 1_000_000

_ARRAY_DTYPES = {
    "games": np.int64,
    "folds": np.int8,
    "results": np.uint8,
    "bins": np.uint8,
}
BLOCK_COLUMNS = ", ".join(f"{name} binary" for name in _ARRAY_DTYPES)
# The first pass counts magnitudes in 2**21 bands (1024 per power of two). Later passes split a band into up to 2**5.
_FIRST_BITS, _FURTHER_BITS = 21, 5
# Bands are refined until at most this many values remain to be sorted.
SORTED_VALUES = 200_000


@dataclass(frozen=True)
class BinnedRows:
    """A checkpointed `table` of `count` mirrored rows stored in blocks, plus each predictor's upper bin edges.

    If the data has fewer `partitions` than the cluster has cores, it is stored as several replicas (`lanes`)
    and the trees are distributed across them. Each partition belongs to a single lane.
    """

    table: DataFrame
    thresholds: np.ndarray
    count: int
    partitions: int
    lanes: int

    @classmethod
    def prepare(
        cls,
        games: DataFrame,
        predictors: Sequence[str],
        game_count: int,
        partitions: int,
    ) -> "BinnedRows":
        """Bin non-empty `TrainingData.packed` games and their mirrored rows, given their number of `partitions`."""
        thresholds = exact_thresholds(games, predictors, game_count)
        block_rows = BLOCK_ROWS

        def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, folds = (
                    column_to_numpy(batch[name], np.int64).repeat(2)
                    for name in ("game", "fold")
                )
                bins = np.empty((len(predictors), len(keys)), np.uint8)
                for predictor_bins, name, edges in zip(bins, predictors, thresholds):
                    values = column_to_numpy(batch[name], np.float64)
                    predictor_bins[::2], predictor_bins[1::2] = edges.searchsorted(
                        values
                    ), edges.searchsorted(-values)
                arrays = (
                    keys,
                    folds.astype(np.int8),
                    np.tile(np.uint8([1, 0]), len(keys) // 2),
                    bins,
                )
                for block in zip(
                    *(
                        np.array_split(array, -(-len(keys) // block_rows), axis=-1)
                        for array in arrays
                    )
                ):
                    yield pa.record_batch(list(map(pack, block)), list(_ARRAY_DTYPES))

        return cls._laid_out(
            games.mapInArrow(bin_batches, BLOCK_COLUMNS),
            thresholds,
            2 * game_count,
            partitions,
        )

    @property
    def fits_a_task(self) -> bool:
        """Whether the row count is within the per-task limit."""
        return self.count <= TASK_ROWS

    @cached_property
    def gathered(self) -> "BinnedRows":
        """The same rows, repartitioned to one partition per lane."""
        if self.partitions == 1:
            return self
        return self._laid_out(
            self.table.filter("lane = 0").drop("lane"), self.thresholds, self.count, 1
        )

    @classmethod
    def _laid_out(
        cls,
        blocks_df: DataFrame,
        thresholds: np.ndarray,
        row_count: int,
        partitions: int,
    ) -> "BinnedRows":
        lanes = max(
            1,
            min(
                MAX_LANES,
                blocks_df.sparkSession.sparkContext.defaultParallelism // partitions,
            ),
        )
        round_robin_expr = (
            f"spark_partition_id() + (monotonically_increasing_id() & {2**33 - 1})"
        )
        assigned_df = blocks_df.selectExpr(
            "*", f"int(pmod({round_robin_expr}, {partitions})) AS part"
        )
        replicated_df = assigned_df.selectExpr(
            "*", f"explode(sequence(0, {lanes - 1})) AS lane"
        )
        lanes_df = replicated_df.repartitionById(
            partitions * lanes, expr(f"part * {lanes} + lane")
        )
        lanes_df = lanes_df.drop("part").mapInArrow(
            partial(_split_by_fold, BLOCK_ROWS), f"{BLOCK_COLUMNS}, lane int"
        )
        return cls(pin(lanes_df), thresholds, row_count, partitions, lanes)


@dataclass
class Block:
    """A task-local block of binned rows from one lane. `bins` is indexed by predictor, `margins` by boosting run.

    `shared` caches data derived from the rows so that the trees in a task can reuse it.
    """

    lane: int
    games: np.ndarray
    folds: np.ndarray
    results: np.ndarray
    bins: np.ndarray
    margins: np.ndarray | None
    shared: dict[str, object] = field(default_factory=dict)

    @classmethod
    def of(cls, record: pa.RecordBatch) -> "Block":
        """Create a zero-copy view of a `BinnedRows.table` record yielded by `iter_blocks`."""
        games, folds, results, bins = (
            _unpack(record[name], dtype) for name, dtype in _ARRAY_DTYPES.items()
        )
        has_margins = "margins" in record.schema.names
        margins = (
            _unpack(record["margins"], np.float64).reshape(-1, len(games))
            if has_margins
            else None
        )
        return cls(
            record["lane"][0].as_py(),
            games,
            folds,
            results,
            bins.reshape(-1, len(games)),
            margins,
        )

    @cached_property
    def held_folds(self) -> set[int]:
        """The folds present in this block."""
        return set(np.flatnonzero(np.bincount(self.folds)).tolist())

    def outside(self, held_out: int | None) -> np.ndarray:
        """Return a boolean mask of the training rows, i.e. those outside the held-out fold."""
        return self.folds != (-1 if held_out is None else held_out)


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each stored block as a single-row record batch."""
    return (batch.slice(index, 1) for batch in batches for index in range(len(batch)))


def exact_thresholds(
    games: DataFrame, predictors: Sequence[str], game_count: int
) -> np.ndarray:
    """Compute each predictor's exact quantiles, at ranks `ceil(k * n / BINS)` among the `n` mirrored rows.

    Mirrored values are symmetric around zero, so only their magnitudes are ranked. These are counted in bands
    (value ranges), and the bands containing a target rank are refined iteratively. A band with one distinct value
    resolves its ranks directly; the few values in the remaining bands are sorted. `games` may be packed.
    Magnitudes do not reveal the winner, so sharing the thresholds across folds does not leak labels.
    """
    ranks = -(-np.arange(1, BINS) * 2 * game_count // BINS)
    is_upper = ranks > game_count
    positions = np.where(is_upper, ranks - game_count - 1, game_count - ranks)
    # For each predictor and rank, track its band's min and max magnitude (as int64 bits) and its position in the band.
    positions = np.tile(positions, (len(predictors), 1))
    lows = np.zeros_like(positions)
    highs = np.full_like(positions, 2**63 - 1)
    bits = _FIRST_BITS
    while True:
        histograms = _count_bands(games, predictors, lows, highs, bits)
        unresolved = 0
        sort_ranks = positions.copy()
        for index in range(len(predictors)):
            histogram = histograms.filter(pc.field("predictor") == index).sort_by("low")
            low, high, count = (
                histogram[name].to_numpy() for name in ("low", "high", "count")
            )
            starts = count.cumsum() - count
            target_ranks = starts[low.searchsorted(lows[index])] + positions[index]
            band_ids = starts.searchsorted(target_ranks, "right") - 1
            lows[index], highs[index], positions[index] = (
                low[band_ids],
                high[band_ids],
                target_ranks - starts[band_ids],
            )
            sort_counts = count * (
                np.isin(np.arange(len(histogram)), band_ids) & (low < high)
            )
            sort_ranks[index] = (sort_counts.cumsum() - sort_counts)[
                band_ids
            ] + positions[index]
            unresolved += sort_counts.sum()
        if unresolved <= SORTED_VALUES:
            break
        bits = _FURTHER_BITS
    if unresolved:
        lows[lows < highs] = _magnitudes_at_ranks(
            games, predictors, lows, highs, sort_ranks
        )
    magnitudes = lows.view(np.float64)
    return np.where(is_upper, magnitudes, 0 - magnitudes)


def _magnitudes_in_bands(
    column: pa.Array, bands: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted magnitudes within `bands`, as int64 bit patterns, and the band index of each."""
    values = np.sort(np.abs(column_to_numpy(column, np.float64)).view(np.int64))
    starts = values.searchsorted(bands[0])
    ends = values.searchsorted(bands[1], "right")
    band_ids = np.arange(len(starts)).repeat(ends - starts)
    return (
        values[np.arange(len(band_ids)) + (ends - (ends - starts).cumsum())[band_ids]],
        band_ids,
    )


def _count_bands(
    games: DataFrame,
    names: Sequence[str],
    lows: np.ndarray,
    highs: np.ndarray,
    bits: int,
) -> pa.Table:
    """Split each predictor's bands into up to `2**bits` buckets each and return `low`, `high`, `count` per bucket."""
    bands = [np.unique(bounds, axis=1) for bounds in zip(lows, highs)]
    shifts = [
        np.array([max(0, int(width).bit_length() - bits) for width in high - low])
        for low, high in bands
    ]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, name in enumerate(names):
                values, band_ids = _magnitudes_in_bands(batch[name], bands[i])
                buckets = (band_ids << bits) + (
                    (values - bands[i][0][band_ids]) >> shifts[i][band_ids]
                )
                starts = np.flatnonzero(np.diff(buckets, prepend=-1))
                counts = np.diff(starts, append=len(values))
                stats = (
                    np.full(len(starts), i),
                    buckets[starts],
                    values[starts],
                    values[starts + counts - 1],
                    counts,
                )
                yield pa.record_batch(
                    list(stats), ["predictor", "piece", "low", "high", "count"]
                )

    partials_df = games.select(*names).mapInArrow(
        count, "predictor long, piece long, low long, high long, count long"
    )
    agg_exprs = (
        expr("min(low) AS low"),
        expr("max(high) AS high"),
        expr("sum(count) AS count"),
    )
    return partials_df.groupBy("predictor", "piece").agg(*agg_exprs).toArrow()


def _magnitudes_at_ranks(
    games: DataFrame,
    names: Sequence[str],
    lows: np.ndarray,
    highs: np.ndarray,
    ranks: np.ndarray,
) -> list:
    """Return the magnitudes at `ranks` for unresolved bands (`low < high`), ranked per predictor across those bands."""
    is_unresolved = lows < highs
    bands = [
        np.unique([low[mask], high[mask]], axis=1)
        for low, high, mask in zip(lows, highs, is_unresolved)
    ]

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, name in enumerate(names):
                values, _ = _magnitudes_in_bands(batch[name], bands[index])
                yield pa.record_batch(
                    {"predictor": np.full(len(values), index), "size": values}
                )

    candidates_df = games.select(*names).mapInArrow(
        select_candidates, "predictor long, size long"
    )
    ranked_df = with_position(candidates_df, ["size"], ["predictor"])
    keys = list(zip(is_unresolved.nonzero()[0].tolist(), ranks[is_unresolved].tolist()))
    keys_df = create_local_df(
        games.sparkSession, set(keys), "predictor bigint, position bigint"
    )
    matches = ranked_df.join(broadcast(keys_df), keys_df.columns, "left_semi").select(
        "predictor", "position", "size"
    )
    magnitude_by_key = {
        (predictor, position): magnitude
        for predictor, position, magnitude in matches.collect()
    }
    return [magnitude_by_key[key] for key in keys]


def _unpack(packed: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(packed[0].as_buffer(), kind)


def _split_by_fold(
    block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Regroup a partition into single-fold blocks if it has enough rows, so fits can use or skip whole blocks."""
    records = list(iter_blocks(batches))
    blocks = list(map(Block.of, records))
    folds = sorted(set().union(*(block.held_folds for block in blocks)))
    if 3 * sum(len(block.games) for block in blocks) < len(folds) * block_rows:
        yield from records
        return
    for fold in folds:
        row_indices = [np.flatnonzero(block.folds == fold) for block in blocks]
        block_count = max(1, sum(map(len, row_indices)) // block_rows)
        chunks = []
        for name in _ARRAY_DTYPES:
            fold_arrays = [
                getattr(block, name).take(rows, axis=-1)
                for block, rows in zip(blocks, row_indices)
            ]
            chunks.append(
                np.array_split(
                    np.concatenate(fold_arrays, axis=-1), block_count, axis=-1
                )
            )
        for arrays in zip(*chunks):
            yield pa.record_batch(
                [*map(pack, arrays), records[0]["lane"]], [*_ARRAY_DTYPES, "lane"]
            )
