"""Training data, partitioned and checkpointed once for reuse across training passes."""

import hashlib
import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators.features import FeatureRules, team_profiles
from courtcast.operators.training import (
    FOLDS,
    count_and_scales,
    fold_sizes,
    mirror_games,
    training_games,
    with_folds,
)
from courtcast.packed import pack_columns
from courtcast.schemas import GAME_KEY, PREDICTORS
from courtcast.settings import TRAINING_SEASONS, min_partition_games
from courtcast.sources.inputs import History
from courtcast.sources.scratch import pin
from courtcast.trees.bins import TASK_ROWS, BinnedRows
from courtcast.trees.draws import GAME_HASH

# Partitions grow past the minimum size only once there are `SMALL_PARTITIONS`, and by at most `MAX_GROWTH` times.
SMALL_PARTITIONS = 64
MAX_GROWTH = 10


@dataclass(frozen=True)
class TrainingData:
    """Checkpointed `training_games`, with the number of games in each fold and the scales of the `predictors`.

    Games are partitioned and sorted by key, so each task sums the same games in the same order regardless of
    input partitioning. Data prepared without folds is treated as a single fold.
    """

    games: DataFrame
    fold_games: dict[int, int]
    scales: tuple[float, ...]
    predictors: tuple[str, ...] = PREDICTORS
    partitions: int = 1
    _lock: Lock = field(default_factory=Lock, repr=False, compare=False)
    _packing: Lock = field(default_factory=Lock, repr=False, compare=False)

    @classmethod
    def prepare(
        cls,
        games: DataFrame,
        *,
        folds: bool = False,
        predictors: Sequence[str] = PREDICTORS,
        stored: bool = False,
    ) -> "TrainingData":
        """Repartition, sort and checkpoint the output of `training_games`.

        Set `folds` to assign cross-validation folds. Set `stored` if `games` is already materialised, to skip the
        initial copy.
        """
        games = (
            with_folds(games)
            if folds
            else (games if stored else pin(games)).selectExpr("*", "0 AS fold")
        )
        num_games, scales = count_and_scales(games, predictors)
        num_partitions = _partition_count(games.sparkSession, num_games)
        partitioned_df = games.selectExpr(*GAME_KEY, "fold", *predictors).repartition(
            num_partitions, *GAME_KEY
        )
        games_per_fold = fold_sizes(num_games, FOLDS if folds else 1)
        return cls(
            pin(partitioned_df.sortWithinPartitions(*GAME_KEY)),
            games_per_fold,
            scales,
            tuple(predictors),
            num_partitions,
        )

    @classmethod
    def from_history(
        cls,
        history: History,
        seasons: Collection[int] = TRAINING_SEASONS,
        rules: FeatureRules = FeatureRules(),
        *,
        folds: bool = False,
        predictors: Sequence[str] = PREDICTORS,
    ) -> "TrainingData":
        """Build features for `seasons` and prepare their tournament games for training."""
        profiles = team_profiles(history, seasons, rules)
        games = training_games(history.tourney_games, profiles, seasons, predictors)
        return cls.prepare(games, folds=folds, predictors=predictors)

    def narrowed(self, predictors: Sequence[str]) -> "TrainingData":
        """Return the same games and folds with a subset of the predictors."""
        scales = tuple(self.scales[self.predictors.index(name)] for name in predictors)
        games = self.games.select(*GAME_KEY, "fold", *predictors)
        return TrainingData(
            games, self.fold_games, scales, tuple(predictors), self.partitions
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that owns the `games` DataFrame."""
        return self.games.sparkSession

    def mirrored(self) -> DataFrame:
        """Return each game from both teams' perspectives, with its `fold` and `result`."""
        return mirror_games(self.games, "fold", predictors=self.predictors)

    def packed(self) -> DataFrame:
        """Return the `game` hash and `fold` as integers and the predictors as doubles, packed once and cached."""
        with self._packing:
            return self._packed

    @cached_property
    def _packed(self) -> DataFrame:
        predictor_exprs = [f"double({name}) AS {name}" for name in self.predictors]
        df = self.games.selectExpr(
            f"{GAME_HASH} AS game", "bigint(fold) AS fold", *predictor_exprs
        )
        return pin(pack_columns(df.coalesce(self._tasks)))

    @cached_property
    def _tasks(self) -> int:
        """Tasks per pass: just enough to use all cores and bound task size, since each task adds overhead."""
        cores = self.spark.sparkContext.defaultParallelism
        return min(
            self.partitions,
            cores * max(1, math.ceil(self.row_count() / (cores * TASK_ROWS))),
        )

    def binned(self) -> BinnedRows:
        """Return the binned rows for tree training, cached on first use. Requires at least one game."""
        with self._lock:
            return self._binned

    @cached_property
    def _binned(self) -> BinnedRows:
        num_games = sum(self.fold_games.values())
        return BinnedRows.prepare(
            self.packed(), self.predictors, num_games, self._tasks
        )

    def fingerprint(self) -> str:
        """Return a content hash of the games, folds and predictors, independent of row order and partitioning."""
        checksum = self.games.selectExpr(
            "count(*)", "sum(CAST(xxhash64(*) AS decimal(38)))"
        ).first()
        return hashlib.sha256(repr((self.predictors, *checksum)).encode()).hexdigest()[
            :24
        ]

    def row_count(self, held_out: int | None = None) -> int:
        """Return the number of mirrored rows, excluding the `held_out` fold."""
        return 2 * sum(
            size for fold, size in self.fold_games.items() if fold != held_out
        )


def _partition_count(spark: SparkSession, num_games: int) -> int:
    min_size = min_partition_games(spark)
    return max(
        1,
        min(num_games // min_size, SMALL_PARTITIONS),
        math.ceil(num_games / (MAX_GROWTH * min_size)),
    )
