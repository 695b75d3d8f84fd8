"""Elo ratings at the end of each regular season.

Days must be processed in order, but one Spark job per day would be dominated by scheduling overhead. Instead the
games are range-partitioned by season and team into blocks of bounded size, and every block replays all days
independently. A team with games in several blocks is shared. Each day, a block updates its rating by the local
mean change, corrected by the difference between the global and local means in the previous iteration.

Each iteration makes at least one more day exact, so the ratings converge to the sequential result. They are so
weakly coupled that about ten iterations are enough. Only the daily aggregates of shared teams are exchanged, which
also handles skew, such as a team with a third of all games.

Iterations are expensive, so a season too large for one task is first split into periods of whole days. Periods are
processed sequentially, each starting from the previous period's ratings, without replaying earlier games.
"""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least, spark_partition_id, when

from courtcast import settings
from courtcast.frames import union_all
from courtcast.functions.probability import double_literal
from courtcast.operators.games import (
    drop_same_team_games,
    filter_seasons,
    collect_seasons,
    explode_by_team,
)
from courtcast.operators.pairs import WINNER_LOSER_COLUMNS, join_both_teams
from courtcast.schemas import BY_TEAM, TEAM_KEY
from courtcast.sources.scratch import materialize, scratch_scope

INITIAL_RATING = 1500.0
K_FACTOR = 20.0
# A rating difference of this many points means odds of ten to one.
ELO_SCALE = 400.0
# A season has converged once no shared team's daily mean changes by more than this between iterations.
CONVERGENCE_TOLERANCE = 1e-9
MAX_BLOCK_GAMES = 1_000_000
# A split season takes about ten iterations, so splitting one with a smaller share of the games would gain nothing.
MIN_SPLIT_SHARE = 0.1

_BLOCK = ["season", "block"]
_RATING_CHANGES_SCHEMA = "season int, block int, team_id bigint, day_num int, games bigint, mean double, drift double"


def elo_ratings(regular_games: DataFrame) -> DataFrame:
    """Compute `games` and the final `rating` per team and season.

    All games of a day use the ratings from before that day, and a team's rating is updated by the mean change
    over those games, which keeps it stable for teams with many games a day.
    """
    with scratch_scope() as keep:
        totals = None
        for games in _split_into_periods(drop_same_team_games(regular_games)):
            totals = _update_ratings(games, totals)
        return keep(
            totals.selectExpr(
                *TEAM_KEY,
                "games",
                f"{double_literal(INITIAL_RATING)} + change AS rating",
            )
        )


def _split_into_periods(games: DataFrame) -> list[DataFrame]:
    """Split games into consecutive day ranges. A season can exceed the task row limit only in a single-day range."""
    max_rows = settings.max_group_rows(games.sparkSession)
    counts_by_day = games.groupBy("day_num", "season").count().groupBy("day_num")
    start_days, season_sizes = [], Counter()
    for day, day_counts in sorted(
        counts_by_day.agg(
            expr("map_from_entries(collect_list(struct(season, count)))")
        ).collect()
    ):
        season_sizes.update(day_counts)
        if not start_days or max(season_sizes.values()) > max_rows:
            start_days.append(day)
            season_sizes = Counter(day_counts)
    day = col("day_num")
    bounded_periods = [
        games.filter((day >= start) & (day < end))
        for start, end in zip(start_days, start_days[1:])
    ]
    return (
        [*bounded_periods, games.filter(day >= start_days[-1])]
        if bounded_periods
        else [games]
    )


def _update_ratings(games: DataFrame, before: DataFrame | None) -> DataFrame:
    """Return each team's cumulative `games` and rating `change` after a period, given any prior totals in `before`."""
    with scratch_scope() as keep:
        blocks, num_blocks = _split_into_blocks(games)
        shared_teams = materialize(_shared_teams(blocks))
        games = (
            _with_initial_rating_diff(blocks, before)
            .repartition(num_blocks, *_BLOCK)
            .sortWithinPartitions(*_BLOCK)
            .persist()
        )
        try:
            block_changes = _replay_until_converged(games, shared_teams)
        finally:
            games.unpersist()
        changes = _daily_means(block_changes).selectExpr(
            *TEAM_KEY, "games", "mean AS change"
        )
        all_changes = changes if before is None else changes.unionByName(before)
        return keep(
            all_changes.groupBy(*TEAM_KEY).agg(
                expr("sum(games) AS games"), expr("sum(change) AS change")
            )
        )


def _with_initial_rating_diff(blocks: DataFrame, before: DataFrame | None) -> DataFrame:
    """Add `head_start`: the winner's rating minus the loser's at the start of the period."""
    if before is None:
        return blocks.selectExpr("*", "0D AS head_start")
    joined = join_both_teams(blocks, before.drop("games"), WINNER_LOSER_COLUMNS)
    return joined.selectExpr(
        *blocks.columns,
        "coalesce(t1_change, 0D) - coalesce(t2_change, 0D) AS head_start",
    )


def _split_into_blocks(games: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct games with their `copies` count and `block` ID, and the number of blocks.

    Splitting a season costs extra iterations, so it is split only if it dominates the input or is too large for a task.
    """
    season_sizes = dict(games.groupBy("season").count().collect())
    total_games = sum(season_sizes.values())
    num_blocks = max(
        settings.shuffle_partitions(games.sparkSession),
        math.ceil(total_games / MAX_BLOCK_GAMES),
    )
    max_rows = min(
        max(total_games / num_blocks, MIN_SPLIT_SHARE * total_games),
        settings.max_group_rows(games.sparkSession),
    )
    should_split = col("season").isin(
        [season for season, size in season_sizes.items() if size > max_rows]
    )
    team_keys = [
        when(should_split, func(*WINNER_LOSER_COLUMNS)) for func in (greatest, least)
    ]
    game_counts = games.groupBy("season", "day_num", *WINNER_LOSER_COLUMNS).agg(
        expr("count(*) AS copies")
    )
    partitioned = game_counts.repartitionByRange(num_blocks, "season", *team_keys)
    return (
        materialize(partitioned.withColumn("block", spark_partition_id())),
        num_blocks,
    )


def _shared_teams(blocks: DataFrame) -> DataFrame:
    """Return one row per team and block for teams that appear in multiple blocks of a season."""
    team_blocks = explode_by_team(blocks, "block").select(*_BLOCK, "team_id").distinct()
    block_counts = team_blocks.selectExpr(
        "*", "count(*) OVER (PARTITION BY team_id, season) AS places"
    )
    return block_counts.filter("places > 1").drop("places")


def _replay_until_converged(games: DataFrame, shared_teams: DataFrame) -> DataFrame:
    """Replay each season's blocks until convergence and return the rating changes from its last iteration."""
    previous_means = shared_teams.selectExpr(
        "*", "0 AS day_num", "0D AS overall", "0D AS own"
    )
    converged = []
    while True:
        changes = materialize(
            games.groupBy(*_BLOCK)
            .cogroup(previous_means.groupBy(*_BLOCK))
            .applyInArrow(_replay_block, _RATING_CHANGES_SCHEMA)
        )
        pending_seasons = collect_seasons(
            changes.filter(col("drift") > CONVERGENCE_TOLERANCE)
        )
        converged.append(changes.filter(~col("season").isin(pending_seasons)))
        if not pending_seasons:
            return union_all(converged)
        games = filter_seasons(games, pending_seasons)
        changes = filter_seasons(changes, pending_seasons).filter("day_num IS NOT NULL")
        key_cols = [*_BLOCK, "team_id", "day_num"]
        global_means = shared_teams.join(_daily_means(changes), BY_TEAM).selectExpr(
            *key_cols, "mean AS overall", "0D AS own"
        )
        previous_means = global_means.unionByName(
            changes.selectExpr(*key_cols, "0D AS overall", "mean AS own")
        )


def _daily_means(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*BY_TEAM, "day_num").agg(
        expr("sum(games) AS games"), expr("sum(games * mean) / sum(games) AS mean")
    )


def _replay_block(games: pa.Table, news: pa.Table) -> pa.Table:
    """Replay one block. `news` holds its shared teams' previous global (`overall`) and local (`own`) daily means.

    Returns each shared team's mean rating change for every day it plays in this block. Every other team gets
    one row with a null `day_num` and its total change.
    """
    # Encode each (day, team) pair as a key. Keys sort by day first, so each day's keys are contiguous.
    teams, team_idx = np.unique(
        np.concatenate([*games.select(WINNER_LOSER_COLUMNS), news["team_id"]]),
        return_inverse=True,
    )
    days, day_idx = np.unique(
        np.concatenate([games["day_num"]] * 2 + [news["day_num"]]), return_inverse=True
    )
    keys, key_idx = np.unique(day_idx * len(teams) + team_idx, return_inverse=True)
    key_day, key_team = np.divmod(keys, len(teams))
    game_key_idx = key_idx[: 2 * len(games)].reshape(2, -1)
    previous_key_idx = key_idx[2 * len(games) :]
    copies = games["copies"].to_numpy()
    initial_diff = games["head_start"].to_numpy()
    game_counts = np.bincount(game_key_idx.ravel(), np.tile(copies, 2), len(keys))
    previous_global, previous_local = (
        np.bincount(previous_key_idx, news[name].to_numpy(), len(keys))
        for name in ("overall", "own")
    )

    changes = np.zeros(len(teams))
    means = np.zeros(len(keys))
    game_order = np.argsort(game_key_idx[0])
    day_starts = np.searchsorted(key_day, np.arange(1, len(days)))
    daily_games = np.split(
        game_order, np.searchsorted(game_key_idx[0, game_order], day_starts)
    )
    for rows, day_key_idx in zip(
        daily_games, np.split(np.arange(len(keys)), day_starts)
    ):
        winners, losers = game_key_idx[:, rows]
        rating_diff = (
            initial_diff[rows] + changes[key_team[winners]] - changes[key_team[losers]]
        )
        delta = copies[rows] * K_FACTOR / (1 + 10.0 ** (rating_diff / ELO_SCALE))
        np.add.at(means, winners, delta / game_counts[winners])
        np.subtract.at(means, losers, delta / game_counts[losers])
        changes[key_team[day_key_idx]] += means[day_key_idx] + (
            previous_global[day_key_idx] - previous_local[day_key_idx]
        )

    def build_table(
        team_indices: np.ndarray,
        day_num,
        count: np.ndarray,
        mean: np.ndarray,
        drift: np.ndarray,
    ) -> pa.Table:
        block_cols = {
            name: pa.repeat(games[name][0], len(team_indices)) for name in _BLOCK
        }
        change_cols = {
            "day_num": day_num,
            "games": count.astype(np.int64),
            "mean": mean,
            "drift": drift,
        }
        return pa.table(block_cols | {"team_id": teams[team_indices]} | change_cols)

    is_shared = np.isin(teams, news["team_id"])
    shared_mask = is_shared[key_team] & (game_counts > 0)
    unshared_idx = np.flatnonzero(~is_shared)
    totals = (
        np.bincount(key_team, game_counts)[unshared_idx],
        changes[unshared_idx],
        np.zeros(len(unshared_idx)),
    )
    return pa.concat_tables(
        [
            build_table(
                key_team[shared_mask],
                days[key_day[shared_mask]],
                game_counts[shared_mask],
                means[shared_mask],
                np.abs(means - previous_local)[shared_mask],
            ),
            build_table(unshared_idx, pa.nulls(len(unshared_idx), pa.int32()), *totals),
        ]
    )
