"""Opponent-adjusted scoring: the points each team would score and allow against an average opponent.

A score is modelled as the season mean plus the team's attack plus the opponent's defence, fitted by
ridge regression. For a team with `n` games, the two normal equations are

    (n + RIDGE) * attack  + sum of its opponents' defence = points scored  - n * mean
    (n + RIDGE) * defence + sum of its opponents' attack  = points allowed - n * mean

They are solved by conjugate gradients with a diagonal (Jacobi) preconditioner. Seasons within the size limit are
shuffled once and solved in parallel, each in a single task. Larger seasons are solved together by a distributed
solver, whose matchup edges are salted, partitioned and cached once and never reshuffled. Each iteration joins the
edges to the per-team state, deletes the previous iteration's files and collects only a few aggregates per season.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from courtcast import settings
from courtcast.functions.probability import double_literal
from courtcast.operators.games import (
    drop_same_team_games,
    filter_seasons,
    opponent_records,
    head_to_head_records,
)
from courtcast.operators.pairs import WINNER_LOSER_COLUMNS
from courtcast.operators.skew import HotKeys, find_oversized_groups
from courtcast.schemas import BY_TEAM, TEAM_KEY
from courtcast.session import session_conf
from courtcast.sources.inputs import SCORE_COLUMNS
from courtcast.sources.scratch import Scratch, materialize, scratch_scope

RIDGE = 2
# The matrix is diagonally dominant by RIDGE, so each coefficient's error is at most MAX_RESIDUAL / RIDGE.
MAX_RESIDUAL = 1e-8
MAX_ITERATIONS = 10_000
# A season with more than this share of all games would leave most of a cluster idle if one task solved it.
MAX_SEASON_SHARE = 1 / 8

_SIDES = ("attack", "defence")
_POINTS_SCHEMA = (
    "season int, team_id bigint, games bigint, points_for double, points_against double"
)
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def adjusted_scoring(regular_games: DataFrame) -> DataFrame:
    """Compute `games`, `points_for` and `points_against` per team and season, from games with both scores."""
    games = drop_same_team_games(regular_games).filter(
        "w_score IS NOT NULL AND l_score IS NOT NULL"
    )
    games = games.select("season", *WINNER_LOSER_COLUMNS, *SCORE_COLUMNS)
    max_season_rows = max(
        MAX_SEASON_SHARE * games.count(), settings.hot_key_rows(games.sparkSession)
    )
    large_seasons = find_oversized_groups(games, "season", max_season_rows)
    small_season_games = games.filter(~col("season").isin(large_seasons))
    # A fixed partition count stops Spark from coalescing seasons, which take far longer to solve than to read.
    small_season_games = small_season_games.repartition(
        settings.shuffle_partitions(games.sparkSession), "season"
    )
    points = small_season_games.groupBy("season").applyInArrow(
        _solve_season, _POINTS_SCHEMA
    )
    with scratch_scope() as keep:
        return keep(
            points.unionByName(_solve_distributed(filter_seasons(games, large_seasons)))
            if large_seasons
            else points
        )


def _solve_season(games: pa.Table) -> pa.Table:
    teams, team_idx = np.unique(
        np.concatenate([*games.select(WINNER_LOSER_COLUMNS)], dtype=np.int64),
        return_inverse=True,
    )
    opponent_idx = np.roll(team_idx, len(games))
    scores = np.concatenate([*games.select(SCORE_COLUMNS)], dtype=np.float64)
    game_counts = np.bincount(team_idx)
    mean = scores.mean()
    diagonal = game_counts + RIDGE
    residual = (
        np.stack([np.bincount(idx, scores) for idx in (team_idx, opponent_idx)])
        - game_counts * mean
    )
    solution, direction = np.zeros_like(residual), residual / diagonal
    for _ in range(MAX_ITERATIONS):
        if np.abs(residual).max() <= MAX_RESIDUAL:
            points = {
                "games": game_counts,
                "points_for": mean + solution[0],
                "points_against": mean + solution[1],
            }
            season = np.full(len(teams), games["season"][0].as_py(), np.int32)
            return pa.table({"season": season, "team_id": teams} | points)
        product = diagonal * direction + [
            np.bincount(team_idx, row.take(opponent_idx)) for row in direction[::-1]
        ]
        norm = (residual**2 / diagonal).sum()
        alpha = norm / (direction * product).sum()
        solution = solution + alpha * direction
        residual = residual - alpha * product
        direction = (
            residual / diagonal + (residual**2 / diagonal).sum() / norm * direction
        )
    raise ArithmeticError("adjusted scoring did not converge")


def _solve_distributed(games: DataFrame) -> DataFrame:
    spark, checkpoints = games.sparkSession, []
    state, mean = _initial_state(games)
    edges = opponent_records(materialize(head_to_head_records(games))).selectExpr(
        *TEAM_KEY, "opponent_id", "wins + losses AS met"
    )
    hot_keys = HotKeys.find(edges, BY_TEAM)
    with hot_keys.arranged(edges, BY_TEAM) as join_edges, session_conf(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        for _ in range(MAX_ITERATIONS):
            checkpoints.append(Scratch(spark, "iteration"))
            state = checkpoints[-1].write(_with_matvec_products(state, join_edges))
            if len(checkpoints) > 1:
                checkpoints.pop(0).remove()
            alphas, betas = _step_lengths(state)
            if not alphas:
                points = {
                    "points_for": mean + col("attack"),
                    "points_against": mean + col("defence"),
                }
                return state.withColumns(points).select(*TEAM_KEY, "games", *points)
            state = _update_state(
                state, _lookup_by_season(alphas), _lookup_by_season(betas)
            )
    raise ArithmeticError("adjusted scoring did not converge")


def _initial_state(games: DataFrame) -> tuple[DataFrame, Column]:
    """Return the per-team state (zero coefficients, residuals and search directions) and the season's mean score."""
    unpivot_sql = "stack(2, w_team_id, w_score, l_score, l_team_id, l_score, w_score) AS (team_id, scored, allowed)"
    totals = materialize(
        games.selectExpr("season", unpivot_sql)
        .groupBy(*BY_TEAM)
        .agg(
            expr("count(*) AS games"),
            expr("sum(scored) AS scored"),
            expr("sum(allowed) AS allowed"),
        )
    )
    mean = _lookup_by_season(
        dict(totals.groupBy("season").agg(expr("sum(scored) / sum(games)")).collect())
    )
    columns = {}
    for side, points_col in (("attack", "scored"), ("defence", "allowed")):
        residual = col(points_col) - col("games") * mean
        columns |= {
            side: lit(0.0),
            f"{side}_residual": residual,
            f"{side}_direction": residual / _diagonal(),
        }
    return totals.withColumns(columns).drop("scored", "allowed"), mean


def _with_matvec_products(
    state: DataFrame, join_edges: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add the left-hand sides of the normal equations, evaluated at the search direction."""
    joined = join_edges(
        state.select(*TEAM_KEY, "attack_direction", "defence_direction").hint(
            "shuffle_hash"
        )
    )
    off_diagonal_terms = joined.selectExpr(
        "season",
        "opponent_id AS team_id",
        "met * defence_direction AS attack_product",
        "met * attack_direction AS defence_product",
    )
    diagonal_terms = state.withColumns(
        {f"{side}_product": _diagonal() * col(f"{side}_direction") for side in _SIDES}
    )
    sums = [
        expr(f"sum({name}) AS {name}")
        for name in diagonal_terms.columns
        if name not in BY_TEAM
    ]
    return (
        diagonal_terms.unionByName(off_diagonal_terms, allowMissingColumns=True)
        .groupBy(*BY_TEAM)
        .agg(*sums)
    )


def _step_lengths(state: DataFrame) -> tuple[dict[int, float], dict[int, float]]:
    """Return the step size (alpha) and direction update coefficient (beta) of each unconverged season.

    The next residual's norm is expanded in terms of the current residual, so one aggregation gives both.
    """

    def dot(left: str, right: str) -> Column:
        return expr(
            f"attack_{left} * attack_{right} + defence_{left} * defence_{right}"
        )

    season_stats = state.groupBy("season").agg(
        expr("max(greatest(abs(attack_residual), abs(defence_residual)))"),
        F.sum(dot("residual", "residual") / _diagonal()),
        F.sum(dot("residual", "product") / _diagonal()),
        F.sum(dot("product", "product") / _diagonal()),
        F.sum(dot("direction", "product")),
    )
    alphas, betas = {}, {}
    for (
        season,
        max_abs_residual,
        norm,
        cross_term,
        product_norm,
        curvature,
    ) in season_stats.collect():
        if max_abs_residual > MAX_RESIDUAL:
            alphas[season] = alpha = norm / curvature
            betas[season] = (
                max(norm - 2 * alpha * cross_term + alpha**2 * product_norm, 0.0) / norm
            )
    return alphas, betas


def _update_state(state: DataFrame, alpha: Column, beta: Column) -> DataFrame:
    columns = {}
    for side in _SIDES:
        direction = col(f"{side}_direction")
        residual = col(f"{side}_residual") - alpha * col(f"{side}_product")
        columns[side] = col(side) + alpha * direction
        columns[f"{side}_residual"] = residual
        columns[f"{side}_direction"] = residual / _diagonal() + beta * direction
    return state.withColumns(columns)


def _diagonal() -> Column:
    return col("games") + RIDGE


def _lookup_by_season(values: Mapping[int, float]) -> Column:
    """Look up the row's season, defaulting to 0. Spark treats a map as data, so new values reuse the generated code."""
    entries = ", ".join(
        f"{season}, {double_literal(value)}" for season, value in values.items()
    )
    return expr(f"coalesce(CAST(map({entries}) AS map<int, double>)[season], 0D)")
