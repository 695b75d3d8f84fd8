"""Build model training data from tournament games."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from courtcast.functions.probability import double_literal
from courtcast.operators.entrants import seeded_entrants
from courtcast.operators.games import deduplicate_games, filter_seasons
from courtcast.operators.ordering import with_position
from courtcast.operators.pairs import (
    WINNER_LOSER_COLUMNS,
    all_not_null_sql,
    difference_exprs,
    join_both_teams,
)
from courtcast.schemas import DIFFERENCES, GAME_KEY, PREDICTORS
from courtcast.settings import TRAINING_SEASONS

FOLDS = 5

Seasons = Iterable[int] | None


def seeded_games(
    entrants: DataFrame, tourney_games: DataFrame, seasons: Seasons = TRAINING_SEASONS
) -> DataFrame:
    """Return tournament games lost by an entrant, with both seeds and their winner-minus-loser difference."""
    teams = seeded_entrants(filter_seasons(entrants, seasons))
    games = join_both_teams(
        deduplicate_games(tourney_games, seasons), teams, WINNER_LOSER_COLUMNS
    )
    return games.filter("t2_league_id IS NOT NULL").selectExpr(
        *GAME_KEY,
        "t1_seed_int AS w_seed",
        "t2_seed_int AS l_seed",
        *difference_exprs(["seed_diff"]),
    )


def game_differences(
    tourney_games: DataFrame, profiles: DataFrame, seasons: Seasons = TRAINING_SEASONS
) -> DataFrame:
    """Compute winner-minus-loser differences for games where both teams have features.

    The output also includes the game's `day_num` and the winner's `league_id`.
    """
    games = join_both_teams(
        deduplicate_games(tourney_games, seasons), profiles, WINNER_LOSER_COLUMNS
    )
    return games.filter("t1_has_features AND t2_has_features").selectExpr(
        *GAME_KEY,
        "day_num",
        "t1_league_id AS league_id",
        *difference_exprs(DIFFERENCES),
    )


def training_games(
    tourney_games: DataFrame,
    profiles: DataFrame,
    seasons: Seasons = TRAINING_SEASONS,
    predictors: Sequence[str] = PREDICTORS,
) -> DataFrame:
    """Return one row per game with no null `predictors`, from the winner's perspective."""
    games = game_differences(tourney_games, profiles, seasons)
    return games.filter(all_not_null_sql(predictors)).selectExpr(
        *GAME_KEY, "day_num", "league_id", *predictors
    )


def mirror_games(
    games: DataFrame, *extra_cols: str, predictors: Sequence[str] = PREDICTORS
) -> DataFrame:
    """Return two rows per game: `result` 1 with the original predictors, and `result` 0 with them negated.

    Adding to and subtracting from zero avoids the negative zero that unary negation can produce.
    """
    exprs = [f"if(result = 1, 0 + {name}, 0 - {name}) AS {name}" for name in predictors]
    return games.selectExpr("*", "explode(array(1, 0)) AS result").selectExpr(
        *GAME_KEY, "result", *extra_cols, *exprs
    )


def scale_of(predictor: str) -> str:
    """Return a SQL aggregate over games for a predictor's population standard deviation, or 1 if that is zero.

    Mirroring makes every mean zero, so the standard deviation equals the root mean square.
    """
    return f"coalesce(nullif(sqrt(avg(double({predictor}) * {predictor})), 0D), 1D)"


def count_and_scales(
    games: DataFrame, predictors: Sequence[str] = PREDICTORS
) -> tuple[int, tuple[float, ...]]:
    """Return the game count and each predictor's scale (see `scale_of`)."""
    count, *scales = games.selectExpr("count(*)", *map(scale_of, predictors)).collect()[
        0
    ]
    return count, tuple(scales)


def standardize(games: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Divide each predictor by its scale."""
    return games.withColumns(
        {
            name: expr(f"{name} / {double_literal(scale)}")
            for name, scale in zip(PREDICTORS, scales, strict=True)
        }
    )


def fold_sizes(n_games: int, n_folds: int = FOLDS) -> dict[int, int]:
    """Return the number of games that `with_folds` assigns to each non-empty fold."""
    return {
        fold: n_games // n_folds + (fold < n_games % n_folds)
        for fold in range(min(n_folds, n_games))
    }


def with_folds(games: DataFrame, n_folds: int = FOLDS) -> DataFrame:
    """Add a `fold` column of contiguous chronological blocks, spreading any remainder over the first folds.

    Folds are assigned before mirroring to prevent leakage between a game and its mirrored row.
    """
    numbered = with_position(games, ["season", "day_num", "w_team_id", "l_team_id"])
    base_size = f"(group_rows DIV {n_folds})"
    remainder = f"(group_rows % {n_folds})"
    fold_sql = f"""if(position < {remainder} * ({base_size} + 1),
                  position DIV ({base_size} + 1),
                  (position - {remainder}) DIV {base_size})"""
    return numbered.selectExpr(*games.columns, f"int({fold_sql}) AS fold")


def feature_coverage(
    tourney_games: DataFrame, profiles: DataFrame, seasons: Seasons = TRAINING_SEASONS
) -> DataFrame:
    """Count each season's games used for training, and its excluded games by first matching reason."""
    reasons = {
        "no_entrant": "t1_league_id IS NULL OR t2_league_id IS NULL",
        "no_coach": "NOT (t1_has_coach AND t2_has_coach)",
        "no_coach_rate": "coach_reg_win_rate_diff IS NULL",
        "no_stats": "NOT (t1_has_features AND t2_has_features)",
        "null_predictor": f"NOT ({all_not_null_sql(PREDICTORS)})",
        "used": "true",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in reasons.items()
    )
    return (
        join_both_teams(
            deduplicate_games(tourney_games, seasons), profiles, WINNER_LOSER_COLUMNS
        )
        .selectExpr("*", *difference_exprs(PREDICTORS))
        .selectExpr("season", f"CASE {when_clauses} END AS fate")
        .groupBy("season")
        .agg(
            expr("count(*) AS games"),
            *[expr(f"count_if(fate = '{reason}') AS {reason}") for reason in reasons],
        )
    )
