"""Compute pre-game team form: season-to-date rates, excluding the day of the game."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from courtcast.frames import union_all
from courtcast.operators.games import drop_same_team_games
from courtcast.operators.pairs import (
    WINNER_LOSER_COLUMNS,
    difference_exprs,
    find_hot_teams,
    join_both_teams,
)
from courtcast.operators.team_stats import per_game_rate_exprs, shooting_ratio_exprs
from courtcast.schemas import BOX_RATES, BY_TEAM, STATS, TOTALS
from courtcast.sources.scratch import materialize

FORM_PREDICTORS = tuple(f"{rate}_diff" for rate in BOX_RATES)

_DAY_KEY = ["season", "day_num"]


def daily_form(box_scores: DataFrame) -> DataFrame:
    """Compute `game_played` and the ten rates per team and game day, using strictly earlier days of the season.

    Every row, including duplicates, counts for both its winner and its loser, and null stats are ignored. Rates
    are null on a team's first day. Games are aggregated by team and day before the running totals, so even a
    heavily skewed team has only one row per day. Only hot teams are pre-aggregated in a separate shuffle; all
    other rows are repartitioned directly by team.
    """

    def select_side(prefix: str) -> DataFrame:
        stat_exprs = [
            f"{prefix}_{stat} AS {total}" for stat, total in zip(STATS, TOTALS)
        ]
        return box_scores.selectExpr(
            *_DAY_KEY, f"{prefix}_team_id AS team_id", "1 AS game_played", *stat_exprs
        )

    sum_columns = ("game_played", *TOTALS)

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy(*BY_TEAM, "day_num").agg(
            *[F.sum(name).alias(name) for name in sum_columns]
        )

    hot_rows, other_rows = find_hot_teams(box_scores, WINNER_LOSER_COLUMNS).split(
        union_all(map(select_side, "wl")), BY_TEAM
    )
    daily_totals = aggregate_by_day(
        other_rows.unionByName(aggregate_by_day(hot_rows)).repartition(*BY_TEAM)
    )
    prior_days_window = (
        Window.partitionBy(*BY_TEAM)
        .orderBy("day_num")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = daily_totals.withColumns(
        {
            name: coalesce(F.sum(name).over(prior_days_window), lit(0))
            for name in sum_columns
        }
    )
    return running_totals.selectExpr(
        *_DAY_KEY,
        "team_id",
        "game_played",
        *shooting_ratio_exprs(),
        *per_game_rate_exprs(),
    )


def form_differences(box_scores: DataFrame) -> DataFrame:
    """Return each distinct game between different teams with `w_games`, `l_games` and winner-minus-loser form."""
    games = drop_same_team_games(box_scores).select(*_DAY_KEY, *WINNER_LOSER_COLUMNS)
    form = materialize(daily_form(box_scores))
    hot_keys = find_hot_teams(games, WINNER_LOSER_COLUMNS, _DAY_KEY)
    return join_both_teams(
        games.distinct(), form, WINNER_LOSER_COLUMNS, hot_keys, _DAY_KEY
    ).selectExpr(
        *games.columns,
        "t1_game_played AS w_games",
        "t2_game_played AS l_games",
        *difference_exprs(FORM_PREDICTORS),
    )
