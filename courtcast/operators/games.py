"""Transformations for game tables, which have one row per game with winner and loser columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from courtcast.schemas import BY_TEAM, GAME_KEY


def filter_seasons(df: DataFrame, seasons: Iterable[int] | None) -> DataFrame:
    """Filter `df` to `seasons`, or return it unchanged if `seasons` is None."""
    if seasons is None:
        return df
    seasons_sql = ", ".join(str(int(season)) for season in seasons)
    return df.filter(f"season IN ({seasons_sql})" if seasons_sql else "false")


def collect_seasons(df: DataFrame) -> list[int]:
    """Collect the distinct seasons in `df` as a sorted list."""
    return sorted(row.season for row in df.select("season").distinct().collect())


def deduplicate_games(
    tourney_games: DataFrame, seasons: Iterable[int] | None = None
) -> DataFrame:
    """Deduplicate tournament games by season, winner and loser, keeping the earliest `day_num`."""
    return (
        filter_seasons(tourney_games, seasons)
        .groupBy(*GAME_KEY)
        .agg(expr("min(day_num) AS day_num"))
    )


def explode_by_team(games: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each game into one row per team, with `season`, `team_id`, `won` and `passthrough_columns`."""
    return games.selectExpr(
        "season",
        *passthrough_columns,
        "stack(2, w_team_id, true, l_team_id, false) AS (team_id, won)",
    )


def team_records(games: DataFrame) -> DataFrame:
    """Count `wins` and `losses` per team and season."""
    return (
        explode_by_team(games)
        .groupBy(*BY_TEAM)
        .agg(expr("count_if(won) AS wins"), expr("count_if(NOT won) AS losses"))
    )


def drop_same_team_games(games: DataFrame) -> DataFrame:
    """Drop invalid rows where the winner and loser are the same team."""
    return games.filter("w_team_id <> l_team_id")


def with_ordered_teams(games: DataFrame) -> DataFrame:
    """Add `low_team_id` and `high_team_id`, which identify the matchup regardless of the winner."""
    return games.selectExpr(
        "*",
        "least(w_team_id, l_team_id) AS low_team_id",
        "greatest(w_team_id, l_team_id) AS high_team_id",
    )


def head_to_head_records(games: DataFrame) -> DataFrame:
    """Count `low_wins` and `high_wins` per season and pair of different teams that played each other."""
    return (
        with_ordered_teams(drop_same_team_games(games))
        .groupBy("season", "low_team_id", "high_team_id")
        .agg(
            expr("count_if(w_team_id = low_team_id) AS low_wins"),
            expr("count_if(w_team_id = high_team_id) AS high_wins"),
        )
    )


def opponent_records(head_to_head: DataFrame) -> DataFrame:
    """Unpivot `head_to_head_records` to one row per side: `season`, `team_id`, `opponent_id`, `wins` and `losses`."""
    return head_to_head.selectExpr(
        "season",
        """stack(2, low_team_id, high_team_id, low_wins, high_wins,
                    high_team_id, low_team_id, high_wins, low_wins) AS (team_id, opponent_id, wins, losses)""",
    )
