"""Queries for seeds, coach win rates and team statistics."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators import coaches, entrants, features, team_stats
from courtcast.sources.inputs import read_history, read_table, read_tables


def seed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entrant's seed code and the seed number parsed from it."""
    return entrants.seed_numbers(read_table(spark, data_dir, "entrants"))


def entrant_coaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entrant's coach at the end of the season."""
    return coaches.entrant_coaches(
        *read_tables(spark, data_dir, "entrants", "coach_stints")
    )


def coach_regular_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the career regular-season win rate of each entrant's coach, up to and including the season."""
    tables = read_tables(spark, data_dir, "entrants", "coach_stints", "regular_games")
    return coaches.regular_rates(coaches.coach_records(*tables))


def coach_rate_by_stint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regular-season win rates, attributing each game only to the coach in charge that day."""
    tables = read_tables(spark, data_dir, "entrants", "coach_stints", "regular_games")
    return coaches.regular_rates(coaches.coach_records(*tables, attribution="stint"))


def coach_tourney_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tournament win rate of each entrant's coach before the season, or 0.5 if unknown."""
    entrants_df, stints, games = read_tables(
        spark, data_dir, "entrants", "coach_stints", "tourney_games"
    )
    return coaches.tourney_rates(
        coaches.coach_records(entrants_df, stints, tourney_games=games)
    )


def coach_rates_one_sided(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both coach win rates, keeping unbeaten and winless records as 1 and 0."""
    tables = read_tables(
        spark, data_dir, "entrants", "coach_stints", "regular_games", "tourney_games"
    )
    return coaches.with_win_rates(
        coaches.coach_records(*tables), require_both=False
    ).drop("coach_name")


def team_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entrant's box-score totals and rates, excluding losses to non-entrants from games played."""
    return team_stats.team_season_stats(
        *read_tables(spark, data_dir, "entrants", "box_scores")
    )


def team_stats_all_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entrant's box-score totals and rates, counting every loss."""
    return team_stats.team_season_stats(
        *read_tables(spark, data_dir, "entrants", "box_scores"), losses="all"
    )


def team_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for all seasons: each entrant's coach win rates and box-score statistics."""
    return features.team_features(read_history(spark, data_dir))
