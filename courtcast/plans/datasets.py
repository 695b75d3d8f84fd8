"""Queries that build the training and scoring datasets."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators import requests, training
from courtcast.operators.features import store_profiles, load_profiles, team_profiles
from courtcast.operators.games import filter_seasons
from courtcast.schemas import GAME_KEY
from courtcast.settings import BACKTEST_SEASONS, TARGET_SEASON, TRAINING_SEASONS
from courtcast.sources.inputs import (
    read_all_requests,
    read_history,
    read_table,
    read_tables,
)
from courtcast.sources.scratch import materialize, scratch_path


def _load_games_and_profiles(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    history = read_history(spark, data_dir)
    return history.tourney_games, team_profiles(history, TRAINING_SEASONS)


def seeded_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tournament games of the training seasons, with both teams' seeds and their difference."""
    return training.seeded_games(
        *read_tables(spark, data_dir, "entrants", "tourney_games")
    )


def game_feature_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return winner-minus-loser differences in seed and the twelve team rates for each training game."""
    return training.game_differences(*_load_games_and_profiles(spark, data_dir)).drop(
        "day_num", "league_id"
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the balanced training set, with each game from both the winner's and the loser's perspective."""
    return training.mirror_games(
        training.training_games(*_load_games_and_profiles(spark, data_dir))
    )


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set with each predictor scaled to unit standard deviation."""
    games = materialize(
        training.training_games(*_load_games_and_profiles(spark, data_dir))
    )
    _, scales = training.count_and_scales(games)
    return training.mirror_games(training.standardize(games, scales))


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to five contiguous folds, keeping each game and its mirrored row together."""
    games = training.with_folds(
        training.training_games(*_load_games_and_profiles(spark, data_dir))
    )
    return training.mirror_games(games, "fold").select(*GAME_KEY, "result", "fold")


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tournament games excluded from the training set, by season and reason."""
    return training.feature_coverage(*_load_games_and_profiles(spark, data_dir))


def matchup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each requested matchup ID into its season and teams, flagging malformed IDs."""
    return requests.decode_requests(read_table(spark, data_dir, "matchups"))


def matchup_seed_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both seeds for each requested matchup, flagging matchups with missing seeds."""
    return requests.seed_gaps(*read_tables(spark, data_dir, "matchups", "entrants"))


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twelve predictors for each requested matchup, as first team minus second."""
    history = read_history(spark, data_dir)
    matchups = read_table(spark, data_dir, "matchups")
    profiles = team_profiles(
        history, requests.collect_requested_seasons(matchups, history.entrants)
    )
    return requests.scoring_features(matchups, profiles)


def stored_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `scoring_features` as a downstream job would: from all seasons' stored profiles, without shuffling them."""
    path = scratch_path(spark, "profiles")
    store_profiles(read_history(spark, data_dir), path)
    return requests.scoring_features(
        read_table(spark, data_dir, "matchups"), load_profiles(spark, path)
    )


def all_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate every possible matchup in the recent tournaments, flagging those found in a request file."""
    entrants = filter_seasons(
        read_table(spark, data_dir, "entrants"), [*BACKTEST_SEASONS, TARGET_SEASON]
    )
    return requests.generate_possible_matchups(
        entrants, read_all_requests(spark, data_dir)
    )
