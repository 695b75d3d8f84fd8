"""Queries that run a streaming job over all available input files and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.jobs.training import refit_models
from courtcast.models.data import TrainingData
from courtcast.models.ensemble import simplify_predictions
from courtcast.operators.games import filter_seasons
from courtcast.operators.training import training_games
from courtcast.settings import TRAINING_SEASONS
from courtcast.sources.inputs import parquet_path, read_history, read_table
from courtcast.sources.scratch import scratch_path
from courtcast.streaming.feed import follow_daily_updates, follow_game_states
from courtcast.streaming.results import follow_coach_records, follow_team_totals
from courtcast.streaming.runner import read_parquet_stream
from courtcast.streaming.scoring import fix_profiles, start_scoring_job


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_parquet_stream(spark, parquet_path(data_dir, table), table)


def stream_team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the box score stream into each team's season record, totals and shooting ratios."""
    box_scores = _read_table_stream(spark, data_dir, "box_scores")
    return follow_team_totals(box_scores, scratch_path(spark, "team-totals")).wait()


def stream_coach_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the regular-season game stream into each coach's career record."""
    games = _read_table_stream(spark, data_dir, "regular_games")
    stints = read_table(spark, data_dir, "coach_stints")
    return follow_coach_records(
        games, stints, scratch_path(spark, "coach-records")
    ).wait()


def stream_result_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each game in the result update stream."""
    updates = _read_table_stream(spark, data_dir, "result_updates")
    return follow_game_states(updates, scratch_path(spark, "game-states")).wait()


def stream_daily_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the result update stream into counts and arrival delays by issue date."""
    updates = _read_table_stream(spark, data_dir, "result_updates")
    return follow_daily_updates(updates, scratch_path(spark, "daily-updates")).wait()


def stream_matchup_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the three models, then use them to score the matchup request stream."""
    model_dir = scratch_path(spark, "models")
    output_dir = scratch_path(spark, "answers")
    history = read_history(spark, data_dir)
    profiles = filter_seasons(fix_profiles(history, output_dir), TRAINING_SEASONS)
    refit_models(
        spark,
        data_dir,
        model_dir,
        data=TrainingData.prepare(training_games(history.tourney_games, profiles)),
    )
    return simplify_predictions(
        start_scoring_job(
            _read_table_stream(spark, data_dir, "matchups"), None, model_dir, output_dir
        ).wait()
    )
