"""Queries that run a batch job end to end in a scratch directory and return its result."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.jobs import (
    exploration,
    ingestion,
    maintenance,
    prediction,
    refresh,
    training,
    tuning,
)
from courtcast.models import validation
from courtcast.models.data import TrainingData
from courtcast.models.ensemble import simplify_predictions
from courtcast.models.trees import BoostedSettings, ForestSettings
from courtcast.operators.games import filter_seasons
from courtcast.schemas import RATES, TEAM_KEY
from courtcast.settings import BACKTEST_SEASONS, BOX_SCORE_SEASONS, TARGET_SEASON
from courtcast.sources.csv_records import find_irregular_records
from courtcast.sources.inputs import (
    read_all_requests,
    read_history,
    read_table,
    read_tables,
)
from courtcast.sources.scratch import scratch_path, scratch_scope


def predict_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the six inputs and return a clipped ensemble probability per requested matchup."""
    forecast = prediction.predict_tournament(
        spark, data_dir, scratch_path(spark, "predictions")
    )
    return simplify_predictions(forecast.answers)


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate, refit and save the three models, and report their log losses."""
    return training.train_models(spark, data_dir, scratch_path(spark, "models"))


def leafwise_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the default boosted model and a challenger, save the default and return the tree nodes of both.

    The challenger has a higher minimum leaf weight and no depth limit.
    """
    challengers = {"deep": BoostedSettings(max_depth=None, min_leaf_weight=5.0)}
    return training.train_boosted(
        spark,
        data_dir,
        scratch_path(spark, "models"),
        name="reference",
        rivals=challengers,
    )


def extend_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the forest, double its tree count and return out-of-bag probabilities at both sizes."""
    model_dir = scratch_path(spark, "models")
    with scratch_scope():
        data = TrainingData.from_history(read_history(spark, data_dir))
    training.refit_models(spark, data_dir, model_dir, data=data)
    return training.extend_forest(
        spark, data_dir, model_dir, 2 * ForestSettings.trees, data=data
    ).chances


def select_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select from all 13 difference features by five-fold log loss, train on the selection and report each step."""
    return training.select_predictors(spark, data_dir, scratch_path(spark, "models"))


def tune_and_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backtests of the default and tuned hyperparameters, and write predictions using the better set."""
    return tuning.tune_and_predict(
        spark, data_dir, scratch_path(spark, "predictions.csv")
    ).drop(*tuning.CV_LOSSES)


def score_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the three models, then reload them to score current and historical requests."""
    model_dir = scratch_path(spark, "models")
    output_path = scratch_path(spark, "predictions")
    training.refit_models(spark, data_dir, model_dir)
    predictions = prediction.score_requests(
        read_all_requests(spark, data_dir), data_dir, model_dir, output_path
    )
    return predictions.drop("season")


def refresh_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the models, ingest result files and updates, and return predictions before and after."""
    model_dir = scratch_path(spark, "models")
    output_file = scratch_path(spark, "predictions.csv")
    lines, updates = read_tables(spark, data_dir, "result_lines", "result_updates")
    return refresh.train_and_refresh(data_dir, lines, updates, model_dir, output_file)


def predict_past_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each past season's requests with models trained only on earlier tournaments."""
    return prediction.predict_past_seasons(
        spark, data_dir, scratch_path(spark, "backtest")
    )


def backtest_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate backtest predictions against actual game results, per season and model."""
    actual_results = filter_seasons(
        read_table(spark, data_dir, "tourney_games"), BACKTEST_SEASONS
    )
    return validation.backtest_log_loss(
        predict_past_seasons(spark, data_dir), actual_results
    )


def seed_baseline_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a complete prediction file using only seeds, then read it back."""
    return prediction.predict_from_seeds(
        spark, data_dir, scratch_path(spark, "predictions")
    )


def explore_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current entrant's prior appearance count, rank by that count and both coach win rates."""
    return exploration.explore_entrants(
        spark, data_dir, scratch_path(spark, "exploration")
    )


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the six inputs that fail each data quality check required by the features."""
    return ingestion.validate_inputs(
        spark, data_dir, scratch_path(spark, "failing-rows")
    )


def ingest_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each result file line into a typed game record, or report why it was quarantined."""
    lines = read_table(spark, data_dir, "result_lines")
    return ingestion.ingest_result_files(lines, scratch_path(spark, "results"))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each result file."""
    return ingestion.infer_column_types(
        read_table(spark, data_dir, "result_lines"), scratch_path(spark, "columns")
    )


def audit_csv_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find result records whose quoting would span lines or be malformed under multiline CSV parsing."""
    return find_irregular_records(read_table(spark, data_dir, "result_lines"))


def backfill_team_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored feature table after a partial backfill, a full backfill and a rerun of the last season."""
    path = scratch_path(spark, "features")
    first_half = BOX_SCORE_SEASONS[: len(BOX_SCORE_SEASONS) // 2]
    maintenance.backfill_team_features(spark, data_dir, path, first_half)
    maintenance.backfill_team_features(spark, data_dir, path, BOX_SCORE_SEASONS)
    features = maintenance.backfill_team_features(
        spark, data_dir, path, [TARGET_SEASON], redo=True
    )
    return features.selectExpr(*TEAM_KEY, "game_played", *RATES)


def merge_result_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late results, corrections and cancellations into the regular-season games."""
    return maintenance.merge_result_updates(
        spark, data_dir, scratch_path(spark, "merged")
    )


def refresh_coach_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the coach rates, refresh them after the result updates and report which entrants changed."""
    store_dir = scratch_path(spark, "coach-rates")
    maintenance.store_coach_rates(spark, data_dir, store_dir)
    return maintenance.refresh_coach_rates(spark, data_dir, store_dir)
