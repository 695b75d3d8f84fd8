"""Queries that fit and inspect individual models."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.frames import create_local_df
from courtcast.models import diagnostics
from courtcast.models.data import TrainingData
from courtcast.models.ensemble import fit_ensemble
from courtcast.models.explanation import explain
from courtcast.models.leagues import fit_league_models
from courtcast.models.logistic import fit_logistic
from courtcast.models.regular_season import forecast_games
from courtcast.models.trees import (
    BoostedSettings,
    ForestSettings,
    TreeSettings,
    fit_together,
    fit_trees,
)
from courtcast.operators import bracket
from courtcast.operators.features import team_profiles
from courtcast.operators.games import filter_seasons
from courtcast.operators.requests import (
    request_predictors,
    collect_requested_seasons,
    scoring_features,
)
from courtcast.operators.training import training_games
from courtcast.settings import TARGET_SEASON, TRAINING_SEASONS
from courtcast.sources.inputs import read_history, read_table


def _load_training_games(spark: SparkSession, data_dir: str) -> DataFrame:
    history = read_history(spark, data_dir)
    return training_games(
        history.tourney_games, team_profiles(history, TRAINING_SEASONS)
    )


def _load_model_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the training games, the scoring requests, and the team profiles shared by both."""
    history = read_history(spark, data_dir)
    requests = read_table(spark, data_dir, "matchups")
    profiles = team_profiles(
        history,
        {*TRAINING_SEASONS, *collect_requested_seasons(requests, history.entrants)},
    )
    return training_games(history.tourney_games, profiles), requests, profiles


def _prepare_training_and_scoring_data(
    spark: SparkSession, data_dir: str
) -> tuple[TrainingData, DataFrame]:
    games, requests, profiles = _load_model_inputs(spark, data_dir)
    return TrainingData.prepare(games), request_predictors(requests, profiles).filter(
        "status = 'scored'"
    )


def _fit_and_score_trees(
    spark: SparkSession, data_dir: str, settings: TreeSettings
) -> DataFrame:
    training_data, matchups = _prepare_training_and_scoring_data(spark, data_dir)
    return (
        fit_trees(training_data, settings)
        .score(matchups, "p")
        .select("id", "seed_diff", "p")
    )


def logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model and return each predictor's scale and odds ratio."""
    model = fit_logistic(TrainingData.prepare(_load_training_games(spark, data_dir)))
    return create_local_df(
        spark, model.effects(), "predictor string, scale double, odds_ratio double"
    )


def league_logistic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one logistic model per league and return each predictor's scale and odds ratio."""
    return fit_league_models(_load_training_games(spark, data_dir))


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's win probability for each requested matchup, with and without scaling."""
    training_data, matchups = _prepare_training_and_scoring_data(spark, data_dir)
    model = fit_logistic(training_data)
    return (
        model.without_scaling()
        .score(model.score(matchups, "p"), "p_unscaled")
        .select("id", "p", "p_unscaled")
    )


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's win probability for each requested matchup."""
    return _fit_and_score_trees(spark, data_dir, ForestSettings())


def boosted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted trees' win probability for each requested matchup."""
    return _fit_and_score_trees(spark, data_dir, BoostedSettings())


def tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature importances for the random forest and the boosted trees."""
    training_data = TrainingData.prepare(_load_training_games(spark, data_dir))
    settings = {"forest": ForestSettings(), "boosted": BoostedSettings()}
    models = fit_together(
        training_data, [(tree_settings, None) for tree_settings in settings.values()]
    )
    rows = [
        (name, *item)
        for name, model in zip(settings, models)
        for item in model.importances().items()
    ]
    return create_local_df(
        spark, rows, "model string, predictor string, importance double"
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictor contributions to each requested matchup's win probability, per model and for the ensemble."""
    training_data, matchups = _prepare_training_and_scoring_data(spark, data_dir)
    return explain(fit_ensemble(training_data), matchups)


def predictor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlations of the twelve predictors with each other and with the result."""
    return diagnostics.predictor_correlations(_load_training_games(spark, data_dir))


def predictor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure predictor drift between the training games and the requested matchups."""
    games, requests, profiles = _load_model_inputs(spark, data_dir)
    return diagnostics.predictor_drift(games, scoring_features(requests, profiles))


def bracket_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current entrant's probability of reaching every tournament round, using the logistic model."""
    history = read_history(spark, data_dir)
    profiles = team_profiles(history, {*TRAINING_SEASONS, TARGET_SEASON})
    model = fit_logistic(
        TrainingData.prepare(training_games(history.tourney_games, profiles))
    )
    teams = filter_seasons(profiles, [TARGET_SEASON]).selectExpr(
        "*", f"{model.strength()} AS strength"
    )
    return bracket.bracket_odds(teams).drop("season")


def forecast_regular_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winner's pregame probability per regular-season game, from both teams' rates as of the prior day."""
    return forecast_games(read_table(spark, data_dir, "box_scores"))
