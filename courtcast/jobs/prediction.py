"""Jobs that write or explain predictions."""

from collections.abc import Collection
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from courtcast.frames import union_all
from courtcast.functions.probability import DEFAULT_PROBABILITY
from courtcast.jobs.training import validate_and_refit
from courtcast.models.data import TrainingData
from courtcast.models.ensemble import (
    PREDICTION_SCHEMA,
    Blend,
    Ensemble,
    EnsembleSettings,
    fit_ensemble,
    simplify_predictions,
)
from courtcast.models.explanation import explain
from courtcast.models.registry import find_latest_version, load_models
from courtcast.operators.features import FeatureRules, load_profiles, team_profiles
from courtcast.operators.games import filter_seasons, collect_seasons
from courtcast.operators.requests import (
    decode_requests,
    request_predictors,
    collect_requested_seasons,
    seed_gaps,
)
from courtcast.operators.seed_baseline import baseline_predictions
from courtcast.operators.training import seeded_games, training_games
from courtcast.session import run_concurrently
from courtcast.settings import BACKTEST_SEASONS, TRAINING_SEASONS
from courtcast.sources.csv_files import write_csv
from courtcast.sources.files import replace_table
from courtcast.sources.inputs import read_history, read_table, read_tables
from courtcast.sources.predictions import (
    beside,
    check_complete,
    read_predictions,
    write_predictions,
)
from courtcast.sources.scratch import materialize, scratch_scope
from courtcast.sources.season_table import SeasonTable


@dataclass(frozen=True)
class ScoringOptions:
    """Options for scoring requests.

    `strict` raises on a request that cannot be scored instead of defaulting to 0.5. `scale_logistic=False`
    passes unscaled predictors to the logistic model, for comparison with pipelines that skip scaling.
    `single_file` writes one sorted CSV part file.
    """

    strict: bool = False
    scale_logistic: bool = True
    single_file: bool = False
    blend: Blend = Blend()


class Forecast(NamedTuple):
    """Predictions for all requests, with a report of each model's settings and cross-validated log loss."""

    answers: DataFrame
    report: DataFrame


def predict_tournament(
    spark: SparkSession,
    input_dir: str,
    output_path: str,
    *,
    seasons: Collection[int] = TRAINING_SEASONS,
    settings: EnsembleSettings = EnsembleSettings(),
    rules: FeatureRules = FeatureRules(),
    options: ScoringOptions = ScoringOptions(),
) -> Forecast:
    """Run the full pipeline: build features, train on `seasons`, and score the `matchups` table in `input_dir`.

    The validation report is written as CSV to `<output_path>_report`.
    """
    history = read_history(spark, input_dir)
    requests = read_table(spark, input_dir, "matchups")
    with scratch_scope() as persist:
        profiles = team_profiles(
            history,
            {*seasons, *collect_requested_seasons(requests, history.entrants)},
            rules,
        )
        data = TrainingData.prepare(
            training_games(history.tourney_games, profiles, seasons), folds=True
        )
        ensemble, report = validate_and_refit(data, settings)
        predictions = persist(
            _score_with_ensemble(ensemble, requests, profiles, options)
        )
    _publish_predictions(predictions, output_path, options)
    write_csv(report.coalesce(1), beside(output_path, "report"))
    return Forecast(predictions, report)


def score_requests(
    requests: DataFrame,
    input_dir: str,
    model_dir: str,
    output_path: str,
    *,
    stored: bool = False,
    options: ScoringOptions = ScoringOptions(),
) -> DataFrame:
    """Score requests for any season with the latest saved models, without retraining.

    Features are built from `input_dir` for the requested seasons only, using the same rules as in training. With
    `stored`, `input_dir` is the output of `store_profiles` and no games are read. Ids that could not be scored
    are written with their status to `<output_path>_unscored`.
    """
    spark = requests.sparkSession
    saved = load_models(spark, find_latest_version(spark, model_dir))
    with scratch_scope() as persist:
        profiles = _get_requested_profiles(requests, input_dir, saved.rules, stored)
        predictions = persist(
            _score_with_ensemble(saved.ensemble, requests, profiles, options)
        )
    _publish_predictions(predictions, output_path, options)
    write_csv(_filter_unscored(predictions), beside(output_path, "unscored"))
    return predictions


@scratch_scope()
def explain_requests(
    requests: DataFrame,
    input_dir: str,
    model_dir: str,
    output_path: str,
    *,
    stored: bool = False,
    blend: Blend = Blend(),
) -> DataFrame:
    """Write and return each predictor's contribution to the `score_requests` probabilities for the same arguments."""
    spark = requests.sparkSession
    saved = load_models(spark, find_latest_version(spark, model_dir))
    profiles = _get_requested_profiles(requests, input_dir, saved.rules, stored)
    matchup_features = request_predictors(requests, profiles, saved.ensemble.predictors)
    return replace_table(explain(saved.ensemble, matchup_features, blend), output_path)


def _get_requested_profiles(
    requests: DataFrame, input_dir: str, rules: FeatureRules, stored: bool
) -> DataFrame:
    if stored:
        return load_profiles(requests.sparkSession, input_dir, rules)
    history = read_history(requests.sparkSession, input_dir)
    return team_profiles(
        history, collect_requested_seasons(requests, history.entrants), rules
    )


def _score_with_ensemble(
    ensemble: Ensemble,
    requests: DataFrame,
    profiles: DataFrame,
    options: ScoringOptions,
) -> DataFrame:
    if not options.scale_logistic:
        ensemble = replace(ensemble, logistic=ensemble.logistic.without_scaling())
    return ensemble.answer(
        request_predictors(requests, profiles, ensemble.predictors), options.blend
    )


def _publish_predictions(
    predictions: DataFrame, output_path: str, options: ScoringOptions
) -> None:
    if options.strict and (examples := _filter_unscored(predictions).take(5)):
        raise ValueError(
            f"some requests cannot be scored, for example {dict(examples)}"
        )
    write_predictions(predictions, output_path, options.single_file)


def _filter_unscored(predictions: DataFrame) -> DataFrame:
    return predictions.filter("status <> 'scored'").select("id", "status")


def predict_past_seasons(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    seasons: Collection[int] = BACKTEST_SEASONS,
    settings: EnsembleSettings = EnsembleSettings(),
    rules: FeatureRules = FeatureRules(),
    file_name: str = "predictions",
) -> DataFrame:
    """Backtest on `past_matchups`, scoring each season with models trained only on earlier tournaments.

    Each season's predictions are saved to `<output_dir>/seasons` as soon as they are ready. A restart refits only
    the seasons that are missing, have new requests, or were scored with different `settings` or `rules`. The
    combined predictions are written to `<output_dir>/<file_name>`.
    """
    requests = read_table(spark, input_dir, "past_matchups")
    table = SeasonTable(
        spark,
        f"{output_dir}/seasons",
        PREDICTION_SCHEMA,
        asdict(settings) | asdict(rules),
    )
    pending = set(seasons) - (table.finished() - table.outdated())
    if pending != set(seasons):
        new_requests = filter_seasons(decode_requests(requests), seasons).join(
            table.read(), "id", "left_anti"
        )
        pending.update(collect_seasons(new_requests))
    skipped_ids = None
    if pending:
        history = read_history(spark, input_dir)
        training_seasons = range(TRAINING_SEASONS.start, max(pending))
        with scratch_scope() as persist:
            profiles = team_profiles(history, {*training_seasons, *pending}, rules)
            games = materialize(
                training_games(history.tourney_games, profiles, training_seasons)
            )
            matchups = materialize(decode_requests(requests))
            requested_seasons = set(collect_seasons(filter_seasons(matchups, pending)))

            def predict_season(season: int) -> None:
                data = TrainingData.prepare(
                    games.filter(f"season < {season}"), stored=True
                )
                matchup_features = request_predictors(
                    filter_seasons(matchups, [season]),
                    filter_seasons(profiles, [season]),
                    decoded=True,
                )
                if data.row_count() == 0:
                    matchup_features = matchup_features.replace(
                        "scored", "no_training_rows", "status"
                    )
                table.replace(
                    fit_ensemble(data, settings).answer(matchup_features),
                    [season],
                    requested_seasons & {season},
                )

            run_concurrently(
                spark,
                [partial(predict_season, season) for season in sorted(pending)],
                width=4,
            )
            if pending == set(seasons):
                skipped_ids = persist(
                    matchups.filter(
                        ~matchups.is_valid | ~matchups.season.isin(pending)
                    ).select("id")
                )

    stored_predictions = filter_seasons(table.read(), seasons)
    if skipped_ids is None:
        # Seasons scored by an earlier run may contain ids that are no longer requested.
        predictions = (
            requests.select("id").distinct().join(stored_predictions, "id", "left")
        )
    else:
        predictions = union_all([stored_predictions, skipped_ids])
    predictions = simplify_predictions(
        predictions.fillna({"pred": DEFAULT_PROBABILITY})
    )
    write_predictions(predictions, f"{output_dir}/{file_name}")
    return predictions


def predict_from_seeds(
    spark: SparkSession,
    input_dir: str,
    output_path: str,
    *,
    seasons: Collection[int] = TRAINING_SEASONS,
) -> DataFrame:
    """Score `matchups` from seed gaps alone, and return the written predictions after a completeness check."""
    entrants, games, requests = read_tables(
        spark, input_dir, "entrants", "tourney_games", "matchups"
    )
    predictions = baseline_predictions(
        seed_gaps(requests, entrants), seeded_games(entrants, games, seasons)
    )
    write_predictions(predictions, output_path)
    written_predictions = read_predictions(spark, output_path)
    check_complete(requests, written_predictions)
    return written_predictions
