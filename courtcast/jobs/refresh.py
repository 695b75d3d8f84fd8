"""Refresh job: ingest new results and corrections, then rescore the requests with the saved models."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from courtcast.jobs.training import refit_models
from courtcast.models.data import TrainingData
from courtcast.models.ensemble import PROBABILITY_COLUMNS, simplify_predictions
from courtcast.models.registry import SavedModels, find_latest_version, load_models
from courtcast.operators.coaches import regular_rates
from courtcast.operators.features import (
    FeatureRules,
    career_records,
    build_features,
    filter_history,
    build_profiles,
    team_profiles,
)
from courtcast.operators.games import filter_seasons
from courtcast.operators.pairs import MATCHUP_TEAM_COLUMNS, join_both_teams
from courtcast.operators.requests import (
    decode_requests,
    request_predictors,
    collect_requested_seasons,
)
from courtcast.operators.result_lines import LINE_KEY, parse_result_lines
from courtcast.operators.team_stats import box_totals
from courtcast.operators.training import training_games
from courtcast.operators.updates import (
    apply_updates,
    get_latest_updates,
    compute_rate_changes,
    get_invalid_updates,
    get_valid_updates,
)
from courtcast.schemas import GAME_COLUMNS, TABLES, TEAM_KEY, ddl
from courtcast.session import run_concurrently
from courtcast.settings import TRAINING_SEASONS
from courtcast.sources import files
from courtcast.sources.inputs import read_history, read_table
from courtcast.sources.predictions import (
    beside,
    check_replaceable,
    read_predictions,
    write_prediction_file,
)
from courtcast.sources.scratch import Scratch, materialize, scratch_scope


def train_and_refresh(
    input_dir: str,
    lines: DataFrame,
    updates: DataFrame,
    model_dir: str,
    output_file: str,
) -> DataFrame:
    """Run `refit_models` on the inputs, then `refresh_predictions`, aggregating career records once for both."""
    spark, rules = lines.sparkSession, FeatureRules()
    history = read_history(spark, input_dir)
    seasons = {
        *TRAINING_SEASONS,
        *collect_requested_seasons(
            read_table(spark, input_dir, "matchups"), history.entrants
        ),
    }
    scratch = Scratch(spark, "careers")
    try:
        careers = scratch.write(
            career_records(
                filter_history(history, seasons), rules.attribution, rules.last_day
            )
        )
        with scratch_scope():
            profiles = team_profiles(history, TRAINING_SEASONS, rules, careers)
            data = TrainingData.prepare(training_games(history.tourney_games, profiles))
        refit_models(spark, input_dir, model_dir, data=data)
        # Spark cleans up the training data checkpoints only once they are no longer referenced.
        del data
        return refresh_predictions(
            input_dir, lines, updates, model_dir, output_file, careers=careers
        )
    finally:
        scratch.remove()


def refresh_predictions(
    input_dir: str,
    lines: DataFrame,
    updates: DataFrame,
    model_dir: str,
    output_file: str,
    *,
    careers: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the single file `output_file` with predictions that reflect the incoming `lines` and `updates`.

    Models are not retrained and the inputs are not modified. The sibling `_current` directory holds the append-only
    `received` logs and the tables derived from them: `games`, `team_features` for the requested seasons, and
    invalid records in `quarantine`. This makes the job idempotent and independent of delivery order.

    Returns each request's old prediction (from the inputs alone), its new prediction (read back from the file),
    and an `affected` flag indicating whether the regular-season record of either team's coach has changed.

    `careers` optionally supplies the inputs' precomputed `career_records`. They must use the models' feature rules
    and cover at least the requested seasons.
    """
    spark = lines.sparkSession
    state_dir = beside(output_file, "current")
    check_replaceable(spark, output_file)
    saved = load_models(spark, find_latest_version(spark, model_dir))
    history = read_history(spark, input_dir)
    requests = read_table(spark, input_dir, "matchups")
    seasons = collect_requested_seasons(requests, history.entrants)
    rules = saved.rules

    def compute_career_records(games: DataFrame) -> DataFrame:
        filtered_history = filter_history(
            replace(history, regular_games=games), seasons
        )
        return materialize(
            career_records(filtered_history, rules.attribution, rules.last_day)
        )

    with scratch_scope() as persist:
        # Only regular-season games can change, so aggregate box scores once for the old and new predictions.
        filtered_history = filter_history(history, seasons)
        steps = [
            lambda: materialize(
                box_totals(filtered_history.entrants, filtered_history.box_scores)
            ),
            lambda: materialize(decode_requests(requests)),
            lambda: (
                compute_career_records(history.regular_games)
                if careers is None
                else filter_seasons(careers, seasons)
            ),
            lambda: compute_career_records(
                _upsert_games(history.regular_games, lines, updates, state_dir)
            ),
        ]
        totals, decoded, *career_snapshots = run_concurrently(spark, steps)
        files.replace_table(
            build_features(totals, career_snapshots[1], rules),
            f"{state_dir}/team_features",
        )
        old_predictions, new_predictions = run_concurrently(
            spark,
            [
                partial(_compute_predictions, saved, decoded, totals, records)
                for records in career_snapshots
            ],
        )
        write_prediction_file(new_predictions, output_file)

        changes = compute_rate_changes(
            *[
                regular_rates(records, rules.require_both)
                for records in career_snapshots
            ]
        )
        matchups = join_both_teams(
            decoded, changes.select(*TEAM_KEY, "change"), MATCHUP_TEAM_COLUMNS
        )
        return persist(
            old_predictions.selectExpr("id", "status AS old_status", "pred AS old_pred")
            .join(
                matchups.selectExpr(
                    "id", "coalesce(t1_change, t2_change) IS NOT NULL AS affected"
                ),
                "id",
            )
            .join(new_predictions.select("id", "status", *PROBABILITY_COLUMNS), "id")
            .join(read_predictions(spark, output_file), "id")
        )


def _upsert_games(
    games: DataFrame, lines: DataFrame, updates: DataFrame, state_dir: str
) -> DataFrame:
    """Union `games` with all parseable lines received so far, apply the valid updates, and write the result."""
    parsed_lines = materialize(
        parse_result_lines(
            _append_new_records(lines, state_dir, "result_lines", LINE_KEY)
        )
    )
    invalid_lines = parsed_lines.filter("status <> 'ok'").select(
        *LINE_KEY, "status", "line_text"
    )
    files.replace_table(invalid_lines, f"{state_dir}/quarantine/result_lines")
    updates = _append_new_records(updates, state_dir, "result_updates", ["update_id"])
    files.replace_table(
        get_invalid_updates(updates), f"{state_dir}/quarantine/result_updates"
    )
    all_games = games.unionByName(
        parsed_lines.filter("status = 'ok'").select(*GAME_COLUMNS)
    )
    latest_updates = materialize(get_latest_updates(get_valid_updates(updates)))
    return files.replace_table(
        apply_updates(all_games, latest_updates), f"{state_dir}/games"
    )


def _append_new_records(
    df: DataFrame, state_dir: str, table: str, key_columns: Sequence[str]
) -> DataFrame:
    """Append the rows of `df` whose key is not yet in the table's log, and return the full log."""
    spark = df.sparkSession
    path = f"{state_dir}/received/{table}"
    reader = spark.read.schema(ddl(TABLES[table]))
    new_records = df.select(*TABLES[table]).distinct()
    if files.exists(spark, path):
        new_records = new_records.join(
            reader.parquet(path), list(key_columns), "left_anti"
        )
    new_records.write.parquet(path, mode="append")
    return reader.parquet(path)


def _compute_predictions(
    saved: SavedModels, decoded: DataFrame, totals: DataFrame, records: DataFrame
) -> DataFrame:
    profiles = build_profiles(totals, records, saved.rules)
    matchup_features = request_predictors(
        decoded, profiles, saved.ensemble.predictors, decoded=True
    )
    return materialize(simplify_predictions(saved.ensemble.answer(matchup_features)))
