"""Streaming inference for matchup requests."""

from pyspark.sql import DataFrame

from courtcast.models.ensemble import PREDICTION_SCHEMA
from courtcast.models.registry import find_latest_version, load_models
from courtcast.operators.features import FeatureRules, store_profiles, load_profiles
from courtcast.operators.requests import request_predictors
from courtcast.sources import files
from courtcast.sources.inputs import History
from courtcast.sources.scratch import materialize, scratch_scope
from courtcast.streaming.runner import StreamingJob, deduplicate_stream, start_query
from courtcast.streaming.upsert_table import UpsertTable


@scratch_scope()
def fix_profiles(
    history: History, folder: str, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Snapshot the team features in `folder` before the stream first starts. Training can also use them."""
    return store_profiles(history, f"{folder}/profiles", rules)


def start_scoring_job(
    requests: DataFrame,
    history: History | None,
    model_dir: str,
    folder: str,
    interval: str | None = None,
) -> StreamingJob:
    """Start a job that writes one prediction for each distinct id in a stream of requests.

    The first run pins the latest model version and snapshots the team features in `folder`. Restarts reuse
    both, even if the models have since been retrained, so all predictions from one stream are comparable. The
    features are bucketed, so each batch shuffles only its own requests. If `history` is None, the job uses the
    features already written by `fix_profiles`.
    """
    spark = requests.sparkSession
    version_file = f"{folder}/model_version"
    profiles_path = f"{folder}/profiles"
    version = (
        files.read_text(spark, version_file)
        if files.exists(spark, version_file)
        else ""
    )
    if version:
        models = load_models(spark, version)
    else:
        version = find_latest_version(spark, model_dir)
        models = load_models(spark, version)
        if history is None:
            # Fail before pinning the version if the features are missing or were built with different rules.
            load_profiles(spark, profiles_path, models.rules)
        else:
            fix_profiles(history, folder, models.rules)
        files.write_text(spark, version_file, version)
    profiles = load_profiles(spark, profiles_path, models.rules)
    table = UpsertTable(spark, f"{folder}/table", ["id"], PREDICTION_SCHEMA)

    @scratch_scope()
    def score_batch(new_ids: DataFrame, batch_id: int) -> None:
        # Hot-key detection scans the ids a second time, so materialize them to avoid rerunning the deduplication.
        features = request_predictors(
            materialize(new_ids), profiles, models.ensemble.predictors
        )
        table.upsert(models.ensemble.answer(features), batch_id)

    unique_ids = deduplicate_stream(requests.select("id"), "id")
    return StreamingJob(
        [start_query(unique_ids, score_batch, f"{folder}/checkpoint", interval)], table
    )
