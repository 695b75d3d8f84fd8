"""End-to-end tests for training, saving and scoring. The models use few trees to keep training fast."""

import json
import math
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from courtcast.jobs import prediction
from courtcast.jobs.prediction import (
    ScoringOptions,
    predict_past_seasons,
    predict_tournament,
    score_requests,
)
from courtcast.models.ensemble import PROBABILITY_COLUMNS
from courtcast.models.registry import find_latest_version
from courtcast.models.validation import backtest_log_loss
from courtcast.operators.features import FeatureRules
from courtcast.plans.datasets_sql import MATCHUP_SEED_GAP_SQL, SCORING_FEATURES_SQL
from courtcast.sources.inputs import read_table
from tests import brute_force, worlds
from tests.support import FAST_FIT_SETTINGS, assert_same_rows, rows_of, run_sql


@pytest.fixture(scope="module")
def rows(odd_dir):
    return brute_force.training_rows(odd_dir)


@pytest.fixture(scope="module")
def past(spark, odd_dir, tmp_path_factory):
    return predict_past_seasons(
        spark, odd_dir, str(tmp_path_factory.mktemp("past")), settings=FAST_FIT_SETTINGS
    )


def logistic_probabilities(training_rows, pairs, scaled: bool = True) -> list[tuple]:
    scales = brute_force.scales(training_rows)
    weights = brute_force.logistic_weights(training_rows, scales) / (
        scales if scaled else 1
    )
    return list(zip(pairs["id"], brute_force.chances(pairs, weights)))


def assert_csv_matches_predictions(csv_dir: Path, predictions_df) -> None:
    headers, records = brute_force.read_csv_parts(csv_dir)
    assert headers == {("ID", "Pred")}
    assert_same_rows(
        [(matchup_id, float(pred)) for matchup_id, pred in records],
        predictions_df.select("id", "pred"),
        tolerance=0,
    )


def test_find_latest_version_skips_uncommitted_versions(spark, tmp_path):
    (tmp_path / "v2").mkdir()
    with pytest.raises(FileNotFoundError, match="no saved models"):
        find_latest_version(spark, str(tmp_path))
    (tmp_path / "v1").mkdir()
    (tmp_path / "v1" / "_SUCCESS").touch()
    assert find_latest_version(spark, str(tmp_path)).endswith("/v1")


def test_missing_column_fails_before_writing_output(spark, tmp_path):
    input_dir = worlds.write_tables(tmp_path / "in", worlds.make_tiny_dataset())
    box_scores_path = f"{input_dir}/box_scores.parquet"
    pq.write_table(
        pq.read_table(box_scores_path).drop_columns("w_ast"), box_scores_path
    )
    with pytest.raises(ValueError, match=r"lacks required columns \['w_ast'\]"):
        predict_tournament(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_csv_and_parquet_inputs_produce_same_predictions(spark, micro_dir, tmp_path):
    csv_dir = worlds.write_conventional_csv(
        tmp_path / "csv", worlds.make_tiny_dataset()
    )
    csv_result, parquet_result = (
        predict_tournament(
            spark, input_dir, str(tmp_path / "out"), settings=FAST_FIT_SETTINGS
        )
        for input_dir in (csv_dir, micro_dir)
    )
    assert csv_result.answers.where("status = 'scored'").count() == 3
    assert_same_rows(csv_result.answers, parquet_result.answers)
    assert_same_rows(csv_result.report, parquet_result.report)


def test_past_season_models_train_only_on_earlier_seasons(odd_dir, rows, past):
    pairs = (
        run_sql(odd_dir, SCORING_FEATURES_SQL.replace("matchups", "past_matchups"))
        .to_pandas()
        .dropna()
    )
    expected = dict.fromkeys(
        run_sql(odd_dir, "SELECT id FROM past_matchups")["id"].to_pylist()
    )
    for season in range(2014, 2018):
        expected.update(
            logistic_probabilities(
                rows[rows["season"] < season], pairs[pairs["season"] == season]
            )
        )
    assert_same_rows(past.select("id", "p_logistic"), list(expected.items()), 1e-7)
    assert set(rows_of(past.where("p_logistic IS NULL").drop("id"))) == {
        ("prior", None, None, None, 0.5)
    }


def test_restart_reuses_completed_seasons_without_future_data_leakage(
    spark, odd_dir, past, tmp_path, monkeypatch
):
    dataset = worlds.make_edge_case_dataset(seed=1)
    dataset["tourney_games"] = [
        game for game in dataset["tourney_games"] if game["season"] < 2016
    ]
    as_of_2016_dir = worlds.write_tables(tmp_path / "in", dataset)
    predict_past_seasons(
        spark,
        as_of_2016_dir,
        str(tmp_path / "out"),
        seasons=range(2014, 2017),
        settings=FAST_FIT_SETTINGS,
    )

    fit_calls = []
    fit_ensemble = prediction.fit_ensemble
    monkeypatch.setattr(
        prediction,
        "fit_ensemble",
        lambda *args: fit_calls.append(args) or fit_ensemble(*args),
    )
    resumed_df = predict_past_seasons(
        spark, odd_dir, str(tmp_path / "out"), settings=FAST_FIT_SETTINGS
    )
    assert len(fit_calls) == 1
    assert_same_rows(resumed_df, past)
    assert_csv_matches_predictions(tmp_path / "out" / "predictions", resumed_df)


def test_rerun_recomputes_predictions_when_rules_or_settings_change(spark, tmp_path):
    input_dir = worlds.write_tables(
        tmp_path / "in",
        worlds.make_tiny_dataset() | {"past_matchups": [{"id": "2018_1101_1104"}]},
    )

    def run_prediction(settings, rules):
        return predict_past_seasons(
            spark,
            input_dir,
            str(tmp_path),
            seasons=[2018],
            settings=settings,
            rules=rules,
        ).first()

    one_sided_rules = FeatureRules(require_both=False)
    low_reg_settings = FAST_FIT_SETTINGS.changed({"logistic": {"c": 1.0}})
    assert run_prediction(FAST_FIT_SETTINGS, FeatureRules()).status == "prior"
    scored_row = run_prediction(FAST_FIT_SETTINGS, one_sided_rules)
    assert (
        scored_row.status == "scored"
        and scored_row.p_logistic
        != run_prediction(low_reg_settings, one_sided_rules).p_logistic
    )


def test_season_without_training_data_uses_prior_and_rerun_scores_new_requests(
    spark, tmp_path
):
    def get_prediction_statuses(*ids: str) -> dict[str, str]:
        dataset = worlds.make_tiny_dataset() | {
            "past_matchups": [{"id": matchup_id} for matchup_id in ids]
        }
        input_dir = worlds.write_tables(tmp_path / f"in{len(ids)}", dataset)
        predictions_df = predict_past_seasons(
            spark,
            input_dir,
            str(tmp_path / "out"),
            seasons=[2017, 2018],
            settings=FAST_FIT_SETTINGS,
        )
        return dict(rows_of(predictions_df.select("id", "status")))

    initial_statuses = {"2017_1101_1102": "prior", "2018_1101_1102": "scored"}
    assert get_prediction_statuses(*initial_statuses) == initial_statuses
    assert get_prediction_statuses(
        *initial_statuses, "2018_1101_1103"
    ) == initial_statuses | {"2018_1101_1103": "scored"}


def test_backtest_computes_log_loss_on_played_games(spark, odd_dir, past):
    played_games = run_sql(
        odd_dir,
        """SELECT DISTINCT season, (w_team_id <= l_team_id)::INTEGER AS result,
                  concat_ws('_', season, least(w_team_id, l_team_id), greatest(w_team_id, l_team_id)) AS id
           FROM tourney_games""",
    )
    labeled_predictions = played_games.to_pandas().merge(
        past.where("status = 'scored'").toPandas(), on="id"
    )
    expected = [
        (
            int(season),
            len(games),
            *[
                brute_force.log_loss(games[p], games["result"])
                for p in (*PROBABILITY_COLUMNS, "pred")
            ],
        )
        for season, games in labeled_predictions.groupby("season")
    ]
    assert len(expected) == 4
    assert_same_rows(
        backtest_log_loss(past, read_table(spark, odd_dir, "tourney_games")), expected
    )
