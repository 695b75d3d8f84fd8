"""Tests for forward feature selection and for persisting the selected predictors with a model."""

import json
from dataclasses import asdict

import numpy as np
import pytest

from courtcast import cli
from courtcast.jobs.prediction import score_requests
from courtcast.models.data import TrainingData
from courtcast.models.registry import find_latest_version, load_models
from courtcast.models.selection import SelectionTrial, SelectionResult
from courtcast.schemas import PREDICTORS, validate_predictors
from tests import brute_force
from tests.support import FAST_FIT_SETTINGS, assert_same_rows, make_table_df

CANDIDATES = ("seed_diff", "ftr_diff", "blkr_diff")


def reference_loss(rows, names: list[str]) -> float:
    """Return the mean cross-validation loss with the named columns as the leading predictors and the rest zeroed."""
    remapped = rows.assign(
        **dict.fromkeys(PREDICTORS, 0.0)
        | {predictor: rows[name] for predictor, name in zip(PREDICTORS, names)}
    )
    return float(np.mean(brute_force.fold_losses(remapped)))


def test_scoring_uses_explicit_predictor_list(spark, micro_dir, tmp_path):
    models_dir = str(tmp_path / "models")
    cli.main(
        [
            "select",
            micro_dir,
            models_dir,
            "--settings",
            json.dumps(asdict(FAST_FIT_SETTINGS)),
            "--predictors",
            "ftr_diff",
        ]
    )
    assert load_models(
        spark, find_latest_version(spark, models_dir)
    ).ensemble.predictors == ("ftr_diff",)
    requests_df = make_table_df(
        spark,
        "matchups",
        [{"id": "2018_1101_1102"}, {"id": "2018_1101_7"}, {"id": "x"}],
    )
    predictions_df = score_requests(
        requests_df, micro_dir, models_dir, str(tmp_path / "out")
    )
    expected = [
        ("2018_1101_1102", "scored"),
        ("2018_1101_7", "no_features"),
        ("x", "bad_id"),
    ]
    assert_same_rows(predictions_df.select("id", "status"), expected)


def test_selection_ignores_loss_improvements_beyond_nine_decimals():
    losses = (0.6, 0.6 - 1e-12, 0.7)
    trials = [
        SelectionTrial(step, name, loss, True)
        for step, (name, loss) in enumerate(zip(CANDIDATES, losses), 1)
    ]
    data = TrainingData(None, {}, (), CANDIDATES)
    assert SelectionResult(data, trials).predictors == CANDIDATES[:1]
    assert SelectionResult(data, []).predictors == CANDIDATES


@pytest.mark.parametrize("names", [[], ["seed_diff", "height_diff"]])
def test_rejects_empty_or_unknown_predictors(names):
    with pytest.raises(ValueError, match="predictors"):
        validate_predictors(names)
