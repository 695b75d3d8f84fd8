"""Tests for the logistic regression models against NumPy gradient descent and MLlib."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from courtcast import settings
from courtcast.models import newton
from courtcast.models.data import TrainingData
from courtcast.models.logistic import LogisticSettings, fit_logistic
from courtcast.operators.training import mirror_games, standardize
from courtcast.plans import datasets_sql, models
from courtcast.schemas import PREDICTORS
from courtcast.session import session_conf
from courtcast.sources.inputs import read_history
from tests import brute_force
from tests.support import assert_same_rows, run_sql

TOLERANCE = 1e-7


@pytest.fixture(scope="module")
def rows(odd_dir):
    return brute_force.training_rows(odd_dir)


@pytest.fixture(scope="module")
def sample_rows(sample_dir):
    return brute_force.training_rows(sample_dir)


def effects(rows) -> list[tuple]:
    scales = brute_force.scales(rows)
    return list(
        zip(PREDICTORS, scales, np.exp(brute_force.logistic_weights(rows, scales)))
    )


def test_scales_and_odds_ratios_match_reference(spark, odd_dir, rows):
    assert_same_rows(models.logistic_model(spark, odd_dir), effects(rows), TOLERANCE)


@pytest.mark.parametrize("penalty", ["l1", "l2"])
def test_weights_match_mllib(spark, small_dir, penalty):
    data = TrainingData.from_history(read_history(spark, small_dir))
    estimator = LogisticRegression(
        labelCol="result",
        regParam=1 / (0.1 * data.row_count()),
        elasticNetParam=float(penalty == "l1"),
        standardization=False,
        fitIntercept=False,
        tol=1e-12,
    )
    assembler = VectorAssembler(inputCols=list(PREDICTORS), outputCol="features")
    expected = estimator.fit(
        assembler.transform(mirror_games(standardize(data.games, data.scales)))
    ).coefficients
    assert fit_logistic(data, LogisticSettings(penalty, 0.1)).weights == pytest.approx(
        list(expected), abs=1e-5
    )


def test_scores_with_and_without_scaling(spark, odd_dir, rows):
    scales = brute_force.scales(rows)
    weights = brute_force.logistic_weights(rows, scales)
    pairs = run_sql(odd_dir, datasets_sql.SCORING_FEATURES_SQL).to_pandas().dropna()
    expected = zip(
        pairs["id"],
        brute_force.chances(pairs, weights / scales),
        brute_force.chances(pairs, weights),
    )
    assert_same_rows(models.logistic_scores(spark, odd_dir), list(expected), TOLERANCE)


@pytest.mark.parametrize("max_group_rows", [1_000_000, 100, 1])
def test_single_task_and_distributed_league_models_match_reference(
    spark, odd_dir, rows, max_group_rows
):
    expected = [
        (league_id, predictor, len(league_rows), scale, odds_ratio)
        for league_id, league_rows in rows.groupby("league_id")
        for predictor, scale, odds_ratio in effects(league_rows)
    ]
    with session_conf(spark, {settings.MAX_GROUP_ROWS: str(max_group_rows)}):
        assert_same_rows(
            models.league_logistic_models(spark, odd_dir), expected, TOLERANCE
        )


@pytest.mark.parametrize("games", [1, 3, 8, 200])
@pytest.mark.parametrize("seed", range(5))
def test_solver_converges_on_separable_collinear_data_with_outliers(games, seed):
    rng = np.random.default_rng(seed)
    predictors = rng.standard_cauchy((games, len(PREDICTORS)))
    predictors[:, 0] = np.abs(predictors[:, 0])
    predictors[:, 1] = predictors[:, 2]
    predictors[:, 3] = 0
    scale_factors = np.tile(
        1 / np.maximum(np.sqrt(np.mean(predictors**2, axis=0)), 1e-3), (4, 1)
    )
    c = np.array([0.031, 100.0, 1.0, 100.0])
    is_l1 = np.array([False, False, True, True])

    weights = newton.minimize(
        lambda raw_weights: newton.local_sums(predictors, raw_weights),
        scale_factors,
        c,
        is_l1,
    )

    z = predictors * scale_factors[0]
    neg_gradient = c[:, None] * (1 - np.tanh(weights @ z.T / 2)) @ z
    assert neg_gradient[~is_l1] == pytest.approx(weights[~is_l1], abs=1e-6)
    l1_subgradient = np.where(
        np.abs(weights) > 1e-9, np.sign(weights), np.clip(neg_gradient, -1, 1)
    )
    assert neg_gradient[is_l1] == pytest.approx(l1_subgradient[is_l1], abs=1e-4)


def test_rejects_invalid_settings():
    for invalid_kwargs in ({"penalty": "l3"}, {"c": 0.0}, {"left_out": "ftr_diff"}):
        with pytest.raises(ValueError):
            LogisticSettings(**invalid_kwargs)
