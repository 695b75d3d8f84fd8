"""Test the tree models' held-out performance and check the blend reports against NumPy."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from courtcast.frames import create_local_df
from courtcast.models import trees, validation
from courtcast.models.data import TrainingData
from courtcast.models.ensemble import PROBABILITY_COLUMNS, Blend, fit_ensemble
from courtcast.models.trees import BoostedSettings, ForestSettings
from courtcast.operators.training import mirror_games
from courtcast.plans import models
from courtcast.schemas import GAME_KEY
from courtcast.sources.inputs import read_history
from courtcast.sources.scratch import materialize
from tests import brute_force
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def data(spark, sample_dir):
    return TrainingData.from_history(read_history(spark, sample_dir), folds=True)


@pytest.fixture(scope="module")
def ensemble(data):
    return fit_ensemble(data)


@pytest.fixture(scope="module")
def held_out(data):
    return materialize(validation.predict_out_of_fold(data))


@pytest.fixture(scope="module")
def scored(held_out):
    return held_out.toPandas()


@pytest.mark.parametrize(
    ("blend", "expected"),
    [
        (Blend(), [0.95, 0.05, 0.7]),
        (Blend(weights=(1, 3, 0), bound=0.1), [0.9, 0.1, 0.625]),
    ],
)
def test_clipping_is_applied_after_blending(spark, blend, expected):
    probabilities = [
        (0.99, 0.98, 0.97),
        (0.01, 0.02, 0.03),
        (1.0, 0.5, 0.6),
        (None, 0.5, 0.5),
    ]
    df = create_local_df(
        spark, probabilities, "p_logistic double, p_forest double, p_boosted double"
    )
    *predictions, null_prediction = [row.pred for row in blend.apply(df).collect()]
    assert (
        predictions == pytest.approx(expected, rel=1e-15, abs=0)
        and null_prediction is None
    )


def test_held_out_logistic_probabilities_match_reference(sample_dir, scored):
    rows = brute_force.training_rows(sample_dir)
    rows["expected"] = brute_force.held_out_probabilities(
        rows, brute_force.scales(rows)
    )
    joined_df = scored.merge(rows, on=[*GAME_KEY, "result", "fold"], validate="1:1")
    assert len(joined_df) == len(rows) == len(scored)
    assert joined_df["p_logistic"].to_numpy() == pytest.approx(
        joined_df["expected"].to_numpy(), abs=1e-7
    )


@pytest.mark.parametrize("chance", ["p_forest", "p_boosted", "pred"])
def test_held_out_loss_beats_uniform_baseline_and_is_close_to_logistic(scored, chance):
    loss = brute_force.log_loss(scored[chance], scored["result"])
    assert loss < math.log(2)
    assert loss == pytest.approx(
        brute_force.log_loss(scored["p_logistic"], scored["result"]), abs=0.04
    )


def test_tree_scores_agree_with_logistic_scores(spark, sample_dir):
    logistic_scores = (
        models.logistic_scores(spark, sample_dir).toPandas().set_index("id")["p"]
    )
    for query in (models.forest_scores, models.boosted_scores):
        tree_scores = query(spark, sample_dir).toPandas().set_index("id")["p"]
        assert sorted(tree_scores.index) == sorted(logistic_scores.index)
        assert tree_scores.between(0, 1).all()
        assert tree_scores.corr(logistic_scores) >= 0.85
        assert (tree_scores - logistic_scores).abs().mean() <= 0.1


def test_tree_shapes_and_importances(ensemble):
    for model, num_trees, depth in (
        (ensemble.forest, 26, 5),
        (ensemble.boosted, 25, 2),
    ):
        assert [tree["depth"].max() for tree in model.trees] == [depth] * num_trees
        importances = model.importances()
        assert sum(importances.values()) == pytest.approx(1)
        assert "seed_diff" in sorted(importances, key=importances.get)[-3:]


def test_fit_is_independent_of_row_order(data, ensemble):
    shuffled = TrainingData.prepare(
        data.games.drop("fold").repartition(7).sortWithinPartitions("fgr_diff")
    )
    mirrored_df = mirror_games(data.games)
    refitted = trees.fit_trees(shuffled, ForestSettings())
    assert_same_rows(
        refitted.score(mirrored_df, "p"),
        ensemble.forest.score(mirrored_df, "p"),
        tolerance=0,
    )


def test_scoring_works_in_session_with_observed_metrics(spark, data, ensemble):
    spark.range(3).observe(Observation(), count("id")).collect()
    assert ensemble.score(data.games).where("pred IS NULL").isEmpty()


def test_truncated_boosting_run_matches_standalone_fit(data):
    short_settings = BoostedSettings(rounds=2)
    truncated_losses, _ = trees.fold_losses(
        data, [short_settings, replace(short_settings, rounds=4)]
    )
    assert truncated_losses == pytest.approx(
        trees.fold_losses(data, [short_settings])[0], rel=1e-12
    )


def test_blend_weight_search(held_out, scored):
    losses = {
        (a, b, 6 - a - b): brute_force.log_loss(
            np.clip(
                scored[list(PROBABILITY_COLUMNS)] @ [a, b, 6 - a - b] / 6, 0.05, 0.95
            ),
            scored["result"],
        )
        for a in range(7)
        for b in range(7 - a)
    }
    expected = [
        (*weights, len(scored), loss, loss == min(losses.values()))
        for weights, loss in losses.items()
    ]
    assert_same_rows(validation.search_blend_weights(held_out), expected)


def test_clip_bound_sweep(held_out, scored):
    def clipped_log_loss(probability_col: str, percent: int) -> float:
        return brute_force.log_loss(
            scored[probability_col].clip(percent / 100, 1 - percent / 100),
            scored["result"],
        )

    expected = [
        (
            p,
            len(scored),
            clipped_log_loss("p_logistic", p),
            clipped_log_loss("blend", p),
        )
        for p in (1, 2, 5, 10, 15, 20)
    ]
    assert_same_rows(validation.sweep_clip_bounds(held_out), expected)
    assert all(
        abs(logistic_loss - blend_loss) <= 0.03
        for *_, logistic_loss, blend_loss in expected
    )


def test_calibration_table(held_out, scored):
    buckets = scored.groupby((scored["pred"] * 10).astype(int))
    expected = [
        (
            int(bucket),
            len(rows),
            int(rows["result"].sum()),
            rows["pred"].mean(),
            rows["result"].mean(),
        )
        for bucket, rows in buckets
    ]
    assert_same_rows(validation.calibration_table(held_out), expected)
    assert all(
        abs(predicted - actual) <= 0.1
        for _, size, _, predicted, actual in expected
        if size >= 500
    )
