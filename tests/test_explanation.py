"""Tests that feature attributions match the Shapley value definition and add up to the predicted probabilities."""

import itertools
import math

import numpy as np
import pytest
from courtcast.frames import create_local_df
from courtcast.jobs.prediction import explain_requests, score_requests
from courtcast.models.ensemble import Blend, Ensemble
from courtcast.models.explanation import explain, summarize_effects
from courtcast.models.logistic import LogisticModel
from courtcast.models.trees import TreeModel
from courtcast.plans import models
from courtcast.sources.inputs import read_table
from courtcast.trees import nodes, shapley
from tests.support import assert_same_rows

PAIR_SCHEMA = "id string, status string, a int, b double"


def random_tree(
    rng: np.random.Generator, num_predictors: int, num_splits: int
) -> nodes.Tree:
    tree = nodes.init_tree()
    tree["rows"], tree["value"] = 1000, 0.3
    for _ in range(num_splits):
        leaf = rng.choice(np.flatnonzero(~nodes.is_split(tree)))
        left_fraction = rng.uniform(0.05, 0.95)
        row_counts = tree["rows"][leaf] * np.array(
            [1, left_fraction, 1 - left_fraction]
        )
        split = np.array(
            [
                (
                    rng.integers(num_predictors),
                    0,
                    1.0,
                    [row_counts, row_counts, rng.random(3)],
                )
            ],
            nodes.SPLIT,
        )
        tree = nodes.with_splits(tree, np.array([leaf]), split)
        tree["threshold"][leaf] = rng.integers(-2, 3)
    return tree


def conditional_expectation(
    tree: nodes.Tree, row: np.ndarray, coalition: tuple, node: int = 0
) -> float:
    left = tree["left"][node]
    predictor = tree["predictor"][node]
    if left == node:
        return tree["value"][node]
    if predictor in coalition:
        return conditional_expectation(
            tree, row, coalition, left + (row[predictor] > tree["threshold"][node])
        )
    weighted_sum = sum(
        tree["rows"][child] * conditional_expectation(tree, row, coalition, child)
        for child in (left, left + 1)
    )
    return weighted_sum / tree["rows"][node]


def brute_force_shapley_values(tree: nodes.Tree, row: np.ndarray) -> np.ndarray:
    contributions = np.zeros(len(row))
    for order in itertools.permutations(range(len(row))):
        contributions[list(order)] += np.diff(
            [
                conditional_expectation(tree, row, order[:size])
                for size in range(len(row) + 1)
            ]
        )
    return contributions / math.factorial(len(row))


@pytest.mark.parametrize(
    ("predictors", "splits"), [(3, 0), (3, 1), (1, 6), (2, 12), (4, 7), (5, 40)]
)
def test_tree_shapley_values_match_mean_marginal_contributions(predictors, splits):
    rng = np.random.default_rng(splits)
    tree = random_tree(rng, predictors, splits)
    columns = rng.integers(-3, 4, (predictors, 6)).astype(float)
    expected = np.transpose(
        [brute_force_shapley_values(tree, row) for row in columns.T]
    )
    assert shapley.shapley_values(tree, columns) == pytest.approx(expected, abs=1e-12)
    assert shapley.expected_value(tree) == pytest.approx(
        conditional_expectation(tree, columns[:, 0], ())
    )


def test_offsetting_effects_are_preserved_and_untrained_models_contribute_zero(spark):
    predictors = ("a", "b")
    untrained_models = [TreeModel([], boosted, predictors) for boosted in (False, True)]
    ensemble = Ensemble(
        LogisticModel((1.0, 1.0), (2.0, 1.0), predictors), *untrained_models
    )
    rows = [
        ("even", "scored", 2, -1.0),
        ("led", "scored", 0, math.log(3)),
        ("unknown", "no_features", 1, None),
    ]
    effects_df = explain(
        ensemble, create_local_df(spark, rows, PAIR_SCHEMA), Blend((2, 1, 1))
    )
    expected = [
        ("even", 1, "a", 2.0, 0.25, 0.0, 0.0, 0.125, 0.5),
        ("even", 2, "b", -1.0, -0.25, 0.0, 0.0, -0.125, 0.5),
        ("led", 1, "b", math.log(3), 0.25, 0.0, 0.0, 0.125, 0.5),
        ("led", 2, "a", 0.0, 0.0, 0.0, 0.0, 0.0, 0.5),
    ]
    assert_same_rows(effects_df, expected)
    assert_same_rows(
        summarize_effects(effects_df), [("a", 0.0625, 0.125, 1), ("b", 0.125, 0.125, 1)]
    )


def test_explanation_plan_has_no_shuffle_and_one_python_eval(spark, capsys):
    predictors = ("a", "b")
    rng = np.random.default_rng(0)
    tree_models = [
        TreeModel([random_tree(rng, 2, 3)], boosted, predictors)
        for boosted in (False, True)
    ]
    pairs_df = spark.range(9).selectExpr(
        "string(id) AS id", "'scored' AS status", "int(id) AS a", "id / 2 AS b"
    )
    explain(
        Ensemble(LogisticModel((1.0, 1.0), (1.0, 1.0), predictors), *tree_models),
        pairs_df,
    ).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_empty_inputs_produce_no_explanations(spark, empty_dir):
    assert models.explain_predictions(spark, empty_dir).isEmpty()
