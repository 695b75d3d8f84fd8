"""Test the tree learners against brute-force searches over raw rows, using synthetic games."""

import math
from dataclasses import replace

import numpy as np
import pytest

from courtcast import settings as limits
from courtcast.frames import create_local_df
from courtcast.models import trees
from courtcast.models.data import TrainingData
from courtcast.models.registry import load_models, save_models
from courtcast.models.trees import BoostedSettings, ForestSettings
from courtcast.operators.features import FeatureRules
from courtcast.schemas import PREDICTORS
from courtcast.session import session_conf
from courtcast.trees import boosting, draws, levels, nodes

PREDICTOR_NAMES = PREDICTORS[:6]
BOOSTED = [
    BoostedSettings(rounds=6),
    BoostedSettings(
        rounds=3, max_depth=None, max_leaves=7, min_leaf_rows=5, min_leaf_weight=6.0
    ),
    BoostedSettings(
        rounds=4,
        max_depth=3,
        max_leaves=5,
        row_share=0.6,
        column_share=1.0,
        learning_rate=0.8,
    ),
    BoostedSettings(rounds=2, min_leaf_rows=10_000),
]
FORESTS = [
    ForestSettings(trees=3, max_depth=4, max_features=3, min_split_rows=90),
    ForestSettings(trees=2, max_depth=6, max_features=3, min_split_rows=2),
    ForestSettings(trees=2, max_depth=3, criterion="gini", max_features=20),
    ForestSettings(trees=1, max_features=1, min_split_rows=10_000),
]
FITS = [
    (settings, held_out) for settings in (*BOOSTED, *FORESTS) for held_out in (None, 2)
]


@pytest.fixture(scope="module")
def games(spark):
    """Games with integer, continuous, sparse, low-precision and constant predictors."""
    rng, count = np.random.default_rng(0), 600
    values = rng.normal([-3, 0.4, 0, 0.1, 0, 0], [6, 1, 1, 1, 1, 0], (count, 6))
    values[:, 2] *= rng.random(count) < 0.3
    values[:, 4] = (values[:, 4] + values[:, 1] * abs(values[:, 3])).round(1)
    rows = [
        (2003 + n % 7, n, -n, n % 11, round(seed_diff), *rest)
        for n, (seed_diff, *rest) in enumerate(values.tolist())
    ]
    columns = ", ".join(f"{name} double" for name in PREDICTOR_NAMES[1:])
    schema = f"season int, w_team_id bigint, l_team_id bigint, day_num int, seed_diff int, {columns}"
    return create_local_df(spark, rows, schema)


@pytest.fixture(scope="module")
def data(games):
    return TrainingData.prepare(games, folds=True, predictors=PREDICTOR_NAMES)


@pytest.fixture(scope="module")
def rows(data):
    return data.mirrored().selectExpr("*", f"{draws.GAME_HASH} AS game").toPandas()


@pytest.fixture(scope="module")
def models(data):
    return dict(zip(FITS, trees.fit_together(data, FITS)))


def quantile_thresholds(values: np.ndarray, every: int = 1) -> np.ndarray:
    return np.sort(values)[
        [math.ceil(k * len(values) / 255) - 1 for k in range(every, 255, every)]
    ]


def node_row_masks(tree, values: np.ndarray) -> list[np.ndarray]:
    """Return a boolean mask of the rows that reach each node."""
    masks = [np.ones(len(values), bool)]
    for node in range(1, len(tree)):
        parent = tree[tree["parent"][node]]
        goes_left = values[:, parent["predictor"]] <= parent["threshold"]
        masks.append(masks[tree["parent"][node]] & (goes_left == (node % 2 == 1)))
    return masks


def best_gain(
    values: np.ndarray,
    node_mask: np.ndarray,
    candidate_predictors,
    score_fn,
    is_valid_leaf,
    every: int = 1,
) -> float:
    gains = [0.0]
    for predictor in candidate_predictors:
        for threshold in np.unique(quantile_thresholds(values[:, predictor], every)):
            left_mask = node_mask & (values[:, predictor] <= threshold)
            if is_valid_leaf(left_mask) and is_valid_leaf(node_mask & ~left_mask):
                gains.append(
                    score_fn(left_mask)
                    + score_fn(node_mask & ~left_mask)
                    - score_fn(node_mask)
                )
    return max(gains)


def assert_same_trees(first, second) -> None:
    assert [nodes.as_lists(tree) for tree in first.trees] == [
        nodes.as_lists(tree) for tree in second.trees
    ]


def test_thresholds_are_exact_quantiles(data, rows):
    assert data.binned().thresholds.tolist() == [
        quantile_thresholds(rows[name].to_numpy()).tolist() for name in PREDICTOR_NAMES
    ]


@pytest.mark.parametrize("held_out", [None, 2])
@pytest.mark.parametrize("settings", BOOSTED)
def test_boosted_splits_maximize_gain_across_leaves(models, rows, settings, held_out):
    values = rows[list(PREDICTOR_NAMES)].to_numpy(float)
    margins = np.zeros(len(rows))
    model = models[settings, held_out]
    assert len(model.trees) == settings.rounds
    for tree_index, tree in enumerate(model.trees):
        probabilities = 1 / (1 + np.exp(-margins))
        hessians, residuals = (
            probabilities * (1 - probabilities),
            rows["result"].to_numpy() - probabilities,
        )
        sample_mask = draws.in_sample(
            rows["game"].to_numpy(), tree_index, settings.row_share
        )
        assert sample_mask.mean() == pytest.approx(settings.row_share, abs=0.07)
        node_masks = node_row_masks(tree, values)
        train_masks = [
            mask & sample_mask & (rows["fold"] != held_out).to_numpy()
            for mask in node_masks
        ]

        def node_score(mask: np.ndarray) -> float:
            return residuals[mask].sum() ** 2 / hessians[mask].sum()

        def is_valid_leaf(mask: np.ndarray) -> bool:
            return (
                mask.sum() >= settings.min_leaf_rows
                and hessians[mask].sum() >= settings.min_leaf_weight
            )

        candidate_predictors, max_depth = (
            settings.offered(tree_index, len(PREDICTOR_NAMES)),
            settings.max_depth or math.inf,
        )
        assert len(candidate_predictors) == len(PREDICTOR_NAMES) * settings.column_share
        max_gains = [
            best_gain(values, mask, candidate_predictors, node_score, is_valid_leaf)
            for mask in train_masks
        ] * (tree["depth"] < max_depth)
        leaves = {0}
        for left in range(1, len(tree), 2):
            parent = tree["parent"][left]
            gain = (
                node_score(train_masks[left])
                + node_score(train_masks[left + 1])
                - node_score(train_masks[parent])
            )
            assert (
                tree["predictor"][parent] in candidate_predictors
                and is_valid_leaf(train_masks[left])
                and is_valid_leaf(train_masks[left + 1])
            )
            assert gain == pytest.approx(max_gains[list(leaves)].max(), abs=1e-8)
            leaves ^= {parent, left, left + 1}
        assert (
            len(leaves) == settings.max_leaves or max_gains[list(leaves)].max() < 1e-8
        )

        assert tree["rows"].tolist() == [mask.sum() for mask in train_masks]
        assert tree["weight"] == pytest.approx(
            [hessians[mask].sum() for mask in train_masks]
        )
        node_values = [
            settings.learning_rate * residuals[mask].sum() / hessians[mask].sum()
            for mask in train_masks
        ]
        assert tree["value"] == pytest.approx(node_values, abs=1e-9)
        margins += sum(node_values[leaf] * node_masks[leaf] for leaf in leaves)
    assert model.chances(values.T.copy()) == pytest.approx(1 / (1 + np.exp(-margins)))


@pytest.mark.parametrize("held_out", [None, 2])
@pytest.mark.parametrize("settings", FORESTS)
def test_forest_splits_maximize_gain_across_sampled_predictors(
    models, rows, settings, held_out
):
    values = rows[list(PREDICTOR_NAMES)].to_numpy(float)
    labels = rows["result"].to_numpy()
    model = models[settings, held_out]
    prediction_sums = np.zeros(len(rows))
    for tree_index, tree in enumerate(model.trees):
        counts = draws.bootstrap_counts(rows["game"].to_numpy(), tree_index) * (
            rows["fold"] != held_out
        ).to_numpy(int)

        def node_score(mask: np.ndarray) -> float:
            proportions = np.bincount(labels[mask], counts[mask]) / counts[mask].sum()
            proportions = proportions[proportions > 0]
            return (
                counts[mask].sum()
                * proportions
                @ (
                    np.log(proportions)
                    if settings.criterion == "entropy"
                    else proportions - 1
                )
            )

        node_masks = node_row_masks(tree, values)
        predictors_by_node = draws.sample_predictors(
            tree_index, tree["path"].copy(), len(PREDICTOR_NAMES), settings.max_features
        )
        for node, node_mask, candidate_predictors, is_split in zip(
            tree, node_masks, predictors_by_node, nodes.is_split(tree)
        ):
            win_rate = np.average(labels[node_mask], weights=counts[node_mask])
            assert (node["rows"], node["value"]) == (
                counts[node_mask].sum(),
                pytest.approx(win_rate),
            )
            can_split = (
                node["depth"] < settings.max_depth
                and counts[node_mask].sum() >= settings.min_split_rows
            )
            max_gain = can_split and best_gain(
                values,
                node_mask,
                candidate_predictors,
                node_score,
                lambda mask: counts[mask].any(),
                every=5,
            )
            child_masks = (
                node_masks[node["left"] : node["left"] + 2] if is_split else [node_mask]
            )
            assert sum(map(node_score, child_masks)) - node_score(
                node_mask
            ) == pytest.approx(float(max_gain), abs=1e-8)
            prediction_sums += 0 if is_split else win_rate * node_mask
    assert model.chances(values.T.copy()) == pytest.approx(
        prediction_sums / settings.trees
    )


def test_trees_are_independent_of_partitioning_and_batching(
    spark, games, models, monkeypatch
):
    monkeypatch.setattr(levels, "FAN_IN", 2)
    monkeypatch.setattr(levels, "TASK_CELLS", 15_000)
    monkeypatch.setattr(boosting, "SETTLE_ROUNDS", 2)
    with session_conf(
        spark,
        {
            limits.MIN_PARTITION_GAMES: "200",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "150",
        },
    ):
        partitioned_data = TrainingData.prepare(
            games.repartition(5).sortWithinPartitions(PREDICTOR_NAMES[1]),
            folds=True,
            predictors=PREDICTOR_NAMES,
        )
        assert partitioned_data.partitions == 3
        for fit, model in zip(
            FITS[1::2], trees.fit_together(partitioned_data, FITS[1::2])
        ):
            assert_same_trees(model, models[fit])


def test_smaller_models_are_derived_from_larger_models(data, monkeypatch):
    small_settings = [
        ForestSettings(2, 2, min_split_rows=300),
        BoostedSettings(rounds=2, max_leaves=4, column_share=0.45),
    ]
    large_settings = [ForestSettings(5, 4), BoostedSettings(rounds=4)]
    standalone_models = trees.fit_together(
        data, [(settings, None) for settings in small_settings]
    )
    pass_sizes = []
    grow_level = levels.grow_level
    monkeypatch.setattr(
        levels,
        "grow_level",
        lambda *args: pass_sizes.append(len(args[1])) or grow_level(*args),
    )
    for standalone, derived in zip(
        standalone_models,
        trees.fit_together(
            data, [(settings, None) for settings in (*small_settings, *large_settings)]
        ),
    ):
        assert_same_trees(standalone, derived)
    assert pass_sizes == [5, 5, 5, 5, 0]


def test_fold_losses_match_held_out_log_loss(data, rows, models):
    held_out = rows[rows["fold"] == 2]
    for settings, losses in zip(
        (BOOSTED[2], FORESTS[0]), trees.fold_losses(data, [BOOSTED[2], FORESTS[0]])
    ):
        probabilities = models[settings, 2].chances(
            held_out[list(PREDICTOR_NAMES)].to_numpy(float).T.copy()
        )
        assert losses[2] == pytest.approx(
            -np.log(
                np.where(held_out["result"], probabilities, 1 - probabilities)
            ).mean()
        )


def test_extending_saved_forest_matches_full_refit(spark, data, models, tmp_path):
    settings_by_name = {"forest": FORESTS[0], "boosted": BOOSTED[1]}
    fitted = {
        name: models[settings, None] for name, settings in settings_by_name.items()
    }
    saved = load_models(
        spark,
        save_models(spark, str(tmp_path), fitted, settings_by_name, FeatureRules()),
    ).models
    assert_same_trees(saved["boosted"], fitted["boosted"])
    extended_settings = replace(FORESTS[0], trees=7)
    assert_same_trees(
        trees.extend_forest(data, saved["forest"], extended_settings),
        trees.fit_trees(data, extended_settings),
    )
    with pytest.raises(ValueError, match="other games"):
        trees.extend_forest(data, models[FORESTS[0], 2], extended_settings)
    with pytest.raises(ValueError, match="cannot be extended"):
        trees.extend_forest(data, saved["forest"], replace(extended_settings, trees=1))


def test_oob_predictions_use_only_trees_that_did_not_sample_the_game(data, models):
    forest = models[FORESTS[0], None]
    oob_df = trees.predict_out_of_bag(data.mirrored(), forest, [1, 3]).selectExpr(
        "*", f"{draws.GAME_HASH} AS game"
    )
    oob_df = oob_df.toPandas()
    assert len(oob_df) == 2 * data.row_count()
    for num_trees, group in oob_df.groupby("trees"):
        values = group[list(PREDICTOR_NAMES)].to_numpy(float).T.copy()
        oob_mask = np.array(
            [
                draws.bootstrap_counts(group["game"].to_numpy(), tree_index) == 0
                for tree_index in range(num_trees)
            ]
        )
        tree_predictions = np.ma.array(
            [
                nodes.predict(tree, values, "threshold")
                for tree in forest.trees[:num_trees]
            ],
            mask=~oob_mask,
        )
        assert group["unseen_trees"].tolist() == oob_mask.sum(axis=0).tolist()
        assert group["p"].to_numpy() == pytest.approx(
            tree_predictions.mean(axis=0).filled(np.nan), nan_ok=True
        )


def test_bootstrap_samples_are_poisson_and_independent():
    first, second = (
        draws.bootstrap_counts(np.arange(200_000), tree_index) for tree_index in (0, 1)
    )
    assert [first.mean(), first.var(), (first == 0).mean()] == pytest.approx(
        [1, 1, 1 / math.e], abs=0.01
    )
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.01


def test_handles_single_game_and_empty_training_split(games):
    data = TrainingData.prepare(games.limit(1), folds=True, predictors=PREDICTOR_NAMES)
    assert (
        trees.fold_losses(data, [ForestSettings(), BoostedSettings()])
        == [{0: pytest.approx(math.log(2))}] * 2
    )
    for model in trees.fit_together(
        data, [(ForestSettings(), None), (BoostedSettings(), None)]
    ):
        assert model.chances(np.ones((len(PREDICTOR_NAMES), 1))) == [0.5] and not any(
            model.importances().values()
        )


@pytest.mark.parametrize(
    "changes",
    [{"max_leaves": 1}, {"row_share": 0}, {"learning_rate": 0}, {"max_depth": 0}],
)
def test_rejects_invalid_settings(changes):
    with pytest.raises(ValueError):
        BoostedSettings(**changes)
