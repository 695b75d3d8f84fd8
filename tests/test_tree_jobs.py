"""Test the jobs that list, extend and size the tree models, using their default settings."""

import math

import pytest

from courtcast import cli
from courtcast.models.registry import find_latest_version, load_models, load_settings
from courtcast.plans import workflows
from courtcast.schemas import GAME_KEY
from tests import brute_force


@pytest.fixture(scope="module")
def rows(sample_dir):
    return brute_force.training_rows(sample_dir)


def test_node_statistics_match_training_rows(spark, sample_dir, rows):
    nodes_df = (
        workflows.leafwise_boosting(spark, sample_dir)
        .toPandas()
        .sort_values(["tree", "node"])
    )
    node_counts = nodes_df.groupby(["fit", "tree"]).size()
    assert node_counts.groupby("fit").agg(["size", "max"]).T.to_dict("list") == {
        "deep": [25, 23],
        "reference": [25, 7],
    }
    for fit, min_weight in (("reference", 1.5), ("deep", 5)):
        odds = rows["result"] * 0.0 + 1
        for _, tree in nodes_df[nodes_df["fit"] == fit].groupby("tree"):
            probabilities, node_masks, tree = (
                odds / (1 + odds),
                [odds > 0],
                list(tree.itertuples()),
            )
            for node in tree[1:]:
                parent = tree[int(node.parent)]
                assert (
                    parent.predictor in parent.offered.split(",")
                    and parent.offered.count(",") == 5
                )
                node_masks.append(
                    node_masks[parent.node]
                    & ((rows[parent.predictor] <= parent.threshold) == node.node % 2)
                )
            for node, node_mask in zip(tree, node_masks):
                weight = (probabilities * (1 - probabilities))[node_mask].sum()
                assert (
                    node.train_rows == node_mask.sum() >= 28
                    and pytest.approx(node.weight) == weight >= min_weight
                )
                if node.node not in {other.parent for other in tree}:
                    assert node.value == pytest.approx(
                        0.25
                        * (rows["result"] - probabilities)[node_mask].sum()
                        / weight
                    )
                    odds[node_mask] *= math.exp(node.value)


def test_doubled_forest_is_evaluated_out_of_bag(spark, sample_dir, rows):
    oob_df = (
        workflows.extend_forest(spark, sample_dir)
        .toPandas()
        .set_index([*GAME_KEY, "result"])
    )
    logistic_loss = sum(brute_force.fold_losses(rows)) / 5
    oob_by_size = dict(list(oob_df.groupby("trees")))
    for num_trees, group in oob_by_size.items():
        scored_df = group.dropna().reset_index()
        assert (
            len(group) == len(rows)
            and 0.34 <= group["unseen_trees"].mean() / num_trees <= 0.40
        )
        assert brute_force.log_loss(
            scored_df["p"], scored_df["result"]
        ) == pytest.approx(logistic_loss, abs=0.04)
        assert (group.groupby(GAME_KEY)["unseen_trees"].nunique() == 1).all()
    prediction_sums = {
        num_trees: group["p"].fillna(0) * group["unseen_trees"]
        for num_trees, group in oob_by_size.items()
    }
    added_oob_trees = oob_by_size[52]["unseen_trees"] - oob_by_size[26]["unseen_trees"]
    assert (
        added_oob_trees.between(0, 26).all()
        and (prediction_sums[52] - prediction_sums[26])
        .between(-1e-9, added_oob_trees + 1e-9)
        .all()
    )


def test_cli_saves_model_versions_usable_for_scoring(spark, odd_dir, tmp_path, capsys):
    models_dir = str(tmp_path)
    overrides = '{"boosted": {"rounds": 3, "max_depth": null, "max_leaves": 3}, "forest": {"trees": 2}}'
    cli.main(["boost", odd_dir, models_dir, "--settings", overrides])
    cli.main(["extend-forest", odd_dir, models_dir, "--trees", "5"])
    assert "log_loss" in capsys.readouterr().out
    cli.main(["curves", odd_dir, "--trees", "3", "--tuned", models_dir])
    assert "boosted" in capsys.readouterr().out
    version = find_latest_version(spark, models_dir)
    saved = load_models(spark, version).ensemble
    settings = load_settings(spark, version)
    assert (
        len(saved.forest.trees),
        settings.forest.trees,
        settings.boosted.max_depth,
    ) == (5, 5, None)
    assert [len(tree) for tree in saved.boosted.trees] == [5] * 3
    assert sorted(
        row.trees for row in spark.read.parquet(f"{version}/left_out_losses").collect()
    ) == [2, 5]
