"""Check that cross-validation fits share histograms without changing the resulting trees. The data is synthetic."""

import numpy as np
import pyarrow as pa

from courtcast.trees import bins, boosting, forest, levels, nodes
from courtcast.trees.bins import Block

GAME_COUNT = 30_000


def mixed_block() -> Block:
    rng = np.random.default_rng(3)
    feature_bins = rng.integers(0, 255, (4, GAME_COUNT), np.uint8)
    labels = np.uint8(
        rng.random(GAME_COUNT) < 0.5 * (feature_bins[0] > 99) + feature_bins[1] / 600
    )
    return Block(
        0,
        np.arange(GAME_COUNT),
        np.int8(np.arange(GAME_COUNT) % 5),
        labels,
        feature_bins,
        None,
    )


def fold_blocks() -> list[Block]:
    packed = {
        name: bins.pack(getattr(mixed_block(), name))
        for name in ("games", "folds", "results", "bins")
    }
    return list(
        map(
            Block.of,
            bins._split_by_fold(3000, [pa.record_batch(packed | {"lane": [0]})]),
        )
    )


def grow(growers: list, blocks: list[Block]) -> list:
    while active_growers := [grower for grower in growers if grower.cells]:
        block_histograms = [
            [grower.histograms(block) for grower in active_growers] for block in blocks
        ]
        for grower, grower_histograms in zip(active_growers, zip(*block_histograms)):
            grower.accept(levels._choose_splits(grower, sum(grower_histograms)))
    return growers


def test_shared_node_histograms_are_computed_once_across_fits(monkeypatch):
    block = mixed_block()
    weighted_call_flags = []
    bincount = np.bincount
    block.folds[:] = 0
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args: weighted_call_flags.append(len(args) > 1) or bincount(*args),
    )
    for held_out_fold in (None, *range(5)):
        forest._ForestTreeGrower(
            forest.ForestSettings(), held_out_fold, 0, 4
        ).histograms(block)
    assert sum(weighted_call_flags) == 4


def test_forests_are_identical_with_and_without_shared_histograms(monkeypatch):
    def fit_trees(blocks: list[Block]) -> list[dict]:
        settings = forest.ForestSettings(max_depth=4, max_features=3)
        growers = [
            forest._ForestTreeGrower(settings, fold, tree_index, 4)
            for tree_index in range(2)
            for fold in (None, *range(5))
        ]
        return [nodes.as_lists(grower.tree) for grower in grow(growers, blocks)]

    monkeypatch.setattr(forest, "_ROWS_PER_NODE", GAME_COUNT + 1)
    expected = fit_trees([mixed_block()])
    monkeypatch.setattr(forest, "_ROWS_PER_NODE", 1)
    assert fit_trees(fold_blocks()) == fit_trees([mixed_block()]) == expected


def test_boosting_with_histogram_subtraction_on_fold_blocks_matches_full_histograms():
    settings = boosting.BoostedSettings(rounds=3, max_depth=None, row_share=0.8)
    block = mixed_block()
    baseline_run, subtraction_run = (
        boosting._Run(settings, 2, 0, GAME_COUNT, 4) for _ in range(2)
    )
    while baseline_run.cells:
        baseline_run.accept(baseline_run.choose(baseline_run.histograms(block)))
    grow([subtraction_run], fold_blocks())
    assert list(map(nodes.as_lists, subtraction_run.recent)) == list(
        map(nodes.as_lists, baseline_run.recent)
    )
