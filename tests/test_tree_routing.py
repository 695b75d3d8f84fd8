"""Test that rows are routed to the same leaves regardless of batch size, using a synthetic tree and rows."""

import numpy as np
import pytest

from courtcast.trees import nodes


@pytest.mark.parametrize("depth", [0, 1, 6, 7])
def test_routing_is_independent_of_batch_size(depth):
    rng, tree = np.random.default_rng(depth), nodes.init_tree()
    for level in range(depth):
        splits = np.ones(2**level, nodes.SPLIT)
        splits["predictor"], splits["bin"] = rng.integers(
            0, 4, len(splits)
        ), rng.integers(0, 254, len(splits))
        tree = nodes.with_splits(tree, np.flatnonzero(tree["depth"] == level), splits)
    columns = rng.integers(
        0, 255, (4, nodes._SMALL_TREE_NODES * nodes._ROWS_PER_NODE), np.uint8
    )
    expected = np.concatenate(
        [
            nodes.route(tree, batch.copy(), "bin")
            for batch in np.array_split(columns, 300, axis=1)
        ]
    )
    assert np.array_equal(nodes.route(tree, columns, "bin"), expected)
    tree_with_thresholds = nodes.with_thresholds(
        tree, np.tile(np.arange(254.0), (4, 1))
    )
    assert np.array_equal(
        nodes.route(tree_with_thresholds, columns.astype(float), "threshold"), expected
    )
