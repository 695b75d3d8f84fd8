"""Exact Shapley values for a tree's predictions, without enumerating predictor subsets.

When a predictor is treated as unknown, a row follows both branches of its splits, weighted by the fraction of
training rows in each. A leaf's weight is therefore a product with one factor per predictor on its path: that cover
fraction if the predictor is unknown, and otherwise 1 or 0 depending on whether the row satisfies its splits. A
predictor's Shapley value is its marginal contribution to the product when every other predictor is known with
probability t, averaged over t from 0 to 1 (Owen, 1972). That contribution is a polynomial in t, which Gauss-Legendre
quadrature integrates exactly from a few points.
"""

from collections.abc import Iterator

import numpy as np

from courtcast.trees import nodes
from courtcast.trees.nodes import Tree

# Maps each predictor on a path to the fraction of training rows its splits retain and a mask of rows satisfying them.
_Path = dict[int, tuple[float, np.ndarray]]


def expected_value(tree: Tree) -> float:
    """Return the prediction when no predictor is known: the mean leaf value, weighted by training row count."""
    leaves = tree[~nodes.is_split(tree)]
    return float(
        np.average(leaves["value"], weights=leaves["rows"] if len(leaves) > 1 else None)
    )


def shapley_values(tree: Tree, columns: np.ndarray) -> np.ndarray:
    """Return Shapley values shaped like `columns`. Each sample's values sum to its prediction minus `expected_value`."""
    values = np.zeros(columns.shape)
    if len(tree) == 1:
        return values
    points, weights = np.polynomial.legendre.leggauss(
        (min(int(tree["depth"].max()), len(columns)) + 1) // 2
    )
    probabilities = (points[:, None, None] + 1) / 2
    weights = weights[:, None, None] / 2
    for leaf, path in _iter_leaf_paths(tree, columns):
        cover_fractions, masks = map(np.array, zip(*path.values()))
        deltas = masks - cover_fractions[:, None]
        factors = cover_fractions[:, None] + probabilities * deltas
        leave_one_out_products = factors.prod(axis=1, keepdims=True) / factors
        values[list(path)] += (
            tree["value"][leaf]
            * deltas
            * (weights * leave_one_out_products).sum(axis=0)
        )
    return values


def _iter_leaf_paths(tree: Tree, columns: np.ndarray) -> Iterator[tuple[int, _Path]]:
    """Yield each leaf with its path. Traversal is depth-first, so only one pending path per level is in memory."""
    stack = [(0, {})]
    while stack:
        node, path = stack.pop()
        left, predictor, threshold, num_rows = tree[
            ["left", "predictor", "threshold", "rows"]
        ][node].tolist()
        if left == node:
            yield node, path
            continue
        cover_fraction, mask = path.get(predictor, (1.0, True))
        goes_right = columns[predictor] > threshold
        for child, branch_mask in ((left, ~goes_right), (left + 1, goes_right)):
            stack.append(
                (
                    child,
                    path
                    | {
                        predictor: (
                            cover_fraction * tree["rows"][child] / num_rows,
                            mask & branch_mask,
                        )
                    },
                )
            )
