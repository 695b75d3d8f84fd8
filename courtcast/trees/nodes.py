"""A decision tree stored as an array of nodes, with the root at index 0.

A row goes to a node's `left` child if its `predictor` is at most `threshold` (equivalently, if its bin is at most
`bin`), and otherwise to the right child at `left + 1`. A leaf's `left` points to itself, and it has no threshold.
"""

from typing import Literal

import numpy as np

# Per-node training statistics: row count, total weight and predicted value.
STATISTICS = ("rows", "weight", "value")
NODE = np.dtype(
    [
        *[(name, np.int64) for name in ("parent", "left", "depth", "predictor")],
        ("path", np.uint64),
        *[(name, np.float64) for name in ("threshold", "gain", *STATISTICS)],
        ("bin", np.uint8),
    ],
    align=True,
)
# A node's best split, with the `STATISTICS` of the node and its two children. Applied only if the gain is positive.
SPLIT = np.dtype(
    [
        ("predictor", np.int64),
        ("bin", np.int64),
        ("gain", np.float64),
        ("statistics", np.float64, (3, 3)),
    ]
)

Tree = np.ndarray
Cut = Literal["threshold", "bin"]

# For small trees with many rows per node, comparing whole columns at each split is faster than per-row traversal.
_SMALL_TREE_NODES = 127
_ROWS_PER_NODE = 200


def init_tree() -> Tree:
    """Create a tree with only a root. A node's gain is NaN until its split search has run."""
    return _make_leaves(1)


def with_splits(tree: Tree, node_ids: np.ndarray, splits: np.ndarray) -> Tree:
    """Return a copy of the tree with `splits` applied to `node_ids`. New children are appended in pairs."""
    has_gain = splits["gain"] > 0
    parents = node_ids[has_gain]
    accepted_splits = splits[has_gain]
    new_tree = _make_leaves(len(tree) + 2 * len(parents))
    new_tree[: len(tree)] = tree
    children = new_tree[len(tree) :]
    children["parent"] = parents.repeat(2)
    children["depth"] = (tree["depth"][parents] + 1).repeat(2)
    children["path"] = (2 * tree["path"][parents, None] + np.uint64([1, 2])).ravel()
    for index, name in enumerate(STATISTICS):
        new_tree[name][node_ids], children[name] = (
            splits["statistics"][:, index, 0],
            accepted_splits["statistics"][:, index, 1:].ravel(),
        )
    new_tree["gain"][node_ids] = splits["gain"]
    new_tree["left"][parents] = children["left"][::2]
    new_tree["predictor"][parents], new_tree["bin"][parents] = (
        accepted_splits["predictor"],
        accepted_splits["bin"],
    )
    return new_tree


def subtree(tree: Tree, node_ids: np.ndarray) -> Tree:
    """Extract and reindex `node_ids` in order. Siblings must be adjacent; nodes that lose their children become leaves."""
    new_ids = np.full(len(tree) + 1, -1)
    new_ids[node_ids] = np.arange(len(node_ids))
    pruned = tree[node_ids]
    pruned["parent"], pruned["left"] = (
        new_ids[pruned["parent"]],
        new_ids[pruned["left"]],
    )
    leaves = np.flatnonzero(pruned["left"] <= np.arange(len(node_ids)))
    for name, value in {
        "left": leaves,
        "predictor": 0,
        "bin": 255,
        "threshold": np.inf,
        "gain": 0,
    }.items():
        pruned[name][leaves] = value
    return pruned


def is_split(tree: Tree) -> np.ndarray:
    """Return a boolean mask of the internal (non-leaf) nodes."""
    return tree["left"] != np.arange(len(tree))


def with_thresholds(tree: Tree, thresholds: np.ndarray) -> Tree:
    """Return a copy of a tree trained on bins, with each split's threshold set to the upper edge of its bin."""
    new_tree = tree.copy()
    is_internal = is_split(tree)
    new_tree["threshold"][is_internal] = thresholds[
        tree["predictor"][is_internal], tree["bin"][is_internal]
    ]
    return new_tree


def route(tree: Tree, columns: np.ndarray, split_field: Cut) -> np.ndarray:
    """Return the leaf index for each row. `columns` holds raw values or bins, with shape (predictors, rows)."""
    left = tree["left"].copy()
    split_values = tree[split_field].copy()
    num_rows = columns.shape[1]
    if len(tree) <= min(_SMALL_TREE_NODES, num_rows // _ROWS_PER_NODE):
        node_ids = np.zeros(num_rows, np.uint8)
        for node in np.flatnonzero(is_split(tree)).tolist():
            goes_right = (columns[tree["predictor"][node]] > split_values[node]).view(
                np.uint8
            )
            node_ids += (node_ids == node).view(np.uint8) * (
                goes_right + int(left[node] - node)
            )
        return node_ids.astype(np.int64)
    values = columns.ravel()
    offsets = tree["predictor"] * num_rows
    row_indices = np.arange(num_rows)
    node_ids = left[0] + (columns[tree["predictor"][0]] > split_values[0])
    for _ in range(1, tree["depth"].max()):
        node_ids = left.take(node_ids) + (
            values.take(offsets.take(node_ids) + row_indices)
            > split_values.take(node_ids)
        )
    return node_ids


def predict(tree: Tree, columns: np.ndarray, split_field: Cut) -> np.ndarray:
    """Return the leaf value for each row."""
    return tree["value"].take(route(tree, columns, split_field))


def as_lists(tree: Tree) -> dict[str, list]:
    """Convert a trained tree to JSON-serializable lists, one per field."""
    thresholds = np.where(is_split(tree), tree["threshold"], None)
    return {name: tree[name].tolist() for name in NODE.names} | {
        "threshold": thresholds.tolist()
    }


def from_lists(fields: dict[str, list]) -> Tree:
    """Rebuild a tree from the output of `as_lists`."""
    tree = np.array(list(zip(*[fields[name] for name in NODE.names])), NODE)
    tree["threshold"][~is_split(tree)] = np.inf
    return tree


def _make_leaves(count: int) -> Tree:
    leaves = np.zeros(count, NODE)
    leaves["left"] = np.arange(count)
    leaves["parent"], leaves["bin"], leaves["threshold"], leaves["gain"] = (
        -1,
        255,
        np.inf,
        np.nan,
    )
    return leaves
