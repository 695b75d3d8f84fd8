"""Deterministic random forests: each tree depends only on the games, the settings and its index.

A tree's bootstrap sample is seeded by the game hash and the tree index, and a node's candidate predictors by its
path. A forest can therefore be extended later, and a smaller or shallower one can be extracted from a larger one.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np

from courtcast.functions.probability import DEFAULT_PROBABILITY
from courtcast.trees import draws, levels, nodes
from courtcast.trees.bins import BINS, BinnedRows, Block
from courtcast.trees.nodes import Tree

# A forest averages many trees, so it evaluates only every fifth threshold.
_COARSE_BIN_FACTOR = 5
_COARSE_BINS = BINS // _COARSE_BIN_FACTOR
# With at least this many block rows per open node, it is faster to build histograms one node at a time.
_ROWS_PER_NODE = 800

# The splits from the root to a node, each as (predictor, bin, whether the path takes the right branch).
DecisionPath = tuple[tuple[int, int, bool], ...]


def _entropy(rows: np.ndarray, wins: np.ndarray) -> np.ndarray:
    total_term, win_term, loss_term = (
        count * np.log(np.maximum(count, 1)) for count in (rows, wins, rows - wins)
    )
    return total_term - win_term - loss_term


def _gini(rows: np.ndarray, wins: np.ndarray) -> np.ndarray:
    return 2 * wins * (rows - wins) / np.maximum(rows, 1)


# Impurity function for each criterion, weighted by the node's row count.
_IMPURITIES = {"entropy": _entropy, "gini": _gini}


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. A split considers `max_features` predictors and needs at least `min_split_rows` rows."""

    trees: int = 26
    max_depth: int = 5
    criterion: str = "entropy"
    max_features: int = 8
    min_split_rows: int = 12

    def __post_init__(self):
        if (
            self.criterion not in _IMPURITIES
            or min(self.trees, self.max_depth, self.max_features) < 1
        ):
            raise ValueError(
                f"need criterion 'entropy' or 'gini', and a tree, a level and a predictor: {self}"
            )

    @property
    def size(self) -> int:
        """The number of trees."""
        return self.trees

    def kin(self, predictors: int) -> tuple:
        """Return a grouping key. Settings with equal keys can share one trained forest."""
        return self.criterion, min(self.max_features, predictors)

    def covering(self, other: "ForestSettings") -> "ForestSettings":
        """Return settings for the smallest forest covering both `self` and `other`, which must share a `kin` key."""
        return replace(
            self,
            trees=max(self.trees, other.trees),
            max_depth=max(self.max_depth, other.max_depth),
            min_split_rows=min(self.min_split_rows, other.min_split_rows),
        )

    def read_off(self, covering_trees: Sequence[Tree]) -> list[Tree]:
        """Extract the trees for these settings by pruning a forest trained with `covering` settings."""
        pruned = []
        for tree in covering_trees[: self.trees]:
            has_parent_split = self.may_split(tree)[tree["parent"]]
            has_parent_split[0] = True
            pruned.append(nodes.subtree(tree, np.flatnonzero(has_parent_split)))
        return pruned

    def may_split(self, tree: Tree) -> np.ndarray:
        """Return a boolean mask of the nodes whose depth and row count allow a split."""
        return (tree["depth"] < self.max_depth) & (tree["rows"] >= self.min_split_rows)


def grow_forests(
    rows: BinnedRows,
    fit_specs: Sequence[tuple[ForestSettings, int | None, Iterable[int]]],
) -> list[list[Tree]]:
    """Train the trees for each (settings, held-out fold, tree indices) tuple. All trees share one pass per level."""
    forests = [
        [
            _ForestTreeGrower(settings, held_out, tree_index, len(rows.thresholds))
            for tree_index in tree_indices
        ]
        for settings, held_out, tree_indices in fit_specs
    ]
    # Sort by tree index so that a task needs to cache only one `_Sample` at a time.
    growers = sorted(
        (grower for forest in forests for grower in forest),
        key=lambda grower: grower.number,
    )
    while levels.grow_level(rows, growers):
        growers = [grower for grower in growers if grower.cells]
    return [
        [nodes.with_thresholds(grower.tree, rows.thresholds) for grower in forest]
        for forest in forests
    ]


class _Sample:
    """A block's bootstrap sample for one tree index, with cached node histograms.

    Trees with the same index differ only in their settings or held-out fold and usually start with the same splits,
    so histograms are keyed by `DecisionPath` and computed once for all of them.
    """

    def __init__(self, block: Block, tree_index: int, held_out: int | None):
        counts = draws.bootstrap_counts(block.games, tree_index)
        rows = np.flatnonzero((counts > 0) & block.outside(held_out))
        self._key = tree_index, held_out
        self._outcomes = _outcomes(block).take(rows, axis=1)
        self._counts = counts.take(rows).astype(np.float64)
        self._members = {(): np.ones(len(rows), bool)}
        self._sums = {}

    @classmethod
    def of(cls, block: Block, tree_index: int, held_out: int | None) -> "_Sample":
        cache_key = tree_index, held_out if held_out in block.held_folds else None
        if "sample" not in block.shared or block.shared["sample"]._key != cache_key:
            block.shared["sample"] = cls(block, *cache_key)
        return block.shared["sample"]

    def sums(
        self, path: DecisionPath, candidate_predictors: Sequence[int]
    ) -> list[np.ndarray]:
        """Return the node's histogram for each candidate predictor, with loss and win counts interleaved by bin."""
        cached = self._sums.setdefault(path, {})
        if missing := [
            predictor for predictor in candidate_predictors if predictor not in cached
        ]:
            rows = self._is_member(path).nonzero()[0]
            counts = self._counts.take(rows)
            for predictor in missing:
                cached[predictor] = np.bincount(
                    self._outcomes[predictor].take(rows), counts, 2 * _COARSE_BINS
                )
        return [cached[predictor] for predictor in candidate_predictors]

    def _is_member(self, path: DecisionPath) -> np.ndarray:
        if path not in self._members:
            predictor, split_bin, goes_right = path[-1]
            values = self._outcomes[predictor]
            cutoff = split_bin // _COARSE_BIN_FACTOR * 2 + 1
            self._members[path] = self._is_member(path[:-1]) & (
                values > cutoff if goes_right else values <= cutoff
            )
        return self._members[path]


class _ForestTreeGrower:
    """A `levels.Grower` for one tree of a forest. Its histograms hold sampled row counts and win counts."""

    def __init__(
        self,
        settings: ForestSettings,
        held_out: int | None,
        tree_index: int,
        predictors: int,
    ):
        self.tree = nodes.init_tree()
        self.number = tree_index
        self._settings = settings
        self._held_out = held_out
        self._predictors = predictors
        self._node_cells = 2 * min(settings.max_features, predictors) * _COARSE_BINS
        self._open_up(np.zeros(1, np.int64))

    @property
    def cells(self) -> int:
        return len(self._open) * self._node_cells

    def histograms(self, block: Block) -> np.ndarray:
        if block.held_folds == {self._held_out}:
            return np.zeros((2, *self._offered.shape, _COARSE_BINS))
        if len(block.games) >= _ROWS_PER_NODE * len(self._open):
            sample = _Sample.of(block, self.number, self._held_out)
            self._ways = self._ways or list(map(self._way_to, self._open.tolist()))
            sums = np.array(list(map(sample.sums, self._ways, self._offered.tolist())))
        else:
            sums = self._sum_at_once(block)
        return np.stack([sums[..., ::2] + sums[..., 1::2], sums[..., 1::2]])

    def completed(self, histograms: np.ndarray) -> np.ndarray:
        return histograms

    def choose(self, histograms: np.ndarray) -> np.ndarray:
        impurity = _IMPURITIES[self._settings.criterion]
        min_split_rows = self._settings.min_split_rows

        def compute_gain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            parent = left[:, :, :1, -1:]
            return (impurity(*parent) - impurity(*left) - impurity(*right)) * (
                parent[0] >= min_split_rows
            )

        def compute_node_stats(sums: np.ndarray) -> list[np.ndarray]:
            rows, wins = sums
            return [
                rows,
                rows,
                np.divide(
                    wins,
                    rows,
                    out=np.full_like(rows, DEFAULT_PROBABILITY),
                    where=rows > 0,
                ),
            ]

        splits = levels.best_splits(
            histograms, self._offered, compute_gain, compute_node_stats
        )
        splits["bin"] = (splits["bin"] + 1) * _COARSE_BIN_FACTOR - 1
        return splits

    def accept(self, splits: np.ndarray) -> None:
        self.tree = nodes.with_splits(self.tree, self._open, splits)
        self.tree["gain"][~self._settings.may_split(self.tree)] = 0
        self._open_up(
            np.flatnonzero(np.isnan(self.tree["gain"]))[
                : 1 + levels.TASK_CELLS // self._node_cells
            ]
        )

    def _open_up(self, leaves: np.ndarray) -> None:
        self._open, self._ways, paths = leaves, None, self.tree["path"][leaves]
        self._offered = draws.sample_predictors(
            self.number, paths, self._predictors, self._settings.max_features
        )

    def _way_to(self, node: int) -> DecisionPath:
        if node == 0:
            return ()
        parent = self.tree["parent"][node]
        predictor, split_bin, left = (
            int(self.tree[name][parent]) for name in ("predictor", "bin", "left")
        )
        return *self._way_to(parent), (predictor, split_bin, bool(node != left))

    def _sum_at_once(self, block: Block) -> np.ndarray:
        slot_by_node = np.full(len(self.tree), -1)
        slot_by_node[self._open] = np.arange(len(self._open))
        slots = slot_by_node.take(nodes.route(self.tree, block.bins, "bin"))
        counts = draws.bootstrap_counts(block.games, self.number)
        rows = np.flatnonzero(
            (slots >= 0) & (counts > 0) & block.outside(self._held_out)
        )
        weights = [counts.take(rows).astype(np.float64)]
        return levels.sum_histograms(
            _outcomes(block),
            2 * _COARSE_BINS,
            rows,
            slots.take(rows),
            self._offered,
            weights,
        )[0]


def _outcomes(block: Block) -> np.ndarray:
    """Encode each (coarse bin, result) pair as one index, so a single histogram gives both row and win counts."""
    if "outcomes" not in block.shared:
        block.shared["outcomes"] = block.bins // _COARSE_BIN_FACTOR * 2 + block.results
    return block.shared["outcomes"]
