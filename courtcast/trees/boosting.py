"""Second-order gradient boosting for log loss, with leaf-wise (best-first) tree growth.

A node's weight is its hessian, the sum of p(1 - p) over its rows; its residual (negative gradient) is the sum of
result minus p. The split that most increases the sum of residual**2 / hessian is applied next. The best leaf is
known only after all leaves have been evaluated, so each pass evaluates every candidate leaf, and a tree takes
roughly one pass per level.
"""

import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa

from courtcast.packed import pack
from courtcast.session import broadcast_by_value
from courtcast.sources.scratch import pin
from courtcast.trees import draws, levels, nodes
from courtcast.trees.bins import BINS, BinnedRows, Block, iter_blocks
from courtcast.trees.nodes import Tree

# Margins (log odds) are checkpointed after this many trees, which limits how many trees a pass must re-evaluate.
SETTLE_ROUNDS = 8
# On small datasets, scheduling overhead dominates fits that may need more passes than this.
MANY_PASSES = 64


@dataclass(frozen=True)
class BoostedSettings:
    """Boosting hyperparameters. Each tree samples a `row_share` of the games and a `column_share` of the predictors.

    A tree has at most `max_leaves` leaves, each with at least `min_leaf_rows` rows and a hessian sum of at least
    `min_leaf_weight`. A `max_depth` of None means unlimited depth.
    """

    rounds: int = 25
    max_depth: int | None = 2
    min_leaf_rows: int = 28
    row_share: float = 1.0
    column_share: float = 0.5
    learning_rate: float = 0.25
    max_leaves: int = 12
    min_leaf_weight: float = 1.5

    def __post_init__(self):
        shares_valid = 0 < self.row_share <= 1 and 0 < self.column_share <= 1
        if (
            not shares_valid
            or self.learning_rate <= 0
            or min(self.rounds, self.depth_limit, self.min_leaf_rows) < 1
        ):
            raise ValueError(
                f"need shares up to 1, two leaves, and a positive rate, depth and counts: {self}"
            )

    @property
    def size(self) -> int:
        """The number of trees."""
        return self.rounds

    @property
    def depth_limit(self) -> int:
        """The maximum depth allowed by both `max_depth` and `max_leaves`."""
        return min(
            self.max_leaves - 1, math.inf if self.max_depth is None else self.max_depth
        )

    def columns(self, predictors: int) -> int:
        """Return the number of predictors sampled per tree, given the total number of `predictors`."""
        return max(1, round(self.column_share * predictors))

    def kin(self, predictors: int) -> tuple:
        """Return a grouping key. Settings with equal keys can share one training run."""
        limits = {
            "max_depth": self.depth_limit,
            "max_leaves": min(self.max_leaves, 2**self.depth_limit),
        }
        return *astuple(
            replace(self, rounds=1, column_share=1, **limits)
        ), self.columns(predictors)

    def covering(self, other: "BoostedSettings") -> "BoostedSettings":
        """Return settings for the shortest run covering both `self` and `other`, which must share a `kin` key."""
        return replace(self, rounds=max(self.rounds, other.rounds))

    def read_off(self, covering_trees: Sequence[Tree]) -> list[Tree]:
        """Extract the trees for these settings from a run trained with `covering` settings."""
        return list(covering_trees[: self.rounds])

    def offered(self, tree_index: int, predictors: int) -> np.ndarray:
        """Return the sorted indices of the predictors sampled for the tree at zero-based `tree_index`."""
        root_path = np.zeros(1, np.uint64)
        return np.sort(
            draws.sample_predictors(
                tree_index, root_path, predictors, self.columns(predictors)
            )[0]
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 1 / (1 + np.exp(-np.maximum(margins, -700)))


def boost(
    rows: BinnedRows, fit_specs: Sequence[tuple[BoostedSettings, int | None]]
) -> list[list[Tree]]:
    """Train one ensemble per (settings, held-out fold) pair. All fits share their passes over the data."""
    if rows.fits_a_task and any(
        settings.rounds * settings.depth_limit > MANY_PASSES
        for settings, _ in fit_specs
    ):
        rows = rows.gathered
    runs = [
        _Run(settings, held_out, index // rows.lanes, rows.count, len(rows.thresholds))
        for index, (settings, held_out) in enumerate(fit_specs)
    ]
    ensembles = (
        _boost_in_lanes(rows, runs)
        if rows.partitions == 1
        else _boost_in_passes(rows, runs)
    )
    return [
        [nodes.with_thresholds(tree, rows.thresholds) for tree in trees]
        for trees in ensembles
    ]


def _boost_in_passes(rows: BinnedRows, runs: Sequence["_Run"]) -> list[list[Tree]]:
    ensembles = [[] for _ in runs]
    while levels.grow_level(rows, runs):
        if any(run.cells and len(run.recent) >= SETTLE_ROUNDS for run in runs):
            rows = _with_margins(rows, runs)
            for trees, run in zip(ensembles, runs):
                trees += run.hand_over()
    return [trees + run.hand_over() for trees, run in zip(ensembles, runs)]


def _with_margins(rows: BinnedRows, runs: Sequence["_Run"]) -> BinnedRows:
    """Checkpoint each row's log odds from all finished trees, for every run assigned to its lane."""
    broadcast_runs = broadcast_by_value(rows.table.sparkSession, runs)
    lanes = rows.lanes
    schema = rows.table.drop("margins").schema

    def add_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in iter_blocks(batches):
            block = Block.of(record)
            margins = np.stack(
                [
                    run.margins(block)
                    for run in broadcast_runs.value[block.lane :: lanes]
                ]
            )
            yield record.select(schema.names).append_column("margins", pack(margins))

    active_df = rows.table.filter(f"lane < {len(runs)}")
    return replace(
        rows,
        table=pin(
            active_df.mapInArrow(
                add_margins, f"{schema.toNullable().toDDL()}, margins binary"
            )
        ),
    )


def _boost_in_lanes(rows: BinnedRows, runs: Sequence["_Run"]) -> list[list[Tree]]:
    """Train each run within one task, since a single-partition lane needs no cross-task histogram aggregation.

    This avoids hundreds of shuffles on a long run and produces identical trees.
    """
    broadcast_runs = broadcast_by_value(rows.table.sparkSession, runs)
    lanes = rows.lanes

    def fit_lane(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (blocks := list(map(Block.of, iter_blocks(batches)))):
            return
        for index, template in list(enumerate(broadcast_runs.value))[
            blocks[0].lane :: lanes
        ]:
            run, trees = template.restarted(), []
            for block in blocks:
                block.margins = None
            while run.cells:
                run.grow_tree(blocks)
                for block in blocks:
                    block.margins = run.margins(block)[None]
                trees += run.hand_over()
            yield pa.record_batch({"run": [index], "trees": [pickle.dumps(trees)]})

    pickled = dict(
        rows.table.filter(f"lane < {len(runs)}")
        .mapInArrow(fit_lane, "run bigint, trees binary")
        .collect()
    )
    return [pickle.loads(pickled[index]) for index in range(len(runs))]


class _Run:
    """A `levels.Grower` for one boosting run. Its histograms hold row counts, hessian sums and residual sums.

    `recent` holds the finished trees not yet included in each block's `margins[slot]`.
    """

    def __init__(
        self,
        settings: BoostedSettings,
        held_out: int | None,
        slot: int,
        row_count: int,
        predictors: int,
    ):
        self.slot, self.recent = slot, []
        self._settings = settings
        self._held_out = held_out
        self._row_count = row_count
        self._predictors = predictors
        self._plant(0)

    @property
    def cells(self) -> int:
        return (
            3 * len(self._summed) * len(self._offered) * BINS
            if self._number < self._settings.rounds
            else 0
        )

    def restarted(self) -> "_Run":
        """Return an untrained copy of this run, for blocks that store only this run's margins."""
        return _Run(
            self._settings, self._held_out, 0, self._row_count, self._predictors
        )

    def hand_over(self) -> list[Tree]:
        trees, self.recent = self.recent, []
        return trees

    def margins(self, block: Block, rows: np.ndarray | None = None) -> np.ndarray:
        """Return the log odds for a block, optionally limited to `rows`. They stay 0 for a fully held-out block."""
        log_odds = (
            np.zeros(len(block.games))
            if block.margins is None
            else block.margins[self.slot]
        )
        log_odds = log_odds.copy() if rows is None else log_odds.take(rows)
        for tree in self.recent if self._learns_from(block) else ():
            leaves = nodes.route(tree, block.bins, "bin")
            log_odds += tree["value"].take(
                leaves if rows is None else leaves.take(rows)
            )
        return log_odds

    def grow_tree(self, blocks: Sequence[Block]) -> None:
        """Finish the current tree locally, reusing one sample for every level. `blocks` must contain all rows."""
        sampled_rows = [
            (block, np.flatnonzero(self._is_drawn(block)))
            for block in blocks
            if self._learns_from(block)
        ]
        samples = [
            (block, rows, self._terms(block, rows)) for block, rows in sampled_rows
        ]
        tree_index = self._number
        while self._number == tree_index:
            self.accept(
                self.choose(
                    self.completed(sum(self._sum_sample(*sample) for sample in samples))
                )
            )

    def histograms(self, block: Block) -> np.ndarray:
        if not self._learns_from(block):
            return np.zeros((3, len(self._summed), len(self._offered), BINS))
        slots = self._slots(block)
        rows = np.flatnonzero(self._is_drawn(block) & (slots >= 0))
        return self._sum(block, rows, slots.take(rows), self._terms(block, rows))

    def completed(self, histograms: np.ndarray) -> np.ndarray:
        """Fill in each larger child by histogram subtraction (parent minus sibling), which is safe as sums are exact."""
        self._sums |= dict(zip(self._summed.tolist(), histograms.swapaxes(0, 1)))
        for larger, (parent, smaller) in self._derived.items():
            self._sums[larger] = self._sums[parent] - self._sums[smaller]
        return np.stack([self._sums[node] for node in self._open.tolist()], axis=1)

    def choose(self, histograms: np.ndarray) -> np.ndarray:
        return levels.best_splits(
            histograms, self._offers(self._open), self._gain_of, self._statistics_of
        )

    def accept(self, splits: np.ndarray) -> None:
        tree = self._explored = nodes.with_splits(self._explored, self._open, splits)
        is_terminal = (tree["depth"] >= self._settings.depth_limit) | (
            tree["rows"] < 2 * self._settings.min_leaf_rows
        )
        tree["gain"][is_terminal] = 0
        node_order, unevaluated = _best_first_order(tree, self._settings.max_leaves)
        if len(unevaluated):
            self._open_up(unevaluated)
        else:
            self.recent.append(nodes.subtree(tree, node_order))
            self._plant(self._number + 1)

    def _learns_from(self, block: Block) -> bool:
        return block.held_folds != {self._held_out}

    def _is_drawn(self, block: Block) -> np.ndarray:
        """Return a boolean mask of the rows in the current tree's training sample."""
        is_sampled = block.outside(self._held_out)
        if self._settings.row_share < 1:
            is_sampled &= draws.in_sample(
                block.games, self._number, self._settings.row_share
            )
        return is_sampled

    def _terms(self, block: Block, rows: np.ndarray) -> np.ndarray:
        """Return a (2, n) array of hessians and residuals for `rows`, which must be in ascending order."""
        use_all_rows = len(rows) == len(block.games)
        probs = sigmoid(self.margins(block, None if use_all_rows else rows))
        derivatives = np.empty((2, len(rows)))
        np.multiply(probs, 1 - probs, out=derivatives[0])
        np.subtract(
            block.results if use_all_rows else block.results.take(rows),
            probs,
            out=derivatives[1],
        )
        # Quantize to the finest resolution at which any sum over the rows is exact in double precision.
        scale = 2.0 ** (52 - self._row_count.bit_length())
        derivatives *= scale
        np.rint(derivatives, out=derivatives)
        derivatives *= 1 / scale
        return derivatives

    def _slots(self, block: Block) -> np.ndarray:
        """Map each row to its leaf's index among the leaves being aggregated, or -1 for any other leaf."""
        if len(self._explored) == 1:
            return np.zeros(len(block.games), np.int64)
        slot_by_node = np.full(len(self._explored), -1)
        slot_by_node[self._summed] = np.arange(len(self._summed))
        return slot_by_node.take(nodes.route(self._explored, block.bins, "bin"))

    def _sum_sample(
        self, block: Block, rows: np.ndarray, derivatives: np.ndarray
    ) -> np.ndarray:
        slots = self._slots(block).take(rows)
        if len(active := np.flatnonzero(slots >= 0)) < len(rows):
            rows = rows.take(active)
            slots = slots.take(active)
            derivatives = derivatives.take(active, axis=1)
        return self._sum(block, rows, slots, derivatives)

    def _sum(
        self, block: Block, rows: np.ndarray, slots: np.ndarray, derivatives: np.ndarray
    ) -> np.ndarray:
        return levels.sum_histograms(
            block.bins,
            BINS,
            rows,
            slots,
            self._offers(self._summed),
            (None, *derivatives),
        )

    def _plant(self, tree_index: int) -> None:
        self._number, self._offered = tree_index, self._settings.offered(
            tree_index, self._predictors
        )
        self._explored, self._sums = nodes.init_tree(), {}
        self._open_up(np.zeros(1, np.int64))

    def _open_up(self, leaves: np.ndarray) -> None:
        """Queue `leaves` for evaluation. If a parent's histogram is cached, only its smaller child is aggregated."""
        tree, to_aggregate, self._derived = self._explored, set(), {}
        for leaf in set(leaves.tolist()) - self._sums.keys():
            if (parent := int(tree["parent"][leaf])) in self._sums:
                left = int(tree["left"][parent])
                smaller, larger = sorted((left, left + 1), key=tree["rows"].__getitem__)
                self._derived[larger] = parent, smaller
                to_aggregate.add(smaller)
            else:
                to_aggregate.add(leaf)
        self._open, self._summed = leaves, (
            np.array(sorted(to_aggregate)) if to_aggregate else leaves[:1]
        )

    def _offers(self, leaves: np.ndarray) -> np.ndarray:
        return self._offered[None].repeat(len(leaves), axis=0)

    def _gain_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rows, hessian = np.minimum(left[:2], right[:2])
        is_valid = (
            (rows >= self._settings.min_leaf_rows)
            & (hessian >= self._settings.min_leaf_weight)
            & (hessian > 0)
        )
        (left_hessian, left_residual), (right_hessian, right_residual) = (
            left[1:],
            right[1:],
        )
        contrast = left_residual * right_hessian - right_residual * left_hessian
        denominator = left_hessian * right_hessian * (left_hessian + right_hessian)
        return np.divide(
            contrast * contrast,
            denominator,
            out=np.zeros_like(denominator),
            where=is_valid,
        )

    def _statistics_of(self, sums: np.ndarray) -> list[np.ndarray]:
        rows, hessian, residual = sums
        newton_step = np.divide(
            residual, hessian, out=np.zeros_like(residual), where=hessian > 0
        )
        return [rows, hessian, self._settings.learning_rate * newton_step]


def _best_first_order(tree: Tree, max_leaves: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes in best-first growth order, and the unevaluated leaves that could change that result."""
    gains = tree["gain"].tolist()
    left_children = tree["left"].tolist()
    node_order, leaves, unevaluated = [0], [0], set()
    while len(leaves) < max_leaves:
        unevaluated.update(leaf for leaf in leaves if math.isnan(gains[leaf]))
        best_leaf = max(
            (leaf for leaf in leaves if gains[leaf] > 0),
            key=gains.__getitem__,
            default=None,
        )
        if best_leaf is None:
            break
        children = [left_children[best_leaf], left_children[best_leaf] + 1]
        leaves.remove(best_leaf)
        leaves += children
        node_order += children
    return np.array(node_order), np.array(sorted(unevaluated), np.int64)
