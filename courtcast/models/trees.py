"""Random forests and gradient-boosted trees, fitted on unscaled predictors in shared passes over the games."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, inline, struct

from courtcast.functions.probability import PROBABILITY_EPSILON
from courtcast.models.data import TrainingData
from courtcast.schemas import PREDICTORS
from courtcast.session import run_concurrently, broadcast_by_value
from courtcast.trees import draws, nodes, shapley
from courtcast.trees.bins import Block, iter_blocks
from courtcast.trees.boosting import BoostedSettings, boost, sigmoid
from courtcast.trees.forest import ForestSettings, grow_forests
from courtcast.trees.nodes import Cut, Tree

TreeSettings = ForestSettings | BoostedSettings
# The settings for one fit and its held-out fold, if any.
TreeFit = tuple[TreeSettings, int | None]

NODE_COLUMNS = """tree int, node int, parent int, offered string, predictor string, threshold double,
                  train_rows bigint, weight double, value double"""

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A tree ensemble that averages leaf probabilities or, if `boosted`, sums log odds. Predicts 0.5 if empty."""

    trees: Sequence[Tree]
    boosted: bool
    predictors: tuple[str, ...] = PREDICTORS

    @classmethod
    def read_off(
        cls,
        shared_trees: Sequence[Tree],
        settings: TreeSettings,
        predictors: tuple[str, ...],
    ) -> "TreeModel":
        """Derive the model for `settings` from trees grown with settings that subsume them."""
        return cls(
            settings.read_off(shared_trees),
            isinstance(settings, BoostedSettings),
            predictors,
        )

    def chances(
        self, columns: np.ndarray, split_field: Cut = "threshold"
    ) -> np.ndarray:
        """Predict the probability of result 1. `columns` holds one row of values or bins per predictor."""
        return next(self.staged_chances(columns, [len(self.trees)], split_field))

    def staged_chances(
        self, columns: np.ndarray, sizes: Iterable[int], split_field: Cut
    ) -> Iterator[np.ndarray]:
        """Yield probabilities from the first n trees for each n in ascending `sizes`, evaluating each tree once."""
        total, num_trees = np.zeros(columns.shape[1]), 0
        for size in sizes:
            for tree in self.trees[num_trees:size]:
                total = total + nodes.predict(tree, columns, split_field)
                num_trees = num_trees + 1
            yield sigmoid(total) if self.boosted or not num_trees else total / num_trees

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the first team's win probability as `output_col`. Predictors must not be null."""

        def predict_proba(values: pa.Array) -> pa.Array:
            return pa.array(self.chances(_struct_to_matrix(values)))

        return df.withColumn(
            output_col,
            arrow_udf(predict_proba, "double")(_predictor_struct(self.predictors)),
        )

    @property
    def adds_log_odds(self) -> bool:
        """Whether `expected_value` and `shapley_values` are in log odds rather than probabilities."""
        return self.boosted or not self.trees

    def expected_value(self) -> float:
        """Return the baseline prediction when no predictor is known."""
        return sum(map(shapley.expected_value, self.trees)) * self._tree_weight()

    def shapley_values(self) -> Column:
        """Return an array column of predictor contributions relative to `expected_value`. Inputs must not be null."""

        def compute_contributions(values: pa.Array) -> pa.Array:
            columns = _struct_to_matrix(values)
            total = sum(
                (shapley.shapley_values(tree, columns) for tree in self.trees),
                np.zeros(columns.shape),
            )
            offsets = np.arange(len(values) + 1) * len(columns)
            return pa.ListArray.from_arrays(
                offsets, total.T.ravel() * self._tree_weight()
            )

        return arrow_udf(compute_contributions, "array<double>")(
            _predictor_struct(self.predictors)
        )

    def importances(self) -> dict[str, float]:
        """Return each predictor's share of the total split gain on the training rows."""
        gains = np.zeros(len(self.predictors))
        for tree in self.trees:
            np.add.at(gains, tree["predictor"], tree["gain"])
        return dict(zip(self.predictors, (gains / (gains.sum() or 1)).tolist()))

    def _tree_weight(self) -> float:
        return 1.0 if self.adds_log_odds else 1 / len(self.trees)


def fit_trees(
    data: TrainingData, settings: TreeSettings, held_out: int | None = None
) -> TreeModel:
    """Fit a model on the mirrored rows of all games outside fold `held_out`."""
    return fit_together(data, [(settings, held_out)])[0]


def fit_together(data: TrainingData, fits: Sequence[TreeFit]) -> list[TreeModel]:
    """Fit one model per entry in `fits`. All forests share passes over the games, as do all boosted models."""
    trees_by_fit = _grow_shared_trees(data, fits)
    return [
        TreeModel.read_off(trees, settings, data.predictors)
        for trees, (settings, _) in zip(trees_by_fit, fits)
    ]


def fold_losses(
    data: TrainingData, candidates: Sequence[TreeSettings]
) -> list[dict[int, float]]:
    """Cross-validate each candidate and return its log loss by held-out fold."""
    losses = _held_out_losses(
        data, {settings: [settings.size] for settings in candidates}
    )
    return [
        {fold: losses[settings, fold, settings.size] for fold in data.fold_games}
        for settings in candidates
    ]


def staged_fold_losses(
    data: TrainingData, candidates: Sequence[TreeSettings]
) -> list[list[dict[int, float]]]:
    """Return each candidate's `fold_losses` at every tree count, fitting only the full-size models."""
    sizes = {settings: range(1, settings.size + 1) for settings in candidates}
    losses = _held_out_losses(data, sizes)
    return [
        [
            {fold: losses[settings, fold, size] for fold in data.fold_games}
            for size in sizes[settings]
        ]
        for settings in candidates
    ]


def extend_forest(
    data: TrainingData, forest: TreeModel, settings: ForestSettings
) -> TreeModel:
    """Extend a forest to `settings.trees` trees. The result is identical to fitting that size from scratch.

    The first tree is refitted to verify that the games and the other settings have not changed.
    """
    if settings.trees < len(forest.trees):
        raise ValueError(
            f"a forest of {len(forest.trees)} trees cannot be extended to {settings.trees}"
        )
    if not forest.trees:
        return fit_trees(data, settings)
    tree_indices = [0, *range(len(forest.trees), settings.trees)]
    new_trees = (
        grow_forests(data.binned(), [(settings, None, tree_indices)])[0]
        if data.row_count()
        else []
    )
    if not new_trees or not np.array_equal(new_trees[0], forest.trees[0]):
        raise ValueError(
            "the forest was fitted on other games or with other settings; train it anew"
        )
    return replace(forest, trees=[*forest.trees, *new_trees[1:]])


def predict_out_of_bag(
    df: DataFrame, forest: TreeModel, sizes: Sequence[int]
) -> DataFrame:
    """Score each training row with the trees whose bootstrap sample excludes its game, once per forest size.

    Adds `trees` (the size n), `unseen_trees` (the number of out-of-bag trees among the first n) and `p` (their
    mean probability, or null if there are none).
    """

    def predict_batch(game_hashes: pa.Array, values: pa.Array) -> pa.Array:
        columns, oob_counts, totals = _struct_to_matrix(values), *np.zeros(
            (2, len(game_hashes), len(sizes))
        )
        for index, tree in enumerate(forest.trees):
            oob_mask = (draws.bootstrap_counts(game_hashes.to_numpy(), index) == 0)[
                :, None
            ] & (index < np.array(sizes))
            oob_counts += oob_mask
            totals += oob_mask * nodes.predict(tree, columns, "threshold")[:, None]
        fields = (
            np.tile(np.int32(sizes), len(game_hashes)),
            np.int32(oob_counts.ravel()),
            totals.ravel(),
        )
        entries = pa.StructArray.from_arrays(fields, ["trees", "unseen_trees", "total"])
        return pa.ListArray.from_arrays(
            np.arange(len(game_hashes) + 1) * len(sizes), entries
        )

    oob_udf = arrow_udf(
        predict_batch, "array<struct<trees int, unseen_trees int, total double>>"
    )
    exploded_df = df.select(
        "*",
        inline(oob_udf(expr(draws.GAME_HASH), _predictor_struct(forest.predictors))),
    )
    return exploded_df.selectExpr(
        "* EXCEPT (total)", "try_divide(total, unseen_trees) AS p"
    )


def iter_boosted_nodes(model: TreeModel, settings: BoostedSettings) -> Iterator[tuple]:
    """Yield a `NODE_COLUMNS` row per node of a boosted model. Trees are numbered from 1; only leaves have a value."""
    for tree_index, tree in enumerate(model.trees):
        sampled_predictors = ",".join(
            model.predictors[i]
            for i in settings.offered(tree_index, len(model.predictors))
        )
        node_records = tree[
            ["parent", "left", "predictor", "threshold", *nodes.STATISTICS]
        ].tolist()
        for node, (
            parent,
            left,
            predictor,
            threshold,
            row_count,
            weight,
            value,
        ) in enumerate(node_records):
            split, value = (
                ((None, None), value)
                if left == node
                else ((model.predictors[predictor], threshold), None)
            )
            yield tree_index + 1, node, (
                parent if node else None
            ), sampled_predictors, *split, int(row_count), weight, value


def _grow_shared_trees(data: TrainingData, fits: Sequence[TreeFit]) -> list[list[Tree]]:
    """Return the trees to derive each fit's model from. Compatible settings on the same rows share one set."""
    group_keys = [
        (type(settings), settings.kin(len(data.predictors)), held_out)
        for settings, held_out in fits
    ]
    merged_fits = {ForestSettings: {}, BoostedSettings: {}}
    for key, (settings, held_out) in zip(group_keys, fits):
        if data.row_count(held_out) == 0:
            _LOG.warning(
                "No training rows for %s; it will predict even chances.", settings
            )
            continue
        merged_settings, _ = merged_fits[type(settings)].get(key, (settings, held_out))
        merged_fits[type(settings)][key] = settings.covering(merged_settings), held_out

    def grow(kind: type) -> dict:
        specs = list(merged_fits[kind].values())
        if kind is BoostedSettings:
            return dict(zip(merged_fits[kind], boost(data.binned(), specs)))
        forest_specs = [
            (settings, held_out, range(settings.trees)) for settings, held_out in specs
        ]
        return dict(zip(merged_fits[kind], grow_forests(data.binned(), forest_specs)))

    trees_by_group = {}
    for result in run_concurrently(
        data.spark,
        [partial(grow, kind) for kind, specs in merged_fits.items() if specs],
    ):
        trees_by_group |= result
    return [trees_by_group.get(key, []) for key in group_keys]


def _held_out_losses(
    data: TrainingData, sizes: Mapping[TreeSettings, Sequence[int]]
) -> dict[tuple, float]:
    """Return log losses keyed by (settings, held-out fold, tree count), evaluating all `sizes` in one pass."""
    if not (
        fits := [(settings, fold) for settings in sizes for fold in data.fold_games]
    ):
        return {}
    trees_by_fit = _grow_shared_trees(data, fits)
    binned = data.binned()
    predictors = data.predictors
    broadcast_fits = broadcast_by_value(
        data.spark, list(enumerate(zip(fits, trees_by_fit)))
    )
    num_lanes = binned.lanes
    sizes_by_fit = [sizes[settings] for settings, _ in fits]

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = {}
        for block in map(Block.of, iter_blocks(batches)):
            totals = defaultdict(float)
            for index, ((settings, fold), trees) in broadcast_fits.value[
                block.lane :: num_lanes
            ]:
                if index not in models:
                    models[index] = TreeModel.read_off(trees, settings, predictors)
                test_indices = np.flatnonzero(block.folds == fold)
                stages = models[index].staged_chances(
                    block.bins.take(test_indices, axis=1), sizes_by_fit[index], "bin"
                )
                for size, probs in zip(sizes_by_fit[index], stages):
                    true_class_probs = np.where(
                        block.results[test_indices] == 1, probs, 1 - probs
                    )
                    totals[index, size] -= np.log(
                        np.maximum(true_class_probs, PROBABILITY_EPSILON)
                    ).sum()
            if totals:
                yield pa.record_batch(
                    [*zip(*totals), list(totals.values())], ["fit", "size", "loss"]
                )

    partial_sums = binned.table.mapInArrow(
        sum_losses, "fit bigint, size bigint, loss double"
    )
    # Decimal addition is order-independent, so identical models get exactly the same loss.
    totals = (
        partial_sums.groupBy("fit", "size")
        .agg(expr("double(sum(CAST(loss AS decimal(28, 12))))"))
        .collect()
    )
    broadcast_fits.destroy()
    return {
        (*fits[index], size): total / (2 * data.fold_games[fits[index][1]])
        for index, size, total in totals
    }


def _predictor_struct(predictors: Sequence[str]) -> Column:
    return struct(*[col(name).cast("double").alias(name) for name in predictors])


def _struct_to_matrix(values: pa.StructArray) -> np.ndarray:
    return np.stack([column.to_numpy() for column in values.flatten()])
