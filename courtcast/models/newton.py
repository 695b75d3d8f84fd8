"""Batched Newton's method for fitting many regularised logistic regressions in shared passes over the games.

A grid search or an ablation fits dozens of models on the same rows. With twelve predictors, a model's
loss, gradient and Hessian take 91 sums, so one Spark aggregation covers all models and about six passes
reach the exact optimum. Fitting each with MLlib would take about thirty passes per model.

A game and its mirrored row have the same loss for any weights, so each game is summed once, from the
winner's perspective, and there is no intercept.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtcast.packed import column_to_numpy

# Maps each model's weights to its loss statistics: the loss, gradient and upper triangle of the Hessian.
LossStatsFn = Callable[[np.ndarray], np.ndarray]

# Convergence is quadratic, so after a step this small the error in the weights is about its square.
_STEP_TOLERANCE = 1e-6
_MAX_PASSES = 200
# Process games in chunks so that the pairwise predictor products fit in the CPU cache.
_CHUNK_GAMES = 1024


def predictor_matrix(
    games: pa.Table | pa.RecordBatch, predictors: Sequence[str]
) -> np.ndarray:
    """Convert packed or unpacked predictor columns to a matrix with one row per game."""
    return np.column_stack(
        [column_to_numpy(games[name], np.float64) for name in predictors]
    )


def local_sums(
    predictors: np.ndarray, weights: np.ndarray, max_loss: float = np.inf
) -> np.ndarray:
    """Compute loss statistics over an in-memory predictor matrix for each row of `weights`."""
    stats = _zero_loss_stats(weights)
    num_predictors = weights.shape[1]
    rows, columns = np.triu_indices(num_predictors)
    for start in range(0, len(predictors), _CHUNK_GAMES):
        chunk = np.ascontiguousarray(predictors[start : start + _CHUNK_GAMES].T)
        margins = weights @ chunk
        # Equivalent to `logaddexp(0, -margins)`, which NumPy computes one value at a time.
        losses = np.log1p(np.exp(-np.abs(margins))) - np.minimum(margins, 0)
        residuals = np.exp(-margins - losses)
        stats[:, 0] += np.minimum(losses, max_loss).sum(axis=1)
        stats[:, 1 : 1 + num_predictors] -= residuals @ chunk.T
        stats[:, 1 + num_predictors :] += (residuals * (1 - residuals)) @ (
            chunk[rows] * chunk[columns]
        ).T
    return stats


def distributed_sums(
    games: DataFrame,
    predictors: Sequence[str],
    block: str,
    models_of: Mapping[int, Sequence[int]],
    weights: np.ndarray,
    max_loss: float = np.inf,
) -> np.ndarray:
    """Aggregate `local_sums` over a packed or unpacked DataFrame in one pass.

    `models_of` maps each value of the `block` column to the indices of the models that use those games.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = _zero_loss_stats(weights)
        for batch in batches:
            matrix = predictor_matrix(batch, predictors)
            block_ids = column_to_numpy(batch[block], np.int64)
            for block_id in np.unique(block_ids):
                model_indices = list(models_of.get(block_id, ()))
                totals[model_indices] += local_sums(
                    matrix[block_ids == block_id], weights[model_indices], max_loss
                )
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"slot": flat_indices, "total": totals.ravel()[flat_indices]}
        )

    partial_sums = games.selectExpr(block, *predictors).mapInArrow(
        aggregate_partition, "slot bigint, total double"
    )
    totals = _zero_loss_stats(weights)
    for flat_index, total in partial_sums.groupBy("slot").sum("total").collect():
        totals.flat[flat_index] = total
    return totals


def minimize(
    stats_fn: LossStatsFn,
    factors: np.ndarray,
    c: np.ndarray,
    is_l1: np.ndarray,
    start: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Find the weights that minimise each model's penalty plus `c` times its loss over mirrored rows.

    Each model's predictors are multiplied by its row of `factors`: the inverse scale, or 0 to exclude the
    predictor. `stats_fn` returns loss statistics for weights on the raw predictors. A step that fails to lower
    a model's objective is halved in the next pass. A warm `start` near the optimum saves passes.
    """
    best_weights = np.full_like(factors, start)
    best_objective = np.full(len(factors), np.inf)
    step = np.zeros_like(factors)
    for _ in range(_MAX_PASSES):
        weights = best_weights + step
        loss, gradient, curvature = _unpack_loss_stats(
            2 * c[:, None] * stats_fn(weights * factors), factors
        )
        objective = loss + np.where(
            is_l1, np.abs(weights).sum(axis=1), (weights**2).sum(axis=1) / 2
        )
        improved = objective <= best_objective * (1 + 1e-12)
        best_weights[improved], best_objective[improved] = (
            weights[improved],
            objective[improved],
        )

        step[~improved] /= 2
        for mask, solver in (
            (improved & ~is_l1, _ridge_step),
            (improved & is_l1, _lasso_step),
        ):
            if mask.any():
                step[mask] = solver(weights[mask], gradient[mask], curvature[mask])
        if np.abs(step).max(initial=0.0) < _STEP_TOLERANCE:
            return best_weights + step
    raise ArithmeticError("logistic regression did not converge")


def _zero_loss_stats(weights: np.ndarray) -> np.ndarray:
    num_models, num_predictors = weights.shape
    return np.zeros(
        (num_models, 1 + num_predictors + num_predictors * (num_predictors + 1) // 2)
    )


def _unpack_loss_stats(
    stats: np.ndarray, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    num_predictors = factors.shape[1]
    rows, columns = np.triu_indices(num_predictors)
    curvature = np.zeros((len(stats), num_predictors, num_predictors))
    curvature[:, rows, columns] = curvature[:, columns, rows] = stats[
        :, 1 + num_predictors :
    ]
    return (
        stats[:, 0],
        stats[:, 1 : 1 + num_predictors] * factors,
        curvature * factors[:, :, None] * factors[:, None, :],
    )


def _ridge_step(
    weights: np.ndarray, gradient: np.ndarray, curvature: np.ndarray
) -> np.ndarray:
    return -np.linalg.solve(
        curvature + np.eye(weights.shape[1]), (gradient + weights)[:, :, None]
    )[:, :, 0]


def _lasso_step(
    weights: np.ndarray, gradient: np.ndarray, curvature: np.ndarray
) -> np.ndarray:
    """Minimise the quadratic approximation of the loss plus the L1 penalty using coordinate descent."""
    new_weights = weights.copy()
    for _ in range(1000):
        prev_weights = new_weights.copy()
        for j in range(weights.shape[1]):
            diagonal = np.maximum(curvature[:, j, j], 1e-12)
            rho = (
                diagonal * new_weights[:, j]
                - gradient[:, j]
                - (curvature[:, j] * (new_weights - weights)).sum(axis=1)
            )
            new_weights[:, j] = np.sign(rho) * np.maximum(np.abs(rho) - 1, 0) / diagonal
        if np.abs(new_weights - prev_weights).max() < _STEP_TOLERANCE**2:
            break
    return new_weights - weights
