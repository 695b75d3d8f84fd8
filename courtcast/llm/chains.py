"""A classifier chain of logistic models over sparse features (Read et al., 2011)."""

from collections import deque
from dataclasses import dataclass, replace

import numpy as np

from courtcast.llm.arrays import sigmoid

_MAX_ITERATIONS = 5000
_MIN_RELATIVE_GAIN = 1e-5
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format with `height` rows and `width` columns. Duplicate entries are summed."""

    height: int
    width: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the transpose by a vector with one weight per row of this matrix."""
        return np.bincount(self.columns, self.values * weights[self.rows], self.width)

    def with_column(self, values: np.ndarray) -> "SparseRows":
        """Return a copy with `values` appended as the last column."""
        new_entries = np.arange(self.height), np.full(self.height, self.width), values
        return SparseRows(
            self.height,
            self.width + 1,
            *map(np.append, (self.rows, self.columns, self.values), new_entries),
        )


@dataclass(frozen=True)
class Chain:
    """One weight vector per category, covering the features, an intercept and all earlier categories' probabilities."""

    links: tuple[np.ndarray, ...]

    @classmethod
    def fit(
        cls, features: SparseRows, targets: np.ndarray, folds: int, ridge: float
    ) -> "Chain":
        """Fit one classifier per column of `targets`, in order.

        Later classifiers train on out-of-fold probabilities, each from a model that held out that row. This avoids
        target leakage, so an earlier classifier is weighted by how well it generalizes to unseen documents.
        """
        inputs, weight_vectors = features.with_column(np.ones(features.height)), []
        fold_ids = np.arange(features.height) % folds
        for target in targets.T:
            weight_vectors.append(
                fit_logistic(inputs, target, np.ones(features.height), ridge)
            )
            if len(weight_vectors) < targets.shape[1]:
                margins = [
                    inputs.times(fit_logistic(inputs, target, fold_ids != fold, ridge))
                    for fold in range(folds)
                ]
                inputs = inputs.with_column(sigmoid(np.choose(fold_ids, margins)))
        return cls(tuple(weight_vectors))

    def predict(self, features: SparseRows) -> list[np.ndarray]:
        """Return the predicted probabilities for each category."""
        inputs = features.with_column(np.ones(features.height))
        probs = []
        for weights in self.links:
            probs.append(sigmoid(inputs.times(weights)))
            inputs = inputs.with_column(probs[-1])
        return probs


def fit_logistic(
    inputs: SparseRows, target: np.ndarray, used: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit weights with L-BFGS, minimizing log loss on the `used` rows plus the L2 penalty `ridge * ||w||^2 / 2`."""

    def compute_loss(weights: np.ndarray, margins: np.ndarray) -> float:
        return (
            used @ (np.logaddexp(0, margins) - target * margins)
            + ridge * (weights @ weights) / 2
        )

    def compute_gradient(weights: np.ndarray, margins: np.ndarray) -> np.ndarray:
        return (
            inputs.transposed_times(used * (sigmoid(margins) - target))
            + ridge * weights
        )

    # Use a diagonal preconditioner, since common and rare features differ in curvature by orders of magnitude.
    scales = 1 / (
        ridge + np.bincount(inputs.columns, inputs.values**2, inputs.width) / 100
    )
    weights, margins = np.zeros(inputs.width), np.zeros(inputs.height)
    loss = compute_loss(weights, margins)
    gradient = compute_gradient(weights, margins)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history, scales)
        margin_delta = inputs.times(step)
        while (
            new_loss := compute_loss(weights + step, margins + margin_delta)
        ) > loss + 1e-4 * (gradient @ step):
            step, margin_delta = step / 2, margin_delta / 2
        weights, margins = weights + step, margins + margin_delta
        if loss - new_loss <= _MIN_RELATIVE_GAIN * loss:
            return weights
        new_gradient = compute_gradient(weights, margins)
        history.append((step, new_gradient - gradient))
        loss, gradient = new_loss, new_gradient
    raise ArithmeticError("a link of the chain did not converge")


def spherical_kmeans(
    features: SparseRows, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Run spherical k-means, assigning each row with a positive weight to its nearest cluster by cosine similarity."""
    has_weight = weights[features.rows] > 0
    rows = features.rows[has_weight]
    columns = features.columns[has_weight]
    values = features.values[has_weight]
    unit_vectors = replace(
        features,
        rows=rows,
        columns=columns,
        values=values / np.sqrt(np.bincount(rows, values**2))[rows],
    )
    assignments, total_similarity = np.arange(features.height) % num_clusters, -1.0
    while True:
        centroids = [
            unit_vectors.transposed_times(weights * (assignments == cluster))
            for cluster in range(num_clusters)
        ]
        similarities = np.stack(
            [
                unit_vectors.times(centroid / (np.linalg.norm(centroid) or 1))
                for centroid in centroids
            ]
        )
        if weights @ similarities.max(axis=0) <= total_similarity:
            return assignments
        assignments, total_similarity = similarities.argmax(
            axis=0
        ), weights @ similarities.max(axis=0)


def _apply_inverse_hessian(
    vector: np.ndarray, history: deque, scales: np.ndarray
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion to `vector`, using the `history` of steps and gradient differences."""
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ vector / (step @ gradient_delta))
        vector = vector - alphas[-1] * gradient_delta
    vector = vector * scales
    if history:
        step, gradient_delta = history[-1]
        vector *= step @ gradient_delta / (gradient_delta @ (scales * gradient_delta))
    for step, gradient_delta in history:
        vector = vector + step * (
            alphas.pop() - gradient_delta @ vector / (step @ gradient_delta)
        )
    return vector
