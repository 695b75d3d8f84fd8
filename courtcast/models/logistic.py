"""Logistic regression on standardised predictors."""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr

from courtcast.functions.probability import PROBABILITY_EPSILON, double_literal, sigmoid
from courtcast.models import newton
from courtcast.models.data import TrainingData
from courtcast.schemas import DIFFERENCES, PREDICTORS


@dataclass(frozen=True)
class LogisticSettings:
    """Hyperparameters: minimise `penalty` plus `c` times the total log loss, excluding predictor `left_out`."""

    penalty: str = "l2"
    c: float = 0.031
    left_out: str | None = None

    def __post_init__(self):
        if (
            self.penalty not in ("l1", "l2")
            or self.c <= 0
            or self.left_out not in (None, *PREDICTORS)
        ):
            raise ValueError(
                f"need penalty 'l1' or 'l2', a positive c and a known predictor: {self}"
            )


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with one weight per predictor, applied after dividing the predictor by its scale."""

    weights: tuple[float, ...]
    scales: tuple[float, ...]
    predictors: tuple[str, ...] = PREDICTORS

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the first team's win probability as `output_col`."""
        return df.selectExpr(
            "*", f"{sigmoid(self._weighted_sum(self.predictors))} AS {output_col}"
        )

    def without_scaling(self) -> "LogisticModel":
        """Return a copy that applies the same weights to raw predictors, skipping standardisation."""
        return replace(self, scales=(1.0,) * len(self.scales))

    def strength(self) -> str:
        """Return SQL for a team profile's strength. A matchup's log odds are the difference of two strengths."""
        return self._weighted_sum([DIFFERENCES[name] for name in self.predictors])

    def effects(self) -> list[tuple[str, float, float]]:
        """Return each predictor's name, scale and odds ratio per unit of that scale."""
        return list(zip(self.predictors, self.scales, map(math.exp, self.weights)))

    @property
    def adds_log_odds(self) -> bool:
        """Whether `expected_value` and `shapley_values` are in log odds rather than probabilities."""
        return True

    def expected_value(self) -> float:
        """Return the baseline log odds. Training rows are mirrored, so every predictor's mean is 0."""
        return 0.0

    def shapley_values(self) -> Column:
        """Return an array column of each predictor's contribution relative to `expected_value`."""
        return array(*map(expr, self._terms(self.predictors)))

    def _weighted_sum(self, columns: Sequence[str]) -> str:
        return " + ".join(self._terms(columns))

    def _terms(self, columns: Sequence[str]) -> list[str]:
        terms = zip(columns, self.weights, self.scales, strict=True)
        return [
            f"{column} * {double_literal(weight / scale)}"
            for column, weight, scale in terms
        ]


@dataclass(frozen=True)
class FitSpec:
    """A model to fit, excluding fold `held_out`. If `only` is set, all other predictors get weight 0.

    Passing a similar model as the warm `start` speeds up convergence without changing the optimum.
    """

    settings: LogisticSettings = LogisticSettings()
    held_out: int | None = None
    only: Collection[str] | None = None
    start: LogisticModel | None = None

    def uses(self, predictor: str) -> bool:
        """Return whether the predictor is included in the fit."""
        return predictor != self.settings.left_out and (
            self.only is None or predictor in self.only
        )


def fit_logistic(
    data: TrainingData, settings: LogisticSettings = LogisticSettings()
) -> LogisticModel:
    """Fit one model on all training rows."""
    return fit_together(data, [FitSpec(settings)])[0]


def fit_together(data: TrainingData, fits: Sequence[FitSpec]) -> list[LogisticModel]:
    """Fit one model per spec, sharing each pass over the games across all models."""
    num_predictors = len(data.predictors)
    models_by_fold = {
        fold: [i for i, fit in enumerate(fits) if fit.held_out != fold]
        for fold in data.fold_games
    }
    predictor_mask = np.reshape(
        [[fit.uses(name) for name in data.predictors] for fit in fits],
        (-1, num_predictors),
    )
    weights = newton.minimize(
        partial(
            newton.distributed_sums,
            data.packed(),
            data.predictors,
            "fold",
            models_by_fold,
        ),
        factors=predictor_mask / np.array(data.scales),
        c=np.array([fit.settings.c for fit in fits]),
        is_l1=np.array([fit.settings.penalty == "l1" for fit in fits], dtype=bool),
        start=np.reshape(
            [
                fit.start.weights if fit.start else np.zeros(num_predictors)
                for fit in fits
            ],
            (-1, num_predictors),
        ),
    )
    return [
        LogisticModel(tuple(row), data.scales, data.predictors)
        for row in weights.tolist()
    ]


def held_out_losses(
    data: TrainingData, trials: Sequence[tuple[LogisticModel, int]]
) -> list[float]:
    """Compute the log loss of each (model, fold) pair in a single pass over the games."""
    models_by_fold = {
        fold: [i for i, (_, held_out) in enumerate(trials) if held_out == fold]
        for fold in data.fold_games
    }
    weights = np.reshape(
        [np.divide(model.weights, model.scales) for model, _ in trials],
        (-1, len(data.predictors)),
    )
    stats = newton.distributed_sums(
        data.packed(),
        data.predictors,
        "fold",
        models_by_fold,
        weights,
        -math.log(PROBABILITY_EPSILON),
    )
    return [
        loss / data.fold_games[fold]
        for loss, (_, fold) in zip(stats[:, 0].tolist(), trials)
    ]


def fold_losses(
    data: TrainingData, candidates: Sequence[LogisticSettings]
) -> list[dict[int, float]]:
    """Cross-validate each candidate and return its log loss by held-out fold."""
    fits = [
        FitSpec(settings, fold) for settings in candidates for fold in data.fold_games
    ]
    trials = [
        (model, fit.held_out) for model, fit in zip(fit_together(data, fits), fits)
    ]
    loss_by_fit = dict(zip(fits, held_out_losses(data, trials)))
    return [
        {fold: loss_by_fit[FitSpec(settings, fold)] for fold in data.fold_games}
        for settings in candidates
    ]
