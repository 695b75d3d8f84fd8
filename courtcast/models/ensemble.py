"""Ensemble that blends the three models' probabilities into one clipped prediction."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from courtcast.functions.probability import (
    CLIP_BOUND,
    clip,
    double_literal,
    fill_missing_probability,
)
from courtcast.models import logistic, trees
from courtcast.models.data import TrainingData
from courtcast.models.logistic import FitSpec, LogisticModel, LogisticSettings
from courtcast.models.trees import BoostedSettings, ForestSettings, TreeModel
from courtcast.schemas import ddl
from courtcast.session import run_concurrently

MODELS = ("logistic", "forest", "boosted")
PROBABILITY_COLUMNS = tuple(f"p_{name}" for name in MODELS)
PREDICTION_SCHEMA = ddl(
    {"id": "string", "season": "int", "status": "string"}
    | dict.fromkeys([*PROBABILITY_COLUMNS, "blend", "pred"], "double")
)

Model = LogisticModel | TreeModel
Settings = LogisticSettings | ForestSettings | BoostedSettings


@dataclass(frozen=True)
class EnsembleSettings:
    """Hyperparameters for each model in the ensemble."""

    logistic: LogisticSettings = LogisticSettings()
    forest: ForestSettings = ForestSettings()
    boosted: BoostedSettings = BoostedSettings()

    def changed(self, overrides: Mapping[str, Mapping]) -> "EnsembleSettings":
        """Return a copy with per-model overrides applied, e.g. `{"forest": {"trees": 52}}`."""
        try:
            return replace(
                self,
                **{
                    name: replace(getattr(self, name), **params)
                    for name, params in overrides.items()
                },
            )
        except (AttributeError, TypeError) as exc:
            raise ValueError(f"unknown model or setting in {overrides}") from exc


@dataclass(frozen=True)
class Blend:
    """Relative `weights` for averaging the `MODELS`, with the result clipped to `[bound, 1 - bound]`."""

    weights: tuple[float, float, float] = (1.0, 1.0, 1.0)
    bound: float = CLIP_BOUND

    def __post_init__(self):
        if (
            min(self.weights) < 0
            or sum(self.weights) == 0
            or not 0 <= self.bound <= 0.5
        ):
            raise ValueError(
                f"need weights that are not negative or all zero, and a bound up to 0.5: {self}"
            )

    def mean(self, exprs: Sequence[str]) -> str:
        """Build SQL for the weighted mean of `exprs`, one for each of the `MODELS`."""
        terms = [
            f"{double_literal(weight)} * ({expr})"
            for weight, expr in zip(self.weights, exprs, strict=True)
        ]
        return f"({' + '.join(terms)}) / {double_literal(sum(self.weights))}"

    def apply(self, df: DataFrame) -> DataFrame:
        """Add `blend`, the weighted mean of the `PROBABILITY_COLUMNS`, and `pred`, the clipped blend."""
        blended_df = df.selectExpr("*", f"{self.mean(PROBABILITY_COLUMNS)} AS blend")
        return blended_df.selectExpr("*", f"{clip('blend', self.bound)} AS pred")


@dataclass(frozen=True)
class Ensemble:
    """Three models fitted on the same rows and predictors."""

    logistic: LogisticModel
    forest: TreeModel
    boosted: TreeModel

    @property
    def predictors(self) -> tuple[str, ...]:
        """The columns required for scoring."""
        return self.logistic.predictors

    def score(self, df: DataFrame, blend: Blend = Blend()) -> DataFrame:
        """Add each model's probability that the first team wins, their `blend` and the clipped `pred`."""
        for name, output_col in zip(MODELS, PROBABILITY_COLUMNS):
            df = getattr(self, name).score(df, output_col)
        return blend.apply(df)

    def answer(self, requests: DataFrame, blend: Blend = Blend()) -> DataFrame:
        """Score the output of `request_predictors`. Unscorable rows get a `pred` of 0.5 and null for other scores.

        Missing predictors are filled with zeros so that every row can be scored, and the scores of incomplete rows
        are then discarded. This is cheaper than splitting the requests, which would run the feature lookup twice.
        """
        imputed_df = requests.selectExpr(
            "id",
            "season",
            "status",
            *[f"coalesce({name}, 0) AS {name}" for name in self.predictors],
        )
        output_exprs = {
            name: f"if(status = 'scored', {name}, NULL)"
            for name in (*PROBABILITY_COLUMNS, "blend", "pred")
        }
        output_exprs["pred"] = fill_missing_probability(output_exprs["pred"])
        return self.score(imputed_df, blend).selectExpr(
            "id",
            "season",
            "status",
            *[f"{expr} AS {name}" for name, expr in output_exprs.items()],
        )


def simplify_predictions(predictions: DataFrame) -> DataFrame:
    """Select the main prediction columns and map every unscored status to 'prior'."""
    return predictions.selectExpr(
        "id",
        "if(status = 'scored', status, 'prior') AS status",
        *PROBABILITY_COLUMNS,
        "pred",
    )


def fit_ensemble(
    data: TrainingData, settings: EnsembleSettings = EnsembleSettings()
) -> Ensemble:
    """Fit the three models on all training rows."""
    return fit_ensembles(data, [None], settings)[None]


def fit_ensembles(
    data: TrainingData,
    held_out: Sequence[int | None],
    settings: EnsembleSettings = EnsembleSettings(),
) -> dict[int | None, Ensemble]:
    """Fit one ensemble per `held_out` fold concurrently. A fold of None trains on all rows."""
    return dict(
        zip(held_out, fit_ensemble_batch(data, [(settings, fold) for fold in held_out]))
    )


def fit_ensemble_batch(
    data: TrainingData, specs: Sequence[tuple[EnsembleSettings, int | None]]
) -> list[Ensemble]:
    """Fit an ensemble for each (settings, held-out fold) pair, sharing passes over the training data."""
    logistic_specs = [FitSpec(settings.logistic, fold) for settings, fold in specs]
    tree_specs = [
        (tree_settings, fold)
        for settings, fold in specs
        for tree_settings in (settings.forest, settings.boosted)
    ]
    fit_jobs = [
        partial(logistic.fit_together, data, logistic_specs),
        partial(trees.fit_together, data, tree_specs),
    ]
    logistic_models, tree_models = run_concurrently(data.spark, fit_jobs)
    return [
        Ensemble(*models)
        for models in zip(logistic_models, tree_models[::2], tree_models[1::2])
    ]
