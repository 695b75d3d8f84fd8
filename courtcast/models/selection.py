"""Forward feature selection using the logistic model's cross-validated log loss."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from courtcast.frames import create_local_df
from courtcast.models.data import TrainingData
from courtcast.models.logistic import (
    FitSpec,
    LogisticSettings,
    fit_together,
    held_out_losses,
)
from courtcast.models.validation import mean_loss
from courtcast.operators.training import FOLDS

# Compare losses to this many decimal places so that floating-point error does not break ties.
_DECIMALS = 9


class SelectionTrial(NamedTuple):
    """The loss from adding `predictor` to those chosen before `step`, and whether that step chose it."""

    step: int
    predictor: str
    mean_log_loss: float
    taken: bool


@dataclass(frozen=True)
class SelectionResult:
    """All selection trials evaluated on `data`, in order."""

    data: TrainingData
    additions: list[SelectionTrial]

    @property
    def selected(self) -> list[SelectionTrial]:
        """The chosen trials up to the step with the lowest loss; ties go to the earlier step."""
        chosen = [trial for trial in self.additions if trial.taken]
        best = min(
            chosen,
            key=lambda trial: round(trial.mean_log_loss, _DECIMALS),
            default=None,
        )
        return chosen[: best.step] if best else []

    @property
    def predictors(self) -> tuple[str, ...]:
        """The selected predictors in column order, or all candidates if there were too few games to evaluate them."""
        names = {trial.predictor for trial in self.selected}
        return (
            tuple(name for name in self.data.predictors if name in names)
            or self.data.predictors
        )

    def report(self) -> DataFrame:
        """Return a DataFrame with one row per trial."""
        row_count = self.data.row_count()
        selected = self.selected
        return create_local_df(
            self.data.spark,
            [
                (
                    t.step,
                    t.predictor,
                    row_count,
                    t.mean_log_loss,
                    t.taken,
                    t in selected,
                )
                for t in self.additions
            ],
            "step int, predictor string, train_rows bigint, mean_log_loss double, taken boolean, selected boolean",
        )


def select_forward(
    data: TrainingData, settings: LogisticSettings = LogisticSettings()
) -> SelectionResult:
    """Start with no predictors and greedily add the one with the lowest loss until all are included.

    Ties go to the earlier column, and no trials run if any fold is empty. Within a step, all candidates and
    folds share passes over the games and warm-start from the previous step's best models.
    """
    if len(data.fold_games) < FOLDS:
        return SelectionResult(data, [])
    chosen, history, warm_starts = [], [], {}
    while candidates := [name for name in data.predictors if name not in chosen]:
        trials = [(name, fold) for name in candidates for fold in data.fold_games]
        fits = [
            FitSpec(settings, fold, only=(*chosen, name), start=warm_starts.get(fold))
            for name, fold in trials
        ]
        models = dict(zip(trials, fit_together(data, fits)))
        losses = dict(
            zip(
                trials,
                held_out_losses(
                    data, [(model, fold) for (_, fold), model in models.items()]
                ),
            )
        )
        mean_losses = {
            name: mean_loss({fold: losses[name, fold] for fold in data.fold_games})
            for name in candidates
        }

        best_name = min(
            candidates, key=lambda name: round(mean_losses[name], _DECIMALS)
        )
        chosen.append(best_name)
        history += [
            SelectionTrial(len(chosen), name, loss, name == best_name)
            for name, loss in mean_losses.items()
        ]
        warm_starts = {fold: models[best_name, fold] for fold in data.fold_games}
    return SelectionResult(data, history)
