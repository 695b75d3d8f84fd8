"""Evaluate the models and their blend on held-out games."""

from collections.abc import Mapping, Sequence
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from courtcast.frames import create_local_df, union_all
from courtcast.functions.probability import clip, log_loss
from courtcast.functions.text import format_matchup_id
from courtcast.models.data import TrainingData
from courtcast.models.ensemble import (
    PROBABILITY_COLUMNS,
    MODELS,
    Ensemble,
    EnsembleSettings,
    fit_ensembles,
)
from courtcast.operators.games import deduplicate_games, with_ordered_teams
from courtcast.operators.skew import never_broadcast
from courtcast.schemas import GAME_KEY

CLIP_PERCENTS = (1, 2, 5, 10, 15, 20)
# Maps each backtest loss column to the probability column it evaluates.
BACKTEST_LOSSES = {
    f"{name}_log_loss": prob_col
    for name, prob_col in zip([*MODELS, "blend"], [*PROBABILITY_COLUMNS, "pred"])
}


def mean_loss(fold_losses: Mapping[int, float]) -> float | None:
    """Return the unweighted mean loss across folds, or None if there are no folds."""
    return fmean(fold_losses.values()) if fold_losses else None


def best_loss_index(losses: Sequence[float | None]) -> int:
    """Return the index of the first minimum loss, or 0 if any loss is None."""
    return 0 if None in losses else losses.index(min(losses))


def predict_out_of_fold(
    data: TrainingData, settings: EnsembleSettings = EnsembleSettings()
) -> DataFrame:
    """Score every training row with the ensemble that was fitted without its fold."""
    return score_held_out(
        data, fit_ensembles(data, list(data.fold_games) or [0], settings)
    )


def score_held_out(data: TrainingData, ensembles: Mapping[int, Ensemble]) -> DataFrame:
    """Score the mirrored rows of each fold with that fold's ensemble."""
    scored_dfs = (
        ensemble.score(data.mirrored().filter(f"fold = {fold}"))
        for fold, ensemble in ensembles.items()
    )
    return union_all(scored_dfs).selectExpr(
        *GAME_KEY, "result", "fold", *PROBABILITY_COLUMNS, "blend", "pred"
    )


def member_losses(scored_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each ensemble member's log loss over scored training rows, in a column named after the member."""
    losses = [
        expr(f"avg({log_loss(prob_col)}) AS {name}")
        for name, prob_col in zip(MODELS, PROBABILITY_COLUMNS)
    ]
    return scored_df.groupBy(*group_cols).agg(*losses)


def search_blend_weights(held_out_df: DataFrame) -> DataFrame:
    """Compute the log loss of every clipped blend with weights in sixths, in one pass over out-of-fold predictions."""
    grid = [(a, b, 6 - a - b) for a in range(6, -1, -1) for b in range(6 - a, -1, -1)]
    weight_cols = [f"{name}_sixths" for name in MODELS]
    blend_exprs = [
        " + ".join(
            f"{weight} * {prob_col}"
            for weight, prob_col in zip(weights, PROBABILITY_COLUMNS)
        )
        for weights in grid
    ]
    loss_exprs = [
        f"avg({log_loss(clip(f'({blend_expr}) / 6'))})" for blend_expr in blend_exprs
    ]
    row_count, *losses = held_out_df.selectExpr("count(*)", *loss_exprs).collect()[0]
    rows = [(*weights, row_count, loss) for weights, loss in zip(grid, losses)]
    best_index = best_loss_index([row[-1] for row in rows])
    return create_local_df(
        held_out_df.sparkSession,
        [(*row, index == best_index) for index, row in enumerate(rows)],
        f"{' int, '.join(weight_cols)} int, test_rows bigint, log_loss double, is_best boolean",
    )


def sweep_clip_bounds(
    held_out_df: DataFrame, percents: Sequence[int] = CLIP_PERCENTS
) -> DataFrame:
    """Compute the out-of-fold log loss of the logistic model and the blend at each clipping bound."""

    def build_losses_sql(percent: int) -> str:
        logistic, blend = (
            log_loss(clip(prob_col, percent / 100))
            for prob_col in ("p_logistic", "blend")
        )
        return f"""struct({int(percent)} AS bound_percent, count(*) AS test_rows,
                          avg({logistic}) AS logistic_log_loss, avg({blend}) AS blend_log_loss)"""

    sweep_df = held_out_df.selectExpr(
        f"array({', '.join(map(build_losses_sql, percents))}) AS bounds"
    )
    return sweep_df.selectExpr("inline(bounds)")


def calibration_table(held_out_df: DataFrame) -> DataFrame:
    """Compare out-of-fold predictions with actual win rates in ten probability bins."""
    return (
        held_out_df.groupBy(expr("int(floor(10 * pred)) AS band")).agg(
            expr("count(*) AS test_rows"),
            expr("sum(result) AS wins"),
            expr("avg(pred) AS mean_pred"),
        )
        # Clip again because floating-point error can push the mean of identical predictions past the bound.
        .selectExpr(
            "band",
            "test_rows",
            "wins",
            f"{clip('mean_pred')} AS mean_pred",
            "wins / test_rows AS win_rate",
        )
    )


def with_results(requests: DataFrame, tourney_games: DataFrame) -> DataFrame:
    """Join scored `requests` to each matching game, adding its `season` and the first team's `result`."""
    return _matchup_results(tourney_games).join(
        requests.filter("status = 'scored'").drop("season"), "id"
    )


def filter_played_requests(requests: DataFrame, tourney_games: DataFrame) -> DataFrame:
    """Return the `id` of each played game that was requested. Only these requests can have a result."""
    return (
        _matchup_results(tourney_games)
        .select("id")
        .join(never_broadcast(requests.select("id")), "id", "left_semi")
    )


def _matchup_results(tourney_games: DataFrame) -> DataFrame:
    return with_ordered_teams(deduplicate_games(tourney_games)).selectExpr(
        f"{format_matchup_id('season', 'low_team_id', 'high_team_id')} AS id",
        "season",
        "int(w_team_id = low_team_id) AS result",
    )


def backtest_losses(labelled_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the number of `games` and the `BACKTEST_LOSSES` for predictions labelled with their `result`."""
    losses = [
        expr(f"avg({log_loss(prob_col)}) AS {name}")
        for name, prob_col in BACKTEST_LOSSES.items()
    ]
    return labelled_df.groupBy(*group_cols).agg(expr("count(*) AS games"), *losses)


def backtest_log_loss(predictions: DataFrame, tourney_games: DataFrame) -> DataFrame:
    """Compute per-season log losses for the scored `predictions` whose games were played."""
    return backtest_losses(with_results(predictions, tourney_games), "season")
