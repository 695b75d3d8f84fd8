"""Point-in-time forecasts of regular-season games, using only data available before each game."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, count, expr

from courtcast.frames import create_local_df
from courtcast.functions.probability import clip, fill_missing_probability, sigmoid
from courtcast.models import newton
from courtcast.models.logistic import LogisticSettings
from courtcast.operators.form import FORM_PREDICTORS, form_differences
from courtcast.operators.pairs import all_not_null_sql
from courtcast.sources.scratch import materialize, scratch_scope

_WEIGHTS_SCHEMA = "season int, weights array<double>"


def forecast_games(box_scores: DataFrame, c: float = LogisticSettings.c) -> DataFrame:
    """Return each game from `form_differences` with `p_winner`, the winner's clipped pre-game win probability.

    Each season's logistic model is trained only on earlier seasons. `status` is 'scored', or 'prior' with
    probability 0.5 if either team has a missing rate or there are no earlier games to train on.
    """
    with scratch_scope() as keep:
        games = materialize(form_differences(box_scores))
        weights = _fit_season_weights(
            games.filter(all_not_null_sql(FORM_PREDICTORS)), c
        )
        logit = " + ".join(
            f"{name} * weights[{index}]" for index, name in enumerate(FORM_PREDICTORS)
        )
        # The weights table has one row per season, so it is small enough to broadcast.
        scored_df = games.join(broadcast(weights), "season", "left").selectExpr(
            "*", f"{sigmoid(logit)} AS chance"
        )
        forecasts = scored_df.selectExpr(
            "*",
            "if(chance IS NULL, 'prior', 'scored') AS status",
            f"{fill_missing_probability(clip('chance'))} AS p_winner",
        )
        return keep(forecasts.drop(*FORM_PREDICTORS, "weights", "chance"))


def _fit_season_weights(train_df: DataFrame, c: float) -> DataFrame:
    """Return each season's `weights` on raw predictors, scaled and fitted on all earlier seasons in shared passes."""
    sum_squares_col = array(
        *[expr(f"sum({name} * {name})") for name in FORM_PREDICTORS]
    )
    season_stats = sorted(
        train_df.groupBy("season").agg(count("*"), sum_squares_col).collect()
    )
    if len(season_stats) < 2:
        return create_local_df(train_df.sparkSession, [], _WEIGHTS_SCHEMA)

    # Expanding window: model n is trained on seasons 0 through n and scores season n + 1.
    seasons, game_counts, sum_squares = zip(*season_stats)
    num_models = len(seasons) - 1
    stddevs = np.sqrt(np.cumsum(sum_squares, axis=0) / np.cumsum(game_counts)[:, None])[
        :num_models
    ]
    factors = 1 / np.where(stddevs > 0, stddevs, 1.0)
    models_by_season = {
        season: range(index, num_models) for index, season in enumerate(seasons)
    }
    stats_fn = partial(
        newton.distributed_sums, train_df, FORM_PREDICTORS, "season", models_by_season
    )
    weights = newton.minimize(
        stats_fn,
        factors,
        np.full(num_models, c),
        is_l1=np.zeros(num_models, dtype=bool),
    )
    return create_local_df(
        train_df.sparkSession,
        zip(seasons[1:], (weights * factors).tolist()),
        _WEIGHTS_SCHEMA,
    )
