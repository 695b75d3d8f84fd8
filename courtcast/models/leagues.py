"""Fit a separate logistic regression model for each league.

The number of leagues grows with the data, so the per-league models are returned as a DataFrame. A league
whose games fit within one task's share of the rows is fitted in a single task. The few larger leagues are
fitted together in shared distributed passes.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from courtcast import settings
from courtcast.models import newton
from courtcast.models.logistic import LogisticSettings
from courtcast.operators.skew import find_oversized_groups
from courtcast.operators.training import scale_of
from courtcast.schemas import PREDICTORS
from courtcast.sources.scratch import materialize

_SCHEMA = "league_id bigint, predictor string, train_rows bigint, scale double, odds_ratio double"


def fit_league_models(games: DataFrame, c: float = LogisticSettings.c) -> DataFrame:
    """Return the training row count, scale and odds ratio for each league and predictor in `training_games`."""
    games = materialize(games.selectExpr("league_id", *PREDICTORS))
    spark = games.sparkSession
    rows_per_partition = games.count() // settings.shuffle_partitions(spark)
    hot_keys = find_oversized_groups(
        games, "league_id", max(rows_per_partition, settings.hot_key_rows(spark))
    )
    is_hot_key = col("league_id").isin(hot_keys)

    def fit_league(league_games: pa.Table) -> pa.Table:
        predictors = newton.predictor_matrix(league_games, PREDICTORS)
        stddevs = np.sqrt(np.mean(predictors**2, axis=0, keepdims=True))
        scales = np.where(stddevs > 0, stddevs, 1.0)
        league_id = league_games["league_id"][0].as_py()
        return _fit(
            [league_id],
            [len(league_games)],
            scales,
            partial(newton.local_sums, predictors),
            c,
        )

    models_df = (
        games.filter(~is_hot_key).groupBy("league_id").applyInArrow(fit_league, _SCHEMA)
    )
    return (
        models_df.unionByName(_fit_distributed(games.filter(is_hot_key), c))
        if hot_keys
        else models_df
    )


def _fit_distributed(games: DataFrame, c: float) -> DataFrame:
    stddevs = array(*[expr(scale_of(name)) for name in PREDICTORS])
    league_stats = games.groupBy("league_id").agg(expr("count(*)"), stddevs)
    league_ids, game_counts, scales = zip(*league_stats.collect())
    models_by_league = {
        league_id: [index] for index, league_id in enumerate(league_ids)
    }
    stats_fn = partial(
        newton.distributed_sums, games, PREDICTORS, "league_id", models_by_league
    )
    return games.sparkSession.createDataFrame(
        _fit(league_ids, game_counts, np.array(scales), stats_fn, c), _SCHEMA
    )


def _fit(
    league_ids: Sequence[int],
    game_counts: Sequence[int],
    scales: np.ndarray,
    stats_fn: newton.LossStatsFn,
    c: float,
) -> pa.Table:
    num_leagues = len(league_ids)
    weights = newton.minimize(
        stats_fn,
        1 / scales,
        np.full(num_leagues, c),
        is_l1=np.zeros(num_leagues, dtype=bool),
    )
    return pa.table(
        {
            "league_id": np.repeat(league_ids, len(PREDICTORS)),
            "predictor": list(PREDICTORS) * num_leagues,
            "train_rows": 2 * np.repeat(game_counts, len(PREDICTORS)),
            "scale": scales.ravel(),
            "odds_ratio": np.exp(weights).ravel(),
        }
    )
