"""Diagnostics for predictor importance and for drift between training games and scoring requests."""

import itertools
import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.frames import create_local_df
from courtcast.functions.probability import double_literal
from courtcast.models.data import TrainingData
from courtcast.models.logistic import (
    FitSpec,
    LogisticSettings,
    fit_together,
    fold_losses,
    held_out_losses,
)
from courtcast.models.validation import mean_loss
from courtcast.operators.features import (
    FeatureRules,
    career_records,
    filter_history,
    build_profiles,
)
from courtcast.operators.team_stats import box_totals
from courtcast.operators.training import training_games
from courtcast.schemas import PREDICTORS
from courtcast.session import run_concurrently
from courtcast.settings import TRAINING_SEASONS
from courtcast.sources.inputs import History
from courtcast.sources.scratch import materialize

# The default feature rules, plus one variant for each individual correction.
FEATURE_VARIANTS = {
    "reference": FeatureRules(),
    "all_losses": FeatureRules(losses="all"),
    "by_stint": FeatureRules(attribution="stint"),
    "one_sided": FeatureRules(require_both=False),
}

# Exceeding the training maximum by no more than this is treated as rounding error.
_DRIFT_TOLERANCE = 1e-9


def predictor_ablation(data: TrainingData) -> DataFrame:
    """Return the logistic model's cross-validated log loss with each predictor excluded, plus a 'none' baseline."""
    excluded_predictors = [None, *PREDICTORS]
    losses = fold_losses(
        data, [LogisticSettings(left_out=name) for name in excluded_predictors]
    )
    rows = [
        (name or "none", mean_loss(losses_by_fold))
        for name, losses_by_fold in zip(excluded_predictors, losses)
    ]
    return create_local_df(data.spark, rows, "left_out string, mean_log_loss double")


def unscaled_scoring_loss(data: TrainingData) -> DataFrame:
    """Return the logistic model's held-out log loss per fold, with and without scaling at scoring time.

    Fitting on standardised predictors but scoring raw ones is an easy mistake that raises no error.
    """
    folds = list(data.fold_games)
    models = fit_together(data, [FitSpec(held_out=fold) for fold in folds])
    scaled = held_out_losses(data, list(zip(models, folds)))
    unscaled = held_out_losses(
        data, [(model.without_scaling(), fold) for model, fold in zip(models, folds)]
    )
    return create_local_df(
        data.spark,
        zip(folds, scaled, unscaled),
        "fold int, log_loss double, unscaled_log_loss double",
    )


def compare_feature_rules(
    history: History, variants: Mapping[str, FeatureRules] = FEATURE_VARIANTS
) -> DataFrame:
    """Return the logistic model's cross-validated log loss for each named set of feature rules.

    All variants reuse the box-score totals, and those with the same attribution reuse the coach records.
    """
    spark = history.entrants.sparkSession
    history = filter_history(history, TRAINING_SEASONS)
    career_keys = sorted(
        {(rules.attribution, rules.last_day) for rules in variants.values()}
    )
    shared_dfs = [
        box_totals(history.entrants, history.box_scores),
        *[career_records(history, *key) for key in career_keys],
    ]
    totals, *records = run_concurrently(
        spark, [partial(materialize, df) for df in shared_dfs]
    )
    records_by_key = dict(zip(career_keys, records))

    def evaluate_variant(name: str, rules: FeatureRules) -> tuple:
        profiles = build_profiles(
            totals, records_by_key[rules.attribution, rules.last_day], rules
        )
        data = TrainingData.prepare(
            training_games(history.tourney_games, profiles), folds=True
        )
        return (
            name,
            data.row_count(),
            mean_loss(fold_losses(data, [LogisticSettings()])[0]),
        )

    rows = run_concurrently(
        spark,
        [partial(evaluate_variant, name, rules) for name, rules in variants.items()],
    )
    return create_local_df(
        spark, rows, "variant string, train_rows bigint, mean_log_loss double"
    )


def predictor_correlations(games: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations among the predictors and `result` over the mirrored rows.

    Mirroring negates every centred column, so it is enough to sum products over `training_games`,
    where the centred result is always 0.5.
    """
    centred_exprs = {name: f"double({name})" for name in PREDICTORS} | {
        "result": "0.5D"
    }
    products_df = (
        games.selectExpr(
            "*",
            f"posexplode(array({', '.join(centred_exprs.values())})) AS (position, value)",
        )
        .groupBy("position")
        .agg(
            F.expr("2 * count(*) AS train_rows"),
            *[
                F.expr(f"sum(value * {expr}) AS {name}")
                for name, expr in centred_exprs.items()
            ],
        )
    )
    sums = dict(zip(centred_exprs, sorted(products_df.collect())))
    train_rows = sums["result"].train_rows if sums else 0

    def pearson(a: str, b: str) -> float | None:
        denominator = math.sqrt(sums[a][a] * sums[b][b]) if sums else 0.0
        return max(-1.0, min(1.0, sums[a][b] / denominator)) if denominator else None

    return create_local_df(
        games.sparkSession,
        [
            (a, b, train_rows, pearson(a, b))
            for a, b in itertools.combinations(centred_exprs, 2)
        ],
        "column_a string, column_b string, train_rows bigint, correlation double",
    )


def predictor_drift(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Compare each predictor's absolute values between `training_games` and `scoring_features`."""
    stat_exprs = [
        f"array(avg(abs({name})), double(max(abs({name}))))" for name in PREDICTORS
    ]
    training_stats = training_df.selectExpr(*stat_exprs).collect()[0]
    comparisons = [
        f"""struct('{name}' AS predictor,
                   {double_literal(mean_abs)} AS train_mean_abs,
                   {double_literal(max_abs)} AS train_max_abs,
                   count({name}) AS score_values,
                   count_if({name} IS NULL) AS score_nulls,
                   avg(abs({name})) AS score_mean_abs,
                   count_if(abs({name}) - {double_literal(max_abs)} > {double_literal(_DRIFT_TOLERANCE)}) AS beyond_training)"""
        for name, (mean_abs, max_abs) in zip(PREDICTORS, training_stats)
    ]
    return scoring_df.selectExpr(
        f"array({', '.join(comparisons)}) AS report"
    ).selectExpr("inline(report)")
