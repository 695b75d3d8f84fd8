"""Explain predictions by attributing each model's probability, and their blend, to the predictors.

Effects are Shapley values. The logistic and boosted models produce them in log odds, so they are rescaled to
probabilities with one factor per matchup, which preserves their proportions and additivity. Each matchup is explained
within its partition, so no shuffle is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, expr, lit

from courtcast.functions.probability import double_literal, sigmoid
from courtcast.models.ensemble import MODELS, Blend, Ensemble

# Below this change in log odds, use the sigmoid's derivative because rounding error would dominate the secant slope.
_MIN_LOG_ODDS_DELTA = 1e-6


def explain(
    ensemble: Ensemble, matchups: DataFrame, blend: Blend = Blend()
) -> DataFrame:
    """Return one row per predictor for each scored row of `request_predictors`, dropping unscored requests.

    Each row has the predictor's `value`, its effect on each model's probability, and the blended `effect`.
    A matchup's effects and its `baseline` (the probability when no predictor is known) sum to its unclipped blend.
    `rank` is 1 for the largest absolute effect, with ties broken by predictor name.
    """
    models = {name: getattr(ensemble, name) for name in MODELS}
    baselines = []
    shapley_cols = [
        model.shapley_values().alias(name) for name, model in models.items()
    ]
    df = matchups.filter("status = 'scored'").select(
        "id", *ensemble.predictors, *shapley_cols
    )
    for name, model in models.items():
        base_value = double_literal(model.expected_value())
        df = df.withColumn(
            f"{name}_move", aggregate(name, lit(0.0), lambda acc, x: acc + x)
        )
        factor = (
            _secant_slope_sql(base_value, f"{name}_move")
            if model.adds_log_odds
            else "1D"
        )
        df = df.withColumn(f"{name}_factor", expr(factor))
        baselines.append(sigmoid(base_value) if model.adds_log_odds else base_value)

    names_sql = ", ".join(f"'{name}'" for name in ensemble.predictors)
    values_sql = ", ".join(f"double({name})" for name in ensemble.predictors)
    effects = [f"{name}[nth] * {name}_factor" for name in MODELS]
    effects_sql = ", ".join(
        f"{effect} AS {name}_effect" for name, effect in zip(MODELS, effects)
    )
    entry_sql = f"""struct(-abs({blend.mean(effects)}) AS weakness, predictor AS predictor, array({values_sql})[nth] AS value,
                       {effects_sql}, {blend.mean(effects)} AS effect)"""
    ranking_sql = f"posexplode(sort_array(transform(array({names_sql}), (predictor, nth) -> {entry_sql}))) AS (place, entry)"
    ranked_df = df.selectExpr("id", ranking_sql).selectExpr(
        "id", "place + 1 AS rank", "entry.*"
    )
    return ranked_df.selectExpr(
        "* EXCEPT (weakness)", f"{blend.mean(baselines)} AS baseline"
    )


def summarize_effects(effects: DataFrame) -> DataFrame:
    """Aggregate `explain` output by predictor: mean and max absolute effect, and how often it is the top driver."""
    return effects.groupBy("predictor").agg(
        expr("avg(abs(effect)) AS mean_effect"),
        expr("max(abs(effect)) AS max_effect"),
        expr("count_if(rank = 1 AND effect <> 0) AS pairs_led"),
    )


def _secant_slope_sql(base_value: str, delta: str) -> str:
    """Build SQL for the change in probability per unit of log odds between `base_value` and `base_value + delta`."""
    p_mid = sigmoid(f"{base_value} + {delta} / 2")
    p_delta = f"{sigmoid(f'{base_value} + {delta}')} - {sigmoid(base_value)}"
    return f"if(abs({delta}) < {double_literal(_MIN_LOG_ODDS_DELTA)}, {p_mid} * (1 - {p_mid}), ({p_delta}) / {delta})"
