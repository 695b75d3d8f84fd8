"""DuckDB reference SQL for the predictor diagnostics."""

from courtcast.plans.datasets_sql import SCORING_FEATURES_SQL, TRAINING_SET_SQL
from courtcast.schemas import PREDICTORS

_COLUMNS = [*PREDICTORS, "result"]
_MAGNITUDES = f"""
SELECT unnest({list(PREDICTORS)}) AS predictor, abs(unnest([{", ".join(PREDICTORS)}])) AS magnitude
"""

PREDICTOR_CORRELATIONS_SQL = f"""
WITH cells AS MATERIALIZED (
    SELECT season, w_team_id, l_team_id, result, unnest(range({len(_COLUMNS)})) AS place,
           unnest({_COLUMNS}) AS name, unnest([{", ".join(_COLUMNS)}]) AS value
    FROM ({TRAINING_SET_SQL})
)
SELECT a.name AS column_a, b.name AS column_b, count(*) AS train_rows,
       if(var_pop(a.value) > 0 AND var_pop(b.value) > 0, corr(a.value, b.value), NULL) AS correlation
FROM cells a JOIN cells b USING (season, w_team_id, l_team_id, result)
WHERE a.place < b.place
GROUP BY ALL
"""

PREDICTOR_DRIFT_SQL = f"""
WITH trained AS (
    SELECT predictor, avg(magnitude) AS train_mean_abs, max(magnitude) AS train_max_abs
    FROM ({_MAGNITUDES} FROM ({TRAINING_SET_SQL}))
    GROUP BY ALL
)
SELECT predictor, train_mean_abs, train_max_abs,
       count(magnitude) AS score_values, count(asked.predictor) - count(magnitude) AS score_nulls,
       avg(magnitude) AS score_mean_abs, count(*) FILTER (magnitude > train_max_abs + 1e-9) AS beyond_training
FROM (SELECT unnest({list(PREDICTORS)}) AS predictor)
LEFT JOIN trained USING (predictor)
LEFT JOIN ({_MAGNITUDES} FROM ({SCORING_FEATURES_SQL})) asked USING (predictor)
GROUP BY ALL
"""
