"""DuckDB reference SQL for the training and request queries."""

from courtcast.plans.features_sql import (
    COACH_REGULAR_RATE_SQL,
    ENTRANT_COACHES_SQL,
    DISTINCT_ENTRANTS_SQL,
    SEED_NUMBERS_SQL,
    TEAM_FEATURES_SQL,
    TEAM_SEASON_STATS_SQL,
    TOURNEY_GAMES_SQL,
)
from courtcast.schemas import PREDICTORS, RATES

SEEDED_GAMES_SQL = f"""
WITH seeds AS ({SEED_NUMBERS_SQL})
SELECT game.season, w_team_id, l_team_id,
       winner.seed_int AS w_seed, loser.seed_int AS l_seed, winner.seed_int - loser.seed_int AS seed_diff
FROM ({TOURNEY_GAMES_SQL}) game
JOIN seeds loser ON loser.season = game.season AND loser.team_id = l_team_id
LEFT JOIN seeds winner ON winner.season = game.season AND winner.team_id = w_team_id
WHERE game.season BETWEEN 2003 AND 2017
"""

GAME_FEATURE_DIFFS_SQL = f"""
WITH features AS MATERIALIZED ({TEAM_FEATURES_SQL})
SELECT game.season, w_team_id, l_team_id, seed_diff,
       {", ".join(f"winner.{rate} - loser.{rate} AS {rate}_diff" for rate in RATES)}
FROM ({SEEDED_GAMES_SQL}) game
JOIN features winner ON winner.season = game.season AND winner.team_id = w_team_id
JOIN features loser ON loser.season = game.season AND loser.team_id = l_team_id
"""

_TRAINING_GAMES = f"""
SELECT * FROM ({GAME_FEATURE_DIFFS_SQL}) WHERE {" + ".join(PREDICTORS)} IS NOT NULL
"""

TRAINING_SET_SQL = f"""
WITH games AS MATERIALIZED ({_TRAINING_GAMES})
SELECT season, w_team_id, l_team_id, 1 AS result, {", ".join(PREDICTORS)} FROM games
UNION ALL
SELECT season, w_team_id, l_team_id, 0, {", ".join(f"0 - {name}" for name in PREDICTORS)} FROM games
"""

_STANDARDIZE_TEMPLATE = "{0} / coalesce(nullif(stddev_pop({0}) OVER (), 0), 1) AS {0}"
STANDARDIZED_FEATURES_SQL = f"""
SELECT season, w_team_id, l_team_id, result, {", ".join(map(_STANDARDIZE_TEMPLATE.format, PREDICTORS))}
FROM ({TRAINING_SET_SQL})
"""

CV_FOLDS_SQL = f"""
SELECT season, w_team_id, l_team_id, unnest([1, 0]) AS result, fold
FROM (SELECT *, (ntile(5) OVER (ORDER BY season, day_num, w_team_id, l_team_id) - 1)::INTEGER AS fold
      FROM ({_TRAINING_GAMES}) JOIN ({TOURNEY_GAMES_SQL}) USING (season, w_team_id, l_team_id))
"""

_COVERAGE_TEMPLATE = """
SELECT season, count(*) AS remaining
FROM games
SEMI JOIN {teams} winner ON winner.season = games.season AND winner.team_id = w_team_id
SEMI JOIN {teams} loser ON loser.season = games.season AND loser.team_id = l_team_id
GROUP BY ALL
"""

FEATURE_COVERAGE_SQL = f"""
WITH games AS (SELECT * FROM ({TOURNEY_GAMES_SQL}) WHERE season BETWEEN 2003 AND 2017),
entered AS ({DISTINCT_ENTRANTS_SQL}),
coached AS ({ENTRANT_COACHES_SQL}),
rated AS MATERIALIZED ({COACH_REGULAR_RATE_SQL}),
measured AS MATERIALIZED (SELECT * FROM rated SEMI JOIN ({TEAM_SEASON_STATS_SQL}) USING (season, team_id)),
funnel AS (
    SELECT season, count(*) AS remaining, 0 AS step FROM games GROUP BY ALL
    UNION ALL SELECT *, 1 FROM ({_COVERAGE_TEMPLATE.format(teams="entered")})
    UNION ALL SELECT *, 2 FROM ({_COVERAGE_TEMPLATE.format(teams="coached")})
    UNION ALL SELECT *, 3 FROM ({_COVERAGE_TEMPLATE.format(teams="rated")})
    UNION ALL SELECT *, 4 FROM ({_COVERAGE_TEMPLATE.format(teams="measured")})
    UNION ALL SELECT season, count(*), 5 FROM ({_TRAINING_GAMES}) GROUP BY season
),
steps AS (
    SELECT season,
           {", ".join(f"coalesce(max(remaining) FILTER (step = {n}), 0) AS after_{n}" for n in range(6))}
    FROM funnel GROUP BY season
)
SELECT season, after_0 AS games, after_0 - after_1 AS no_entrant, after_1 - after_2 AS no_coach,
       after_2 - after_3 AS no_coach_rate, after_3 - after_4 AS no_stats,
       after_4 - after_5 AS null_predictor, after_5 AS used
FROM steps
"""

MATCHUP_KEYS_SQL = """
WITH pieces AS (SELECT DISTINCT id, string_split(id, '_') AS piece FROM matchups),
numbers AS (
    SELECT id,
           TRY_CAST(piece[1] AS INTEGER) AS a, TRY_CAST(piece[2] AS BIGINT) AS b, TRY_CAST(piece[3] AS BIGINT) AS c,
           [regexp_full_match(text, ' *[0-9]+ *') FOR text IN piece] = [true, true, true]
               AND a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AS is_valid
    FROM pieces
)
SELECT id, is_valid, if(is_valid, a, NULL) AS season, if(is_valid, b, NULL) AS t1, if(is_valid, c, NULL) AS t2
FROM numbers
"""

MATCHUP_SEED_GAP_SQL = f"""
WITH seeds AS ({SEED_NUMBERS_SQL})
SELECT id,
       CASE WHEN NOT is_valid THEN 'bad_id' WHEN a.seed_int - b.seed_int IS NULL THEN 'unseeded' ELSE 'ok' END
           AS status,
       a.seed_int AS t1_seed, b.seed_int AS t2_seed, a.seed_int - b.seed_int AS seed_diff
FROM ({MATCHUP_KEYS_SQL}) pair
LEFT JOIN seeds a ON a.season = pair.season AND a.team_id = t1
LEFT JOIN seeds b ON b.season = pair.season AND b.team_id = t2
"""

SCORING_FEATURES_SQL = f"""
WITH features AS MATERIALIZED ({TEAM_FEATURES_SQL})
SELECT id, pair.season, t1, t2, seed_diff,
       {", ".join(f"a.{rate} - b.{rate} AS {rate}_diff" for rate in RATES if rate != "ftr")}
FROM ({MATCHUP_KEYS_SQL}) pair
JOIN ({MATCHUP_SEED_GAP_SQL}) USING (id)
JOIN features a ON a.season = pair.season AND a.team_id = t1
JOIN features b ON b.season = pair.season AND b.team_id = t2
WHERE status = 'ok'
"""

ALL_MATCHUPS_SQL = """
WITH field AS (SELECT DISTINCT season, league_id, team_id FROM entrants WHERE season BETWEEN 2014 AND 2018),
pairings AS (
    SELECT concat_ws('_', season, a.team_id, b.team_id) AS id, season, league_id, a.team_id AS t1, b.team_id AS t2
    FROM field a JOIN field b USING (season, league_id)
    WHERE a.team_id < b.team_id
)
SELECT *, id IN (SELECT id FROM matchups UNION SELECT id FROM past_matchups) AS requested FROM pairings
"""
