"""DuckDB reference SQL for the feature queries."""

from courtcast.schemas import PER_GAME_RATES, SHOOTING_RATIOS, STATS

DISTINCT_ENTRANTS_SQL = "SELECT DISTINCT season, team_id FROM entrants"
STINTS_SQL = "SELECT DISTINCT * FROM coach_stints"
TOURNEY_GAMES_SQL = (
    "SELECT DISTINCT season, day_num, w_team_id, l_team_id FROM tourney_games"
)

SEED_NUMBERS_SQL = """
SELECT DISTINCT season, team_id, seed_code,
       TRY_CAST(array_to_string(regexp_extract_all(seed_code, '[0-9]'), '') AS INTEGER) AS seed_int
FROM entrants
"""

ENTRANT_COACHES_SQL = """
SELECT DISTINCT season, team_id, coach_name
FROM coach_stints SEMI JOIN entrants USING (season, team_id)
WHERE last_day_num = 154
"""

_SIDES_TEMPLATE = """
SELECT season, day_num, w_team_id AS team_id, true AS won FROM {games}
UNION ALL
SELECT season, day_num, l_team_id, false FROM {games}
"""
_REGULAR_SIDES = _SIDES_TEMPLATE.format(games="regular_games")
_TOURNEY_SIDES = _SIDES_TEMPLATE.format(games=f"({TOURNEY_GAMES_SQL})")

REGULAR_ATTRIBUTIONS_SQL = f"""
SELECT season, coach_name, won FROM ({_REGULAR_SIDES}) JOIN ({STINTS_SQL}) USING (season, team_id)
"""
_TOURNEY_ATTRIBUTIONS = f"""
SELECT season, coach_name, won FROM ({_TOURNEY_SIDES}) JOIN ({STINTS_SQL}) USING (season, team_id)
"""
_STINT_ATTRIBUTIONS = f"""
SELECT game.season, coach_name, won
FROM ({_REGULAR_SIDES}) game ASOF JOIN ({STINTS_SQL}) stint
  ON game.season = stint.season AND game.team_id = stint.team_id AND game.day_num <= stint.last_day_num
"""

_RECORDS_TEMPLATE = f"""
SELECT coach.season, coach.team_id, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses
FROM ({ENTRANT_COACHES_SQL}) coach LEFT JOIN ({{credits}}) credit
  ON credit.coach_name = coach.coach_name AND credit.season {{up_to}} coach.season
GROUP BY ALL
"""
_REGULAR_RECORDS = _RECORDS_TEMPLATE.format(
    credits=REGULAR_ATTRIBUTIONS_SQL, up_to="<="
)
_STINT_RECORDS = _RECORDS_TEMPLATE.format(credits=_STINT_ATTRIBUTIONS, up_to="<=")
_TOURNEY_RECORDS = _RECORDS_TEMPLATE.format(credits=_TOURNEY_ATTRIBUTIONS, up_to="<")

COACH_REGULAR_RATE_SQL = f"""
SELECT *, wins / (wins + losses) AS coach_reg_win_rate FROM ({_REGULAR_RECORDS}) WHERE wins > 0 AND losses > 0
"""

COACH_RATE_BY_STINT_SQL = f"""
SELECT *, wins / (wins + losses) AS coach_reg_win_rate FROM ({_STINT_RECORDS}) WHERE wins > 0 AND losses > 0
"""

COACH_TOURNEY_RATE_SQL = f"""
SELECT *, CASE WHEN wins > 0 AND losses > 0 THEN wins / (wins + losses) ELSE 0.5 END AS coach_tour_win_rate
FROM ({_TOURNEY_RECORDS})
"""

COACH_RATES_ONE_SIDED_SQL = f"""
SELECT season, team_id,
       reg.wins AS reg_wins, reg.losses AS reg_losses, tour.wins AS tour_wins, tour.losses AS tour_losses,
       reg.wins / nullif(reg.wins + reg.losses, 0) AS coach_reg_win_rate,
       coalesce(tour.wins / nullif(tour.wins + tour.losses, 0), 0.5) AS coach_tour_win_rate
FROM ({_REGULAR_RECORDS}) reg JOIN ({_TOURNEY_RECORDS}) tour USING (season, team_id)
"""

BOX_SIDES_SQL = f"""
SELECT season, w_team_id AS team_id, l_team_id AS opponent_id, true AS won,
       {", ".join(f"coalesce(w_{stat}, 0) AS own_{stat}" for stat in STATS)}
FROM box_scores
UNION ALL
SELECT season, l_team_id, w_team_id, false, {", ".join(f"coalesce(l_{stat}, 0)" for stat in STATS)}
FROM box_scores
"""
TOTAL_COLUMNS = ", ".join(f"sum(own_{stat})::BIGINT AS total_{stat}" for stat in STATS)
RATIO_COLUMNS = ", ".join(
    f"total_{made} / nullif(total_{attempted}, 0) AS {ratio}"
    for ratio, (made, attempted) in SHOOTING_RATIOS.items()
)
_RATE_COLUMNS = ", ".join(
    f"total_{stat} / game_played AS {rate}" for rate, stat in PER_GAME_RATES.items()
)

TEAM_SEASON_STATS_SQL = f"""
WITH field AS ({DISTINCT_ENTRANTS_SQL}),
sides AS (SELECT * FROM ({BOX_SIDES_SQL}) JOIN field USING (season, team_id)),
field_losses AS (
    SELECT sides.* FROM sides JOIN field ON field.season = sides.season AND field.team_id = sides.opponent_id
    WHERE NOT won
),
played AS (
    SELECT season, team_id, count(*) AS game_played
    FROM (SELECT * FROM sides WHERE won UNION ALL SELECT * FROM field_losses)
    GROUP BY ALL
),
totals AS (
    SELECT season, team_id, {TOTAL_COLUMNS}
    FROM (SELECT * FROM sides WHERE won
          UNION ALL
          SELECT * FROM sides SEMI JOIN field_losses USING (season, team_id) WHERE NOT won)
    GROUP BY ALL
)
SELECT *, {RATIO_COLUMNS}, {_RATE_COLUMNS} FROM totals JOIN played USING (season, team_id)
"""

TEAM_STATS_ALL_LOSSES_SQL = f"""
SELECT *, {RATIO_COLUMNS}, {_RATE_COLUMNS}
FROM (SELECT season, team_id, {TOTAL_COLUMNS}, count(*) AS game_played
      FROM ({BOX_SIDES_SQL}) JOIN ({DISTINCT_ENTRANTS_SQL}) USING (season, team_id)
      GROUP BY ALL)
"""

TEAM_FEATURES_SQL = f"""
SELECT season, team_id, coach_reg_win_rate, coach_tour_win_rate, stats.* EXCLUDE (season, team_id)
FROM ({COACH_REGULAR_RATE_SQL})
JOIN ({COACH_TOURNEY_RATE_SQL}) USING (season, team_id)
JOIN ({TEAM_SEASON_STATS_SQL}) stats USING (season, team_id)
"""
