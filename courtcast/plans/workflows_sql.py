"""DuckDB SQL equivalents of the batch jobs that do not train a model."""

from courtcast.plans.datasets_sql import (
    MATCHUP_KEYS_SQL,
    MATCHUP_SEED_GAP_SQL,
    SEEDED_GAMES_SQL,
)
from courtcast.plans.features_sql import (
    COACH_REGULAR_RATE_SQL,
    ENTRANT_COACHES_SQL,
    SEED_NUMBERS_SQL,
    TEAM_FEATURES_SQL,
)
from courtcast.plans.reports_sql import (
    COACH_RATE_COMPARISON_SQL,
    ENTRY_RANKING_SQL,
    SEED_GAP_PROBABILITY_SQL,
)
from courtcast.schemas import GAME_COLUMNS, RATES, RUN_INPUTS, SHOOTING_RATIOS, STATS

SEED_BASELINE_SUBMISSION_SQL = f"""
WITH gaps AS MATERIALIZED ({MATCHUP_SEED_GAP_SQL}),
chances AS (
    SELECT pair.seed_diff, {SEED_GAP_PROBABILITY_SQL} AS chance
    FROM (SELECT DISTINCT seed_diff FROM gaps) pair
    JOIN ({SEEDED_GAMES_SQL}) past ON abs(past.seed_diff) = abs(pair.seed_diff)
    GROUP BY pair.seed_diff
)
SELECT id, coalesce(chance, 0.5) AS pred FROM gaps LEFT JOIN chances USING (seed_diff)
"""

EXPLORE_FIELD_SQL = f"""
SELECT team_id, entry, position, coach_reg_win_rate, coach_tour_win_rate
FROM ({ENTRY_RANKING_SQL}) LEFT JOIN ({COACH_RATE_COMPARISON_SQL}) USING (season, team_id)
WHERE season = 2018
"""

_MISSING_TEAM_TEMPLATE = "NOT EXISTS (FROM ({teams}) known WHERE known.season = checked.season AND known.team_id = checked.{team})"
_BAD_COUNTS = [f"coalesce({side}_{stat}, -1) < 0" for side in "wl" for stat in STATS]
_BAD_SHOTS = [
    f"{side}_{made} > {side}_{attempted}"
    for side in "wl"
    for made, attempted in SHOOTING_RATIOS.values()
]
_GAME_ERROR_CONDITIONS = {
    "same_team": "w_team_id = l_team_id",
    "bad_score": "w_score IS NULL OR l_score IS NULL OR w_score <= l_score",
    "bad_loc": "w_loc IS NULL OR w_loc NOT IN ('H', 'A', 'N')",
}
_ERROR_CONDITIONS = {
    "entrants": {
        "bad_seed": _MISSING_TEAM_TEMPLATE.format(
            teams=f"FROM ({SEED_NUMBERS_SQL}) WHERE seed_int IS NOT NULL",
            team="team_id",
        ),
        "no_coach": _MISSING_TEAM_TEMPLATE.format(
            teams=ENTRANT_COACHES_SQL, team="team_id"
        ),
    },
    "regular_games": _GAME_ERROR_CONDITIONS,
    "box_scores": _GAME_ERROR_CONDITIONS
    | {"bad_stat": " OR ".join(_BAD_COUNTS + _BAD_SHOTS)},
    "tourney_games": _GAME_ERROR_CONDITIONS
    | {
        "no_entrant": " OR ".join(
            _MISSING_TEAM_TEMPLATE.format(teams="FROM entrants", team=f"{side}_team_id")
            for side in "wl"
        )
    },
    "matchups": {
        "bad_id": f"id IN (SELECT id FROM ({MATCHUP_KEYS_SQL}) WHERE NOT is_valid)"
    },
}
_BAD_ROWS = [
    *[
        (table, "repeated", "count(*) - count(DISTINCT checked)")
        for table in RUN_INPUTS
    ],
    *[
        (table, check, f"count(*) FILTER ({condition})")
        for table in _ERROR_CONDITIONS
        for check, condition in _ERROR_CONDITIONS[table].items()
    ],
]

VALIDATE_INPUTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{check}' AS check_name, count(*) AS row_count, {bad_rows} AS bad_rows
        FROM {table} checked"""
    for table, check, bad_rows in _BAD_ROWS
)

BACKFILL_TEAM_FEATURES_SQL = f"""
SELECT season, team_id, game_played, {", ".join(RATES)}
FROM ({TEAM_FEATURES_SQL})
WHERE season BETWEEN 2003 AND 2018
"""

LATEST_UPDATES_SQL = """
SELECT *, count(*) OVER (PARTITION BY season, day_num, low_team_id, high_team_id) AS versions
FROM (SELECT DISTINCT *, least(w_team_id, l_team_id) AS low_team_id, greatest(w_team_id, l_team_id) AS high_team_id
      FROM result_updates
      WHERE kind IN ('put', 'void') AND season IS NOT NULL AND day_num IS NOT NULL
        AND w_team_id IS NOT NULL AND l_team_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY season, day_num, low_team_id, high_team_id
                           ORDER BY issued_at DESC, update_id DESC) = 1
"""

MERGE_RESULT_UPDATES_SQL = f"""
WITH latest AS ({LATEST_UPDATES_SQL})
SELECT {", ".join(GAME_COLUMNS)}, update_id FROM latest WHERE kind = 'put'
UNION ALL
SELECT {", ".join(GAME_COLUMNS)}, NULL
FROM regular_games game
WHERE NOT EXISTS (FROM latest
                  WHERE latest.season = game.season AND latest.day_num = game.day_num
                    AND low_team_id = least(game.w_team_id, game.l_team_id)
                    AND high_team_id = greatest(game.w_team_id, game.l_team_id))
"""

REFRESH_COACH_RATES_SQL = f"""
WITH merged_games AS MATERIALIZED ({MERGE_RESULT_UPDATES_SQL})
SELECT season, team_id,
       CASE WHEN old.wins IS NULL THEN 'insert' WHEN new.wins IS NULL THEN 'delete' ELSE 'update' END AS change,
       old.wins AS old_wins, old.losses AS old_losses, old.coach_reg_win_rate AS old_rate,
       new.wins AS new_wins, new.losses AS new_losses, new.coach_reg_win_rate AS new_rate
FROM ({COACH_REGULAR_RATE_SQL}) old
FULL JOIN ({COACH_REGULAR_RATE_SQL.replace("regular_games", "merged_games")}) new USING (season, team_id)
WHERE old.wins IS DISTINCT FROM new.wins OR old.losses IS DISTINCT FROM new.losses
"""

_QUOTED_TEXT = '(?:[^"]|"")*'
_LINE_FIELD = f'(?:"{_QUOTED_TEXT}"|[^",][^,]*|)'
_RECORD_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",\r\n][^,\r\n]*|)'

COLUMN_TYPES_SQL = rf"""
WITH lines AS (
    SELECT DISTINCT file_id, line_no, regexp_replace(line_text, '^\x{{FEFF}}|\r$', '', 'g') AS text FROM result_lines
), split AS (
    SELECT file_id, line_no, regexp_full_match(text, '{_LINE_FIELD}(,{_LINE_FIELD})*') AS is_readable,
           [if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw)
            FOR raw IN regexp_extract_all(',' || text, ',({_LINE_FIELD})', 1)] AS fields
    FROM lines WHERE text <> ''
), headings AS (
    SELECT file_id, len(fields) AS width, unnest(fields) AS column_name, generate_subscripts(fields, 1) AS nth
    FROM split WHERE line_no = 0 AND is_readable
), cells AS (
    SELECT headings.*, is_readable AND len(fields) <= width AS is_accepted,
           if(is_accepted, nullif(nullif(trim(fields[nth], ' '), ''), 'NA'), NULL) AS value
    FROM headings LEFT JOIN (FROM split WHERE line_no > 0) USING (file_id)
)
SELECT file_id, (nth - 1)::INTEGER AS position, column_name,
       CASE WHEN NOT bool_and(regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
                THEN 'string'
            WHEN count(value) = 0 OR NOT bool_and(regexp_full_match(value, '[+-]?[0-9]+')) THEN 'double'
            WHEN count(TRY_CAST(value AS INTEGER)) = count(value) THEN 'int'
            WHEN count(TRY_CAST(value AS BIGINT)) = count(value) THEN 'bigint'
            ELSE 'double' END AS column_type,
       count(*) FILTER (is_accepted) AS row_count, count(*) FILTER (NOT is_accepted) AS rejected_lines,
       row_count - count(value) AS null_count
FROM cells GROUP BY file_id, nth, column_name
"""

IRREGULAR_RECORDS_SQL = rf"""
WITH RECURSIVE lines AS (
    SELECT DISTINCT file_id, line_no, regexp_replace(line_text, '^\x{{FEFF}}', '') AS text FROM result_lines
), quoting AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS nth FROM lines WHERE contains(text, '"')
), walk AS (
    SELECT file_id, nth - 1 AS nth, line_no, line_no AS first_line_no, 'closed' AS status FROM quoting WHERE nth = 1
    UNION ALL
    SELECT file_id, nth, line_no, first_line_no,
           CASE WHEN regexp_full_match(text, '({_RECORD_FIELD},)*"{_QUOTED_TEXT}') THEN 'unclosed'
                WHEN regexp_full_match(text, '({_RECORD_FIELD},)*{_RECORD_FIELD}\r?') THEN 'closed'
                ELSE 'broken' END
    FROM (SELECT own.* REPLACE (if(status = 'unclosed', '"' || text, text) AS text),
                 if(status = 'unclosed', walk.first_line_no, own.line_no) AS first_line_no
          FROM walk JOIN quoting own ON own.file_id = walk.file_id AND own.nth = walk.nth + 1)
), records AS (
    SELECT file_id, first_line_no, max(line_no) AS last_quote, arg_max(status, nth) AS status FROM walk GROUP BY ALL
)
SELECT file_id, first_line_no, max(line_no) AS last_line_no, count(*) AS line_count, status
FROM records JOIN lines USING (file_id)
WHERE line_no >= first_line_no AND (line_no <= last_quote OR status = 'unclosed')
GROUP BY ALL HAVING line_count > 1 OR status <> 'closed'
"""
