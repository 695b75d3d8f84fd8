"""DuckDB SQL equivalents of the streaming jobs, evaluated in batch over the full input."""

from courtcast.plans.features_sql import (
    BOX_SIDES_SQL,
    RATIO_COLUMNS,
    REGULAR_ATTRIBUTIONS_SQL,
    TOTAL_COLUMNS,
)
from courtcast.plans.workflows_sql import LATEST_UPDATES_SQL

TEAM_TOTALS_SQL = f"""
SELECT *, {RATIO_COLUMNS}
FROM (SELECT season, team_id, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses, {TOTAL_COLUMNS}
      FROM ({BOX_SIDES_SQL})
      GROUP BY ALL)
"""

COACH_RECORDS_SQL = f"""
SELECT coach_name, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
       avg(won::INTEGER) AS win_rate, max(season) AS last_season
FROM ({REGULAR_ATTRIBUTIONS_SQL})
WHERE coach_name IS NOT NULL
GROUP BY coach_name
"""

GAME_STATES_SQL = f"""
SELECT season, day_num, low_team_id, high_team_id, update_id, kind, w_team_id, w_score, l_score, versions
FROM ({LATEST_UPDATES_SQL})
"""

DAILY_UPDATES_SQL = """
SELECT make_timestamp(epoch_us(issued_at))::DATE AS issued_on, count(*) AS updates,
       count(*) FILTER (kind = 'void') AS voids, count(*) FILTER (delay > 3600) AS late_updates,
       max(delay) AS max_delay_seconds
FROM (SELECT DISTINCT *, floor((epoch_us(received_at) - epoch_us(issued_at)) / 1e6)::BIGINT AS delay
      FROM result_updates)
GROUP BY ALL
"""
