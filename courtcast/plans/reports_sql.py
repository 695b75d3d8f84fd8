"""DuckDB SQL equivalents of the report queries."""

from courtcast.plans.datasets_sql import MATCHUP_KEYS_SQL, SEEDED_GAMES_SQL
from courtcast.plans.features_sql import (
    COACH_REGULAR_RATE_SQL,
    COACH_TOURNEY_RATE_SQL,
    ENTRANT_COACHES_SQL,
    DISTINCT_ENTRANTS_SQL,
    REGULAR_ATTRIBUTIONS_SQL,
    SEED_NUMBERS_SQL,
    STINTS_SQL,
    TOURNEY_GAMES_SQL,
)

ENTRY_RANKING_SQL = f"""
WITH field AS ({DISTINCT_ENTRANTS_SQL})
SELECT *, row_number() OVER (PARTITION BY season ORDER BY entry, team_id) - 1 AS position
FROM (SELECT now.season, now.team_id, count(earlier.season) AS entry
      FROM field now LEFT JOIN field earlier ON earlier.team_id = now.team_id AND earlier.season < now.season
      GROUP BY ALL)
"""

ENTRY_SUMMARY_SQL = f"""
SELECT season, count(*) AS teams, avg(entry) AS mean_entry, stddev_samp(entry) AS std_entry,
       min(entry) AS min_entry, quantile_cont(entry, 0.25) AS q25, quantile_cont(entry, 0.5) AS q50,
       quantile_cont(entry, 0.75) AS q75, max(entry) AS max_entry
FROM ({ENTRY_RANKING_SQL})
GROUP BY season
"""

COACH_RATE_COMPARISON_SQL = f"""
SELECT season, team_id, coach_name, coach_reg_win_rate, coach_tour_win_rate,
       tour.wins > 0 AND tour.losses > 0 AS proven
FROM ({ENTRANT_COACHES_SQL})
JOIN ({COACH_REGULAR_RATE_SQL}) USING (season, team_id)
JOIN ({COACH_TOURNEY_RATE_SQL}) tour USING (season, team_id)
"""

COACH_RATE_CORRELATION_SQL = f"""
SELECT season, count(*) AS teams, count(*) FILTER (proven) AS proven_teams,
       avg(coach_reg_win_rate) FILTER (proven) AS mean_reg_rate,
       avg(coach_tour_win_rate) FILTER (proven) AS mean_tour_rate,
       CASE WHEN count(DISTINCT coach_reg_win_rate) FILTER (proven) > 1
             AND count(DISTINCT coach_tour_win_rate) FILTER (proven) > 1
            THEN corr(coach_reg_win_rate, coach_tour_win_rate) FILTER (proven) END AS correlation
FROM ({COACH_RATE_COMPARISON_SQL})
GROUP BY season
"""

COACH_UNDERPERFORMERS_SQL = f"""
SELECT season, row_number() OVER (PARTITION BY season ORDER BY round(gap, 9) DESC, team_id)::INTEGER AS place,
       team_id, coach_name, coach_reg_win_rate, coach_tour_win_rate, gap
FROM (SELECT *, coach_reg_win_rate - coach_tour_win_rate AS gap FROM ({COACH_RATE_COMPARISON_SQL}))
WHERE proven AND gap > 0
QUALIFY place <= 10
"""

RECONCILE_COACH_NAMES_SQL = f"""
WITH named AS (
    SELECT *, nfc_normalize(lower(trim(coach_name, ' '))) AS plain FROM ({STINTS_SQL}) WHERE coach_name IS NOT NULL
), records AS (
    SELECT coach_name, count(*) FILTER (won) AS won, count(*) FILTER (NOT won) AS lost
    FROM ({REGULAR_ATTRIBUTIONS_SQL}) GROUP BY coach_name
), shared AS (
    SELECT plain, season FROM named WHERE last_day_num = 154 GROUP BY ALL HAVING count(DISTINCT team_id) > 1
)
SELECT coach_name, stints, count(*) OVER alike AS spellings,
       first(coach_name) OVER (PARTITION BY plain ORDER BY stints DESC, coach_name) AS main_name,
       coalesce(won, 0) AS wins, coalesce(lost, 0) AS losses,
       sum(won) OVER alike / sum(won + lost) OVER alike AS merged_win_rate,
       (SELECT count(*) FROM shared WHERE shared.plain = exact.plain) AS shared_seasons
FROM (SELECT coach_name, plain, count(*) AS stints FROM named GROUP BY ALL) exact LEFT JOIN records USING (coach_name)
WINDOW alike AS (PARTITION BY plain)
"""

SEED_PAIR_HISTORY_SQL = f"""
WITH seeds AS ({SEED_NUMBERS_SQL})
SELECT least(winner.seed_int, loser.seed_int) AS better_seed,
       greatest(winner.seed_int, loser.seed_int) AS worse_seed,
       count(*) AS games, count(*) FILTER (winner.seed_int > loser.seed_int) AS upsets,
       avg((winner.seed_int > loser.seed_int)::INTEGER) AS upset_rate
FROM ({TOURNEY_GAMES_SQL}) game
JOIN seeds winner ON winner.season = game.season AND winner.team_id = w_team_id
JOIN seeds loser ON loser.season = game.season AND loser.team_id = l_team_id
WHERE winner.seed_int <> loser.seed_int
GROUP BY ALL
"""

# Clipped win probability. Expects `pair` to be joined to `past` games with the same absolute seed gap.
SEED_GAP_PROBABILITY_SQL = """
CASE WHEN count(past.seed_diff) = 0 OR pair.seed_diff = 0 THEN 0.5
     ELSE least(greatest(avg((past.seed_diff = pair.seed_diff)::INTEGER), 0.05), 0.95) END
"""

SEED_BASELINE_LOG_LOSS_SQL = f"""
WITH games AS MATERIALIZED (SELECT * FROM ({SEEDED_GAMES_SQL}) WHERE seed_diff IS NOT NULL),
chances AS (
    SELECT pair.season, pair.seed_diff, {SEED_GAP_PROBABILITY_SQL} AS chance
    FROM (SELECT DISTINCT season, seed_diff FROM games) pair
    LEFT JOIN games past ON abs(past.seed_diff) = abs(pair.seed_diff) AND past.season < pair.season
    GROUP BY pair.season, pair.seed_diff
)
SELECT season, count(*) AS games, avg(-ln(chance)) AS log_loss,
       avg(CASE WHEN chance > 0.5 THEN 1 WHEN chance = 0.5 THEN 0.5 ELSE 0 END) AS accuracy
FROM games JOIN chances USING (season, seed_diff)
GROUP BY season
"""

_OPPONENT_RECORDS = """
SELECT season, team_id, opponent_id, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses
FROM (SELECT season, w_team_id AS team_id, l_team_id AS opponent_id, true AS won FROM regular_games
      UNION ALL
      SELECT season, l_team_id, w_team_id, false FROM regular_games)
WHERE team_id <> opponent_id
GROUP BY ALL
"""

MATCHUP_HISTORY_SQL = f"""
WITH pairs AS MATERIALIZED (SELECT * FROM ({MATCHUP_KEYS_SQL}) WHERE t1 <> t2),
meetings AS MATERIALIZED ({_OPPONENT_RECORDS}),
direct AS (
    SELECT id, sum(wins)::BIGINT AS t1_wins, sum(losses)::BIGINT AS t2_wins
    FROM pairs JOIN meetings ON team_id = t1 AND opponent_id = t2 AND meetings.season <= pairs.season
    GROUP BY id
),
common AS (
    SELECT id, count(*) AS opponents, sum(a.wins)::BIGINT AS a_wins, sum(a.losses)::BIGINT AS a_losses,
           sum(b.wins)::BIGINT AS b_wins, sum(b.losses)::BIGINT AS b_losses
    FROM pairs
    JOIN meetings a ON a.season = pairs.season AND a.team_id = t1
    JOIN meetings b ON b.season = pairs.season AND b.team_id = t2 AND b.opponent_id = a.opponent_id
    GROUP BY id
)
SELECT id, coalesce(t1_wins, 0) AS t1_wins, coalesce(t2_wins, 0) AS t2_wins,
       coalesce(opponents, 0) AS common_opponents,
       coalesce(a_wins, 0) AS t1_common_wins, coalesce(a_losses, 0) AS t1_common_losses,
       coalesce(b_wins, 0) AS t2_common_wins, coalesce(b_losses, 0) AS t2_common_losses
FROM pairs LEFT JOIN direct USING (id) LEFT JOIN common USING (id)
"""

SCHEDULE_STRENGTH_SQL = f"""
WITH meetings AS MATERIALIZED (SELECT *, wins + losses AS met FROM ({_OPPONENT_RECORDS})),
elsewhere AS (
    SELECT own.season, own.team_id, own.opponent_id, own.wins, own.met, sum(other.wins) / sum(other.met) AS rate
    FROM meetings own LEFT JOIN meetings other
      ON other.season = own.season AND other.team_id = own.opponent_id AND other.opponent_id <> own.team_id
    GROUP BY ALL
),
teams AS MATERIALIZED (
    SELECT season, team_id, sum(met)::BIGINT AS games, sum(wins) / sum(met) AS win_rate,
           sum(met * rate) / sum(met) FILTER (rate IS NOT NULL) AS opp_win_rate
    FROM elsewhere GROUP BY ALL
)
SELECT own.*,
       sum(met * other.opp_win_rate) / sum(met) FILTER (other.opp_win_rate IS NOT NULL) AS opp_opp_win_rate
FROM teams own
JOIN meetings USING (season, team_id)
JOIN teams other ON other.season = own.season AND other.team_id = opponent_id
GROUP BY ALL
"""

RECONCILE_RESULTS_SQL = """
SELECT * EXCLUDE (scores),
       CASE WHEN box_rows = 0 THEN 'no_box_score' WHEN regular_rows = 0 THEN 'no_result'
            WHEN scores > 1 THEN 'score_differs' WHEN regular_rows <> box_rows THEN 'count_differs' END AS problem
FROM (SELECT season, day_num, w_team_id, l_team_id,
             count(*) FILTER (NOT is_box) AS regular_rows, count(*) FILTER (is_box) AS box_rows,
             count(DISTINCT (w_score, l_score)) AS scores
      FROM (SELECT *, false AS is_box FROM regular_games UNION ALL BY NAME SELECT *, true AS is_box FROM box_scores)
      WHERE season BETWEEN 2003 AND 2018
      GROUP BY ALL)
WHERE problem IS NOT NULL
"""
