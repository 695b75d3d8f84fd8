"""Opponent-based statistics: head-to-head records, common opponents and strength of schedule."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from courtcast.frames import union_all
from courtcast.operators.games import (
    drop_same_team_games,
    opponent_records,
    head_to_head_records,
    team_records,
)
from courtcast.operators.pairs import MATCHUP_TEAM_COLUMNS, join_both_teams
from courtcast.operators.requests import decode_requests
from courtcast.operators.skew import HotKeys, many_to_many_join, skew_join
from courtcast.schemas import BY_TEAM, TEAM_KEY
from courtcast.sources.scratch import materialize

_PAIR_KEY = ["season", "t1", "t2"]
_HISTORY_COUNTS = (
    "t1_wins",
    "t2_wins",
    "common_opponents",
    "t1_common_wins",
    "t1_common_losses",
    "t2_common_wins",
    "t2_common_losses",
)


def schedule_strength(regular_games: DataFrame) -> DataFrame:
    """Compute the season win rate of each team, its opponents and its opponents' opponents.

    An opponent's rate excludes its games against the team itself and is weighted by how often the two played.
    Each level is one hop in the opponent graph: a team's metric is joined to its edges and averaged by
    the team at the other end. Two-hop paths are never enumerated, so the cost of a high-degree team is
    linear in its number of games.
    """
    edges = opponent_records(
        materialize(head_to_head_records(regular_games))
    ).selectExpr(*TEAM_KEY, "opponent_id", "wins AS won", "wins + losses AS met")
    hot_keys = HotKeys.find(edges, BY_TEAM)
    records = team_records(drop_same_team_games(regular_games)).selectExpr(
        *TEAM_KEY, "wins", "wins + losses AS games"
    )
    adjusted_win_rate_sql = "try_divide(wins - won, games - met)"
    opp_rates = _average_over_opponents(
        hot_keys.join(edges, records, BY_TEAM), adjusted_win_rate_sql, "opp_win_rate"
    )
    opp_opp_rates = _average_over_opponents(
        hot_keys.join(edges, opp_rates, BY_TEAM), "opp_win_rate", "opp_opp_win_rate"
    )
    return (
        records.join(opp_rates, BY_TEAM)
        .join(opp_opp_rates, BY_TEAM)
        .selectExpr(
            *TEAM_KEY,
            "games",
            "wins / games AS win_rate",
            "opp_win_rate",
            "opp_opp_win_rate",
        )
    )


def _average_over_opponents(
    edges: DataFrame, metric_sql: str, output_column: str
) -> DataFrame:
    """Average a metric over each team's opponents, weighted by games against each and ignoring nulls."""
    return (
        edges.selectExpr(
            "season", "opponent_id AS team_id", "met", f"{metric_sql} AS figure"
        )
        .groupBy(*BY_TEAM)
        .agg(
            expr(
                f"sum(met * figure) / sum(if(figure IS NULL, NULL, met)) AS {output_column}"
            )
        )
    )


def matchup_history(requests: DataFrame, regular_games: DataFrame) -> DataFrame:
    """Return head-to-head and common-opponent records for each valid request with two different teams.

    Head-to-head wins cover all seasons up to and including the requested one. Common opponents are other
    teams that both played in the requested season.
    """
    valid_requests = materialize(
        decode_requests(requests).filter("t1 <> t2").select("id", *_PAIR_KEY)
    )
    min_season, max_season = valid_requests.selectExpr(
        "min(season)", "max(season)"
    ).first()
    # Earlier seasons are read only once, for the head-to-head records, so they need not be materialized.
    in_range_records = materialize(
        head_to_head_records(
            regular_games.filter(col("season").between(min_season, max_season))
        )
    )
    history = in_range_records.unionByName(
        head_to_head_records(regular_games.filter(col("season") < min_season))
    )

    counts = union_all(
        [
            _head_to_head(valid_requests, history),
            _common_opponent_records(
                valid_requests, opponent_records(in_range_records)
            ),
        ]
    )
    return counts.groupBy("id").agg(
        *[expr(f"coalesce(sum({name}), 0) AS {name}") for name in _HISTORY_COUNTS]
    )


def _head_to_head(requests: DataFrame, head_to_head: DataFrame) -> DataFrame:
    """Return win counts per request and season in which its teams met, with at least one row per request."""
    matchups = requests.selectExpr(
        "id",
        "season AS until",
        "t1",
        "least(t1, t2) AS low_team_id",
        "greatest(t1, t2) AS high_team_id",
    )
    return skew_join(
        matchups, head_to_head, ["low_team_id", "high_team_id"], "left"
    ).selectExpr(
        "id",
        "if(season <= until, if(t1 = low_team_id, low_wins, high_wins), 0) AS t1_wins",
        "if(season <= until, if(t1 = low_team_id, high_wins, low_wins), 0) AS t2_wins",
    )


def _common_opponent_records(requests: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per request and common opponent.

    Only the lower-degree team's opponents are enumerated; each is then looked up in the other team's
    edges. The cost of a request is therefore bounded by the smaller of the two degrees.
    """
    degrees = edges.groupBy(*BY_TEAM).agg(expr("count(*) AS opponents"))
    oriented_requests = materialize(
        join_both_teams(requests, degrees, MATCHUP_TEAM_COLUMNS)
        .selectExpr("*", "t1_opponents <= t2_opponents AS from_t1")
        .filter("from_t1 IS NOT NULL")
        .selectExpr(
            "id",
            "season",
            "from_t1",
            "if(from_t1, t1, t2) AS team_id",
            "if(from_t1, t2, t1) AS rival_id",
        )
    )
    candidates = many_to_many_join(oriented_requests, edges, BY_TEAM)

    join_keys = ["opponent_id", "rival_id", "season"]
    rival_edges = edges.selectExpr(
        "season",
        "team_id AS rival_id",
        "opponent_id",
        "wins AS rival_wins",
        "losses AS rival_losses",
    )
    # Each join key occurs at most once per request, so it can be hot only if its rival appears in many requests.
    if HotKeys.find(oriented_requests, ["rival_id", "season"]).pieces is None:
        common_opponents = candidates.join(rival_edges, join_keys)
    else:
        common_opponents = skew_join(materialize(candidates), rival_edges, join_keys)
    return common_opponents.selectExpr(
        "id",
        "1L AS common_opponents",
        "if(from_t1, wins, rival_wins) AS t1_common_wins",
        "if(from_t1, losses, rival_losses) AS t1_common_losses",
        "if(from_t1, rival_wins, wins) AS t2_common_wins",
        "if(from_t1, rival_losses, losses) AS t2_common_losses",
    )
