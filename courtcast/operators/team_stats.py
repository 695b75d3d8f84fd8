"""Season box-score statistics for each entrant."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from courtcast.operators.entrants import seeded_entrants
from courtcast.operators.membership import Members
from courtcast.operators.skew import never_broadcast
from courtcast.schemas import (
    BY_TEAM,
    PER_GAME_RATES,
    SHOOTING_RATIOS,
    STATS,
    TEAM_KEY,
    TOTALS,
)

LossRule = Literal["vs_field", "all"]

STAT_COLUMNS = (*TOTALS, "game_played", *SHOOTING_RATIOS, *PER_GAME_RATES)

# Maps each loss rule to the `box_totals` column used as its loss count.
_COUNTED_LOSSES = {"vs_field": "field_losses", "all": "l_games"}


def shooting_ratio_exprs() -> list[str]:
    """Return SQL for the three shooting ratios from the `total_` columns (null if there are no attempts)."""
    return [
        f"try_divide(total_{made}, total_{attempted}) AS {ratio}"
        for ratio, (made, attempted) in SHOOTING_RATIOS.items()
    ]


def per_game_rate_exprs() -> list[str]:
    """Return SQL for the seven per-game rates from the `total_` columns (null if there are no games)."""
    return [
        f"try_divide(total_{stat}, game_played) AS {rate}"
        for rate, stat in PER_GAME_RATES.items()
    ]


def box_totals(entrants: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Return each entrant's seed, box-score totals for wins (`w_`) and losses (`l_`), and `field_losses`.

    Wins and losses are aggregated separately: they read different columns, and each shuffles only its own
    partial sums. Non-entrants are filtered out first, and a game is shuffled for the `field_losses` count
    only if both teams may be entrants. All aggregates end up co-partitioned by season and team, so joining
    them needs no further shuffle.
    """
    members = Members.of(entrants, BY_TEAM)
    by_winner, by_loser = (
        box_scores.withColumn("team_id", col(f"{side}_team_id")) for side in "wl"
    )
    wins = members.thin(by_winner)
    losses = members.thin(by_loser)
    pairings = losses.selectExpr("season", "w_team_id AS team_id", "l_team_id")
    losses_to_entrants = (
        members.restrict(pairings, like=by_winner)
        .groupBy(expr("l_team_id AS team_id"), "season")
        .agg(expr("count(*) AS field_losses"))
    )
    totals = seeded_entrants(entrants)
    for aggregate in (
        losses_to_entrants,
        _side_totals(wins, "w"),
        _side_totals(losses, "l"),
    ):
        totals = totals.join(
            aggregate if members.key_filter is None else never_broadcast(aggregate),
            BY_TEAM,
            "left",
        )
    return totals


def _side_totals(box_scores: DataFrame, side: str) -> DataFrame:
    return box_scores.groupBy(*BY_TEAM).agg(
        expr(f"count(*) AS {side}_games"),
        *[expr(f"sum({side}_{stat}) AS {side}_{stat}") for stat in STATS],
    )


def entrant_stats(totals: DataFrame, losses: LossRule = "vs_field") -> DataFrame:
    """Compute season totals and rates from `box_totals`. Entrants without games have `game_played` 0.

    With "vs_field", which the default models use, only losses to other entrants count as games played.
    A team with at least one such loss still includes the stats of all its losses in its totals, which
    inflates its per-game rates; a team without one includes none. With "all", every loss counts.
    """
    if losses not in _COUNTED_LOSSES:
        raise ValueError(f"losses must be 'vs_field' or 'all', not {losses!r}")
    loss_count = f"coalesce({_COUNTED_LOSSES[losses]}, 0)"
    season_totals = totals.selectExpr(
        *TEAM_KEY,
        "league_id",
        "seed_int",
        *[
            f"coalesce(w_{stat}, 0) + if({loss_count} > 0, coalesce(l_{stat}, 0), 0) AS total_{stat}"
            for stat in STATS
        ],
        f"coalesce(w_games, 0) + {loss_count} AS game_played",
    )
    return season_totals.selectExpr(
        "*", *shooting_ratio_exprs(), *per_game_rate_exprs()
    )


def team_season_stats(
    entrants: DataFrame, box_scores: DataFrame, losses: LossRule = "vs_field"
) -> DataFrame:
    """Return totals, shooting ratios and per-game rates for entrants with at least one counted game."""
    stats = entrant_stats(box_totals(entrants, box_scores), losses)
    return stats.filter("game_played > 0").selectExpr(*TEAM_KEY, *STAT_COLUMNS)
