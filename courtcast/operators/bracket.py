"""Exact advancement probabilities for each stage of a 16-seed single-elimination bracket."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from courtcast.functions.probability import clip, fill_missing_probability, sigmoid

# Seeds from the top of the bracket to the bottom; adjacent pairs meet in the first round.
BRACKET_ORDER = (1, 16, 8, 9, 5, 12, 4, 13, 6, 11, 3, 14, 7, 10, 2, 15)
STAGES = ("p_last16", "p_last8", "p_last4", "p_final", "p_champion")


def bracket_odds(teams: DataFrame) -> DataFrame:
    """Compute the `STAGES` probabilities from `season`, `league_id`, `team_id`, `seed_int` and `strength`.

    A game's win probability is the clipped sigmoid of the strength difference, or 0.5 if either strength
    is null. Each seed has two slots, so the play-in between teams that share a seed is just the first
    stage. At each stage, a team's probability of reaching it is multiplied by its expected win probability
    against the winner of the adjacent branch; an empty branch is a bye.
    """
    bracket = _assign_slots(teams)
    win_prob_sql = fill_missing_probability(clip(sigmoid("strength - rival.strength")))
    reach_prob_sql = "1D"
    for depth, stage in enumerate(STAGES):
        sub_bracket_sql = f"""collect_list(struct(slot, strength, {reach_prob_sql} AS chance))
                            OVER (PARTITION BY season, league_id, shiftright(slot, {depth + 1}))"""
        opponents_sql = f"filter(nearby, other -> shiftright(other.slot, {depth}) <> shiftright(slot, {depth}))"
        advance_prob_sql = f"aggregate(rivals, 0D, (total, rival) -> total + rival.chance * {win_prob_sql})"
        bracket = (
            bracket.withColumn("nearby", expr(sub_bracket_sql))
            .withColumn("rivals", expr(opponents_sql))
            .withColumn(
                stage,
                expr(
                    f"{reach_prob_sql} * if(size(rivals) = 0, 1D, {advance_prob_sql})"
                ),
            )
        )
        reach_prob_sql = stage
    return bracket.select("season", "team_id", "league_id", "seed_int", *STAGES)


def _assign_slots(teams: DataFrame) -> DataFrame:
    """Assign each team seeded 1 to 16 to one of 32 slots, dropping tournaments with more than two teams on a seed.

    Each seed is aggregated to its min and max team before windowing by tournament, so no later window
    holds more than 32 rows regardless of league size.
    """
    team_sql = "struct(team_id, strength)"
    seeds = (
        teams.filter(f"seed_int BETWEEN 1 AND {len(BRACKET_ORDER)}")
        .groupBy("season", "league_id", "seed_int")
        .agg(
            expr("count(*) AS sharing"),
            expr(f"array(min({team_sql}), max({team_sql})) AS ends"),
        )
        .selectExpr(
            "*", "max(sharing) OVER (PARTITION BY season, league_id) AS most_sharing"
        )
    )
    position_sql = f"array_position(array{BRACKET_ORDER}, seed_int) - 1"
    return (
        seeds.filter("most_sharing <= 2")
        .selectExpr("*", "posexplode(slice(ends, 1, int(sharing))) AS (side, team)")
        .selectExpr(
            "season",
            "league_id",
            "seed_int",
            "team.*",
            f"int(2 * ({position_sql}) + side) AS slot",
        )
    )
