"""Approximate summary statistics of the game history, computed with fixed-size mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from courtcast.operators.games import with_ordered_teams
from courtcast.schemas import SHOOTING_RATIOS

PERCENTS = (1, 25, 50, 75, 99)
# A KLL sketch of this size has a rank error of 0.036% at 99% confidence, so 0.1% is seven standard errors away.
QUANTILE_SKETCH_SIZE = 8192
# 2^15 HyperLogLog registers give distinct counts a standard error of 0.6%.
SKETCH_PRECISION = 15
# Each season's sketches are pre-merged in this many groups, so no task receives a sketch from every input split.
MERGE_LANES = 256


def shooting_quantiles(box_scores: DataFrame) -> DataFrame:
    """Compute approximate quantiles of each single-game shooting ratio per season, over winners and losers."""
    ratio_exprs = [
        f"if({side}_{attempted} > 0, {side}_{made} / {side}_{attempted}, NULL)"
        for side in "wl"
        for made, attempted in SHOOTING_RATIOS.values()
    ]
    probabilities_sql = ", ".join(f"{percent / 100}D" for percent in PERCENTS)
    sketch_exprs = [
        agg_expr
        for ratio in SHOOTING_RATIOS
        for agg_expr in (
            f"count({ratio}) AS {ratio}_n",
            f"kll_sketch_agg_double({ratio}, {QUANTILE_SKETCH_SIZE}) AS {ratio}_sketch",
        )
    ]
    merge_exprs = [
        f"""struct('{ratio}' AS ratio, sum({ratio}_n) AS n,
                   kll_merge_agg_double({ratio}_sketch, {QUANTILE_SKETCH_SIZE}) AS sketch)"""
        for ratio in SHOOTING_RATIOS
    ]
    return (
        box_scores.selectExpr(
            "season",
            f"stack(2, {', '.join(ratio_exprs)}) AS ({', '.join(SHOOTING_RATIOS)})",
        )
        .withColumn("lane", spark_partition_id() % MERGE_LANES)
        .groupBy("season", "lane")
        .agg(*map(expr, sketch_exprs))
        .groupBy("season")
        .agg(expr(f"array({', '.join(merge_exprs)}) AS summaries"))
        .selectExpr("season", "inline(summaries)")
        .selectExpr(
            "*",
            f"if(n > 0, kll_sketch_get_quantile_double(sketch, array({probabilities_sql})), NULL) AS quantiles",
        )
        .selectExpr(
            "*",
            f"explode(map_from_arrays(array{PERCENTS}, quantiles)) AS (percent, quantile)",
        )
        .select("season", "ratio", "percent", "n", "quantile")
    )


def season_counts(regular_games: DataFrame) -> DataFrame:
    """Count games per season and estimate the distinct teams, matchups and cumulative matchups.

    The cumulative count merges the per-season sketches, so the games are scanned once. Its window is
    unpartitioned, but holds only one row per season.
    """
    pair_hash_sql = (
        "if(low_team_id <> high_team_id, xxhash64(low_team_id, high_team_id), NULL)"
    )
    sketch_inputs = {
        "winners": "w_team_id",
        "losers": "l_team_id",
        "pairs": pair_hash_sql,
    }
    sketch_exprs = [
        f"hll_sketch_agg({value}, {SKETCH_PRECISION}) AS {name}"
        for name, value in sketch_inputs.items()
    ]
    sketches = (
        with_ordered_teams(regular_games)
        .withColumn("lane", spark_partition_id() % MERGE_LANES)
        .groupBy("season", "lane")
        .agg(expr("count(*) AS games"), *map(expr, sketch_exprs))
        .groupBy("season")
        .agg(
            expr("sum(games) AS games"),
            *[expr(f"hll_union_agg({name}) AS {name}") for name in sketch_inputs],
        )
    )
    return sketches.selectExpr(
        "season",
        "games",
        "hll_sketch_estimate(hll_union(winners, losers)) AS teams",
        "hll_sketch_estimate(pairs) AS pairings",
        "hll_sketch_estimate(hll_union_agg(pairs) OVER (ORDER BY season)) AS pairings_to_date",
    )
