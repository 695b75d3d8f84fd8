"""Seed-only baseline, used as a benchmark and a fallback for the models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from courtcast.functions.probability import clip, fill_missing_probability, win_fraction
from courtcast.operators.skew import skew_join
from courtcast.sources.scratch import materialize

_WIN_PROBABILITY_SQL = fill_missing_probability(clip(win_fraction("wins", "losses")))


def _gap_records(games: DataFrame, *group_columns: str) -> DataFrame:
    """Count wins and losses in `seeded_games` by `seed_diff` (team minus opponent) and `group_columns`."""
    return (
        games.filter("seed_diff IS NOT NULL")
        .selectExpr(
            *group_columns,
            "stack(2, seed_diff, true, -seed_diff, false) AS (seed_diff, won)",
        )
        .groupBy("seed_diff", *group_columns)
        .agg(expr("count_if(won) AS wins"), expr("count_if(NOT won) AS losses"))
    )


def baseline_predictions(seed_diffs: DataFrame, games: DataFrame) -> DataFrame:
    """Score each `seed_gaps` row with the clipped win rate of its `seed_diff` in `seeded_games`, or 0.5 if unknown."""
    records = materialize(_gap_records(games))
    return skew_join(
        seed_diffs.select("id", "seed_diff"), records, ["seed_diff"], "left"
    ).selectExpr("id", f"{_WIN_PROBABILITY_SQL} AS pred")


def baseline_log_loss(games: DataFrame) -> DataFrame:
    """Compute the baseline's log loss and accuracy per season of `seeded_games`, fitted on earlier seasons only.

    Games with the same season and seed difference get the same probability, so they are evaluated as one row.
    """
    prior_seasons_window = "OVER (PARTITION BY seed_diff ORDER BY season ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        _gap_records(games, "season")
        .selectExpr(
            "season",
            "wins AS n",
            f"sum(wins) {prior_seasons_window} AS wins",
            f"sum(losses) {prior_seasons_window} AS losses",
        )
        .selectExpr("season", "n", f"{_WIN_PROBABILITY_SQL} AS chance")
        .groupBy("season")
        .agg(
            expr("sum(n) AS games"),
            expr("sum(n * -ln(chance)) / sum(n) AS log_loss"),
            expr("sum(n * (1 + sign(chance - 0.5D)) / 2) / sum(n) AS accuracy"),
        )
    )


def seed_pair_history(games: DataFrame) -> DataFrame:
    """Compute the upset rate (how often the worse seed won) for each pair of different seeds in `seeded_games`."""
    return (
        games.filter("seed_diff <> 0")
        .groupBy(
            expr("least(w_seed, l_seed) AS better_seed"),
            expr("greatest(w_seed, l_seed) AS worse_seed"),
        )
        .agg(expr("count(*) AS games"), expr("count_if(seed_diff > 0) AS upsets"))
        .selectExpr("*", "upsets / games AS upset_rate")
    )
