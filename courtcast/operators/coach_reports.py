"""Reports comparing coaches' regular-season and tournament win rates.

Each report takes the output of `coach_records`, built from both regular and tournament games.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from courtcast.operators.coaches import has_win_and_loss_sql, with_win_rates
from courtcast.schemas import COACH_RATES, TEAM_KEY


def compare_coach_rates(records: DataFrame) -> DataFrame:
    """Return both win rates for coaches with a regular-season rate; `proven` is false for the 0.5 tournament default."""
    return with_win_rates(records.filter(has_win_and_loss_sql("reg"))).selectExpr(
        *TEAM_KEY,
        "coach_name",
        *COACH_RATES,
        f"{has_win_and_loss_sql('tour')} AS proven",
    )


def rate_correlation(records: DataFrame) -> DataFrame:
    """Compute the per-season means and Pearson correlation of the two win rates over `proven` coaches."""
    rates = compare_coach_rates(records).selectExpr(
        "season",
        "if(proven, coach_reg_win_rate, NULL) AS reg",
        "if(proven, coach_tour_win_rate, NULL) AS tour",
    )
    has_variance_sql = "min(reg) < max(reg) AND min(tour) < max(tour)"
    pearson_sql = "try_divide(covar_pop(reg, tour), stddev_pop(reg) * stddev_pop(tour))"
    return rates.groupBy("season").agg(
        expr("count(*) AS teams"),
        expr("count(reg) AS proven_teams"),
        expr("avg(reg) AS mean_reg_rate"),
        expr("avg(tour) AS mean_tour_rate"),
        expr(
            f"if({has_variance_sql}, greatest(-1D, least(1D, {pearson_sql})), NULL) AS correlation"
        ),
    )


def find_underperformers(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each season's `top_n` `proven` coaches by the drop from regular-season to tournament win rate.

    Spark applies the limit on `place` in every partition before the shuffle, so no task processes a whole
    season. Gaps are rounded to nine decimals for ranking, so equal fractions tie.
    """
    window_spec = "PARTITION BY season ORDER BY round(gap, 9) DESC, team_id"
    return (
        compare_coach_rates(records)
        .selectExpr("*", "coach_reg_win_rate - coach_tour_win_rate AS gap")
        .filter("proven AND gap > 0")
        .selectExpr(
            "season",
            f"row_number() OVER ({window_spec}) AS place",
            "team_id",
            "coach_name",
            *COACH_RATES,
            "gap",
        )
        .filter(f"place <= {int(top_n)}")
    )
