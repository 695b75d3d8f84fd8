"""Exploratory analysis of a season's tournament entrants."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators.coach_reports import compare_coach_rates
from courtcast.operators.coaches import coach_records
from courtcast.operators.entrants import (
    count_prior_entries,
    rank_entries,
    summarize_entries,
)
from courtcast.operators.games import filter_seasons
from courtcast.schemas import BY_TEAM, COACH_RATES
from courtcast.session import run_concurrently
from courtcast.settings import TARGET_SEASON
from courtcast.sources.files import replace_table
from courtcast.sources.inputs import read_tables


def explore_entrants(
    spark: SparkSession, input_dir: str, output_dir: str, season: int = TARGET_SEASON
) -> DataFrame:
    """Summarize prior tournament appearances and coach win rates for a season's entrants.

    Writes the `entry_ranking`, `entry_summary` and `coach_rates` tables to `output_dir`, and returns
    each entrant's prior appearance count, its rank by that count and both coach win rates.
    """
    tables = read_tables(
        spark, input_dir, "entrants", "coach_stints", "regular_games", "tourney_games"
    )
    entrants, *career_tables = (
        table.filter(f"season <= {int(season)}") for table in tables
    )

    def write_appearances() -> DataFrame:
        ranking = rank_entries(filter_seasons(count_prior_entries(entrants), [season]))
        replace_table(summarize_entries(ranking), f"{output_dir}/entry_summary")
        return replace_table(ranking, f"{output_dir}/entry_ranking")

    comparison = compare_coach_rates(
        coach_records(filter_seasons(entrants, [season]), *career_tables)
    )
    write_rates = partial(replace_table, comparison, f"{output_dir}/coach_rates")
    ranking, rates = run_concurrently(spark, [write_appearances, write_rates])
    return ranking.join(rates, BY_TEAM, "left").select(
        "team_id", "entry", "position", *COACH_RATES
    )
