"""Report queries on tournament entrants, coaches, seeds and game history."""

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators import adjusted_scoring as adjustment
from courtcast.operators import (
    coach_names,
    coach_reports,
    elo,
    opponents,
    quality,
    seed_baseline,
    sketches,
)
from courtcast.operators.coaches import coach_records
from courtcast.operators.entrants import (
    count_prior_entries,
    rank_entries,
    summarize_entries,
)
from courtcast.operators.games import filter_seasons
from courtcast.operators.training import seeded_games
from courtcast.settings import BOX_SCORE_SEASONS
from courtcast.sources.inputs import SCORE_COLUMNS, read_table, read_tables


def _load_coach_records(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(
        spark, data_dir, "entrants", "coach_stints", "regular_games", "tourney_games"
    )
    return coach_records(*tables)


def entry_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entrants within each season by their number of prior tournament appearances."""
    return rank_entries(count_prior_entries(read_table(spark, data_dir, "entrants")))


def entry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight summary statistics of entrants' prior tournament appearances for each season."""
    return summarize_entries(
        count_prior_entries(read_table(spark, data_dir, "entrants"))
    )


def coach_rate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the regular-season and tournament win rates of each entrant's coach for every season."""
    return coach_reports.compare_coach_rates(_load_coach_records(spark, data_dir))


def coach_rate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-season correlation between coaches' regular-season and tournament win rates."""
    return coach_reports.rate_correlation(_load_coach_records(spark, data_dir))


def coach_underperformers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten coaches per season whose tournament win rate is furthest below their regular-season rate."""
    return coach_reports.find_underperformers(_load_coach_records(spark, data_dir))


def reconcile_coach_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each coach name's spelling variants, combined win rate and number of seasons with name collisions."""
    return coach_names.reconcile_names(
        *read_tables(spark, data_dir, "coach_stints", "regular_games")
    )


def seed_pair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the upset rate for each seed pair across all past tournaments."""
    tables = read_tables(spark, data_dir, "entrants", "tourney_games")
    return seed_baseline.seed_pair_history(seeded_games(*tables, seasons=None))


def seed_baseline_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-season log loss and accuracy for a baseline that uses only prior win rates by seed gap."""
    tables = read_tables(spark, data_dir, "entrants", "tourney_games")
    return seed_baseline.baseline_log_loss(seeded_games(*tables))


def matchup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested matchup's head-to-head record and both teams' records against common opponents."""
    return opponents.matchup_history(
        *read_tables(spark, data_dir, "matchups", "regular_games")
    )


def schedule_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute season win rates for each team, its opponents and its opponents' opponents."""
    return opponents.schedule_strength(read_table(spark, data_dir, "regular_games"))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating at the end of each regular season."""
    return elo.elo_ratings(read_table(spark, data_dir, "regular_games"))


def adjusted_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the points each team would score and allow against an average opponent."""
    return adjustment.adjusted_scoring(
        read_table(spark, data_dir, "regular_games", needs=SCORE_COLUMNS)
    )


def reconcile_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games with mismatches between the compact results and the box scores."""
    tables = read_tables(
        spark, data_dir, "regular_games", "box_scores", needs=SCORE_COLUMNS
    )
    return quality.reconcile_results(
        *[filter_seasons(table, BOX_SCORE_SEASONS) for table in tables]
    )


def approx_shooting_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of single-game shooting ratios for each season."""
    return sketches.shooting_quantiles(read_table(spark, data_dir, "box_scores"))


def approx_season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-season and cumulative distinct counts of teams and team pairs."""
    return sketches.season_counts(read_table(spark, data_dir, "regular_games"))
