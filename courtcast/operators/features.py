"""Build the feature table: pre-tournament features for each entrant."""

from collections.abc import Collection
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators.coaches import Attribution, coach_records, with_win_rates
from courtcast.operators.games import filter_seasons
from courtcast.operators.skew import fits_broadcast, never_broadcast
from courtcast.operators.team_stats import (
    STAT_COLUMNS,
    LossRule,
    box_totals,
    entrant_stats,
)
from courtcast.schemas import BY_TEAM, COACH_RATES, RATES, TEAM_KEY
from courtcast.settings import LAST_DAY, max_broadcast_rows
from courtcast.sources.bucket_table import BucketTable
from courtcast.sources.inputs import History
from courtcast.sources.scratch import materialize_bucketed, materialize

_HAS_FEATURES = "coach_reg_win_rate IS NOT NULL AND game_played > 0"


@dataclass(frozen=True)
class FeatureRules:
    """Options for computing features; see `entrant_stats`, `coach_records` and `with_win_rates`."""

    losses: LossRule = "vs_field"
    attribution: Attribution = "season"
    require_both: bool = True
    last_day: int = LAST_DAY


def team_features(
    history: History,
    seasons: Collection[int] | None = None,
    rules: FeatureRules = FeatureRules(),
) -> DataFrame:
    """Return both coach win rates and the box-score statistics for each entrant that has them all."""
    return build_features(*_build_feature_inputs(history, seasons, rules), rules)


def build_features(
    totals: DataFrame, records: DataFrame, rules: FeatureRules
) -> DataFrame:
    """Build `team_features` from `box_totals` and `coach_records`."""
    return (
        _join_stats_and_coach_rates(totals, records, rules)
        .filter(_HAS_FEATURES)
        .selectExpr(*TEAM_KEY, *COACH_RATES, *STAT_COLUMNS)
    )


def team_profiles(
    history: History,
    seasons: Collection[int] | None = None,
    rules: FeatureRules = FeatureRules(),
    careers: DataFrame | None = None,
) -> DataFrame:
    """Return each entrant's league, seed and twelve rates, with flags indicating missing data.

    Pass `careers` to reuse precomputed `career_records`. It must cover `seasons` and may include other seasons.
    """
    feature_inputs = _build_feature_inputs(history, seasons, rules, careers)
    if filter_seasons(history.entrants, seasons).count() > max_broadcast_rows(
        history.entrants.sparkSession
    ):
        return materialize_bucketed(_select_profiles(*feature_inputs, rules), BY_TEAM)
    return build_profiles(*feature_inputs, rules)


def build_profiles(
    totals: DataFrame, records: DataFrame, rules: FeatureRules
) -> DataFrame:
    """Build `team_profiles` from `box_totals` and `coach_records`.

    The result is materialized because every matchup looks up two profiles and most jobs do this several times.
    If it is too large to broadcast, it is bucketed by team and season so that only the matchups are shuffled.
    """
    profiles = materialize(_select_profiles(totals, records, rules))
    return (
        profiles
        if fits_broadcast(profiles)
        else materialize_bucketed(profiles, BY_TEAM)
    )


def store_profiles(
    history: History, path: str, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Publish `team_profiles` for all seasons to `path`, bucketed by team and season, and read them back."""
    profiles = _select_profiles(*_build_feature_inputs(history, None, rules), rules)
    return BucketTable(profiles.sparkSession, path, asdict(rules)).publish(
        profiles, BY_TEAM
    )


def load_profiles(
    spark: SparkSession, path: str, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Load the latest profiles published to `path` by any application. Raises if built with different `rules`."""
    return BucketTable(spark, path, asdict(rules)).read()


def _select_profiles(
    totals: DataFrame, records: DataFrame, rules: FeatureRules
) -> DataFrame:
    flags = "reg_wins IS NOT NULL AS has_coach", f"{_HAS_FEATURES} AS has_features"
    return _join_stats_and_coach_rates(totals, records, rules).selectExpr(
        *TEAM_KEY, "league_id", "seed_int", *flags, *RATES
    )


def _join_stats_and_coach_rates(
    totals: DataFrame, records: DataFrame, rules: FeatureRules
) -> DataFrame:
    coach_rates = with_win_rates(records, rules.require_both)
    return entrant_stats(totals, rules.losses).join(
        never_broadcast(coach_rates), BY_TEAM, "left"
    )


def _build_feature_inputs(
    history: History,
    seasons: Collection[int] | None,
    rules: FeatureRules,
    careers: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    filtered_history = filter_history(history, seasons)
    totals = box_totals(filtered_history.entrants, filtered_history.box_scores)
    if careers is not None:
        return totals, filter_seasons(careers, seasons)
    return totals, career_records(filtered_history, rules.attribution, rules.last_day)


def career_records(
    history: History, attribution: Attribution, last_day: int
) -> DataFrame:
    """Compute `coach_records` over the regular-season and tournament games in `history`."""
    return coach_records(
        history.entrants,
        history.coach_stints,
        history.regular_games,
        history.tourney_games,
        attribution,
        last_day,
    )


def filter_history(history: History, seasons: Collection[int] | None) -> History:
    """Filter `history` to the feature inputs for `seasons`, keeping all earlier seasons for career records."""
    if seasons is None:
        return history
    season_predicate = f"season <= {int(max(seasons))}" if seasons else "false"
    return History(
        entrants=filter_seasons(history.entrants, seasons),
        coach_stints=history.coach_stints.filter(season_predicate),
        regular_games=history.regular_games.filter(season_predicate),
        box_scores=filter_seasons(history.box_scores, seasons),
        tourney_games=history.tourney_games.filter(season_predicate),
    )
