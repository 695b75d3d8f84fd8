"""Jobs that backfill and incrementally update stored tables."""

from collections.abc import Collection
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators.coaches import (
    career_totals,
    attribute_games_by_season,
    regular_rates,
)
from courtcast.operators.features import FeatureRules, team_features
from courtcast.operators.games import filter_seasons, collect_seasons, team_records
from courtcast.operators.updates import (
    apply_rate_changes,
    apply_updates,
    get_latest_updates,
    compute_rate_changes,
    get_invalid_updates,
    get_valid_updates,
)
from courtcast.schemas import (
    COACH_RATES,
    GAME_COLUMNS,
    PER_GAME_RATES,
    SHOOTING_RATIOS,
    TOTALS,
    ddl,
)
from courtcast.settings import BOX_SCORE_SEASONS
from courtcast.sources.files import replace_table
from courtcast.sources.inputs import read_history, read_tables
from courtcast.sources.scratch import materialize, scratch_scope
from courtcast.sources.season_table import SeasonTable

_TEAM_KEY_COLUMNS = {"season": "int", "team_id": "bigint"}
_TEAM_RECORD_COLUMNS = _TEAM_KEY_COLUMNS | {"wins": "bigint", "losses": "bigint"}
_COACH_RATE_COLUMNS = _TEAM_RECORD_COLUMNS | {"coach_reg_win_rate": "double"}
_FEATURE_COLUMNS = (
    _TEAM_KEY_COLUMNS
    | dict.fromkeys(COACH_RATES, "double")
    | dict.fromkeys([*TOTALS, "game_played"], "bigint")
    | dict.fromkeys([*SHOOTING_RATIOS, *PER_GAME_RATES], "double")
)


@scratch_scope()
def backfill_team_features(
    spark: SparkSession,
    input_dir: str,
    table_path: str,
    seasons: Collection[int] = BOX_SCORE_SEASONS,
    *,
    redo: bool = False,
    seasons_per_step: int = 8,
    rules: FeatureRules = FeatureRules(),
) -> DataFrame:
    """Backfill team features for any of `seasons` that are not yet complete, and return the full table.

    With `redo`, the given seasons are rebuilt even if complete. Other season partitions are never modified. Each
    batch of seasons shares one pass over the coach history, and an interruption loses at most the current batch.

    All partitions must use the same `rules`: raises if seasons built with different rules are not being rebuilt.
    """
    table = SeasonTable(spark, table_path, ddl(_FEATURE_COLUMNS), asdict(rules))
    if conflicting := table.outdated() - set(seasons if redo else ()):
        raise ValueError(
            f"seasons {sorted(conflicting)} of {table_path} were built by other rules; redo them too"
        )
    history = read_history(spark, input_dir)
    pending_seasons = sorted(set(seasons) if redo else set(seasons) - table.finished())
    for start in range(0, len(pending_seasons), seasons_per_step):
        batch_seasons = pending_seasons[start : start + seasons_per_step]
        table.replace(team_features(history, batch_seasons, rules), batch_seasons)
    return table.read()


@scratch_scope()
def merge_result_updates(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Merge `result_updates` into the regular-season games and return the merged table.

    Writes the result to `<output_dir>/games` and invalid updates to `<output_dir>/quarantine`. Both depend only
    on the inputs, which are not modified, so an interrupted merge is safe to rerun.
    """
    games, updates = read_tables(
        spark, input_dir, "regular_games", "result_updates", needs=GAME_COLUMNS
    )
    replace_table(get_invalid_updates(updates).distinct(), f"{output_dir}/quarantine")
    latest_updates = materialize(get_latest_updates(get_valid_updates(updates)))
    return replace_table(apply_updates(games, latest_updates), f"{output_dir}/games")


def store_coach_rates(spark: SparkSession, input_dir: str, store_dir: str) -> DataFrame:
    """Write regular-season coach win rates and the underlying team records, without applying result updates."""
    games, entrants, stints = read_tables(
        spark, input_dir, "regular_games", "entrants", "coach_stints"
    )
    records = replace_table(team_records(games), f"{store_dir}/team_records")
    table = get_coach_rates_table(spark, store_dir)
    table.replace(_compute_coach_rates(records, entrants, stints), table.finished())
    return table.read()


def refresh_coach_rates(
    spark: SparkSession, input_dir: str, store_dir: str
) -> DataFrame:
    """Apply the full update feed to the rates written by `store_coach_rates` and return the changes.

    Games are reread only for seasons with updates; other seasons use the stored team records.
    Only changed season partitions are overwritten, so a repeated refresh is a no-op.
    """
    table_names = "regular_games", "result_updates", "entrants", "coach_stints"
    games, updates, entrants, stints = read_tables(spark, input_dir, *table_names)
    stored_records = spark.read.schema(ddl(_TEAM_RECORD_COLUMNS)).parquet(
        f"{store_dir}/team_records"
    )
    table = get_coach_rates_table(spark, store_dir)
    stored_rates = table.read()
    with scratch_scope() as retain:
        latest_updates = materialize(get_latest_updates(get_valid_updates(updates)))
        affected_seasons = collect_seasons(latest_updates)
        records = stored_records.filter(
            ~stored_records.season.isin(affected_seasons)
        ).unionByName(
            team_records(
                apply_updates(filter_seasons(games, affected_seasons), latest_updates)
            )
        )
        changes = retain(
            compute_rate_changes(
                stored_rates, _compute_coach_rates(records, entrants, stints)
            )
        )
    if changed_seasons := collect_seasons(changes):
        table.replace(
            apply_rate_changes(filter_seasons(stored_rates, changed_seasons), changes),
            changed_seasons,
        )
    return changes


def get_coach_rates_table(spark: SparkSession, store_dir: str) -> SeasonTable:
    """Return the coach rates table maintained by `store_coach_rates` and `refresh_coach_rates`."""
    return SeasonTable(spark, f"{store_dir}/rates", ddl(_COACH_RATE_COLUMNS))


def _compute_coach_rates(
    records: DataFrame, entrants: DataFrame, stints: DataFrame
) -> DataFrame:
    return regular_rates(
        career_totals(entrants, stints, attribute_games_by_season(stints, reg=records))
    )
