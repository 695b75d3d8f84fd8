"""Process the change feed of late results, corrections and cancellations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from courtcast.operators.games import collect_seasons, with_ordered_teams
from courtcast.operators.skew import skew_join
from courtcast.schemas import BY_TEAM, GAME_COLUMNS, TEAM_KEY

# A game is keyed by its day and unordered team pair, since an update may swap the winner and loser.
FIXTURE_KEY = ["season", "day_num", "low_team_id", "high_team_id"]
_BY_FIXTURE = ["high_team_id", "low_team_id", "season", "day_num"]

_REJECTION_REASON_SQL = """CASE
    WHEN kind IS NULL OR kind NOT IN ('put', 'void') THEN 'bad_kind'
    WHEN season IS NULL OR day_num IS NULL OR w_team_id IS NULL OR l_team_id IS NULL THEN 'no_key'
END"""


def get_invalid_updates(updates: DataFrame) -> DataFrame:
    """Return invalid updates with the rejection reason in `fault`: 'bad_kind' or 'no_key'."""
    return updates.selectExpr("*", f"{_REJECTION_REASON_SQL} AS fault").filter(
        "fault IS NOT NULL"
    )


def get_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the 'put' and 'void' updates that have a complete game key, with the `FIXTURE_KEY` columns."""
    return with_ordered_teams(
        updates.filter(f"{_REJECTION_REASON_SQL} IS NULL").drop("remark", "received_at")
    )


def get_latest_updates(valid_updates: DataFrame) -> DataFrame:
    """Return the latest update for each game, with the game's number of update rows in `versions`.

    Selects the latest `issued_at`, breaking ties by highest `update_id`; arrival time is ignored. Using an
    aggregate instead of a window allows partial aggregation before the shuffle and also works on streams.
    """
    value_columns = [name for name in GAME_COLUMNS if name not in FIXTURE_KEY]
    latest = valid_updates.groupBy(*_BY_FIXTURE).agg(
        expr(
            f"max(struct(issued_at, update_id, kind, {', '.join(value_columns)})) AS latest"
        ),
        expr("count(*) AS versions"),
    )
    return latest.select(*FIXTURE_KEY, "latest.*", "versions").drop("issued_at")


def apply_updates(games: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Merge the output of `get_latest_updates` into `games`: 'put' upserts a game and 'void' deletes it.

    `update_id` identifies each row's source update. The result can be updated again, and reapplying the
    same updates is idempotent. Seasons without updates bypass the join and are never shuffled.
    """
    if "update_id" not in games.columns:
        games = games.selectExpr("*", "bigint(NULL) AS update_id")
    columns = [*GAME_COLUMNS, "update_id"]
    in_updated_season = col("season").isin(collect_seasons(latest_updates))
    unchanged_games = skew_join(
        with_ordered_teams(games.filter(in_updated_season)),
        latest_updates.select(*FIXTURE_KEY),
        _BY_FIXTURE,
        "left_anti",
    )
    return (
        games.filter(~in_updated_season)
        .select(*columns)
        .unionByName(unchanged_games.select(*columns))
        .unionByName(latest_updates.filter("kind = 'put'").select(*columns))
    )


def compute_rate_changes(old_rates: DataFrame, new_rates: DataFrame) -> DataFrame:
    """Diff two `regular_rates` snapshots into inserts, updates and deletes."""

    def prefix_columns(rates: DataFrame, prefix: str) -> DataFrame:
        return rates.selectExpr(
            *TEAM_KEY,
            f"wins AS {prefix}_wins",
            f"losses AS {prefix}_losses",
            f"coach_reg_win_rate AS {prefix}_rate",
        )

    change_type_sql = """CASE
        WHEN old_wins IS NULL THEN 'insert'
        WHEN new_wins IS NULL THEN 'delete'
        WHEN old_wins <> new_wins OR old_losses <> new_losses THEN 'update'
    END"""
    return (
        prefix_columns(old_rates, "old")
        .join(prefix_columns(new_rates, "new"), BY_TEAM, "full")
        .selectExpr(
            *TEAM_KEY, f"{change_type_sql} AS change", "* EXCEPT (season, team_id)"
        )
        .filter("change IS NOT NULL")
    )


def apply_rate_changes(rates: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the inserts, updates and deletes from `compute_rate_changes` to a `regular_rates` table."""
    upserts = changes.filter("change <> 'delete'").selectExpr(
        *TEAM_KEY,
        "new_wins AS wins",
        "new_losses AS losses",
        "new_rate AS coach_reg_win_rate",
    )
    return rates.join(changes, BY_TEAM, "left_anti").unionByName(upserts)
