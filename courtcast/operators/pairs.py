"""Join team attributes to both sides of a matchup and compute their differences."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from courtcast.operators.skew import HotKeys, fits_broadcast
from courtcast.schemas import DIFFERENCES

WINNER_LOSER_COLUMNS = ("w_team_id", "l_team_id")
MATCHUP_TEAM_COLUMNS = ("t1", "t2")


def find_hot_teams(
    pairs: DataFrame,
    team_columns: tuple[str, str],
    period_columns: Sequence[str] = ("season",),
) -> HotKeys:
    """Find the (team, period) keys that account for a large share of `pairs`, counting both sides."""
    teams = pairs.selectExpr(
        *period_columns, f"stack(2, {', '.join(team_columns)}) AS team_id"
    )
    return HotKeys.find(teams, ["team_id", *period_columns])


def join_both_teams(
    pairs: DataFrame,
    teams: DataFrame,
    team_columns: tuple[str, str],
    hot_keys: HotKeys | None = None,
    period_columns: Sequence[str] = ("season",),
) -> DataFrame:
    """Left-join `teams`, which has one row per period and team, to both sides of each pair.

    The added columns are prefixed with `t1_` and `t2_`, and are null for teams missing from `teams`.
    """
    can_broadcast = fits_broadcast(teams)
    if hot_keys is None:
        hot_keys = (
            HotKeys()
            if can_broadcast
            else find_hot_teams(pairs, team_columns, period_columns)
        )
    value_columns = [
        name for name in teams.columns if name not in ("team_id", *period_columns)
    ]
    for prefix, column in zip(MATCHUP_TEAM_COLUMNS, team_columns):
        lookup = teams.selectExpr(
            *period_columns,
            f"team_id AS {column}",
            *[f"{name} AS {prefix}_{name}" for name in value_columns],
        )
        pairs = hot_keys.join(
            pairs,
            lookup,
            [column, *period_columns],
            "left",
            may_broadcast=can_broadcast,
        )
    return pairs


def difference_exprs(names: Iterable[str]) -> list[str]:
    """Return SQL for the named differences, first team minus second, over the output of `join_both_teams`."""
    return [
        f"t1_{DIFFERENCES[name]} - t2_{DIFFERENCES[name]} AS {name}" for name in names
    ]


def all_not_null_sql(columns: Iterable[str]) -> str:
    """Return a SQL predicate that is true when all `columns` are non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)
