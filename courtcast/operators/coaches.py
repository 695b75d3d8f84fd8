"""Career records and win rates of each entrant's coach.

Coaches are identified by exact name; a null name matches no coach. All seasons are computed in one plan: games are
aggregated by team and season before the join to stints, and by coach and season before the running totals.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from courtcast.frames import union_all
from courtcast.functions.probability import fill_missing_probability, win_fraction
from courtcast.operators.entrants import distinct_entrants
from courtcast.operators.games import deduplicate_games, explode_by_team, team_records
from courtcast.operators.membership import KeyFilter
from courtcast.operators.skew import SALT_COLUMN, HotKeys, never_broadcast
from courtcast.schemas import BY_TEAM, TEAM_KEY
from courtcast.settings import LAST_DAY

Attribution = Literal["season", "stint"]

# The last season included in each record type. A season's regular games precede its tournament,
# but its tournament results are the labels and must not leak into its features.
_WINDOW_UPPER_BOUNDS = {"reg": "CURRENT ROW", "tour": "1 PRECEDING"}


def deduplicate_stints(coach_stints: DataFrame) -> DataFrame:
    """Return the distinct stints as `season`, `team_id`, `last_day_num` and `coach_name`.

    A team's season has at most one stint per day. Repartitioning first leaves the result partitioned by team and
    season, so the downstream join or window needs no extra shuffle. Duplicates are dropped as the shuffle is read.
    """
    return (
        coach_stints.select(*TEAM_KEY, "last_day_num", "coach_name")
        .repartition(*BY_TEAM)
        .distinct()
    )


def entrant_coaches(
    entrants: DataFrame, coach_stints: DataFrame, last_day: int = LAST_DAY
) -> DataFrame:
    """Return the coach whose stint ends on the season's last day, for each entrant that has one."""
    final_stints = coach_stints.filter(f"last_day_num = {int(last_day)}")
    coaches = final_stints.groupBy(*BY_TEAM).agg(expr("max(coach_name) AS coach_name"))
    # Both sides are partitioned by team and season already, so a broadcast would only cost memory.
    return coaches.join(
        never_broadcast(distinct_entrants(entrants)), BY_TEAM, "left_semi"
    ).select(*TEAM_KEY, "coach_name")


def coach_records(
    entrants: DataFrame,
    coach_stints: DataFrame,
    regular_games: DataFrame | None = None,
    tourney_games: DataFrame | None = None,
    attribution: Attribution = "season",
    last_day: int = LAST_DAY,
) -> DataFrame:
    """Return each entrant's coach with their career record across all the teams they coached.

    `regular_games` adds `reg_wins` and `reg_losses`, up to and including the season. `tourney_games` adds
    `tour_wins` and `tour_losses` of strictly earlier seasons. With attribution "season" every stint is
    credited with all games of its team's season; "stint" credits a regular game only to the stint that
    covers its day.
    """
    if attribution not in ("season", "stint"):
        raise ValueError(
            f"attribution must be 'season' or 'stint', not {attribution!r}"
        )
    records, attributed_records = {}, []
    if regular_games is not None and attribution == "stint":
        attributed_records.append(
            _attribute_games_by_stint(coach_stints, regular_games)
        )
    elif regular_games is not None:
        records["reg"] = team_records(regular_games)
    if tourney_games is not None:
        records["tour"] = team_records(deduplicate_games(tourney_games))
    if records:
        attributed_records.append(attribute_games_by_season(coach_stints, **records))
    return career_totals(
        entrants, coach_stints, union_all(attributed_records), last_day
    )


def attribute_games_by_season(
    coach_stints: DataFrame, **records: DataFrame
) -> DataFrame:
    """Join each stint to its team's full-season `team_records`, passed as `reg`, `tour` or both."""
    attributed_records = deduplicate_stints(coach_stints)
    for prefix, df in records.items():
        prefixed = df.selectExpr(
            *TEAM_KEY, f"wins AS {prefix}_wins", f"losses AS {prefix}_losses"
        )
        attributed_records = attributed_records.join(
            never_broadcast(prefixed), BY_TEAM, "left"
        )
    return attributed_records


def _attribute_games_by_stint(
    coach_stints: DataFrame, regular_games: DataFrame
) -> DataFrame:
    """Attribute to each stint the games after the previous stint's last day, up to and including its own.

    Daily granularity is needed only for teams with a stint that ends before the last game. Other teams' games are
    all assigned to that last day, so they pre-aggregate to one row per team and season before any shuffle.
    """
    stint_ranges = deduplicate_stints(coach_stints).selectExpr(
        "*",
        "lag(last_day_num) OVER (PARTITION BY team_id, season ORDER BY last_day_num) AS handover",
    )
    final_day = lit(regular_games.agg(F.max("day_num")).first()[0])
    coach_change_filter = KeyFilter.of(
        coach_stints.filter(col("last_day_num") < final_day), BY_TEAM
    )
    team_games = explode_by_team(regular_games.filter("day_num IS NOT NULL"), "day_num")
    daily_records = (
        coach_change_filter.passing(team_games, BY_TEAM)
        .unionByName(
            coach_change_filter.failing(team_games, BY_TEAM).withColumn(
                "day_num", final_day
            )
        )
        .groupBy(*BY_TEAM, "day_num")
        .agg(expr("count_if(won) AS reg_wins"), expr("count_if(NOT won) AS reg_losses"))
    )
    return (
        daily_records.join(stint_ranges, BY_TEAM)
        .filter("day_num <= last_day_num AND (handover IS NULL OR day_num > handover)")
        .select("coach_name", "season", "reg_wins", "reg_losses")
    )


def career_totals(
    entrants: DataFrame,
    coach_stints: DataFrame,
    attributed_records: DataFrame,
    last_day: int = LAST_DAY,
) -> DataFrame:
    """Compute running totals of `attributed_records` for each entrant's coach, matched by name.

    Entrant rows are unioned with the coach's season totals and summed in one window, so no join is needed.
    Hot coach names are salted, with their season totals replicated to every salt bucket. Seasons before the
    earliest entrant season count equally for all entrants, so they are collapsed into one row per coach.
    """
    upper_bounds = {
        column: bound
        for prefix, bound in _WINDOW_UPPER_BOUNDS.items()
        for column in (f"{prefix}_wins", f"{prefix}_losses")
        if column in attributed_records.columns
    }
    first_season = entrants.agg(F.min("season")).first()[0] or 0
    season_totals = (
        attributed_records.filter("coach_name IS NOT NULL")
        .groupBy(
            "coach_name",
            expr(
                f"if(season < {first_season}, try_cast({first_season - 1} AS int), season) AS season"
            ),
        )
        .agg(*[expr(f"sum({column}) AS {column}") for column in upper_bounds])
    )
    coach_key = ["coach_name"]
    hot_keys = HotKeys.find(coach_stints, coach_key)
    coaches = entrant_coaches(entrants, coach_stints, last_day)
    careers = union_all(
        [
            hot_keys.replicate(season_totals, coach_key),
            hot_keys.scatter(coaches, coach_key),
        ]
    )

    window_prefix = f"PARTITION BY coach_name, {SALT_COLUMN} ORDER BY bigint(season) RANGE BETWEEN UNBOUNDED PRECEDING AND"
    totals = [
        f"coalesce(sum({column}) OVER ({window_prefix} {bound}), 0) AS {column}"
        for column, bound in upper_bounds.items()
    ]
    return careers.selectExpr(*TEAM_KEY, "coach_name", *totals).filter(
        "team_id IS NOT NULL"
    )


def with_win_rates(records: DataFrame, require_both: bool = True) -> DataFrame:
    """Add `coach_reg_win_rate` (null if unknown) and `coach_tour_win_rate` (0.5 if unknown).

    With `require_both`, a record counts as unknown until it holds a win and a loss. Without it, winless
    and unbeaten records give 0 and 1.
    """
    return records.selectExpr(
        "*",
        f"{_win_rate_sql('reg', require_both)} AS coach_reg_win_rate",
        f"{fill_missing_probability(_win_rate_sql('tour', require_both))} AS coach_tour_win_rate",
    )


def regular_rates(records: DataFrame, require_both: bool = True) -> DataFrame:
    """Return regular-season records and rates of coaches with a win and a loss (any game if not `require_both`)."""
    rate_sql = _win_rate_sql("reg", require_both)
    return records.filter(f"{rate_sql} IS NOT NULL").selectExpr(
        *TEAM_KEY,
        "reg_wins AS wins",
        "reg_losses AS losses",
        f"{rate_sql} AS coach_reg_win_rate",
    )


def tourney_rates(records: DataFrame) -> DataFrame:
    """Return the prior tournament record and rate of each entrant's coach; the rate is 0.5 without a win and a loss."""
    return records.selectExpr(
        *TEAM_KEY,
        "tour_wins AS wins",
        "tour_losses AS losses",
        f"{fill_missing_probability(_win_rate_sql('tour'))} AS coach_tour_win_rate",
    )


def has_win_and_loss_sql(prefix: str) -> str:
    """Build a SQL predicate that checks the "reg" or "tour" record has at least one win and one loss."""
    return f"({prefix}_wins > 0 AND {prefix}_losses > 0)"


def _win_rate_sql(prefix: str, require_both: bool = True) -> str:
    rate_sql = win_fraction(f"{prefix}_wins", f"{prefix}_losses")
    return (
        f"if({has_win_and_loss_sql(prefix)}, {rate_sql}, NULL)"
        if require_both
        else rate_sql
    )
