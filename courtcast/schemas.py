"""Input table schemas and groups of derived columns."""

from collections.abc import Iterable, Mapping

# Box-score counts: field goals, threes and free throws (made, attempted), offensive and defensive
# rebounds, assists, turnovers, steals, blocks and fouls.
STATS = (
    "fgm",
    "fga",
    "fgm3",
    "fga3",
    "ftm",
    "fta",
    "or",
    "dr",
    "ast",
    "to",
    "stl",
    "blk",
    "pf",
)
TOTALS = tuple(f"total_{stat}" for stat in STATS)

# Maps each shooting ratio to its numerator and denominator: (made, attempted).
SHOOTING_RATIOS = {
    "fgr": ("fgm", "fga"),
    "fgr3": ("fgm3", "fga3"),
    "ftr": ("ftm", "fta"),
}
# Maps each per-game rate to the stat it averages.
PER_GAME_RATES = {
    f"{stat}r": stat for stat in ("or", "dr", "ast", "to", "stl", "blk", "pf")
}
COACH_RATES = ("coach_reg_win_rate", "coach_tour_win_rate")
BOX_RATES = (*SHOOTING_RATIOS, *PER_GAME_RATES)
RATES = (*COACH_RATES, *BOX_RATES)

# Maps each difference feature to the team column it compares. By default, models use all but the free-throw ratio.
DIFFERENCES = {"seed_diff": "seed_int", **{f"{rate}_diff": rate for rate in RATES}}
PREDICTORS = tuple(name for name in DIFFERENCES if name != "ftr_diff")

TEAM_KEY = ["season", "team_id"]
# TEAM_KEY reordered for grouping and joins. Spark sorts fastest when the leading column has high cardinality.
BY_TEAM = ["team_id", "season"]
GAME_KEY = ["season", "w_team_id", "l_team_id"]

GAME_COLUMNS = {
    "season": "int",
    "day_num": "int",
    "w_team_id": "bigint",
    "w_score": "int",
    "l_team_id": "bigint",
    "l_score": "int",
    "w_loc": "string",
    "num_ot": "int",
}
REQUEST_COLUMNS = {"id": "string", "pred": "double"}

TABLES = {
    "entrants": {
        "season": "int",
        "seed_code": "string",
        "team_id": "bigint",
        "league_id": "bigint",
    },
    "coach_stints": {
        "season": "int",
        "team_id": "bigint",
        "first_day_num": "int",
        "last_day_num": "int",
        "coach_name": "string",
    },
    "regular_games": GAME_COLUMNS,
    "box_scores": GAME_COLUMNS
    | {f"{side}_{stat}": "int" for side in "wl" for stat in STATS},
    "tourney_games": GAME_COLUMNS,
    "matchups": REQUEST_COLUMNS,
    "past_matchups": REQUEST_COLUMNS,
    "result_updates": {
        "update_id": "bigint",
        "issued_at": "timestamp",
        "received_at": "timestamp",
        "kind": "string",
        **GAME_COLUMNS,
        "remark": "string",
    },
    "result_lines": {"file_id": "bigint", "line_no": "int", "line_text": "string"},
}

# The six input tables required for a prediction run.
RUN_INPUTS = (
    "entrants",
    "coach_stints",
    "regular_games",
    "box_scores",
    "tourney_games",
    "matchups",
)


def ddl(columns: Mapping[str, str]) -> str:
    """Render a mapping of column name to type as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def validate_predictors(names: Iterable[str]) -> tuple[str, ...]:
    """Return the deduplicated names in `DIFFERENCES` order. Raise ValueError for empty input or unknown names."""
    selected = set(names)
    if not selected or selected - DIFFERENCES.keys():
        raise ValueError(
            f"need one or more of the predictors {list(DIFFERENCES)}, not {sorted(selected)}"
        )
    return tuple(name for name in DIFFERENCES if name in selected)
