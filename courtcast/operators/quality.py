"""Data quality checks on the inputs: row validation, cross-table reconciliation and control totals."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, xxhash64

from courtcast.frames import create_local_df, union_all
from courtcast.functions.text import is_matchup_id, parse_seed_number
from courtcast.operators.entrants import distinct_entrants
from courtcast.operators.membership import KeyFilter
from courtcast.operators.pairs import WINNER_LOSER_COLUMNS, join_both_teams
from courtcast.operators.skew import never_broadcast
from courtcast.schemas import BY_TEAM, SHOOTING_RATIOS, STATS
from courtcast.settings import LAST_DAY
from courtcast.sources.scratch import materialize

_STAT_COLUMNS = [f"{side}_{stat}" for side in "wl" for stat in STATS]
_SHOT_COLUMN_PAIRS = [
    (f"{side}_{made}", f"{side}_{attempted}")
    for side in "wl"
    for made, attempted in SHOOTING_RATIOS.values()
]

_GAME_CHECKS = {
    "same_team": "w_team_id <> l_team_id",
    "bad_score": "w_score > l_score",
    "bad_loc": "w_loc IN ('H', 'A', 'N')",
}
_VALID_STATS_CONDITIONS = [f"{column} >= 0" for column in _STAT_COLUMNS] + [
    f"{made} <= {attempted}" for made, attempted in _SHOT_COLUMN_PAIRS
]

# Per table, maps each check to the condition a valid row must satisfy. A null result fails the check.
QUALITY_CHECKS = {
    table: {"repeated": "copies = 1", **checks}
    for table, checks in {
        "entrants": {
            "bad_seed": f"{parse_seed_number('seed_code')} IS NOT NULL",
            "no_coach": "has_coach",
        },
        "coach_stints": {},
        "regular_games": _GAME_CHECKS,
        "box_scores": _GAME_CHECKS
        | {"bad_stat": " AND ".join(_VALID_STATS_CONDITIONS)},
        "tourney_games": _GAME_CHECKS | {"no_entrant": "t1_entered AND t2_entered"},
        "matchups": {"bad_id": is_matchup_id("id")},
    }.items()
}


def find_failing_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct row that fails a check: `table_name`, `row` as JSON, `copies` and `failed_checks`."""
    return union_all(
        _find_failing_table_rows(table_name, tables) for table_name in QUALITY_CHECKS
    )


def _find_failing_table_rows(
    table_name: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    columns = tables[table_name].columns
    df = _with_duplicate_counts(tables[table_name])
    if table_name == "entrants":
        teams_with_final_coach = distinct_entrants(
            tables["coach_stints"].filter(f"last_day_num = {LAST_DAY}")
        )
        df = df.join(
            never_broadcast(
                teams_with_final_coach.selectExpr("*", "true AS has_coach")
            ),
            BY_TEAM,
            "left",
        )
    elif table_name == "tourney_games":
        entrants = distinct_entrants(tables["entrants"]).selectExpr(
            "*", "true AS entered"
        )
        df = join_both_teams(df, entrants, WINNER_LOSER_COLUMNS)

    checks = QUALITY_CHECKS[table_name]
    is_valid_sql = " AND ".join(f"({condition})" for condition in checks.values())
    failed_checks_sql = ", ".join(
        f"if({condition}, NULL, '{check}')" for check, condition in checks.items()
    )
    return df.filter(f"({is_valid_sql}) IS NOT TRUE").selectExpr(
        f"'{table_name}' AS table_name",
        f"to_json(struct({', '.join(columns)}), map('ignoreNullFields', 'false')) AS row",
        "copies",
        f"array_compact(array({failed_checks_sql})) AS failed_checks",
    )


def _with_duplicate_counts(table: DataFrame) -> DataFrame:
    """Count the `copies` of each distinct row. Only rows whose hash may repeat are shuffled and compared in full."""
    hash_key = ["_hash"]
    hashed = table.withColumn("_hash", xxhash64(*table.columns))
    duplicate_filter = KeyFilter.of(
        materialize(
            hashed.groupBy(*hash_key).count().filter("count > 1").select(*hash_key)
        ),
        hash_key,
    )
    candidate_counts = (
        duplicate_filter.passing(hashed, hash_key)
        .groupBy(*table.columns)
        .agg(expr("count(*) AS copies"))
    )
    return candidate_counts.unionByName(
        duplicate_filter.failing(hashed, hash_key).selectExpr(
            *table.columns, "1L AS copies"
        )
    )


def summarize_checks(
    tables: Mapping[str, DataFrame], failing_rows: DataFrame
) -> DataFrame:
    """Summarize `find_failing_rows` per check as the table's `row_count` and `bad_rows`, including duplicates."""
    all_checks = union_all(
        tables[table_name]
        .selectExpr(f"'{table_name}' AS table_name", "count(*) AS row_count")
        .withColumn("check_name", explode(lit(list(checks))))
        for table_name, checks in QUALITY_CHECKS.items()
    )
    failures = failing_rows.selectExpr(
        "table_name", "explode(failed_checks) AS check_name", "copies"
    )
    return (
        all_checks.unionByName(failures, allowMissingColumns=True)
        .groupBy("table_name", "check_name")
        .agg(
            expr("max(row_count) AS row_count"),
            expr(
                "coalesce(sum(if(check_name = 'repeated', copies - 1, copies)), 0) AS bad_rows"
            ),
        )
    )


def reconcile_results(regular_games: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Return the games where the compact results and box scores differ, with the first `problem` found.

    The tables are unioned and aggregated instead of joined, so duplicate games cause no join fan-out.
    """
    key_columns = ["season", "day_num", *WINNER_LOSER_COLUMNS]
    score_columns = ["w_score", "l_score"]
    combined = regular_games.selectExpr(
        *key_columns, *score_columns, "false AS is_box"
    ).unionByName(box_scores.selectExpr(*key_columns, *score_columns, "true AS is_box"))
    mismatch_conditions = [
        f"min({score}) < max({score}) OR count({score}) NOT IN (0, count(*))"
        for score in score_columns
    ]
    problem_sql = """CASE
        WHEN box_rows = 0 THEN 'no_box_score'
        WHEN regular_rows = 0 THEN 'no_result'
        WHEN score_varies THEN 'score_differs'
        WHEN regular_rows <> box_rows THEN 'count_differs'
    END"""
    return (
        combined.groupBy(*key_columns)
        .agg(
            expr("count_if(NOT is_box) AS regular_rows"),
            expr("count_if(is_box) AS box_rows"),
            expr(f"{' OR '.join(mismatch_conditions)} AS score_varies"),
        )
        .selectExpr(
            *key_columns, "regular_rows", "box_rows", f"{problem_sql} AS problem"
        )
        .filter("problem IS NOT NULL")
    )


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts per table and column, plus the sum of integers or string lengths."""
    return union_all(
        _table_control_totals(table_name, table) for table_name, table in tables.items()
    )


def _table_control_totals(table_name: str, table: DataFrame) -> DataFrame:
    """Compute control totals for all columns in one scan by unpivoting them and aggregating the value counts."""
    stack_args = ", ".join(
        f"{index}, {_amount_and_text_sql(*column)}"
        for index, column in enumerate(table.dtypes)
    )
    value_counts = (
        table.selectExpr(
            f"stack({len(table.columns)}, {stack_args}) AS (column_index, amount, text)"
        )
        .groupBy("column_index", "amount", "text")
        .count()
    )
    column_metadata = create_local_df(
        table.sparkSession,
        [
            (index, name, dtype != "double", 0)
            for index, (name, dtype) in enumerate(table.dtypes)
        ],
        "column_index int, column_name string, has_total boolean, count bigint",
    )
    total_sql = "CAST(coalesce(sum(CAST(amount AS decimal(19, 0)) * count), 0) AS decimal(38, 0))"
    return (
        union_all([value_counts, column_metadata])
        .groupBy("column_index")
        .agg(
            lit(table_name).alias("table_name"),
            expr("max(column_name) AS column_name"),
            expr("sum(count) AS row_count"),
            expr("sum(if(amount IS NULL, count, 0)) AS null_count"),
            expr("count(amount) AS distinct_count"),
            expr(f"if(max(has_total), {total_sql}, NULL) AS total"),
        )
        .drop("column_index")
    )


def _amount_and_text_sql(column: str, dtype: str) -> str:
    """Return SQL for a value's contribution to the column total and any text needed for distinct counting."""
    if dtype == "string":
        return f"bigint(length({column})), {column}"
    if dtype == "double":
        # Adding zero normalizes -0.0 to 0.0, so they count as one value.
        return f"nvl2({column}, 0L, NULL), string({column} + 0D)"
    return f"bigint({column}), string(NULL)"
