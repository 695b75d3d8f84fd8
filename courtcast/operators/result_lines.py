"""Parse the lines of incoming result files, using each file's own header."""

from pyspark.sql import DataFrame

from courtcast.functions.text import (
    split_csv_line,
    clean_csv_field,
    strip_line,
    parse_integer,
)
from courtcast.operators.skew import skew_join
from courtcast.schemas import GAME_COLUMNS, GAME_KEY

LINE_KEY = ["file_id", "line_no"]

# Maps each game column to its header name in the source files.
HEADER_NAMES = {
    "season": "Season",
    "day_num": "DayNum",
    "w_team_id": "WTeamID",
    "w_score": "WScore",
    "l_team_id": "LTeamID",
    "l_score": "LScore",
    "w_loc": "WLoc",
    "num_ot": "NumOT",
}

_NUMERIC_COLUMNS = {
    name: dtype for name, dtype in GAME_COLUMNS.items() if dtype != "string"
}

# Error statuses and the conditions that trigger them, in evaluation order.
_ERROR_CONDITIONS = {
    "bad_header": [f"{name}_at IS NULL" for name in GAME_KEY],
    "bad_shape": ["fields IS NULL", "size(fields) <> width"],
    "bad_number": [
        f"({name}_text IS NOT NULL AND {name} IS NULL)" for name in _NUMERIC_COLUMNS
    ],
    "no_key": [f"{name} IS NULL" for name in GAME_KEY],
}


def parse_result_lines(lines: DataFrame) -> DataFrame:
    """Parse each distinct non-blank data line into a `status` and, if that is 'ok', the game columns.

    Headers are converted to column positions and joined to the lines, so even a single large file is parsed
    in parallel. The raw `line_text` is preserved.
    """
    lines = lines.select(*LINE_KEY, "line_text")
    data_lines = lines.filter("line_no > 0").distinct()
    tokenized = (
        skew_join(data_lines, _parse_headers(lines), ["file_id"], "left", like=lines)
        .selectExpr("*", f"{strip_line('line_text')} AS text")
        .filter("text <> ''")
        .selectExpr("*", f"{split_csv_line('text')} AS fields")
    )
    parsed = tokenized.selectExpr(
        "*",
        *[
            f"{clean_csv_field(f'get(fields, {name}_at)')} AS {name}_text"
            for name in GAME_COLUMNS
        ],
    ).selectExpr(
        "*",
        "w_loc_text AS w_loc",
        *[
            f"{parse_integer(name + '_text', dtype)} AS {name}"
            for name, dtype in _NUMERIC_COLUMNS.items()
        ],
    )
    when_clauses = " ".join(
        f"WHEN {' OR '.join(conditions)} THEN '{status}'"
        for status, conditions in _ERROR_CONDITIONS.items()
    )
    return parsed.selectExpr(
        "*", f"CASE {when_clauses} ELSE 'ok' END AS status"
    ).selectExpr(
        *LINE_KEY,
        "status",
        *[f"if(status = 'ok', {name}, NULL) AS {name}" for name in GAME_COLUMNS],
        "line_text",
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header field count (`width`) and the first index of each game column, or null if absent."""
    headers = (
        lines.filter("line_no = 0")
        .distinct()
        .selectExpr("file_id", f"{strip_line('line_text')} AS text")
    )
    return headers.selectExpr(
        "file_id", f"{split_csv_line('text')} AS names"
    ).selectExpr(
        "file_id",
        "size(names) AS width",
        *[
            f"int(nullif(array_position(names, '{header}'), 0) - 1) AS {name}_at"
            for name, header in HEADER_NAMES.items()
        ],
    )
