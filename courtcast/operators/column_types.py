"""Schema inference for CSV files: column names and the narrowest type of each column.

Types are ordered so that each widens the previous one. A column's type is therefore the maximum over its values,
which supports partial aggregation, so no sampling is needed and a large file is distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from courtcast.functions.text import split_csv_line, clean_csv_field, strip_line
from courtcast.operators.result_lines import LINE_KEY
from courtcast.operators.skew import skew_join

TYPES = ("int", "bigint", "double", "string")
# An all-null column defaults to double, since it could hold any number.
_DEFAULT_TYPE_INDEX = TYPES.index("double")

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
# The index in `TYPES` of the narrowest type that can represent `value`.
_NARROWEST_TYPE_SQL = f"""CASE
    WHEN value RLIKE r'{_INTEGER_PATTERN}' THEN int(try_cast(value AS int) IS NULL) + int(try_cast(value AS bigint) IS NULL)
    WHEN value RLIKE r'{_DECIMAL_PATTERN}' THEN {TYPES.index("double")}
    WHEN value IS NOT NULL THEN {TYPES.index("string")}
END"""
_STATUS_SQL = """CASE
    WHEN width IS NULL THEN 'no_header'
    WHEN line_no = 0 THEN 'header'
    WHEN fields IS NULL THEN 'bad_quote'
    WHEN size(fields) > width THEN 'too_long'
    ELSE 'ok'
END"""


def split_lines(lines: DataFrame) -> DataFrame:
    """Parse each distinct non-blank line with `line_no >= 0` into `fields` and a validation `status`.

    If line 0 is missing or malformed, all lines of the file are 'no_header'. Otherwise it is the 'header', and later
    lines are 'ok', 'bad_quote' or 'too_long' (more fields than the header). A quote in an unquoted field is literal.
    """
    lines = lines.select(*LINE_KEY, "line_text")

    def parse_fields(df: DataFrame) -> DataFrame:
        stripped = (
            df.distinct()
            .selectExpr("*", f"{strip_line('line_text')} AS text")
            .filter("text <> ''")
        )
        return stripped.selectExpr(
            *lines.columns, f"{split_csv_line('text', bare_quotes=True)} AS fields"
        )

    header_widths = parse_fields(lines.filter("line_no = 0")).selectExpr(
        "file_id", "array_size(fields) AS width"
    )
    joined = skew_join(
        parse_fields(lines.filter("line_no >= 0")),
        header_widths,
        ["file_id"],
        "left",
        like=lines,
    )
    return joined.selectExpr(
        *LINE_KEY, f"{_STATUS_SQL} AS status", "line_text", "fields"
    )


def rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines from `split_lines` that failed validation, with their raw text."""
    return parsed_lines.filter("status NOT IN ('header', 'ok')").drop("fields")


def column_types(parsed_lines: DataFrame) -> DataFrame:
    """Profile each header column from `split_lines`: inferred type, null count and the file's row and reject counts.

    Empty values, 'NA' and missing trailing fields are null. Column names are kept verbatim, including duplicates.
    """
    values = parsed_lines.filter("status = 'ok'").selectExpr(
        "file_id", "posexplode(fields) AS (position, field)"
    )
    values = values.selectExpr(
        "file_id", "position", f"{clean_csv_field('field')} AS value"
    )
    column_stats = values.groupBy("file_id", "position").agg(
        expr(f"max({_NARROWEST_TYPE_SQL}) AS narrowest"), expr("count(value) AS known")
    )
    line_counts = parsed_lines.groupBy("file_id").agg(
        expr("count_if(status = 'ok') AS row_count"),
        expr("count_if(status NOT IN ('header', 'ok')) AS rejected_lines"),
    )
    headers = parsed_lines.filter("status = 'header'").selectExpr(
        "file_id", "posexplode(fields) AS (position, column_name)"
    )
    return (
        headers.join(line_counts, "file_id")
        .join(column_stats, ["file_id", "position"], "left")
        .selectExpr(
            "file_id",
            "position",
            "column_name",
            f"array{TYPES}[coalesce(narrowest, {_DEFAULT_TYPE_INDEX})] AS column_type",
            "row_count",
            "rejected_lines",
            "row_count - coalesce(known, 0) AS null_count",
        )
    )


def cast_rows(parsed_lines: DataFrame, inferred_types: DataFrame) -> DataFrame:
    """Cast the valid rows from `split_lines` to their merged `column_types`. The files must share the same header.

    An empty column name, or a case-insensitive duplicate of an earlier one, is suffixed with its position.
    """
    type_index_sql = f"max(if(null_count < row_count, array_position(array{TYPES}, column_type) - 1, NULL))"
    merged_types = inferred_types.groupBy("position").agg(
        F.min("column_name").alias("name"),
        F.max("column_name").alias("last_name"),
        count("*").alias("files"),
        expr(f"coalesce({type_index_sql}, {_DEFAULT_TYPE_INDEX}) AS narrowest"),
    )
    columns = sorted(merged_types.collect())
    if not columns or any(
        (column.name, column.files) != (column.last_name, columns[0].files)
        for column in columns
    ):
        raise ValueError(
            "one table needs files with a readable header, which they all share"
        )
    casts = [
        f"CAST({clean_csv_field(f'get(fields, {column.position})')} AS {TYPES[column.narrowest]})"
        for column in columns
    ]
    return (
        parsed_lines.filter("status = 'ok'")
        .selectExpr(*casts)
        .toDF(*_deduplicate_column_names([column.name for column in columns]))
    )


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    seen = {"": ""}
    for position, name in enumerate(names):
        while name.lower() in seen:
            name = f"{name}_{position}"
        seen[name.lower()] = name
    return list(seen.values())[1:]
