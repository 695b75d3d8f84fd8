"""Read CSV files by header name and write them losslessly.

Spark's built-in reader has two modes that handle blank records and line endings differently, and only the
single-line mode can split a file. This module therefore reads files as text and applies the same rules at every
file size: a record ends at an unquoted line feed, a carriage return before it is dropped, and only empty lines
are skipped. Quotes are special only in a field that starts with one.
"""

import csv
import re
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    concat,
    count_if,
    expr,
    lit,
    min_by,
    raise_error,
    regexp_extract_all,
    size,
    split,
    stack,
    when,
)

from courtcast.sources import files
from courtcast.sources.csv_records import (
    FIELD,
    join_quoted_lines,
    leaves_quote_open,
    read_lines,
)

# RFC 4180 quoting, preserving leading and trailing whitespace.
_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_NEXT_FIELD = rf"\G({FIELD}),"
_RECORD = r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"

# Header names that differ from the column name by more than case and punctuation.
_HEADER_ALIASES = {"seed_code": "seed"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV part files, overwriting previous output. Null is written as an empty field and '' as `""`."""
    files.safe_overwrite_writer(df, path).options(**_DIALECT).csv(path, header=True)


def write_csv_file(df: DataFrame, path: str) -> None:
    """Write `df` in row order to a single CSV file at `path`, overwriting any existing file.

    Tasks write part files in parallel to a hidden staging directory next to `path`. The parts are concatenated
    there and the result is renamed only once complete, so a failed write leaves the existing file intact.
    Column names must not require quoting.
    """
    spark = df.sparkSession
    with files.staging_folder(spark, path) as staging:
        df.write.options(**_DIALECT).csv(staging, mode="append", compression="none")
        files.write_text(spark, f"{staging}/header", ",".join(df.columns) + "\n")
        # Part numbers are only zero-padded to five digits, so sort by name length first.
        parts = sorted(
            files.list_folder(spark, staging, "part-"),
            key=lambda part: (len(part), part),
        )
        files.concat_files(spark, [f"{staging}/header", *parts], f"{staging}/whole")
        files.replace_file(spark, f"{staging}/whole", path)


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    defaults: Mapping[str, str] | None = None,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read a CSV file, or a directory of part files with identical headers, using the schema in `columns`.

    Header matching ignores order, case and punctuation, so `WTeamID` maps to `w_team_id`. Extra fields are
    dropped. A column missing from the header falls back to its SQL expression in `defaults`, or is omitted
    if `optional`; otherwise it raises an error. Unclosed quotes, a wrong field count and, in Spark's default
    ANSI mode, values that cannot be cast to their type also raise errors.
    """
    lines = read_lines(spark, path)
    header_row = (
        lines.selectExpr("split", f"{_RECORD} AS record")
        .filter("split = 0 AND record <> ''")
        .first()
    )
    header = next(csv.reader(header_row.record.splitlines())) if header_row else []

    header_exprs = {}
    for index, header_name in enumerate(header):
        header_exprs.setdefault(
            _normalize_header(header_name), _unquote_field(f"fields[{index}]")
        )
    column_exprs = dict(defaults or {})
    for name in columns:
        if field_expr := header_exprs.get(_normalize_header(name)) or header_exprs.get(
            _HEADER_ALIASES.get(name)
        ):
            column_exprs[name] = field_expr
    columns = {
        name: dtype
        for name, dtype in columns.items()
        if name in column_exprs or name not in optional
    }
    if missing := [name for name in columns if name not in column_exprs or not header]:
        raise ValueError(
            f"{path} lacks required columns {missing}; its header is {header}"
        )

    fields_df = _split_fields(
        _extract_records(lines, header_row.record, path), len(header), path
    )
    raw_df = fields_df.selectExpr(
        *[f"string({column_exprs[name]}) AS {name}" for name in columns]
    )
    return raw_df.selectExpr(
        *[f"{_cast_column(name, dtype)} AS {name}" for name, dtype in columns.items()]
    )


def _extract_records(lines: DataFrame, header: str, path: str) -> DataFrame:
    """Return all records except the headers. Lines are sorted only if an initial scan shows it is necessary."""
    if "\r" in header:
        raise ValueError(
            f"{path} must end its lines with line feeds, not with carriage returns alone"
        )
    record = expr(_RECORD)
    first_split_serial = when(col("split") == 0, col("serial"))
    file_checks = (
        lines.filter(record != "")
        .groupBy("file")
        .agg(
            min_by(record == header, first_split_serial).alias("has_header"),
            (
                ~bool_or(expr(leaves_quote_open("value")))
                & (count_if(record == header) == 1)
            ).alias("is_plain"),
        )
    )
    headers_match, can_skip_sort = file_checks.selectExpr(
        "every(has_header)", "every(is_plain)"
    ).first()
    if not headers_match:
        raise ValueError(f"the parts of {path} have different headers")
    if can_skip_sort:
        body = lines.filter(record != header)
    else:
        merged_lines = join_quoted_lines(lines)
        headers = (
            merged_lines.filter(record == header)
            .groupBy("file")
            .agg(F.min(first_split_serial).alias("serial"))
        )
        body = merged_lines.join(headers.drop("file"), "serial", "left_anti")
    return body.select(record.alias("record")).filter("record <> ''")


def _split_fields(records: DataFrame, n_fields: int, path: str) -> DataFrame:
    record = col("record")
    is_simple = ~record.contains('"') & ~record.contains("\r")
    regex_fields = regexp_extract_all(concat(record, lit(",")), lit(_NEXT_FIELD))
    fields_df = records.withColumn(
        "fields", when(is_simple, split(record, ",")).otherwise(regex_fields)
    )
    is_valid = (size("fields") == n_fields) & (
        is_simple | (array_join("fields", ",") == record)
    )
    message = concat(
        lit(f"{path} has a record that is not {n_fields} well-formed fields: "),
        record.substr(1, 200),
    )
    # Wrap the result in a generator so Spark does not inline the split into every downstream filter.
    validated_fields = when(is_valid, col("fields")).otherwise(raise_error(message))
    return fields_df.select(stack(lit(1), validated_fields).alias("fields"))


def _unquote_field(field: str) -> str:
    unescaped = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if(startswith({field}, '"'), {unescaped}, nullif({field}, ''))"""


def _normalize_header(header: str) -> str:
    return re.sub("[^a-z0-9]", "", header.lower())


def _cast_column(name: str, dtype: str) -> str:
    return name if dtype == "string" else f"CAST(nullif({name}, '') AS {dtype})"
