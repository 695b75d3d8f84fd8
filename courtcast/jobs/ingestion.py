"""Jobs that ingest raw data into typed tables and validate it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from courtcast.frames import create_local_df
from courtcast.operators.column_types import (
    column_types,
    rejected_lines,
    split_lines,
    cast_rows,
)
from courtcast.operators.quality import (
    summarize_checks,
    control_totals,
    find_failing_rows,
)
from courtcast.operators.result_lines import LINE_KEY, parse_result_lines
from courtcast.schemas import GAME_COLUMNS, RUN_INPUTS, ddl
from courtcast.session import run_concurrently
from courtcast.sources import files
from courtcast.sources.csv_records import (
    find_irregular_records,
    join_quoted_lines,
    number_lines,
    read_lines,
)
from courtcast.sources.inputs import (
    check_columns,
    parquet_path,
    read_csv_table,
    read_tables,
)
from courtcast.sources.scratch import materialize, scratch_scope

_ACCEPTED_COLUMNS = {"file_id": "bigint", "line_no": "int", **GAME_COLUMNS}
_QUARANTINE_COLUMNS = {
    "file_id": "bigint",
    "line_no": "int",
    "status": "string",
    "line_text": "string",
}


def load_csv_inputs(spark: SparkSession, csv_dir: str, output_dir: str) -> DataFrame:
    """Convert the six CSV inputs to Parquet, overwriting existing tables, and return control totals.

    All six files and their headers are validated before any write. Totals are computed from the written tables,
    and `output_dir` can be used as the input directory of any other job. Missing optional columns are omitted
    rather than filled with nulls, so downstream jobs that require them still fail.
    """
    tables = run_concurrently(
        spark, [partial(read_csv_table, spark, csv_dir, name) for name in RUN_INPUTS]
    )
    write_tasks = [
        partial(files.replace_table, table, parquet_path(output_dir, name))
        for name, table in zip(RUN_INPUTS, tables)
    ]
    run_concurrently(spark, write_tasks)
    return control_totals(
        dict(zip(RUN_INPUTS, read_tables(spark, output_dir, *RUN_INPUTS)))
    )


@scratch_scope()
def infer_column_types(lines: DataFrame, output_dir: str) -> DataFrame:
    """Infer the schema of each input file, write the result to `<output_dir>/columns` and return it.

    Rejected lines, and all lines of files without a parseable header, are written to `<output_dir>/quarantine`.
    """
    return _write_inferred_types(materialize(split_lines(lines)), output_dir)


@scratch_scope()
def load_untyped_csv(
    spark: SparkSession, path: str, output_dir: str, *, multiline: bool = False
) -> DataFrame:
    """Load a CSV file, or part files with the same header, into `<output_dir>/table` and return the table.

    Each column is cast to the narrowest type that fits all its values, and the outputs of `infer_column_types` are
    also written. Each line is one record by default. With `multiline`, quoted fields may contain line breaks and
    malformed quoting raises an error.
    """
    lines = read_lines(spark, path)
    parsed_lines = materialize(
        split_lines(number_lines(join_quoted_lines(lines) if multiline else lines))
    )
    return files.replace_table(
        cast_rows(parsed_lines, _write_inferred_types(parsed_lines, output_dir)),
        f"{output_dir}/table",
    )


def check_quotes(spark: SparkSession, path: str, output_path: str) -> DataFrame:
    """Write the `find_irregular_records` report for a CSV file or directory, with zero-based line numbers.

    Reports every malformed quote, whereas loading fails on the first one.
    """
    return files.replace_table(
        find_irregular_records(number_lines(read_lines(spark, path))), output_path
    )


def _write_inferred_types(parsed_lines: DataFrame, output_dir: str) -> DataFrame:
    files.replace_table(rejected_lines(parsed_lines), f"{output_dir}/quarantine")
    return files.replace_table(column_types(parsed_lines), f"{output_dir}/columns")


@scratch_scope()
def validate_inputs(spark: SparkSession, input_dir: str, output_path: str) -> DataFrame:
    """Run data quality checks on the six inputs, write failing rows to `output_path` and return a count per check.

    Raises on a missing column or type mismatch, since features could not be built from such input.
    """
    run_concurrently(
        spark, [partial(check_columns, spark, input_dir, name) for name in RUN_INPUTS]
    )
    tables = dict(zip(RUN_INPUTS, read_tables(spark, input_dir, *RUN_INPUTS)))
    return summarize_checks(
        tables, files.replace_table(find_failing_rows(tables), output_path)
    )


@scratch_scope()
def ingest_result_files(lines: DataFrame, output_dir: str) -> DataFrame:
    """Append valid result lines to `<output_dir>/games` and malformed ones to `<output_dir>/quarantine`.

    Lines already in either table are skipped, so ingestion is idempotent and an interrupted load can be
    retried. Returns all lines ingested so far, with their status.
    """
    spark = lines.sparkSession
    new_lines = parse_result_lines(lines).join(
        _read_ingested_lines(spark, output_dir), LINE_KEY, "left_anti"
    )
    new_lines = materialize(new_lines)
    new_lines.filter("status = 'ok'").select(*_ACCEPTED_COLUMNS).write.parquet(
        f"{output_dir}/games", mode="append"
    )
    new_lines.filter("status <> 'ok'").select(*_QUARANTINE_COLUMNS).write.parquet(
        f"{output_dir}/quarantine", mode="append"
    )
    return _read_ingested_lines(spark, output_dir)


def _read_ingested_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    def read_or_empty(name: str, columns: dict[str, str]) -> DataFrame:
        path = f"{output_dir}/{name}"
        if files.exists(spark, path):
            return spark.read.schema(ddl(columns)).parquet(path)
        return create_local_df(spark, [], ddl(columns))

    accepted = read_or_empty("games", _ACCEPTED_COLUMNS).selectExpr(
        *LINE_KEY, "'ok' AS status", *GAME_COLUMNS
    )
    return accepted.unionByName(
        read_or_empty("quarantine", _QUARANTINE_COLUMNS).drop("line_text"),
        allowMissingColumns=True,
    )
