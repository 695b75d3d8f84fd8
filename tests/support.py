"""Helpers for building small DataFrames and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from courtcast.frames import create_local_df
from courtcast.models.ensemble import EnsembleSettings
from courtcast.models.trees import BoostedSettings, ForestSettings
from courtcast.schemas import TABLES, ddl
from courtcast.sources import files
from courtcast.sources.scratch import get_checkpoint_dir

# For tests that don't depend on model quality; held-out accuracy tests cover the default settings.
FAST_FIT_SETTINGS = EnsembleSettings(
    forest=ForestSettings(trees=4, max_depth=3), boosted=BoostedSettings(rounds=2)
)


def make_table_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with an input table's schema from dictionaries. Missing columns are null."""
    return create_local_df(
        spark,
        [[row.get(name) for name in TABLES[table]] for row in rows],
        ddl(TABLES[table]),
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as a list of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two DataFrames, Arrow tables or lists of tuples contain the same rows, ignoring order."""

    def sort_rows(result) -> list[tuple]:
        rows = result if isinstance(result, list) else rows_of(result)
        return sorted(
            rows,
            key=lambda row: [
                repr(value) for value in row if not isinstance(value, float)
            ],
        )

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `result` has the same columns, types and rows as `sql` run over `data_dir`."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def scratch_folders(spark: SparkSession) -> set[str]:
    """Return the scratch directories that currently exist for this Spark application."""
    return set(
        files.glob(
            spark,
            f"{get_checkpoint_dir(spark)}/courtcast-{spark.sparkContext.applicationId}-*",
        )
    )
