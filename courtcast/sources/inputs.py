"""Locate and read the Parquet or CSV input tables in a directory."""

from collections.abc import Collection
from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from courtcast.schemas import TABLES, ddl
from courtcast.session import run_concurrently
from courtcast.sources import files
from courtcast.sources.csv_files import read_csv

# Conventional CSV file name suffixes, used as a fallback when there is no `<table>.csv`.
CSV_FILE_ENDINGS = {
    "entrants": "TourneySeeds.csv",
    "coach_stints": "TeamCoaches.csv",
    "regular_games": "RegularSeasonCompactResults.csv",
    "box_scores": "RegularSeasonDetailedResults.csv",
    "tourney_games": "TourneyCompactResults.csv",
    "matchups": "SampleSubmissionStage2.csv",
    "past_matchups": "SampleSubmissionStage1.csv",
}

SCORE_COLUMNS = ("w_score", "l_score")
# No feature depends on these columns, so they are optional unless the caller lists them in `needs`.
DETAIL_COLUMNS = (*SCORE_COLUMNS, "w_loc", "num_ot", "first_day_num", "pred", "remark")
# CSV files without a league column are treated as a single league.
CSV_DEFAULTS = {"league_id": "1"}


@dataclass(frozen=True)
class History:
    """The five source tables used to build features and training data."""

    entrants: DataFrame
    coach_stints: DataFrame
    regular_games: DataFrame
    box_scores: DataFrame
    tourney_games: DataFrame


def read_history(spark: SparkSession, folder: str) -> History:
    """Read the five source tables from `folder`."""
    return History(
        *read_tables(spark, folder, *[field.name for field in fields(History)])
    )


def read_all_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the current and past matchup requests in `folder`."""
    return read_table(spark, folder, "matchups").unionByName(
        read_table(spark, folder, "past_matchups")
    )


def read_tables(
    spark: SparkSession, folder: str, *names: str, needs: Collection[str] = ()
) -> list[DataFrame]:
    """Read several tables from `folder` concurrently and return them in the order of `names`."""
    return run_concurrently(
        spark, [partial(read_table, spark, folder, name, needs) for name in names]
    )


def read_table(
    spark: SparkSession, folder: str, name: str, needs: Collection[str] = ()
) -> DataFrame:
    """Read `<name>.parquet` from `folder` with its declared schema, falling back to the table's CSV file.

    Raises if a required column is missing. `DETAIL_COLUMNS` are optional unless listed in `needs`.
    """
    path = parquet_path(folder, name)
    if files.exists(spark, path):
        require_columns(spark, path, name, needs)
        return spark.read.schema(ddl(TABLES[name])).parquet(path)
    try:
        df = read_csv_table(spark, folder, name, needs)
    except FileNotFoundError as error:
        raise FileNotFoundError(f"{error}, {name}.parquet") from None
    null_exprs = {
        column: f"CAST(NULL AS {dtype}) AS {column}"
        for column, dtype in TABLES[name].items()
    }
    return df.selectExpr(
        *[
            column if column in df.columns else null_expr
            for column, null_expr in null_exprs.items()
        ]
    )


def require_columns(
    spark: SparkSession, path: str, name: str, needs: Collection[str] = ()
) -> None:
    """Raise if a Parquet table is missing required columns, which Spark would silently read as nulls."""
    if (
        missing := TABLES[name].keys()
        - _optional_columns(needs)
        - set(spark.read.parquet(path).columns)
    ):
        raise ValueError(f"{path} lacks required columns {sorted(missing)}")


def read_csv_table(
    spark: SparkSession, folder: str, name: str, needs: Collection[str] = ()
) -> DataFrame:
    """Read the table's CSV file from `folder` by header name. Missing optional `DETAIL_COLUMNS` are omitted."""
    patterns = [f"{name}.csv"] + (
        [f"*{CSV_FILE_ENDINGS[name]}"] if name in CSV_FILE_ENDINGS else []
    )
    for pattern in patterns:
        matches = files.glob(spark, f"{folder}/{pattern}")
        if len(matches) > 1:
            raise ValueError(f"several files could be the table {name}: {matches}")
        if matches:
            return read_csv(
                spark, matches[0], TABLES[name], CSV_DEFAULTS, _optional_columns(needs)
            )
    raise FileNotFoundError(
        f"{folder} has no table {name}; looked for {', '.join(patterns)}"
    )


def parquet_path(folder: str, name: str) -> str:
    """Return the Parquet path of table `name` in `folder`."""
    return f"{folder}/{name}.parquet"


def check_columns(spark: SparkSession, folder: str, name: str) -> None:
    """Raise unless the stored table has every declared column with its declared type."""
    path = parquet_path(folder, name)
    df = (
        spark.read.parquet(path)
        if files.exists(spark, path)
        else read_csv_table(spark, folder, name)
    )
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in TABLES[name].items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise ValueError(f"table {name} in {folder}: {'; '.join(mismatches)}")


def _optional_columns(needs: Collection[str]) -> set[str]:
    return set(DETAIL_COLUMNS) - set(needs)
