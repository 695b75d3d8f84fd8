"""Tests for the prediction refresh job. The small dataset's result lines and corrections are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from courtcast.jobs.prediction import score_requests
from courtcast.jobs.refresh import refresh_predictions
from courtcast.plans.features_sql import COACH_REGULAR_RATE_SQL, TEAM_FEATURES_SQL
from courtcast.plans.workflows_sql import MERGE_RESULT_UPDATES_SQL
from courtcast.sources.inputs import read_table, read_tables


def requested_teams(request_id: str) -> set[tuple[int, int]]:
    parts = [part.strip(" ") for part in request_id.split("_")]
    is_valid = len(parts) == 3 and all(
        part.isascii() and part.isdigit() for part in parts
    )
    return {(int(parts[0]), int(team)) for team in parts[1:]} if is_valid else set()


def test_refresh_fails_fast_when_output_path_is_an_unrelated_file(
    spark, micro_dir, tmp_path
):
    (tmp_path / "notes.csv").write_text("keep me")
    input_dfs = read_tables(spark, micro_dir, "result_lines", "result_updates")
    with pytest.raises(FileExistsError):
        refresh_predictions(
            micro_dir, *input_dfs, "no models", str(tmp_path / "notes.csv")
        )
    assert [path.name for path in tmp_path.iterdir()] == ["notes.csv"]
