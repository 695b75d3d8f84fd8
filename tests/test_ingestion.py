"""Tests for source file ingestion and input validation. All corrupt lines are synthetic."""

import json
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from courtcast.frames import create_local_df
from courtcast.jobs.ingestion import (
    ingest_result_files,
    load_csv_inputs,
    validate_inputs,
)
from courtcast.operators.quality import control_totals
from courtcast.plans import workflows
from courtcast.schemas import RUN_INPUTS
from courtcast.sources.inputs import read_table
from tests import brute_force, worlds
from tests.support import assert_same_rows, rows_of, make_table_df

HEADER = "Season,DayNum,WTeamID,WScore,LTeamID,LScore,WLoc,NumOT"


def make_line_rows(file_id: int, *texts: str | None) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts)
    ]


def ingest(spark, lines: list[dict], output_dir):
    return ingest_result_files(
        make_table_df(spark, "result_lines", lines), str(output_dir)
    )


def test_assigns_parse_status_and_quarantines_invalid_lines(spark, tmp_path):
    status_by_line = {
        '\ufeff2018, 7 ,"1101",NA,001102,,"H, ""x""",0\r': "ok",
        '2018,7,1101,70,1102,60,H,"0': "bad_shape",
        '2018,7,1101,70,1102,60,H"x",0': "bad_shape",
        "2018,7,1101,70,1102,60,H": "bad_shape",
        "2018,7,1101,+70,1102,60,H,0": "bad_number",
        "NA,7,1101,2147483648,1102,60,H,0": "bad_number",
        HEADER: "bad_number",
        "2018,7,1101,70, ,60,H,0": "no_key",
    }
    lines = make_line_rows(1, HEADER, *status_by_line, "", None, "\r") + make_line_rows(
        2, "Season,WTeamID", "2018,1101"
    )
    loaded = sorted(rows_of(ingest(spark, lines, tmp_path)))
    assert [row[2] for row in loaded] == [*status_by_line.values(), "bad_header"]
    assert loaded[0] == (1, 1, "ok", 2018, 7, 1101, None, 1102, None, 'H, "x"', 0)
    quarantined = pq.read_table(tmp_path / "quarantine").to_pylist()
    assert {row["line_text"] for row in quarantined} == {
        *list(status_by_line)[1:],
        "2018,1101",
    }


def test_ingested_sample_files_match_reference(spark, sample_dir):
    lines = pq.read_table(f"{sample_dir}/result_lines.parquet").to_pylist()
    assert_same_rows(
        workflows.ingest_result_files(spark, sample_dir),
        brute_force.result_lines(lines),
    )


def test_randomly_corrupted_lines_match_reference(spark, tmp_path, as_if_huge):
    rng = random.Random(5)
    edge_cases = [
        "",
        " ",
        "NA",
        '"NA"',
        '""',
        '"',
        '"""',
        '"a"b',
        ' "1"',
        '" 1 "',
        '"1,2"',
        "1\n",
        "\t1",
        "-1",
        "1.0",
        "١",
    ]
    edge_cases += [
        "\r",
        "\ufeff1",
        "9" * 19,
        str(2**63 - 1),
        "0" * 30 + "7",
        '"' + 'x""' * 40_000 + '"',
        "," * 50_000,
    ]
    headers = [
        HEADER,
        '"LTeamID",Season,Season,WTeamID\r',
        "\ufeffWTeamID,WLoc,LTeamID,Venue,Season",
    ]
    lines = []
    for file_id, header in enumerate(
        [*headers, " Season,WTeamID,LTeamID", '"' + HEADER, "", None]
    ):
        num_columns = (header or "").count(",") + 1
        values = [
            [
                rng.choice(edge_cases) if rng.random() < 0.2 else "12"
                for _ in range(num_columns)
            ]
            for _ in range(300)
        ]
        lines += make_line_rows(file_id, header, *map(",".join, values))
    lines += make_line_rows(9, HEADER, "2018,7,1101,70,1102,60,H,0")[1:] + lines[:50]
    expected = brute_force.result_lines(lines)
    assert len({row[2] for row in expected}) == 5
    assert_same_rows(ingest(spark, lines, tmp_path), expected)


def test_file_ingestion_is_idempotent(spark, tmp_path):
    first_file = make_line_rows(1, HEADER, "2018,7,1101,70,1102,60,H,0", "nonsense")
    second_file = make_line_rows(2, HEADER, "2018,8,1103,70,1104,60,A,0")
    ingest(spark, first_file, tmp_path)
    assert_same_rows(
        ingest(spark, first_file + second_file, tmp_path),
        brute_force.result_lines(first_file + second_file),
    )


def test_loaded_csv_inputs_match_parquet_tables(spark, micro_dir, tmp_path):
    csv_dir = worlds.write_conventional_csv(
        tmp_path / "csv", worlds.make_tiny_dataset()
    )
    for _ in range(2):
        totals_df = load_csv_inputs(spark, csv_dir, str(tmp_path / "tables"))
    for name in RUN_INPUTS:
        assert_same_rows(
            read_table(spark, str(tmp_path / "tables"), name),
            read_table(spark, micro_dir, name),
        )
    totals_by_column = {row[:2]: row[2:] for row in rows_of(totals_df)}
    assert totals_by_column["coach_stints", "coach_name"] == (12, 0, 6, 32)
    assert totals_by_column["coach_stints", "first_day_num"] == (12, 12, 0, 0)
    assert totals_by_column["box_scores", "w_fgm"] == (14, 0, 1, 420)
    assert totals_by_column["matchups", "pred"] == (6, 6, 0, None)


def test_control_totals_handle_extreme_values_and_empty_tables(spark):
    schema = "id bigint, name string, pred double"
    tables = {
        "full": create_local_df(
            spark,
            [(2**63 - 1, "é🏀", 0.0), (2**63 - 1, "", -0.0), (None, None, None)],
            schema,
        ),
        "empty": create_local_df(spark, [], schema),
    }
    totals_by_column = {row[:2]: row[2:] for row in rows_of(control_totals(tables))}
    assert totals_by_column == {
        ("full", "id"): (3, 1, 1, 2**64 - 2),
        ("full", "name"): (3, 1, 2, 2),
        ("full", "pred"): (3, 1, 1, None),
        ("empty", "id"): (0, 0, 0, 0),
        ("empty", "name"): (0, 0, 0, 0),
        ("empty", "pred"): (0, 0, 0, None),
    }


def test_invalid_rows_are_written_with_failed_checks(spark, tmp_path):
    invalid_game = worlds.make_game(
        2017, 140, 7, 7, w_score=70, l_score=60, w_loc="N", num_ot=None
    )
    input_dir = worlds.write_tables(
        tmp_path / "in", {"tourney_games": [invalid_game] * 3}
    )
    summary_df = validate_inputs(spark, input_dir, str(tmp_path / "out"))
    assert_same_rows(
        summary_df.filter("bad_rows > 0").drop("table_name"),
        [("repeated", 3, 2), ("same_team", 3, 3), ("no_entrant", 3, 3)],
    )
    (violation,) = pq.read_table(tmp_path / "out").to_pylist()
    assert json.loads(violation["row"]) == invalid_game
    assert (violation["copies"], violation["failed_checks"]) == (
        3,
        ["repeated", "same_team", "no_entrant"],
    )


def test_validation_fails_on_missing_column_or_type_mismatch(spark, tmp_path):
    input_dir = worlds.write_tables(tmp_path / "in", {})
    pq.write_table(pa.table({"id": [1]}), f"{input_dir}/matchups.parquet")
    with pytest.raises(
        ValueError,
        match="id should be string but is bigint; pred should be double but is missing",
    ):
        validate_inputs(spark, input_dir, str(tmp_path / "out"))
