"""Compare the CSV quote audit with a character-level reference parser. All malformed lines are synthetic."""

import random

import pyarrow.parquet as pq

from courtcast import cli
from courtcast.plans.workflows_sql import IRREGULAR_RECORDS_SQL
from courtcast.sources import csv_records
from courtcast.sources.csv_records import find_irregular_records
from tests import worlds
from tests.support import assert_same_rows, run_sql, make_table_df

# Maps each parser state to its next state after a quote, a comma and any other character, in that order.
STATE_TRANSITIONS = {
    "field start": ("quoted", "field start", "bare"),
    "bare": ("bare", "field start", "bare"),
    "quoted": ("after quote", "quoted", "quoted"),
    "after quote": ("quoted", "field start", "broken"),
    "broken": ("broken", "broken", "broken"),
}


def reference_records(file_id: int, lines: dict[int, str | None]) -> list[tuple]:
    records = []
    record_line_nos = []
    state = "field start"
    for line_no in sorted(lines):
        record_line_nos.append(line_no)
        for char in (lines[line_no] or "").removeprefix("\ufeff").removesuffix("\r"):
            state = STATE_TRANSITIONS[state]['",'.find(char)]
        if state != "quoted" or line_no == max(lines):
            status = {"quoted": "unclosed", "broken": "broken"}.get(state, "closed")
            records.append(
                (file_id, record_line_nos[0], line_no, len(record_line_nos), status)
            )
            record_line_nos, state = [], "field start"
    return [record for record in records if record[3:] != (1, "closed")]


def test_audit_matches_reference_on_random_files_with_small_chunks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "STRETCH_LINES", 4)
    rng, rows, expected = random.Random(0), [], []

    def make_random_line() -> str | None:
        text = "".join(rng.choices('"",,ab ', k=rng.choice([0, 1, 2, 6])))
        return rng.choice([None, "no quote", text, text, f"\ufeff{text}", f"{text}\r"])

    for file_id, line_count in enumerate([900, *range(60)]):
        lines = {
            line_no: make_random_line()
            for line_no in rng.sample(range(-3, 2 * line_count), line_count)
        }
        rows += [
            {"file_id": file_id, "line_no": line_no, "line_text": text}
            for line_no, text in lines.items()
        ]
        expected += reference_records(file_id, lines)
    rows += rows[::5]
    assert {status for *_, status in expected} == {"closed", "broken", "unclosed"}
    assert_same_rows(
        find_irregular_records(make_table_df(spark, "result_lines", rows)), expected
    )
    assert_same_rows(
        run_sql(
            worlds.write_tables(tmp_path, {"result_lines": rows}), IRREGULAR_RECORDS_SQL
        ),
        expected,
    )


def test_check_quotes_command_reports_all_irregular_records(spark, tmp_path):
    lines = [
        "n,name",
        '1,O"Brien',
        '2,"two',
        'lines"',
        '3,"a"b',
        "4,fine",
        '5,"never',
        "6,closed",
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    cli.main(["check-quotes", str(tmp_path / "in.csv"), str(tmp_path / "out")])
    actual = [
        tuple(row.values())[1:] for row in pq.read_table(tmp_path / "out").to_pylist()
    ]
    assert sorted(actual) == [
        (2, 3, 2, "closed"),
        (4, 4, 1, "broken"),
        (6, 7, 2, "unclosed"),
    ]
