"""Tests for column type inference against a pure Python reference. All edge-case and corrupt lines are synthetic."""

import csv
import random
import re

import pyarrow.parquet as pq
import pytest

from courtcast import cli
from courtcast.jobs.ingestion import infer_column_types, load_untyped_csv
from courtcast.plans import workflows
from tests.support import assert_same_rows, rows_of, make_table_df

VALUES_BY_TYPE = {
    "int": ["0", " +7 ", "-2147483648", "0" * 30 + "5", '"12"'],
    "bigint": ["2147483648", "-9223372036854775808"],
    "double": [
        "9223372036854775808",
        "-1.5",
        ".5",
        "1.",
        "2E-3",
        "+1e999",
        "",
        "NA",
        " ",
        '""',
    ],
    "string": [
        ".",
        "1e",
        "NaN",
        "1d",
        "0x1F",
        "1 2",
        "\t1",
        "1\n",
        "١",
        "-",
        "na",
        'O"Brien',
        '"1,5"',
        ' "1"',
    ],
}


def reference_fields(text: str) -> list[str] | None:
    try:
        return [
            field.replace("¶", "\n")
            for field in next(csv.reader([text.replace("\n", "¶")], strict=True))
        ]
    except csv.Error:
        return None


def reference_type(values: list[str]) -> str:
    if values and all(re.fullmatch("[+-]?[0-9]+", value) for value in values):
        for dtype, bits in (("int", 31), ("bigint", 63)):
            if all(-(2**bits) <= int(value) < 2**bits for value in values):
                return dtype
    is_number = re.compile(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    ).fullmatch
    return "double" if all(map(is_number, values)) else "string"


def reference_columns(lines: list[dict]) -> list[tuple]:
    records_by_file, columns = {}, []
    for line in lines:
        if text := (line["line_text"] or "").removeprefix("\ufeff").removesuffix("\r"):
            records_by_file.setdefault(line["file_id"], {})[line["line_no"]] = (
                reference_fields(text)
            )
    for file_id, records in records_by_file.items():
        header, body = records.get(0) or [], [
            fields for line_no, fields in records.items() if line_no > 0
        ]
        valid_records = [
            fields for fields in body if fields and len(fields) <= len(header)
        ]
        for position, name in enumerate(header):
            trimmed = [
                fields[position].strip(" ")
                for fields in valid_records
                if position < len(fields)
            ]
            values = [value for value in trimmed if value not in ("", "NA")]
            counts = (
                len(valid_records),
                len(body) - len(valid_records),
                len(valid_records) - len(values),
            )
            columns.append((file_id, position, name, reference_type(values), *counts))
    return columns


def make_line_rows(file_id: int, *texts: str | None, first: int = 0) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, first)
    ]


def test_sample_file_types_match_reference(spark, sample_dir):
    lines = pq.read_table(f"{sample_dir}/result_lines.parquet").to_pylist()
    inferred_df = workflows.infer_column_types(spark, sample_dir)
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "bigint",
        "int",
        "string",
        "string",
        *["bigint"] * 3,
    ]
    assert_same_rows(inferred_df, reference_columns(lines))


def test_infers_expected_type_for_each_value(spark, tmp_path):
    cases = [
        (dtype, value) for dtype, values in VALUES_BY_TYPE.items() for value in values
    ]
    lines = [
        line
        for file_id, (_, value) in enumerate(cases)
        for line in make_line_rows(file_id, "x,y", f"{value},")
    ]
    inferred_df = infer_column_types(
        make_table_df(spark, "result_lines", lines), str(tmp_path)
    ).filter("position = 0")
    assert_same_rows(
        inferred_df.select("file_id", "column_type"),
        [(n, dtype) for n, (dtype, _) in enumerate(cases)],
    )


def test_random_lines_match_reference_with_skewed_file_sizes(
    spark, tmp_path, as_if_huge
):
    rng, lines = random.Random(0), []
    fields = [
        *[value for values in VALUES_BY_TYPE.values() for value in values],
        '"open',
        '"a"b',
    ]
    for file_id, num_lines in enumerate([400, *[4] * 80]):
        pools = (
            [rng.sample(fields, 2) for _ in range(4)]
            if file_id
            else list(VALUES_BY_TYPE.values())
        )
        texts = [
            ",".join(rng.choice(pool) for pool in pools[: rng.randint(1, 4)])
            for _ in range(num_lines)
        ]
        raw_texts = [
            rng.choice(["", "\ufeff"]) + text + rng.choice(["", "\r"]) for text in texts
        ]
        lines += make_line_rows(
            file_id,
            *raw_texts,
            None,
            first=rng.choice([0, 0, 0, 1, -1]) if file_id else 0,
        )
    inferred_df = infer_column_types(
        make_table_df(spark, "result_lines", lines + lines[::3]), str(tmp_path)
    )
    assert_same_rows(inferred_df, reference_columns(lines))


def test_quarantines_malformed_lines_and_headerless_files(spark, tmp_path):
    lines = (
        make_line_rows(1, "a,b", "1", "1,2,3", '"1', "")
        + make_line_rows(2, '"a', "1")
        + make_line_rows(3, "1", first=1)
    )
    infer_column_types(make_table_df(spark, "result_lines", lines), str(tmp_path))
    no_header_rows = [
        (2, 0, "no_header", '"a'),
        (2, 1, "no_header", "1"),
        (3, 1, "no_header", "1"),
    ]
    expected = [(1, 2, "too_long", "1,2,3"), (1, 3, "bad_quote", '"1'), *no_header_rows]
    assert_same_rows(pq.read_table(tmp_path / "quarantine"), expected)


def test_loads_all_columns_with_inferred_types(spark, tmp_path):
    text = '\ufeffid,Id,,a.b,name,none\r\n1,5000000000,+7,1.,O"Brien\r\n\r\n2,3,NA,2E-3,"x, y",\r\n1,2,3,4,5,6,7\r\n'
    (tmp_path / "in.csv").write_bytes(text.encode())
    cli.main(["load-untyped", str(tmp_path / "in.csv"), str(tmp_path / "out")])
    loaded_df = spark.read.parquet(str(tmp_path / "out" / "table"))
    assert loaded_df.columns == ["id", "Id_1", "_2", "a.b", "name", "none"]
    assert [dtype for _, dtype in loaded_df.dtypes] == [
        "int",
        "bigint",
        "int",
        "double",
        "string",
        "double",
    ]
    assert_same_rows(
        loaded_df,
        [
            (1, 5_000_000_000, 7, 1.0, 'O"Brien', None),
            (2, 3, None, 0.002, "x, y", None),
        ],
    )
    assert [
        row[1:3] for row in rows_of(pq.read_table(tmp_path / "out" / "quarantine"))
    ] == [(4, "too_long")]


def test_merges_inferred_types_across_part_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.csv").write_text('a,b,c\n1,,"two\nlines"\n')
    (tmp_path / "in" / "2.csv").write_text("a,b,c\n.5,2,3\n")
    loaded_df = load_untyped_csv(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), multiline=True
    )
    assert loaded_df.dtypes == [("a", "double"), ("b", "int"), ("c", "string")]
    assert_same_rows(loaded_df, [(1.0, None, "two\nlines"), (0.5, 2, "3")])
    (tmp_path / "in" / "3.csv").write_text("a,b\n")
    with pytest.raises(ValueError, match="they all share"):
        load_untyped_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))
