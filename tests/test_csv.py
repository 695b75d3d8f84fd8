"""Tests for reading and writing CSV files. The edge-case strings are synthetic."""

import csv
import itertools
import random

import pytest

from courtcast.session import session_conf
from courtcast.sources import files
from courtcast.sources.csv_files import read_csv, write_csv_file
from courtcast.sources.inputs import read_csv_table
from tests.support import assert_same_rows, rows_of, make_table_df

SPECIAL_CHARS = [
    '"',
    ",",
    "\n",
    "\r",
    " ",
    "\\",
    "a",
    "#",
    "\t",
    "é",
    "\ufeff",
    "\x00",
    "🏀",
]
STRINGS = ["", "NA", "null", "ID", "x" * 70_000] + [
    "".join(characters)
    for size in (1, 2, 3)
    for characters in itertools.product(SPECIAL_CHARS, repeat=size)
]
ONE_SPLIT_PER_KILOBYTE = {
    "spark.sql.files.maxPartitionBytes": "1024",
    "spark.sql.files.openCostInBytes": "0",
}


def requests(spark, ids):
    return make_table_df(
        spark, "matchups", [{"id": matchup_id, "pred": 1 / 3} for matchup_id in ids]
    )


def test_large_file_without_quoted_newlines_is_split_into_partitions(spark, tmp_path):
    (tmp_path / "big.csv").write_text(
        "n,text\n" + "".join(f'{n},"a, ""b"""\n' for n in range(1000))
    )
    with session_conf(spark, ONE_SPLIT_PER_KILOBYTE):
        loaded_df = read_csv(
            spark, str(tmp_path / "big.csv"), {"n": "int", "text": "string"}
        )
        assert loaded_df.selectExpr("spark_partition_id()").distinct().count() > 10
        assert_same_rows(loaded_df, [(n, 'a, "b"') for n in range(1000)])


@pytest.mark.parametrize("filler", [0, 5000], ids=["tiny", "5 MB"])
@pytest.mark.parametrize(
    ("header", "body", "expected"),
    [
        ("a\n", "   \n\nx\n", [("   ",), ("x",)]),
        ("a\n", "a\nx", [("a",), ("x",)]),
        ("a,b\n", "1,ada\r\n2,ada\n", [("1", "ada"), ("2", "ada")]),
        ("a,b\r\n", "1,ada\r\n\r\n2,\n", [("1", "ada"), ("2", None)]),
        (
            "a,b\n",
            '1,"x\r\n\na,b\n"\r\n2,Al "Red" Bo\n',
            [("1", "x\r\n\na,b\n"), ("2", 'Al "Red" Bo')],
        ),
        (
            "a,b\n",
            '2,O"Brien\n3,y\n4,"z\n"\n5,6\'1"',
            [("2", 'O"Brien'), ("3", "y"), ("4", "z\n"), ("5", "6'1\"")],
        ),
        ("a,b\n", "1,ada\n   \n", "not 2 well-formed fields"),
        ("a,b\n", '1,"open\n2,ada\n', 'not closed at its end, in the record: 1,"open$'),
    ],
    ids=[
        "spaces",
        "like the header",
        "one CRLF",
        "LF after CRLF",
        "quoted breaks",
        "lone quotes",
        "short",
        "unclosed",
    ],
)
def test_parsing_is_independent_of_file_size(
    spark, tmp_path, header, body, expected, filler
):
    columns = header.strip().split(",")
    padding = ",".join(["#" * (1000 // len(columns))] * len(columns)) + header.lstrip(
        "a,b"
    )
    (tmp_path / "in.csv").write_bytes((header + padding * filler + body).encode())
    read_args = spark, str(tmp_path / "in.csv"), dict.fromkeys(columns, "string")
    if isinstance(expected, str):
        with pytest.raises(Exception, match=expected):
            rows_of(read_csv(*read_args))
    else:
        rows = rows_of(read_csv(*read_args))
        assert len(rows) == filler + len(expected)
        assert_same_rows([row for row in rows if not row[0].startswith("#")], expected)


def test_parses_records_across_split_boundaries(spark, tmp_path):
    rng = random.Random(0)

    def make_random_field() -> tuple[str, str]:
        if rng.random() < 0.5:
            return ("x" + "".join(rng.choices('"y ', k=rng.randint(0, 4))),) * 2
        value = "".join(
            rng.choices(
                ['"', ",", "\n", "\n", "z", "no quote here\n" * 12], k=rng.randint(0, 6)
            )
        )
        return value, '"' + value.replace('"', '""') + '"'

    records = [tuple(zip(make_random_field(), make_random_field())) for _ in range(120)]
    (tmp_path / "in.csv").write_text(
        "a,b\n" + "".join(",".join(serialized) + "\n" for _, serialized in records)
    )
    with session_conf(
        spark, ONE_SPLIT_PER_KILOBYTE | {"spark.sql.files.maxPartitionBytes": "150"}
    ):
        loaded_df = read_csv(
            spark, str(tmp_path / "in.csv"), {"a": "string", "b": "string"}
        )
    assert_same_rows(loaded_df, [values for values, _ in records])


def test_unclosed_quote_fails_before_records_are_assembled(spark, tmp_path):
    (tmp_path / "in.csv").write_text('a,b\n1,"stray\n' + "2,y\n" * 1000 + '3,"z"\n')
    with session_conf(spark, ONE_SPLIT_PER_KILOBYTE), pytest.raises(
        ValueError, match='in the record: 1,"stray$'
    ):
        read_csv(spark, str(tmp_path / "in.csv"), {"a": "string", "b": "string"})


def test_resolves_columns_by_header_in_spreadsheet_export(spark, tmp_path):
    with (tmp_path / "LeagueTourneySeeds.csv").open(
        "w", newline="", encoding="utf-8-sig"
    ) as handle:
        rows = [
            ["TeamID", "", "Seed", "Season"],
            [" 1101", "0", "W01", "2018"],
            [2**40, "1", "", ""],
        ]
        csv.writer(handle, quoting=csv.QUOTE_ALL).writerows(rows)
    loaded_df = read_csv_table(spark, str(tmp_path), "entrants")
    assert rows_of(loaded_df) == [(2018, "W01", 1101, 1), (None, "", 2**40, 1)]


def test_missing_or_invalid_files_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table entrants"):
        read_csv_table(spark, str(tmp_path), "entrants")
    (tmp_path / "entrants.csv").write_text("Season,Seed\n2018,W01\n")
    with pytest.raises(ValueError, match=r"lacks required columns \['team_id'\]"):
        read_csv_table(spark, str(tmp_path), "entrants")
    (tmp_path / "entrants.csv").write_text("Season,Seed,TeamID\n2018,W01,eleven\n")
    with pytest.raises(
        Exception, match="(?s)'eleven'.* cannot be cast to .BIGINT.*team_id"
    ):
        read_csv_table(spark, str(tmp_path), "entrants").collect()


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(ValueError, match="different headers"):
        read_csv(spark, str(tmp_path), {"x": "int", "y": "int"}).collect()


def test_failed_write_preserves_existing_file(spark, tmp_path, monkeypatch):
    path = tmp_path / "out.csv"
    failing_df = spark.range(99).selectExpr("if(id < 90, id, raise_error('lost')) AS n")
    write_csv_file(spark.range(0), str(path))
    with pytest.raises(Exception, match="lost"):
        write_csv_file(failing_df, str(path))
    list_folder = files.list_folder
    monkeypatch.setattr(
        files,
        "list_folder",
        lambda *args: [*list_folder(*args), f"{args[1]}/{'vanished' * 20}"],
    )
    with pytest.raises(Exception, match="vanished"):
        write_csv_file(spark.range(99), str(path))
    assert path.read_text() == "id\n" and not any(
        entry.is_dir() for entry in tmp_path.iterdir()
    )
