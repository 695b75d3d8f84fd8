"""Tests that the CLI forwards its arguments to the jobs."""

import json
from dataclasses import asdict

import pyarrow.parquet as pq
import pytest

from courtcast import cli
from courtcast.models.registry import load_settings
from tests import brute_force, worlds
from tests.support import FAST_FIT_SETTINGS


def test_season_list_parses_ranges_and_single_years():
    assert cli.season_list("2003-2005,2010") == [2003, 2004, 2005, 2010]


def test_query_prints_and_saves_result(spark, micro_dir, tmp_path, capsys):
    cli.main(["query", "seed_numbers", micro_dir, "--save", str(tmp_path / "seeds")])
    assert "Y16a" in capsys.readouterr().out
    assert len(pq.read_table(tmp_path / "seeds")) == 10


def test_backfill_applies_feature_rules_and_seasons(spark, micro_dir, tmp_path):
    cli.main(
        [
            "backfill",
            micro_dir,
            str(tmp_path),
            "--seasons",
            "2018",
            "--one-sided",
            "--all-losses",
        ]
    )
    stored = pq.read_table(tmp_path).to_pylist()
    assert {row["team_id"]: row["game_played"] for row in stored} == {
        1101: 3,
        1102: 5,
        1103: 4,
        1104: 1,
    }


def test_baseline_scores_every_request(spark, micro_dir, tmp_path):
    cli.main(["baseline", micro_dir, str(tmp_path / "out"), "--train-on", "2016-2017"])
    assert len(brute_force.read_csv_parts(tmp_path / "out")[1]) == 6


def test_prediction_jobs_use_saved_settings_and_write_named_files(spark, tmp_path):
    input_dir = worlds.write_tables(
        tmp_path / "in",
        worlds.make_tiny_dataset() | {"past_matchups": [{"id": "2018_1101_1102"}]},
    )
    models_dir = str(tmp_path / "models")
    cli.main(
        [
            "train",
            input_dir,
            models_dir,
            "--settings",
            json.dumps(asdict(FAST_FIT_SETTINGS)),
        ]
    )
    assert load_settings(spark, models_dir) == FAST_FIT_SETTINGS

    cli.main(
        [
            "predict",
            input_dir,
            str(tmp_path / "blend.csv"),
            "--tuned",
            models_dir,
            "--settings",
            '{"logistic": {"c": 2}}',
        ]
    )
    report = {
        model: json.loads(params)
        for model, params, *_ in brute_force.read_csv_parts(tmp_path / "blend_report")[
            1
        ]
    }
    assert (
        report["forest"] == asdict(FAST_FIT_SETTINGS.forest)
        and report["logistic"]["c"] == 2
    )

    cli.main(
        [
            "predict-past",
            input_dir,
            str(tmp_path),
            "--seasons",
            "2018",
            "--tuned",
            models_dir,
            "--file",
            "past.csv",
        ]
    )
    definition = json.loads((tmp_path / "seasons/season=2018/_DEFINITION").read_text())
    assert definition["boosted"] == asdict(FAST_FIT_SETTINGS.boosted)

    cli.main(["baseline", input_dir, str(tmp_path / "seeds.csv")])
    lines_by_file = {
        name: (tmp_path / f"{name}.csv").read_text().splitlines()
        for name in ("blend", "past", "seeds")
    }
    assert [(lines[0], len(lines)) for lines in lines_by_file.values()] == [
        ("ID,Pred", 7),
        ("ID,Pred", 2),
        ("ID,Pred", 7),
    ]


def test_search_uses_custom_parameter_grids(spark, micro_dir, tmp_path):
    cli.main(
        [
            "search",
            "logistic",
            micro_dir,
            str(tmp_path),
            "--grids",
            '{"logistic": [{"c": [0.7]}]}',
        ]
    )
    assert load_settings(spark, str(tmp_path / "logistic")).logistic.c == 0.7


def test_backlog_is_processed_in_size_limited_batches(spark, micro_dir, tmp_path):
    for day in range(2):
        worlds.write_rows(
            tmp_path / "in" / f"{day}.parquet",
            "regular_games",
            [worlds.make_game(2018, day, 1101, 1102)],
        )
    cli.main(
        [
            "follow-coaches",
            str(tmp_path / "in"),
            micro_dir,
            str(tmp_path / "job"),
            "--batch-bytes",
            "1",
        ]
    )
    assert len(list(tmp_path.glob("job/table/changes/batch=*"))) == 2


def test_missing_table_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "seed_numbers", str(tmp_path)])
    assert "has no table entrants" in capsys.readouterr().err


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", "folder"])
    assert "invalid choice" in capsys.readouterr().err
