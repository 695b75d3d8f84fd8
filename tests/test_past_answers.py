"""Tests that past-season predictions are written as they are computed and read back without a join."""

import pytest

from courtcast.jobs.prediction import predict_past_seasons
from courtcast.sources import season_table
from tests import worlds
from tests.support import FAST_FIT_SETTINGS, assert_same_rows, rows_of


def test_initial_run_avoids_copy_and_join_and_matches_restart(
    spark, tmp_path, monkeypatch, capsys
):
    ids = [
        "2018_1101_1104",
        "2018_1101_1104",
        " 2018_1101_1104",
        "2018_1_2",
        "1999_1101_1104",
        "2018_x",
        "",
    ]
    input_dir = worlds.write_tables(
        tmp_path / "in",
        worlds.make_tiny_dataset() | {"past_matchups": [{"id": i} for i in ids]},
    )
    monkeypatch.setattr(
        season_table, "pin", lambda df: pytest.fail("the answers were copied")
    )

    def run_prediction():
        return predict_past_seasons(
            spark,
            input_dir,
            str(tmp_path / "out"),
            seasons=[2017, 2018],
            settings=FAST_FIT_SETTINGS,
        )

    initial_df = run_prediction()
    initial_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert sorted(row[0] for row in rows_of(initial_df)) == sorted(set(ids))
    assert_same_rows(initial_df, run_prediction(), tolerance=0)
