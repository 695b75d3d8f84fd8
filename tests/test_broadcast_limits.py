"""Test that team tables above the row limit are never broadcast, regardless of their compressed file size."""

import re

import pytest

from courtcast import settings
from courtcast.plans import datasets, features, reports
from courtcast.session import session_conf
from tests.support import assert_same_rows


def assert_teams_are_shuffled(spark, data_dir: str, query, capsys) -> None:
    with session_conf(spark, {settings.MAX_BROADCAST_ROWS: "10"}):
        result = query(spark, data_dir)
    result.explain()
    assert not re.search(r"BroadcastHashJoin \[\w*team_id", capsys.readouterr().out)
    assert_same_rows(result, query(spark, data_dir))


@pytest.mark.parametrize("query", [reports.seed_pair_history, datasets.seeded_games])
def test_seed_join_respects_broadcast_row_limit(spark, small_dir, capsys, query):
    assert_teams_are_shuffled(spark, small_dir, query, capsys)


def test_box_score_join_respects_broadcast_row_limit(spark, small_dir, capsys):
    assert_teams_are_shuffled(spark, small_dir, features.team_season_stats, capsys)


def test_coach_join_respects_broadcast_row_limit(spark, small_dir, capsys):
    assert_teams_are_shuffled(spark, small_dir, features.team_features, capsys)


@pytest.mark.parametrize(
    "query", [datasets.stored_scoring_features, datasets.scoring_features]
)
def test_request_profile_join_respects_broadcast_row_limit(
    spark, small_dir, capsys, query
):
    assert_teams_are_shuffled(spark, small_dir, query, capsys)
