"""Tests that Elo reprocesses games only when a season is too large for a single pass. The games are synthetic."""

import pytest

from courtcast import settings
from courtcast.operators import elo
from courtcast.session import session_conf
from tests import brute_force
from tests.support import assert_same_rows, make_table_df
from tests.worlds import make_game


def test_high_shuffle_partition_count_does_not_split_normal_seasons(spark):
    games = [
        make_game(season, n % 4, n + 10, n % 7)
        for season in range(2000, 2018)
        for n in range(50)
    ]
    with session_conf(spark, {settings.SHUFFLE_PARTITIONS: "64"}):
        blocks_df, _ = elo._split_into_blocks(
            make_table_df(spark, "regular_games", games)
        )
    assert blocks_df.select("season", "block").distinct().count() == 18


@pytest.mark.parametrize(("crowded_day", "periods"), [(0, 2), (20, 3)])
def test_seasons_exceeding_max_group_rows_are_split_into_periods(
    spark, crowded_day, periods
):
    games = [
        make_game(season, n // 5 - 2, n % 11, n % 7 + n // 20)
        for season in range(2000, 2018)
        for n in range(30)
    ]
    games += [make_game(2017, 2**31 - 1, 3, n + 5) for n in range(crowded_day)]
    games_df = make_table_df(spark, "regular_games", games)
    with session_conf(spark, {settings.MAX_GROUP_ROWS: "15"}):
        assert len(elo._split_into_periods(games_df)) == periods
        assert_same_rows(elo.elo_ratings(games_df), brute_force.elo(games))
