"""Tests for coach name variants and collisions, using synthetic names and hand-computed expected results."""

from courtcast.operators.coach_names import reconcile_names
from tests.support import assert_same_rows, make_table_df
from tests.worlds import make_game


def test_normalizes_case_padding_and_unicode_form_but_preserves_accents_and_tabs(spark):
    stints = [
        (2017, 1, 154, "zoë"),
        (2017, 1, 154, "zoë"),
        (2017, 2, 154, " ZOË "),
        (2018, 1, 60, "Zoë"),
        (2018, 2, 154, "Zoë"),
        (2018, 1, 154, "zoe"),
        (2018, 3, 154, "zoë\t"),
        (2018, 4, 154, ""),
        (2018, 5, 90, "  "),
        (2018, 5, 154, None),
    ]
    rows = [
        dict(zip(("season", "team_id", "last_day_num", "coach_name"), stint))
        for stint in stints
    ]
    games_df = make_table_df(
        spark,
        "regular_games",
        [make_game(2017, 1, 1, 2), make_game(2018, 1, 1, 9), make_game(2018, 1, 1, 9)],
    )
    expected = [
        ("zoë", 1, 3, "Zoë", 1, 0, 0.75, 1),
        (" ZOË ", 1, 3, "Zoë", 0, 1, 0.75, 1),
        ("Zoë", 2, 3, "Zoë", 2, 0, 0.75, 1),
        ("zoe", 1, 1, "zoe", 2, 0, 1.0, 0),
        ("zoë\t", 1, 1, "zoë\t", 0, 0, None, 0),
        ("", 1, 2, "", 0, 0, None, 0),
        ("  ", 1, 2, "", 0, 0, None, 0),
    ]
    assert_same_rows(
        reconcile_names(make_table_df(spark, "coach_stints", rows), games_df), expected
    )
