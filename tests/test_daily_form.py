"""Tests that per-team running totals of box scores need only one shuffle, unless the team is a hot key."""

from courtcast import settings
from courtcast.operators.form import daily_form
from courtcast.session import session_conf
from courtcast.sources.inputs import read_table
from tests.support import assert_same_rows


def test_daily_preaggregation_adds_shuffle_only_for_hot_keys(spark, small_dir, capsys):
    box_scores_df = read_table(spark, small_dir, "box_scores")
    unskewed_df = daily_form(box_scores_df)
    with session_conf(
        spark, {settings.HOT_KEY_ROWS: "12", settings.SHUFFLE_PARTITIONS: "2000"}
    ):
        skewed_df = daily_form(box_scores_df)
    for form_df, expected_shuffles in ((unskewed_df, 1), (skewed_df, 2)):
        form_df.explain()
        assert (
            capsys.readouterr().out.count("Exchange hashpartitioning")
            == expected_shuffles
        )
    assert_same_rows(skewed_df, unskewed_df)
