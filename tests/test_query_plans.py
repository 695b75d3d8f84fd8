"""Check that physical query plans retain the properties they need to scale."""

import re

import pytest

from courtcast.operators.coaches import attribute_games_by_season
from courtcast.operators.features import team_features
from courtcast.operators.games import team_records
from courtcast.plans import datasets, features, reports
from courtcast.session import session_conf
from courtcast.sources.inputs import read_history

LAZY_QUERIES = [
    features.team_features,
    features.coach_rate_by_stint,
    datasets.seeded_games,
    datasets.matchup_seed_gap,
    datasets.all_matchups,
    datasets.cv_folds,
    reports.entry_ranking,
    reports.entry_summary,
    reports.coach_underperformers,
    reports.seed_baseline_log_loss,
    reports.matchup_history,
    reports.schedule_strength,
    reports.reconcile_results,
]


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with session_conf(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, small_dir, as_if_huge, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan
    )


def test_season_filter_pushdown_keeps_prior_seasons_for_career_records(
    spark, small_dir, plan_of
):
    plan = plan_of(team_features(read_history(spark, small_dir), [2016]))
    assert all(
        "EqualTo(season,2016)" in scan for scan in find_file_scans(plan, "box_scores")
    )
    (games_scan,) = find_file_scans(plan, "regular_games")
    assert (
        "LessThanOrEqual(season,2016)" in games_scan
        and "EqualTo(season" not in games_scan
    )
    assert (
        "ReadSchema: struct<season:int,w_team_id:bigint,l_team_id:bigint>" in games_scan
    )


def test_box_score_stat_columns_are_scanned_once(spark, small_dir, plan_of):
    for query, scan_count in (
        (features.team_season_stats, 3),
        (features.team_stats_all_losses, 2),
    ):
        scans = find_file_scans(plan_of(query(spark, small_dir)), "box_scores")
        assert len(scans) == scan_count
        assert [
            sum(column in scan for scan in scans)
            for column in ("w_fgm", "l_fgm", "w_loc")
        ] == [1, 1, 0]


def test_stints_are_shuffled_once_when_joined_to_team_records(
    spark, small_dir, as_if_huge, plan_of
):
    history = read_history(spark, small_dir)
    plan = plan_of(
        attribute_games_by_season(
            history.coach_stints, reg=team_records(history.regular_games)
        )
    )
    assert plan.count("Exchange hashpartitioning") == 2


def test_bucketed_profiles_are_not_shuffled_for_either_team_join(
    spark, small_dir, plan_of
):
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_lines = plan_of(datasets.game_feature_diffs(spark, small_dir)).splitlines()
    scan_indices = [
        index for index, line in enumerate(plan_lines) if "Bucketed: true" in line
    ]
    assert len(scan_indices) == 2 and spark.catalog.listTables() == []
    for index in scan_indices:
        next_node = next(
            line
            for line in reversed(plan_lines[:index])
            if not re.search("- (Project|Filter)", line)
        )
        assert "- Sort " in next_node


def test_large_entrants_table_prefilters_box_scores_before_aggregation(
    spark, small_dir, as_if_huge, plan_of
):
    plan = plan_of(features.team_stats_all_losses(spark, small_dir))
    assert (
        len(
            re.findall(
                r"partial_sum\([wl]_fgm.*\n(?:.*Project.*\n)*.*BroadcastHashJoin.*_word.*LeftSemi",
                plan,
            )
        )
        == 2
    )


def test_games_are_prefiltered_on_both_teams_before_large_entrants_join(
    spark, small_dir, as_if_huge, plan_of
):
    semi_join_counts = {
        query: len(
            re.findall(
                r"BroadcastHashJoin.*_word.*LeftSemi", plan_of(query(spark, small_dir))
            )
        )
        for query in (features.team_stats_all_losses, features.team_season_stats)
    }
    assert (
        semi_join_counts[features.team_season_stats]
        == semi_join_counts[features.team_stats_all_losses] + 2
    )


def test_top_ten_limit_is_applied_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        plan_of(reports.coach_underperformers(spark, small_dir)),
    )


def test_only_teams_with_coach_changes_are_shuffled_by_day(spark, small_dir, plan_of):
    plan = plan_of(features.coach_rate_by_stint(spark, small_dir))
    assert re.search(r"\d+ AS day_num.*\n.*BroadcastHashJoin.*_word.*LeftAnti", plan)
