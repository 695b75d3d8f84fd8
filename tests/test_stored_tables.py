"""Check that stored tables stay correct after interrupted runs, reruns and forced rebuilds."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from courtcast.frames import create_local_df
from courtcast.jobs import maintenance
from courtcast.jobs.exploration import explore_entrants
from courtcast.operators.features import FeatureRules
from courtcast.operators.updates import (
    apply_updates,
    get_latest_updates,
    get_valid_updates,
)
from courtcast.plans import features_sql, reports_sql, workflows_sql
from courtcast.sources.inputs import read_table
from courtcast.sources.scratch import pin
from courtcast.sources.season_table import SeasonTable
from tests import worlds
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    rows_of,
    run_sql,
    scratch_folders,
)


def data_files(table_dir: Path) -> set[Path]:
    return set(table_dir.rglob("part-*"))


def test_backfill_resumes_and_rebuilds_individual_seasons(spark, odd_dir, tmp_path):
    path = str(tmp_path)
    maintenance.backfill_team_features(spark, odd_dir, path, [2012, 2013])
    first_run_files = data_files(tmp_path)

    partial_file = tmp_path / "season=2014" / "part-00000.parquet"
    partial_file.parent.mkdir()
    partial_file.write_text("made-up remains of a stopped run")
    assert (
        maintenance.backfill_team_features(spark, odd_dir, path, [2012])
        .filter("season = 2014")
        .isEmpty()
    )

    maintenance.backfill_team_features(spark, odd_dir, path, range(2011, 2016))
    second_run_files = data_files(tmp_path)
    assert first_run_files < second_run_files and partial_file not in second_run_files

    features_df = maintenance.backfill_team_features(
        spark, odd_dir, path, [2013], redo=True
    )
    assert {file.parent.name for file in second_run_files ^ data_files(tmp_path)} == {
        "season=2013"
    }
    assert_matches_sql(
        features_df,
        odd_dir,
        f"FROM ({features_sql.TEAM_FEATURES_SQL}) WHERE season BETWEEN 2011 AND 2015",
    )


def test_backfill_rejects_mixed_feature_rules(spark, micro_dir, tmp_path):
    backfill = partial(
        maintenance.backfill_team_features, spark, micro_dir, str(tmp_path)
    )
    new_rules = FeatureRules(losses="all")
    initial_scratch_dirs = scratch_folders(spark)
    backfill([2017])
    assert scratch_folders(spark) == initial_scratch_dirs
    original_files = data_files(tmp_path)
    for seasons, redo in (([2017, 2018], False), ([2018], True)):
        with pytest.raises(ValueError, match=r"seasons \[2017\] .* other rules"):
            backfill(seasons, redo=redo, rules=new_rules)
    assert data_files(tmp_path) == original_files
    backfill([2017, 2018], redo=True, rules=new_rules)
    assert (
        not data_files(tmp_path) & original_files
        and not backfill([2017], rules=new_rules).isEmpty()
    )


def test_failed_backfill_preserves_completed_steps(
    spark, micro_dir, tmp_path, monkeypatch
):
    build_features = maintenance.team_features
    failing_predicate = "if(season = 2018, raise_error('made-up failure'), true)"
    monkeypatch.setattr(
        maintenance,
        "team_features",
        lambda *args: pin(build_features(*args)).filter(failing_predicate),
    )
    with pytest.raises(Exception, match="made-up failure"):
        maintenance.backfill_team_features(
            spark, micro_dir, str(tmp_path), [2017, 2018], seasons_per_step=1
        )
    assert SeasonTable(spark, str(tmp_path), "season int").finished() == {2017}


def test_replace_clears_requested_partition_with_no_new_rows(spark, tmp_path):
    table = SeasonTable(spark, str(tmp_path), "season int, value int")
    table.replace(create_local_df(spark, [(1, 10), (2, 20), (3, 30)], table.schema))
    table.replace(create_local_df(spark, [(1, 11)], table.schema), [1, 2])
    assert table.finished() == {1, 2, 3}
    assert_same_rows(table.read(), [(1, 11), (3, 30)])


def test_merge_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        merged_df = maintenance.merge_result_updates(spark, odd_dir, str(tmp_path))
    latest_updates_df = get_latest_updates(
        get_valid_updates(read_table(spark, odd_dir, "result_updates"))
    )
    assert_matches_sql(
        apply_updates(merged_df, latest_updates_df),
        odd_dir,
        workflows_sql.MERGE_RESULT_UPDATES_SQL,
    )
    quarantined_ids = pq.read_table(tmp_path / "quarantine")["update_id"].to_pylist()
    assert sorted(quarantined_ids) == worlds.invalid_update_ids(
        worlds.make_edge_case_dataset(seed=1)
    )


def test_refresh_rewrites_only_changed_partitions_and_is_idempotent(spark, tmp_path):
    dataset = worlds.make_tiny_dataset()
    dataset["result_updates"] = [
        worlds.update(1, "put", worlds.make_game(2018, 121, 1101, 1104)),
        worlds.update(2, "put", worlds.make_game(2018, 10, 1102, 1101)),
        worlds.update(3, "void", worlds.make_game(2018, 90, 1102, 1105)),
    ]
    input_dir = worlds.write_tables(tmp_path / "in", dataset)
    store_dir = tmp_path / "store"
    maintenance.store_coach_rates(spark, input_dir, str(store_dir))
    original_files = data_files(store_dir)

    assert_same_rows(
        maintenance.refresh_coach_rates(spark, input_dir, str(store_dir)),
        [
            (2018, 1101, "update", 4, 2, 4 / 6, 4, 3, 4 / 7),
            (2018, 1102, "delete", 3, 2, 3 / 5, None, None, None),
            (2018, 1104, "insert", None, None, None, 1, 1, 1 / 2),
        ],
    )
    refreshed_files = data_files(store_dir)
    assert {file.parent.name for file in original_files ^ refreshed_files} == {
        "season=2018"
    }

    assert (
        rows_of(maintenance.refresh_coach_rates(spark, input_dir, str(store_dir))) == []
    )
    assert data_files(store_dir) == refreshed_files
    dataset["regular_games"] = run_sql(
        input_dir, workflows_sql.MERGE_RESULT_UPDATES_SQL
    ).to_pylist()
    merged_dir = worlds.write_tables(tmp_path / "merged", dataset)
    rates_df = maintenance.get_coach_rates_table(spark, str(store_dir)).read()
    assert_matches_sql(rates_df, merged_dir, features_sql.COACH_REGULAR_RATE_SQL)


def test_explore_entrants_writes_all_reports_for_requested_season(
    spark, odd_dir, tmp_path
):
    explore_entrants(spark, odd_dir, str(tmp_path), season=2015)
    for name, sql in {
        "entry_ranking": reports_sql.ENTRY_RANKING_SQL,
        "entry_summary": reports_sql.ENTRY_SUMMARY_SQL,
        "coach_rates": reports_sql.COACH_RATE_COMPARISON_SQL,
    }.items():
        assert_same_rows(
            pq.read_table(tmp_path / name),
            run_sql(odd_dir, f"FROM ({sql}) WHERE season = 2015"),
        )
