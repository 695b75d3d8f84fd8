"""Check that streaming results match batch results regardless of arrival order, micro-batch boundaries and failures."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from courtcast.frames import create_local_df
from courtcast.jobs.prediction import score_requests
from courtcast.plans import streams_sql
from courtcast.session import session_conf
from courtcast.sources.inputs import read_table
from courtcast.streaming.feed import follow_daily_updates, follow_game_states
from courtcast.streaming.results import follow_coach_records, follow_team_totals
from courtcast.streaming.runner import STATE_STORE_CONF, read_parquet_stream
from courtcast.streaming.upsert_table import UpsertTable
from tests import worlds
from tests.support import assert_matches_sql, assert_same_rows, rows_of


@pytest.fixture
def troubled_run(spark, odd_dir, tmp_path, monkeypatch):
    """Return a runner that streams a table as three files, restarting after the first and crashing during the second.

    The crash occurs after the micro-batch is written but before it is committed to the checkpoint, so it is replayed.
    """

    def run(table: str, start_stream, before_restart=lambda: None):
        rows = pq.read_table(f"{odd_dir}/{table}.parquet").to_pylist()

        def process_available_files():
            stream_df = read_parquet_stream(
                spark, str(tmp_path / "arrivals"), table, files_per_batch=1
            )
            return start_stream(stream_df, folder=str(tmp_path / "job")).wait()

        def upsert_then_crash(*args, upsert=UpsertTable.upsert):
            upsert(*args)
            raise RuntimeError("made-up crash")

        worlds.write_rows(tmp_path / "arrivals" / "0.parquet", table, rows[0::3])
        process_available_files()
        before_restart()
        for part in (1, 2):
            worlds.write_rows(
                tmp_path / "arrivals" / f"{part}.parquet", table, rows[part::3]
            )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(UpsertTable, "upsert", upsert_then_crash)
            process_available_files()
        assert not spark.streams.active
        process_available_files()
        return UpsertTable.open(spark, str(tmp_path / "job" / "table")).read()

    return run


def test_team_totals_match_batch_after_recovery(odd_dir, troubled_run):
    assert_matches_sql(
        troubled_run("box_scores", follow_team_totals),
        odd_dir,
        streams_sql.TEAM_TOTALS_SQL,
    )


def test_coach_records_match_batch_after_recovery(spark, odd_dir, troubled_run):
    start_stream = partial(
        follow_coach_records, coach_stints=read_table(spark, odd_dir, "coach_stints")
    )
    assert_matches_sql(
        troubled_run("regular_games", start_stream),
        odd_dir,
        streams_sql.COACH_RECORDS_SQL,
    )


def test_game_states_match_batch_and_invalid_updates_are_quarantined(
    odd_dir, troubled_run, tmp_path
):
    assert_matches_sql(
        troubled_run("result_updates", follow_game_states),
        odd_dir,
        streams_sql.GAME_STATES_SQL,
    )
    quarantined_ids = pq.read_table(
        tmp_path / "job" / "quarantine" / "table" / "changes"
    )["update_id"].to_pylist()
    assert sorted(quarantined_ids) == worlds.invalid_update_ids(
        worlds.make_edge_case_dataset(seed=1)
    )


def test_daily_updates_are_independent_of_session_time_zone(
    spark, odd_dir, troubled_run
):
    with session_conf(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        daily_df = troubled_run("result_updates", follow_daily_updates)
    assert_matches_sql(daily_df, odd_dir, streams_sql.DAILY_UPDATES_SQL)


def test_late_update_does_not_restore_voided_game(spark, tmp_path):
    game = worlds.make_game(2018, 5, 1101, 1102)
    worlds.write_rows(
        tmp_path / "in" / "first.parquet",
        "result_updates",
        [worlds.update(2, "void", game)],
    )
    stream_df = read_parquet_stream(spark, str(tmp_path / "in"), "result_updates")
    job = follow_game_states(
        stream_df, str(tmp_path / "job"), interval="200 milliseconds"
    )
    try:
        assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONF)
        job.queries[0].processAllAvailable()
        worlds.write_rows(
            tmp_path / "late.parquet", "result_updates", [worlds.update(1, "put", game)]
        )
        (tmp_path / "in" / "late.parquet").hardlink_to(tmp_path / "late.parquet")
        job.queries[0].processAllAvailable()
    finally:
        job.stop()
    assert rows_of(job.table.read().select("update_id", "kind", "versions")) == [
        (2, "void", 2)
    ]


def test_read_merges_only_latest_snapshot_and_later_changes(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), ["key"], "key int, value int", snapshot_every=3
    )
    for batch_id in [0, 1, 2, 2, 3, 4, 5, 6]:
        table.upsert(
            create_local_df(spark, [(batch_id % 4, batch_id), (9, None)], table.schema),
            batch_id,
        )
    assert_same_rows(table.read(), [(0, 4), (1, 5), (2, 6), (3, 3), (9, None)])
    assert_same_rows(table.read(before=5), [(0, 4), (1, 1), (2, 2), (3, 3), (9, None)])
    scanned_dirs = {
        "/".join(path.split("/")[-3:-1]) for path in table.read().inputFiles()
    }
    assert scanned_dirs == {"snapshots/batch=5", "changes/batch=6"}


def test_upsert_expires_only_directories_created_by_current_writer(spark, tmp_path):
    for batch_ids in (range(2), range(1, 6)):
        table = UpsertTable(
            spark, str(tmp_path), ["key"], "key int, value int", snapshot_every=2
        )
        for batch_id in batch_ids:
            table.upsert(
                create_local_df(spark, [(batch_id % 3, batch_id)], table.schema),
                batch_id,
            )
    assert sorted(batch_dir.name for batch_dir in tmp_path.glob("changes/*")) == [
        f"batch={n}" for n in (0, 1, 4, 5)
    ]
    assert len(table.superseded()) == 3
    assert_same_rows(table.read(before=5), [(0, 3), (1, 4), (2, 2)])
    assert_same_rows(
        table.read(keys=create_local_df(spark, [(2,), (7,)], "key int")), [(2, 5)]
    )
