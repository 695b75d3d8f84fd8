"""Tests that stored team profiles preserve their bucketing and support scoring without the source tables."""

import re

import pytest
from courtcast.jobs.prediction import score_requests
from courtcast.operators.features import store_profiles, load_profiles
from courtcast.operators.requests import scoring_features
from courtcast.session import session_conf
from courtcast.sources.bucket_table import BucketTable
from courtcast.sources.inputs import read_history, read_table


@pytest.mark.parametrize("partitions", ["3", "8"])
def test_new_session_joins_both_teams_without_shuffling_profiles(
    spark, micro_dir, tmp_path, capsys, partitions
):
    path = str(tmp_path / "it's stored")
    with session_conf(spark, {"spark.sql.shuffle.partitions": "8"}):
        store_profiles(read_history(spark, micro_dir), path)
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    new_session.conf.set("spark.sql.shuffle.partitions", partitions)
    scoring_features(
        read_table(new_session, micro_dir, "matchups"), load_profiles(new_session, path)
    ).explain()
    plan_nodes = [
        node
        for node in capsys.readouterr().out.splitlines()
        if not re.search("- (Project|Filter)", node)
    ]
    scan_parents = [
        parent
        for parent, node in zip(plan_nodes, plan_nodes[1:])
        if "Bucketed: true" in node
    ]
    assert len(scan_parents) == 2 and all(
        "- Sort " in parent for parent in scan_parents
    )
    assert new_session.catalog.listTables() == []


def test_reads_latest_committed_version_with_snapshot_isolation(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no finished table"):
        table.read()
    first_version_df = table.publish(spark.range(3), ["id"])
    table.publish(spark.range(5), ["id"])
    with pytest.raises(Exception, match="lost"):
        table.publish(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id"),
            ["id"],
        )
    assert (first_version_df.count(), table.read().count()) == (3, 5)
    assert table.publish(spark.range(0), ["id"]).isEmpty() and table.read().isEmpty()
