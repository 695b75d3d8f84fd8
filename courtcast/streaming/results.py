"""Streaming jobs that update team totals and coach records as game results arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from courtcast.functions.probability import win_fraction
from courtcast.operators.coaches import deduplicate_stints
from courtcast.operators.games import (
    filter_seasons,
    collect_seasons,
    explode_by_team,
    team_records,
)
from courtcast.operators.team_stats import shooting_ratio_exprs
from courtcast.schemas import BY_TEAM, STATS, TEAM_KEY
from courtcast.sources.scratch import Scratch, materialize, scratch_scope
from courtcast.streaming.runner import StreamingJob, start_upsert_job, start_query
from courtcast.streaming.upsert_table import UpsertTable

_COACH_RECORD_SCHEMA = (
    "coach_name string, wins bigint, losses bigint, win_rate double, last_season int"
)


def follow_team_totals(
    box_scores: DataFrame, folder: str, interval: str | None = None
) -> StreamingJob:
    """Start a job that upserts each team's season record, totals and shooting ratios from a box score stream."""
    stat_columns = [f"{side}_{stat}" for side in "wl" for stat in STATS]
    totals = (
        explode_by_team(box_scores, *stat_columns)
        .groupBy(*TEAM_KEY)
        .agg(
            expr("count_if(won) AS wins"),
            expr("count_if(NOT won) AS losses"),
            *[
                expr(f"sum(coalesce(if(won, w_{stat}, l_{stat}), 0)) AS total_{stat}")
                for stat in STATS
            ],
        )
    )
    return start_upsert_job(
        totals.selectExpr("*", *shooting_ratio_exprs()), TEAM_KEY, folder, interval
    )


def follow_coach_records(
    regular_games: DataFrame,
    coach_stints: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingJob:
    """Start a job that upserts each coach's career record from a game stream and a static stints table.

    Each micro-batch is pre-aggregated to team records before the join with stints, so a team with a third of the
    games cannot skew the join. Stints are partitioned by season at startup, and each batch reads only the seasons
    it needs. Batch totals are added to the affected coaches' rows as of the previous batch, which makes replays
    idempotent and keeps all other coaches out of the shuffle.
    """
    spark = regular_games.sparkSession
    table = UpsertTable(spark, f"{folder}/table", ["coach_name"], _COACH_RECORD_SCHEMA)
    named_stints = deduplicate_stints(coach_stints).filter("coach_name IS NOT NULL")
    stints = Scratch(spark, "stints").write(named_stints, partition_by="season")

    def aggregate_by_coach(records: DataFrame) -> DataFrame:
        return records.groupBy("coach_name").agg(
            expr("sum(wins) AS wins"),
            expr("sum(losses) AS losses"),
            expr("max(last_season) AS last_season"),
        )

    @scratch_scope()
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = materialize(team_records(batch_df))
        coach_records = records.join(
            filter_seasons(stints, collect_seasons(records)), BY_TEAM
        )
        batch_totals = materialize(
            aggregate_by_coach(coach_records.withColumnRenamed("season", "last_season"))
        )
        previous_totals = table.read(before=batch_id, keys=batch_totals).drop(
            "win_rate"
        )
        career_totals = aggregate_by_coach(batch_totals.unionByName(previous_totals))
        table.upsert(
            career_totals.withColumn("win_rate", expr(win_fraction("wins", "losses"))),
            batch_id,
        )

    games = regular_games.select("season", "w_team_id", "l_team_id")
    return StreamingJob(
        [start_query(games, upsert_batch, f"{folder}/checkpoint", interval)], table
    )
