"""Streaming jobs for the feed of late results, corrections and cancellations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from courtcast.operators.updates import (
    FIXTURE_KEY,
    get_latest_updates,
    get_invalid_updates,
    get_valid_updates,
)
from courtcast.streaming.runner import (
    StreamingJob,
    deduplicate_stream,
    start_upsert_job,
    start_dedup_job,
)

LATE_AFTER_SECONDS = 3600

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def follow_game_states(
    updates: DataFrame, folder: str, interval: str | None = None
) -> StreamingJob:
    """Start a job that upserts the latest update for each game, tolerating late and duplicate updates.

    A voided game keeps its row as a tombstone, so an older 'put' cannot restore it. Invalid updates are
    deduplicated and written to `<folder>/quarantine` with their rejection reason.
    """
    states = get_latest_updates(
        deduplicate_stream(get_valid_updates(updates), "update_id")
    ).select(
        *FIXTURE_KEY, "update_id", "kind", "w_team_id", "w_score", "l_score", "versions"
    )
    games_job = start_upsert_job(states, FIXTURE_KEY, folder, interval)
    quarantine_job = start_dedup_job(
        get_invalid_updates(updates), "update_id", f"{folder}/quarantine", interval
    )
    return StreamingJob(games_job.queries + quarantine_job.queries, games_job.table)


def follow_daily_updates(
    updates: DataFrame, folder: str, interval: str | None = None
) -> StreamingJob:
    """Start a job that aggregates update counts and delays by UTC issue date."""
    epoch_day = _floor_division("unix_micros(issued_at)", _MICROS_PER_DAY)
    delay_seconds = _floor_division(
        "unix_micros(received_at) - unix_micros(issued_at)", _MICROS_PER_SECOND
    )
    update_delays = updates.selectExpr(
        "update_id",
        "kind",
        f"date_from_unix_date(int({epoch_day})) AS issued_on",
        f"{delay_seconds} AS delay",
    )
    daily_stats = (
        deduplicate_stream(update_delays, "update_id")
        .groupBy("issued_on")
        .agg(
            expr("count(*) AS updates"),
            expr("count_if(kind = 'void') AS voids"),
            expr(f"count_if(delay > {LATE_AFTER_SECONDS}) AS late_updates"),
            expr("max(delay) AS max_delay_seconds"),
        )
    )
    return start_upsert_job(daily_stats, ["issued_on"], folder, interval)


def _floor_division(dividend: str, divisor: int) -> str:
    """Return a SQL expression for exact integer floor division, including for negative values."""
    return f"(({dividend}) - pmod({dividend}, {divisor})) DIV {divisor}"
