"""Reconcile spelling variants of coach names and detect names shared by multiple coaches."""

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from courtcast.functions.probability import win_fraction
from courtcast.operators.coaches import attribute_games_by_season
from courtcast.operators.games import team_records
from courtcast.operators.skew import skew_join
from courtcast.settings import LAST_DAY
from courtcast.sources.scratch import materialize


def reconcile_names(
    coach_stints: DataFrame, regular_games: DataFrame, last_day: int = LAST_DAY
) -> DataFrame:
    """Return `stints`, `wins` and `losses` per exact non-null `coach_name`, with aggregates over matching names.

    Names match if they differ only in leading or trailing spaces, case or Unicode form. Among those `spellings`,
    `main_name` has the most stints (ties broken by code point order), and `merged_win_rate` pools all their games.
    `shared_seasons` counts the seasons they finish at two or more teams, which implies different people.
    """
    careers = materialize(_aggregate_careers(coach_stints, regular_games, last_day))
    merged = careers.groupBy("plain_name").agg(
        expr("count(*) AS spellings"),
        expr("min(struct(-stints, coach_name)).coach_name AS main_name"),
        expr(f"{win_fraction('sum(wins)', 'sum(losses)')} AS merged_win_rate"),
    )
    name_collisions = (
        careers.selectExpr("plain_name", "inline(seasons)")
        .groupBy("plain_name", "season")
        .agg(expr("min(lowest_team) < max(highest_team) AS is_shared"))
        .groupBy("plain_name")
        .agg(expr("count_if(is_shared) AS shared_seasons"))
    )
    return skew_join(
        careers.drop("seasons"),
        merged.join(name_collisions, "plain_name"),
        ["plain_name"],
    ).select(
        "coach_name",
        "stints",
        "spellings",
        "main_name",
        "wins",
        "losses",
        "merged_win_rate",
        "shared_seasons",
    )


def _aggregate_careers(
    coach_stints: DataFrame, regular_games: DataFrame, last_day: int
) -> DataFrame:
    """Aggregate to one row per exact name. To bound row size, `seasons` keeps only each season's min and max team ID."""
    season_end_team_sql = f"if(last_day_num = {int(last_day)}, team_id, NULL)"
    return (
        attribute_games_by_season(
            coach_stints.filter("coach_name IS NOT NULL"),
            reg=team_records(regular_games),
        )
        .groupBy("coach_name", "season")
        .agg(
            expr("count(*) AS stints"),
            *[
                expr(f"coalesce(sum(reg_{column}), 0) AS {column}")
                for column in ("wins", "losses")
            ],
            expr(f"min({season_end_team_sql}) AS lowest_team"),
            expr(f"max({season_end_team_sql}) AS highest_team"),
        )
        .groupBy("coach_name")
        .agg(
            *[F.sum(column).alias(column) for column in ("stints", "wins", "losses")],
            expr("collect_list(struct(season, lowest_team, highest_team)) AS seasons"),
        )
        .withColumn("plain_name", arrow_udf(_normalize_names, "string")("coach_name"))
    )


def _normalize_names(names: pa.Array) -> pa.Array:
    """Trim, lowercase and NFC-normalize each distinct name once in Python, as Spark SQL cannot normalize Unicode."""
    return pa.array(
        [
            unicodedata.normalize("NFC", name.strip(" ").lower())
            for name in names.to_pylist()
        ],
        pa.string(),
    )
