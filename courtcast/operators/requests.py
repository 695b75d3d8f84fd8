"""Parse prediction request ids and join the requests to their predictors."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from courtcast import settings
from courtcast.functions.text import (
    MATCHUP_ID_PARTS,
    is_matchup_id,
    format_matchup_id,
    parse_matchup_id,
)
from courtcast.operators.entrants import seeded_entrants
from courtcast.operators.games import filter_seasons
from courtcast.operators.pairs import (
    MATCHUP_TEAM_COLUMNS,
    all_not_null_sql,
    difference_exprs,
    join_both_teams,
)
from courtcast.operators.skew import skew_join, will_broadcast
from courtcast.schemas import PREDICTORS

_BAD_ID = "WHEN NOT is_valid THEN 'bad_id'"
_UNSEEDED = "WHEN seed_diff IS NULL THEN 'unseeded'"


def decode_requests(requests: DataFrame) -> DataFrame:
    """Parse each distinct `id` into `is_valid`, `season`, `t1` and `t2`; the last three are null if malformed."""
    # Wrapping the check in a generator stops Spark from inlining it into every downstream filter and join key.
    validated = (
        requests.select("id")
        .distinct()
        .selectExpr("id", f"stack(1, {is_matchup_id('id')}) AS is_valid")
    )
    return validated.selectExpr(
        "*",
        *[
            f"if(is_valid, {part}, NULL) AS {name}"
            for name, part in parse_matchup_id("id").items()
        ],
    )


def collect_requested_seasons(requests: DataFrame, entrants: DataFrame) -> list[int]:
    """Collect the requested seasons that have entrants, so features are built only for those seasons."""
    request_seasons = requests.selectExpr(
        f"{parse_matchup_id('id')['season']} AS season", "true AS asked"
    )
    entrant_seasons = entrants.selectExpr("season", "false AS asked")
    seasons = (
        request_seasons.unionByName(entrant_seasons)
        .groupBy("season")
        .agg(expr("min(asked) <> max(asked) AS in_both"))
    )
    return sorted(row.season for row in seasons.filter("in_both").collect())


def seed_gaps(requests: DataFrame, entrants: DataFrame) -> DataFrame:
    """Return both seeds and `seed_diff` for each distinct request, with `status` 'bad_id', 'unseeded' or 'ok'."""
    if not will_broadcast(entrants):
        entrants = filter_seasons(
            entrants, collect_requested_seasons(requests, entrants)
        )
    pairs = join_both_teams(
        decode_requests(requests), seeded_entrants(entrants), MATCHUP_TEAM_COLUMNS
    )
    return pairs.selectExpr("*", *difference_exprs(["seed_diff"])).selectExpr(
        "id",
        f"CASE {_BAD_ID} {_UNSEEDED} ELSE 'ok' END AS status",
        "t1_seed_int AS t1_seed",
        "t2_seed_int AS t2_seed",
        "seed_diff",
    )


def request_predictors(
    requests: DataFrame,
    profiles: DataFrame,
    predictors: Sequence[str] = PREDICTORS,
    *,
    decoded: bool = False,
) -> DataFrame:
    """Return each distinct request with its `predictors`, first team minus second, for the season in its id.

    `status` is the first that applies of 'bad_id', 'unseeded', 'no_features' and 'scored'; seeds are required
    only if they are a predictor. `has_features` indicates whether both teams are in the feature table; individual
    predictors may still be null. Set `decoded` if `requests` is already the output of `decode_requests`.
    """
    pairs = join_both_teams(
        requests if decoded else decode_requests(requests),
        profiles,
        MATCHUP_TEAM_COLUMNS,
    ).selectExpr(
        "id",
        "is_valid",
        *MATCHUP_ID_PARTS,
        "t1_has_features AND t2_has_features AS has_features",
        *difference_exprs(predictors),
    )
    unseeded_clause = _UNSEEDED if "seed_diff" in predictors else ""
    status_sql = f"CASE {_BAD_ID} {unseeded_clause} WHEN {all_not_null_sql(predictors)} THEN 'scored' ELSE 'no_features' END"
    return pairs.selectExpr("* EXCEPT (is_valid)", f"{status_sql} AS status")


def scoring_features(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the predictors for requests where both teams have a seed and features."""
    pairs = request_predictors(requests, profiles).filter(
        "has_features AND seed_diff IS NOT NULL"
    )
    return pairs.selectExpr("id", *MATCHUP_ID_PARTS, *PREDICTORS)


def generate_possible_matchups(entrants: DataFrame, requests: DataFrame) -> DataFrame:
    """Generate every possible matchup in each tournament and flag whether its id is `requested`.

    The output size cannot be reduced, but the self-join is parallelized: the teams of a large tournament
    are hashed into blocks, and each pair of blocks gets its own join key. A tournament of typical size
    fits in a single block.
    """
    spark = entrants.sparkSession
    tournament_key = ["season", "league_id"]
    block_pair_key = [*tournament_key, "t1_block", "t2_block"]
    teams_per_block = math.isqrt(settings.hot_key_rows(spark))

    teams = seeded_entrants(entrants).drop("seed_int")
    block_counts = teams.groupBy(*tournament_key).agg(
        expr(f"ceil(count(*) / {teams_per_block}) AS blocks")
    )
    teams_with_block_counts = skew_join(
        teams, block_counts, tournament_key, like=entrants
    )

    def build_join_side(side: str, other_side: str) -> DataFrame:
        replicated = teams_with_block_counts.selectExpr(
            *tournament_key,
            f"team_id AS {side}",
            f"pmod(xxhash64(team_id), blocks) AS {side}_block",
            f"explode(sequence(0L, blocks - 1)) AS {other_side}_block",
        )
        # A fixed partition count stops Spark from coalescing partitions, which are small only before the join.
        return replicated.repartition(
            settings.shuffle_partitions(spark), *block_pair_key
        )

    matchups = (
        build_join_side("t1", "t2")
        .join(build_join_side("t2", "t1"), block_pair_key)
        .filter("t1 < t2")
        .selectExpr(
            f"{format_matchup_id('season', 't1', 't2')} AS id",
            *tournament_key,
            "t1",
            "t2",
        )
    )
    requested_ids = (
        requests.select("id").distinct().selectExpr("id", "true AS requested")
    )
    return matchups.join(requested_ids, "id", "left").fillna({"requested": False})
