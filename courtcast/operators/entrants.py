"""Seeds and prior appearances of each season's tournament entrants."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from courtcast.functions.text import parse_seed_number
from courtcast.operators.ordering import with_position
from courtcast.schemas import BY_TEAM, TEAM_KEY


def distinct_entrants(entrants: DataFrame) -> DataFrame:
    """Return the distinct `season` and `team_id` pairs."""
    return entrants.select(*BY_TEAM).distinct()


def seeded_entrants(entrants: DataFrame) -> DataFrame:
    """Return one row per entrant with `league_id` and `seed_int`, partitioned for joins on season and team."""
    return entrants.groupBy(*BY_TEAM).agg(
        expr("min(league_id) AS league_id"),
        expr(f"min({parse_seed_number('seed_code')}) AS seed_int"),
    )


def seed_numbers(entrants: DataFrame) -> DataFrame:
    """Parse each entrant's `seed_code` into `seed_int`, which is null if the code has no usable digits."""
    seed_codes = entrants.select(*TEAM_KEY, "seed_code").distinct()
    return seed_codes.selectExpr("*", f"{parse_seed_number('seed_code')} AS seed_int")


def count_prior_entries(entrants: DataFrame) -> DataFrame:
    """Return each entrant with `entry`, its number of tournament appearances in earlier seasons."""
    return distinct_entrants(entrants).selectExpr(
        *TEAM_KEY,
        "bigint(row_number() OVER (PARTITION BY team_id ORDER BY season) - 1) AS entry",
    )


def rank_entries(entries: DataFrame) -> DataFrame:
    """Add `position`, the zero-based rank within each season by ascending `entry`, with ties broken by `team_id`."""
    return with_position(entries, ["entry", "team_id"], within=["season"]).drop(
        "group_rows"
    )


def summarize_entries(entries: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and interpolated quartiles of `entry` per season.

    The statistics come from a histogram, whose bin count is bounded by the number of seasons.
    """
    histogram = entries.groupBy("season", "entry").agg(expr("count(*) AS n"))
    histogram_with_mean = histogram.selectExpr(
        "*",
        "sum(n * entry) OVER (PARTITION BY season) / sum(n) OVER (PARTITION BY season) AS centre",
    )
    return histogram_with_mean.groupBy("season").agg(
        expr("sum(n) AS teams"),
        expr("max(centre) AS mean_entry"),
        expr(
            "sqrt(try_divide(sum(n * pow(entry - centre, 2)), sum(n) - 1)) AS std_entry"
        ),
        expr("min(entry) AS min_entry"),
        *[
            expr(f"percentile(entry, {percent / 100}, n) AS q{percent}")
            for percent in (25, 50, 75)
        ],
        expr("max(entry) AS max_entry"),
    )
