"""Check that approximate quantiles and distinct counts are within their error bounds of the exact results."""

import numpy as np
import pytest

from courtcast.operators.sketches import season_counts
from courtcast.plans import reports
from courtcast.schemas import SHOOTING_RATIOS
from tests.support import rows_of, run_sql

EXACT_COUNTS_SQL = """
WITH pairs AS (
    SELECT DISTINCT season, list_sort([w_team_id, l_team_id]) AS pair FROM regular_games WHERE w_team_id <> l_team_id
)
SELECT season, count(*), len(list_distinct(list(w_team_id) || list(l_team_id))),
       (SELECT count(*) FROM pairs WHERE pairs.season = games.season),
       (SELECT count(DISTINCT pair) FROM pairs WHERE pairs.season <= games.season)
FROM regular_games games
GROUP BY season
"""


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_input_values_within_rank_error(spark, folder):
    ratios_sql = " UNION ALL ".join(
        f"""SELECT season, '{ratio}' AS ratio, {side}_{made} / {side}_{attempted} AS value
            FROM box_scores WHERE {side}_{attempted} > 0 AND {side}_{made} IS NOT NULL"""
        for ratio, (made, attempted) in SHOOTING_RATIOS.items()
        for side in "wl"
    )
    groups = (
        run_sql(folder, ratios_sql).to_pandas().groupby(["season", "ratio"])["value"]
    )
    quantiles = reports.approx_shooting_quantiles(spark, folder).collect()
    assert len(quantiles) == 5 * len(groups)
    for row in quantiles:
        values = groups.get_group((row.season, row.ratio)).to_numpy()
        fraction = row.percent / 100
        assert row.n == len(values) and row.quantile in values
        assert np.sum(values < row.quantile) <= (fraction + 0.001) * row.n + 1
        assert np.sum(values <= row.quantile) >= (fraction - 0.001) * row.n - 1


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    exact = sorted(rows_of(run_sql(folder, EXACT_COUNTS_SQL)))
    estimated = sorted(rows_of(reports.approx_season_counts(spark, folder)))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert np.array(estimated) == pytest.approx(np.array(exact), rel=0.05, abs=2)


def test_approx_distinct_counts_are_within_tolerance_at_high_cardinality(spark):
    games_df = spark.range(1_500_000).selectExpr(
        "int(id DIV 500000) AS season",
        "id % 1000000 AS w_team_id",
        "id % 1000000 + 1 AS l_team_id",
    )
    expected = [
        [0, 5e5, 5e5, 5e5, 5e5],
        [1, 5e5, 5e5, 5e5, 1e6],
        [2, 5e5, 5e5, 5e5, 1e6],
    ]
    assert np.array(sorted(rows_of(season_counts(games_df)))) == pytest.approx(
        np.array(expected), rel=0.03
    )
