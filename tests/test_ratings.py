"""Compare Elo ratings, adjusted scoring and bracket odds with brute-force reference implementations."""

import random

import pyarrow.parquet as pq
import pytest

from courtcast.frames import create_local_df
from courtcast.operators import elo
from courtcast.operators.adjusted_scoring import adjusted_scoring
from courtcast.operators.bracket import bracket_odds
from courtcast.operators.elo import elo_ratings
from courtcast.plans import models, reports
from courtcast.plans.features_sql import SEED_NUMBERS_SQL, TEAM_FEATURES_SQL
from courtcast.schemas import DIFFERENCES, PREDICTORS
from tests import brute_force
from tests.support import assert_same_rows, rows_of, run_sql, make_table_df
from tests.worlds import make_game

RATINGS = [
    (reports.elo_ratings, brute_force.elo),
    (reports.adjusted_scoring, brute_force.adjusted_scoring),
]


def read_regular_games(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/regular_games.parquet").to_pylist()


@pytest.mark.parametrize(("query", "direct"), RATINGS)
def test_ratings_match_reference_on_sample_data(spark, sample_dir, query, direct):
    assert_same_rows(query(spark, sample_dir), direct(read_regular_games(sample_dir)))


@pytest.mark.parametrize(("query", "direct"), RATINGS)
def test_ratings_match_reference_on_skewed_edge_case_data(
    spark, odd_dir, as_if_huge, query, direct
):
    assert_same_rows(query(spark, odd_dir), direct(read_regular_games(odd_dir)))


@pytest.mark.parametrize(
    ("operator", "direct"),
    [(elo_ratings, brute_force.elo), (adjusted_scoring, brute_force.adjusted_scoring)],
)
def test_ratings_match_reference_when_duplicates_skew_one_season(
    spark, operator, direct
):
    games = [make_game(2017, -3, 1, 2, w_score=80, l_score=61)] * 500 + [
        make_game(2017, 2**31 - 1, 2, 3, w_score=70, l_score=69),
        make_game(2018, 5, 1, 2, w_score=60, l_score=60),
    ]
    assert_same_rows(
        operator(make_table_df(spark, "regular_games", games)), direct(games)
    )


def test_elo_splits_skewed_team_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(elo, "MAX_BLOCK_GAMES", 100)
    games_df = make_table_df(
        spark,
        "regular_games",
        [make_game(2018, opponent % 5, opponent, 1) for opponent in range(2, 2002)],
    )
    blocks_df, block_count = elo._split_into_blocks(games_df)
    assert (
        block_count == 20
        and max(size for _, size in rows_of(blocks_df.groupBy("block").count())) < 200
    )


def test_elo_splits_only_large_seasons(spark):
    season_sizes = dict.fromkeys(range(2000, 2018), 50) | {2018: 600}
    games = [
        make_game(season, n % 4, n + 10, n % 7)
        for season, size in season_sizes.items()
        for n in range(size)
    ]
    games_df = make_table_df(spark, "regular_games", games)
    block_counts_df = (
        elo._split_into_blocks(games_df)[0]
        .select("season", "block")
        .distinct()
        .groupBy("season")
        .count()
    )
    assert [season for season, count in rows_of(block_counts_df) if count > 1] == [2018]
    assert_same_rows(elo_ratings(games_df), brute_force.elo(games))


def test_elo_matches_reference_when_sample_seasons_span_multiple_blocks(
    spark, sample_dir
):
    games = [row for row in read_regular_games(sample_dir) if row["season"] >= 2017]
    assert_same_rows(
        elo_ratings(make_table_df(spark, "regular_games", games)),
        brute_force.elo(games),
    )


def test_elo_averages_same_day_rating_changes(spark):
    games_df = make_table_df(
        spark,
        "regular_games",
        [make_game(2018, 1, 1, 2), make_game(2018, 1, 1, 3), make_game(2018, 1, 4, 4)],
    )
    assert_same_rows(
        elo_ratings(games_df),
        [(2018, 1, 2, 1510.0), (2018, 2, 1, 1490.0), (2018, 3, 1, 1490.0)],
    )


def expected_odds(teams: list[tuple]) -> list[tuple]:
    """Compute reference bracket odds from (league, team, seed, strength) rows."""
    rows = []
    for league in {row[0] for row in teams}:
        seeds = {
            team: seed
            for team_league, team, seed, _ in teams
            if team_league == league and seed in range(1, 17)
        }
        if all(list(seeds.values()).count(seed) <= 2 for seed in seeds.values()):
            odds = brute_force.bracket_probabilities(
                seeds, {team: strength for _, team, _, strength in teams}
            )
            rows += [
                (team, league, seeds[team], *probabilities)
                for team, probabilities in odds.items()
            ]
    return rows


def test_bracket_odds_handle_byes_play_ins_and_too_many_teams_per_seed(spark):
    rng = random.Random(3)
    league_seeds = [
        rng.sample([*range(1, 17)] * 2, size) + [None, 0, 17]
        for size in (1, 2, 5, 16, 25, 32)
    ]
    teams = [
        (
            league,
            100 * league + index,
            seed,
            rng.choice([None, rng.gauss(0, 2), rng.gauss(0, 2)]),
        )
        for league, seeds in enumerate([*league_seeds, [1, 2, 2, 2]])
        for index, seed in enumerate(seeds)
    ]
    teams_df = create_local_df(
        spark, teams, "league_id bigint, team_id bigint, seed_int int, strength double"
    )
    odds_df = bracket_odds(teams_df.selectExpr("*", "2018 AS season")).drop("season")
    assert_same_rows(odds_df, expected_odds(teams))
    assert_same_rows(
        odds_df.groupBy("league_id").sum("p_champion"),
        [(league, 1.0) for league in range(6)],
    )


def test_logistic_model_bracket_odds_match_reference(spark, sample_dir):
    training_rows = brute_force.training_rows(sample_dir)
    scales = brute_force.scales(training_rows)
    weights = brute_force.logistic_weights(training_rows, scales) / scales
    strength_expr = " + ".join(
        f"{DIFFERENCES[name]} * {weight:.17e}"
        for name, weight in zip(PREDICTORS, weights)
    )
    sql = f"""SELECT DISTINCT league_id, team_id, seed_int, {strength_expr}
              FROM entrants JOIN ({SEED_NUMBERS_SQL}) USING (season, team_id)
              LEFT JOIN ({TEAM_FEATURES_SQL}) USING (season, team_id)
              WHERE season = 2018"""
    assert_same_rows(
        models.bracket_odds(spark, sample_dir),
        expected_odds(rows_of(run_sql(sample_dir, sql))),
        1e-7,
    )
