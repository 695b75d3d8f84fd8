"""Compare regular-season forecasts with a game-by-game reference implementation."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from courtcast.models.regular_season import forecast_games
from courtcast.plans import models
from courtcast.schemas import PER_GAME_RATES, SHOOTING_RATIOS, STATS
from tests import brute_force
from tests.support import assert_same_rows, make_table_df
from tests.worlds import make_game


def rates_from_prior_games(prior_games: list[dict]) -> np.ndarray:
    totals = {stat: sum(counts[stat] or 0 for counts in prior_games) for stat in STATS}
    ratios = [
        (totals[made], totals[attempted])
        for made, attempted in SHOOTING_RATIOS.values()
    ]
    ratios += [(totals[stat], len(prior_games)) for stat in PER_GAME_RATES.values()]
    return np.array(
        [
            numerator / denominator if denominator else np.nan
            for numerator, denominator in ratios
        ]
    )


def raw_weights(rate_diffs: list[np.ndarray]) -> np.ndarray:
    """Fit unscaled logistic weights, mapping the ten rates to the first ten tournament predictors and zeroing the rest."""
    padded = np.pad(rate_diffs, [(0, 0), (0, 2)])
    training_pdf = pd.DataFrame(
        np.vstack([padded, -padded]), columns=brute_force.COLUMNS
    )
    training_pdf["result"] = np.repeat([1, 0], len(rate_diffs))
    scales = brute_force.scales(training_pdf)
    return (brute_force.logistic_weights(training_pdf, scales) / scales)[:10]


def reference_forecasts(box_scores: list[dict]) -> list[tuple]:
    team_games = defaultdict(list)
    for row in box_scores:
        for side in "wl":
            counts = {stat: row[f"{side}_{stat}"] for stat in STATS}
            team_games[row["season"], row[f"{side}_team_id"]].append(
                (row["day_num"], counts)
            )
    rate_diffs = {}
    for season, day, *teams in {
        (r["season"], r["day_num"], r["w_team_id"], r["l_team_id"]) for r in box_scores
    }:
        if teams[0] != teams[1]:
            w_history, l_history = (
                [
                    counts
                    for game_day, counts in team_games[season, team]
                    if game_day < day
                ]
                for team in teams
            )
            rate_diffs[season, day, *teams, len(w_history), len(l_history)] = (
                rates_from_prior_games(w_history) - rates_from_prior_games(l_history)
            )

    forecasts = dict.fromkeys(rate_diffs, ("prior", 0.5))
    valid_diffs = {
        key: diff for key, diff in rate_diffs.items() if not np.isnan(diff).any()
    }
    for season in sorted({key[0] for key in valid_diffs})[1:]:
        weights = raw_weights(
            [diff for key, diff in valid_diffs.items() if key[0] < season]
        )
        for key, diff in valid_diffs.items():
            if key[0] == season:
                forecasts[key] = "scored", float(
                    np.clip(1 / (1 + np.exp(-diff @ weights)), 0.05, 0.95)
                )
    return [(*key, *forecast) for key, forecast in forecasts.items()]


def test_forecasts_match_reference_on_skewed_edge_case_data(spark, odd_dir, as_if_huge):
    expected = reference_forecasts(
        pq.read_table(f"{odd_dir}/box_scores.parquet").to_pylist()
    )
    assert {row[-2] for row in expected} == {"scored", "prior"}
    forecasts_df = models.forecast_regular_games(spark, odd_dir)
    assert (
        forecasts_df.columns
        == "season day_num w_team_id l_team_id w_games l_games status p_winner".split()
    )
    assert_same_rows(forecasts_df, expected, 1e-7)


def test_team_history_includes_only_earlier_days_of_same_season(spark):
    rows = [
        make_game(2017, 9, 1, 2),
        *[make_game(2018, 1, 1, 2)] * 2,
        make_game(2018, 1, 3, 3),
        make_game(2018, 2, 3, 1),
    ]
    expected = [(2017, 9, 1, 2, 0, 0), (2018, 1, 1, 2, 0, 0), (2018, 2, 3, 1, 2, 2)]
    assert_same_rows(
        forecast_games(make_table_df(spark, "box_scores", rows)),
        [(*row, "prior", 0.5) for row in expected],
    )
