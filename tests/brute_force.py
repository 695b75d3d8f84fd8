"""Brute-force reference implementations for logic with no SQL definition. They share no code with the library."""

import csv
import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd

from courtcast.plans.datasets_sql import (
    CV_FOLDS_SQL,
    GAME_FEATURE_DIFFS_SQL,
    TRAINING_SET_SQL,
)
from courtcast.schemas import PREDICTORS
from tests.support import run_sql

COLUMNS = list(PREDICTORS)


def training_rows(
    data_dir: str, replacements: dict[str, str] | None = None
) -> pd.DataFrame:
    """Build the mirrored training rows with fold and league in DuckDB, applying any subquery replacements."""
    sql = f"""SELECT * FROM ({TRAINING_SET_SQL})
              JOIN ({CV_FOLDS_SQL}) USING (season, w_team_id, l_team_id, result)
              JOIN (SELECT DISTINCT season, team_id AS w_team_id, league_id FROM entrants)
                   USING (season, w_team_id)"""
    for subquery, replacement in (replacements or {}).items():
        sql = sql.replace(subquery, replacement)
    return run_sql(data_dir, sql).to_pandas()


def differences_with_folds(
    data_dir: str, feature_cols, before_season: float = math.inf
) -> pd.DataFrame:
    """Return the mirrored games before `before_season` with no nulls in `feature_cols`, split into five new folds."""
    sql = f"""SELECT * FROM ({GAME_FEATURE_DIFFS_SQL})
              JOIN (SELECT DISTINCT season, day_num, w_team_id, l_team_id FROM tourney_games)
                   USING (season, w_team_id, l_team_id)
              ORDER BY season, day_num, w_team_id, l_team_id"""
    games = run_sql(data_dir, sql).to_pandas().dropna(subset=list(feature_cols))
    games = games[games["season"] < before_season]
    fold_sizes = [len(indices) for indices in np.array_split(np.arange(len(games)), 5)]
    games = games.assign(fold=np.repeat(range(5), fold_sizes), result=1)
    return pd.concat(
        [
            games,
            games.assign(result=0, **{name: -games[name] for name in feature_cols}),
        ],
        ignore_index=True,
    )


def scales(rows: pd.DataFrame) -> np.ndarray:
    return rows[COLUMNS].std(ddof=0).replace(0.0, 1.0).to_numpy()


def chances(rows: pd.DataFrame, weights: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(rows[COLUMNS].to_numpy(float) @ weights / 2)) / 2


def log_loss(probabilities, labels) -> float:
    return float(
        np.mean(
            -np.log(
                np.maximum(
                    np.where(labels == 1, probabilities, 1 - probabilities), 1e-15
                )
            )
        )
    )


def logistic_weights(
    rows: pd.DataFrame, scale: np.ndarray, c: float = 0.031, penalty: str = "l2"
) -> np.ndarray:
    """Fit logistic regression weights on the standardised predictors using proximal gradient descent."""
    z = rows[COLUMNS].to_numpy(float) / scale
    labels = rows["result"].to_numpy()
    step_size = 4 / (c * np.linalg.norm(z, 2) ** 2 + 1e-9)
    weights = np.zeros(len(COLUMNS))
    while True:
        updated = weights - step_size * c * z.T @ (
            (1 + np.tanh(z @ weights / 2)) / 2 - labels
        )
        updated = (
            updated / (1 + step_size)
            if penalty == "l2"
            else np.sign(updated) * np.maximum(np.abs(updated) - step_size, 0)
        )
        if np.abs(updated - weights).max() < 1e-12:
            return updated
        weights = updated


def held_out_probabilities(
    rows: pd.DataFrame, scale: np.ndarray, **settings
) -> np.ndarray:
    probabilities = np.zeros(len(rows))
    for fold in rows["fold"].unique():
        in_fold = (rows["fold"] == fold).to_numpy()
        probabilities[in_fold] = chances(
            rows[in_fold], logistic_weights(rows[~in_fold], scale, **settings) / scale
        )
    return probabilities


def fold_losses(rows: pd.DataFrame, **settings) -> list[float]:
    scored_df = rows.assign(p=held_out_probabilities(rows, scales(rows), **settings))
    return [
        log_loss(fold_df["p"], fold_df["result"])
        for _, fold_df in scored_df.groupby("fold")
    ]


def elo(games: list[dict]) -> list[tuple]:
    ratings = defaultdict(lambda: 1500.0)
    games_played = Counter()
    games = sorted(
        (g for g in games if g["w_team_id"] != g["l_team_id"]),
        key=lambda g: g["day_num"],
    )
    for _, day_games in itertools.groupby(games, key=lambda g: g["day_num"]):
        deltas_by_team = defaultdict(list)
        for game in day_games:
            winner = (game["season"], game["w_team_id"])
            loser = (game["season"], game["l_team_id"])
            delta = 20 / (1 + 10 ** ((ratings[winner] - ratings[loser]) / 400))
            deltas_by_team[winner].append(delta)
            deltas_by_team[loser].append(-delta)
        for team, deltas in deltas_by_team.items():
            ratings[team] += sum(deltas) / len(deltas)
            games_played[team] += len(deltas)
    return [(*team, games_played[team], rating) for team, rating in ratings.items()]


def adjusted_scoring(games: list[dict]) -> list[tuple]:
    """Compute opponent-adjusted scoring with a dense ridge regression per season."""
    observations_by_season = defaultdict(list)
    for g in games:
        if g["w_team_id"] != g["l_team_id"] and None not in (
            g.get("w_score"),
            g.get("l_score"),
        ):
            observations_by_season[g["season"]].append(
                (g["w_team_id"], g["l_team_id"], g["w_score"])
            )
            observations_by_season[g["season"]].append(
                (g["l_team_id"], g["w_team_id"], g["l_score"])
            )
    rows = []
    for season, observations in observations_by_season.items():
        games_played = Counter(scorer for scorer, _, _ in observations)
        team_index = {team: i for i, team in enumerate(games_played)}
        design = np.zeros((len(observations), 2 * len(team_index)))
        for i, (scorer, opponent, _) in enumerate(observations):
            design[i, team_index[scorer]] = design[
                i, len(team_index) + team_index[opponent]
            ] = 1
        scores = np.array([score for _, _, score in observations], dtype=float)
        normal_matrix = design.T @ design + 2 * np.eye(2 * len(team_index))
        points = (
            scores.mean()
            + np.linalg.solve(normal_matrix, design.T @ (scores - scores.mean()))
        ).tolist()
        rows += [
            (season, team, games_played[team], points[i], points[len(team_index) + i])
            for team, i in team_index.items()
        ]
    return rows


def bracket_probabilities(
    seeds: dict[int, int], strengths: dict[int, float | None]
) -> dict[int, list[float]]:
    """Return each team's probability of winning every sub-bracket that contains it, smallest first."""
    advance_probs = defaultdict(list)

    def get_win_probability(a: int, b: int) -> float:
        if strengths[a] is None or strengths[b] is None:
            return 0.5
        return min(max(1 / (1 + math.exp(strengths[b] - strengths[a])), 0.05), 0.95)

    def evaluate_bracket(bracket_seeds: list[int]) -> dict[int, float]:
        if len(bracket_seeds) == 1:
            seed_teams = [
                team for team, seed in seeds.items() if seed == bracket_seeds[0]
            ]
            halves = [
                dict.fromkeys(seed_teams[:1], 1.0),
                dict.fromkeys(seed_teams[1:], 1.0),
            ]
        else:
            halves = [
                evaluate_bracket(bracket_seeds[: len(bracket_seeds) // 2]),
                evaluate_bracket(bracket_seeds[len(bracket_seeds) // 2 :]),
            ]
        win_probs = defaultdict(float) if all(halves) else halves[0] | halves[1]
        for (a, a_reach_prob), (b, b_reach_prob) in itertools.product(
            *(half.items() for half in halves)
        ):
            win_probs[a] += a_reach_prob * b_reach_prob * get_win_probability(a, b)
            win_probs[b] += a_reach_prob * b_reach_prob * get_win_probability(b, a)
        for team, probability in win_probs.items():
            advance_probs[team].append(probability)
        return win_probs

    evaluate_bracket([1, 16, 8, 9, 5, 12, 4, 13, 6, 11, 3, 14, 7, 10, 2, 15])
    return advance_probs


def parse_csv_fields(line: str) -> list[str] | None:
    """Split a CSV line into fields, or return None for an unclosed or misplaced quote."""
    raw_fields, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            raw_fields.append("")
        else:
            raw_fields[-1] += character
    fields = []
    for raw_field in raw_fields:
        value = raw_field[1:-1].replace('""', '"') if '"' in raw_field else raw_field
        if '"' in raw_field and raw_field != '"' + value.replace('"', '""') + '"':
            return None
        fields.append(value)
    return fields


def result_lines(lines: list[dict]) -> list[tuple]:
    """Return the parse status and game fields for each non-empty data line."""
    columns = [
        "Season",
        "DayNum",
        "WTeamID",
        "WScore",
        "LTeamID",
        "LScore",
        "WLoc",
        "NumOT",
    ]
    key_columns = ["Season", "WTeamID", "LTeamID"]
    texts = {
        (line["file_id"], line["line_no"]): (line["line_text"] or "")
        .removeprefix("\ufeff")
        .removesuffix("\r")
        for line in lines
    }

    def parse_record(header: list[str] | None, fields: list[str] | None) -> str | list:
        if header is None or not set(key_columns) <= set(header):
            return "bad_header"
        if fields is None or len(fields) != len(header):
            return "bad_shape"
        values = {
            name: fields[header.index(name)].strip(" ")
            for name in columns
            if name in header
        }
        values = {
            name: value for name, value in values.items() if value not in ("", "NA")
        }
        for name, value in values.items():
            if name != "WLoc":
                if not (
                    value.isascii()
                    and value.isdigit()
                    and int(value) < 2 ** (63 if "Team" in name else 31)
                ):
                    return "bad_number"
                values[name] = int(value)
        return (
            [values.get(name) for name in columns]
            if set(key_columns) <= set(values)
            else "no_key"
        )

    rows = []
    for (file_id, line_no), text in texts.items():
        if line_no > 0 and text:
            parsed = parse_record(
                parse_csv_fields(texts.get((file_id, 0), "")), parse_csv_fields(text)
            )
            record = (
                [parsed] + [None] * len(columns)
                if isinstance(parsed, str)
                else ["ok", *parsed]
            )
            rows.append((file_id, line_no, *record))
    return rows


def read_csv_parts(csv_dir) -> tuple[set[tuple], list[tuple]]:
    """Read a directory's CSV part files with Python's `csv` module and return the distinct headers and all records."""
    headers, records = set(), []
    for part_file in sorted(csv_dir.glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as handle:
            header, *rows = csv.reader(handle)
        headers.add(tuple(header))
        records += map(tuple, rows)
    return headers, records
