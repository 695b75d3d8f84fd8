"""Input tables for the tests. All teams, coaches, results and corrupted values are synthetic."""

import csv
import itertools
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from courtcast.schemas import GAME_COLUMNS, STATS, TABLES
from courtcast.sources.inputs import CSV_FILE_ENDINGS

Dataset = dict[str, list[dict]]

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

NON_ENTRANT_TEAM_ID = 1000
WINNER_BOX = dict(zip(STATS, (30, 60, 8, 20, 12, 16, 10, 25, 15, 11, 7, 4, 17)))
LOSER_BOX = dict(zip(STATS, (24, 58, 5, 18, 9, 14, 8, 21, 10, 14, 5, 2, 20)))

EDGE_CASE_SEEDS = [
    None,
    "",
    "TBD",
    "W1a2",
    " x-07 ",
    "W99999999999",
    "Z٣",
    "W00",
    "Y17",
]
EDGE_CASE_NAMES = [
    None,
    "",
    "Ada",
    "ada ",
    "zoë",
    "zoe\u0308",
    'o"neil, jr.',
    "two\nlines",
    *["unknown"] * 8,
]
EDGE_CASE_IDS = [
    "",
    "2018_1101",
    "2018_x_1102",
    "2018_1101_1102_7",
    "2018_1101_1102_",
    "2018__1102",
    " 2018 _ 1101_1102 ",
    "2018_0000000000000000000000001101_1102",
    "2018_+1101_1102",
    "2018_1101.0_1102",
    "2018_1101_1102\n",
    "2018_1101_\t1102",
    "2018_1101_١١",
    "2147483648_1101_1102",
    "2018_1101_9223372036854775807",
    "2018_1101_9223372036854775808",
    "2018_1101_1101",
    'a,"b"',
]


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows of an input table as one Parquet file."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in TABLES[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(output_dir: Path, dataset: Dataset) -> str:
    """Write every input table to `output_dir`; tables missing from `dataset` are written empty."""
    for table in TABLES:
        write_rows(output_dir / f"{table}.parquet", table, dataset.get(table, []))
    return str(output_dir)


def write_conventional_csv(output_dir: Path, dataset: Dataset) -> str:
    """Write each table as one CSV file with its conventional file name and header, omitting `league_id`."""
    output_dir.mkdir()
    for table, rows in dataset.items():
        columns = sorted({name for row in rows for name in row} - {"league_id"})
        header = [
            name.replace("seed_code", "seed").title().replace("_", "")
            for name in columns
        ]
        with (output_dir / CSV_FILE_ENDINGS[table]).open(
            "w", newline="", encoding="utf-8"
        ) as handle:
            csv.writer(handle).writerows(
                [header, *([row.get(name) for name in columns] for row in rows)]
            )
    return str(output_dir)


def make_game(season: int, day: int, winner: int, loser: int, **extra_fields) -> dict:
    """Build a single game row."""
    return {
        "season": season,
        "day_num": day,
        "w_team_id": winner,
        "l_team_id": loser,
        **extra_fields,
    }


def update(update_id: int, kind: str, row: dict) -> dict:
    """Build a game update record whose `issued_at` increases with `update_id`."""
    issued_at = datetime(2018, 3, 1, tzinfo=UTC) + timedelta(hours=update_id)
    return row | {
        "update_id": update_id,
        "kind": kind,
        "issued_at": issued_at,
        "received_at": issued_at,
    }


def invalid_update_ids(dataset: Dataset) -> list[int]:
    """Return the sorted IDs of updates with an invalid kind or a null in the game key."""
    key_columns = ("season", "day_num", "w_team_id", "l_team_id")
    return sorted(
        {
            row["update_id"]
            for row in dataset["result_updates"]
            if row["kind"] not in ("put", "void")
            or any(row[name] is None for name in key_columns)
        }
    )


def make_tiny_dataset() -> Dataset:
    """Build a five-team dataset small enough to compute every feature by hand.

    In 2018, team 1102 changes its coach, 1104 is an unbeaten new team and 1105 is not a tournament entrant.
    """
    seeds = {
        2016: {1101: "W03", 1105: "X14"},
        2017: {1101: "W01", 1102: "X08", 1103: "Y16a", 1105: "Z08"},
        2018: {1101: "W02", 1102: "X11b", 1103: "Y07", 1104: "Z16"},
    }
    coaches = {
        2016: {1101: "ada", 1105: "eve"},
        2017: {1101: "ada", 1102: "bo", 1103: "cy", 1105: "eve"},
        2018: {1101: "ada", 1102: "dee", 1103: "cy", 1104: "fay", 1105: "eve"},
    }
    results = {
        2017: [(10, 1, 2), (20, 2, 3), (30, 3, 5), (40, 5, 1), (50, 1, 3)],
        2018: [
            (10, 1, 2),
            (20, 5, 1),
            (30, 2, 3),
            (40, 2, 5),
            (80, 2, 5),
            (90, 5, 2),
            (100, 3, 5),
        ]
        + [(110, 4, 3), (120, 1, 3)],
    }
    regular_games = [
        make_game(season, day, 1100 + w, 1100 + l)
        for season in results
        for day, w, l in results[season]
    ]
    box_score = {f"w_{stat}": WINNER_BOX[stat] for stat in STATS} | {
        f"l_{stat}": LOSER_BOX[stat] for stat in STATS
    }
    return {
        "entrants": [
            {"season": season, "team_id": team, "seed_code": code, "league_id": 1}
            for season in seeds
            for team, code in seeds[season].items()
        ],
        "coach_stints": [
            {"season": 2018, "team_id": 1102, "last_day_num": 70, "coach_name": "bo"}
        ]
        + [
            {"season": season, "team_id": team, "last_day_num": 154, "coach_name": name}
            for season in coaches
            for team, name in coaches[season].items()
        ],
        "regular_games": regular_games,
        "box_scores": [row | box_score for row in regular_games],
        "tourney_games": [
            make_game(2016, 136, 1105, 1101),
            make_game(2017, 136, 1101, 1103),
            make_game(2017, 137, 1102, 1105),
            make_game(2017, 139, 1101, 1102),
        ],
        "matchups": [
            {"id": f"2018_{a}_{b}"}
            for a, b in itertools.combinations(range(1101, 1105), 2)
        ],
    }


def make_edge_case_dataset(seed: int) -> Dataset:
    """Build a shuffled three-league dataset with hot keys, duplicates and every data quality issue the schemas allow."""
    rng = random.Random(seed)
    leagues = {
        1: range(1101, 1121),
        2: range(1201, 1213),
        2**40: range(2**62, 2**62 + 10),
    }
    strength = {
        team: rng.gauss(0, 1) for teams in leagues.values() for team in teams
    } | {NON_ENTRANT_TEAM_ID: -1.0}
    dataset: Dataset = {table: [] for table in TABLES}
    for season in (1999, 2002, 2003, 2007, *range(2012, 2020)):
        _add_coaches(dataset, rng, season, list(strength))
        _add_regular_season(dataset, rng, season, strength)
        for league, teams in leagues.items():
            _add_tournament(dataset, rng, season, league, teams, strength)
    _add_updates(dataset, rng)
    non_entrant_matchup_ids = [
        f"2018_{NON_ENTRANT_TEAM_ID}_{team}" for team in leagues[1]
    ]
    dataset["matchups"] += [
        {"id": matchup_id} for matchup_id in EDGE_CASE_IDS + non_entrant_matchup_ids
    ]
    dataset["past_matchups"] += [{"id": matchup_id} for matchup_id in EDGE_CASE_IDS]
    for rows in dataset.values():
        rows += rng.sample(rows, len(rows) // 10) + rows[-1:] * 20
        rng.shuffle(rows)
    return dataset


def _simulate_game(
    rng: random.Random,
    season: int,
    day: int,
    a: int,
    b: int,
    strength: dict[int, float],
) -> dict:
    winner, loser = (
        (a, b)
        if rng.random() < 1 / (1 + math.exp(strength[b] - strength[a]))
        else (b, a)
    )
    extra_fields = {
        "w_score": rng.randint(58, 95),
        "l_score": rng.randint(40, 62),
        "w_loc": rng.choice([*"HHHAAAN", "h", "H ", ""]),
        "num_ot": rng.choice([0, 0, 1]),
    }
    return make_game(
        season,
        day,
        winner,
        loser,
        **{name: v for name, v in extra_fields.items() if rng.random() > 0.04},
    )


def _add_coaches(
    dataset: Dataset, rng: random.Random, season: int, teams: list[int]
) -> None:
    for team in teams:
        for last_day in rng.choice(
            [[154]] * 14 + [[60, 154], [60, 154], [30, 90, 154], [154, 160], [60], []]
        ):
            coach_id = rng.choice(teams) if rng.random() < 0.15 else team
            name = (
                rng.choice(EDGE_CASE_NAMES)
                if rng.random() < 0.3
                else f"coach_{coach_id}"
            )
            stint = {
                "last_day_num": last_day,
                "first_day_num": rng.choice([0, 45, None]),
                "coach_name": name,
            }
            dataset["coach_stints"].append({"season": season, "team_id": team, **stint})


def _add_regular_season(
    dataset: Dataset, rng: random.Random, season: int, strength: dict[int, float]
) -> None:
    teams = list(strength)
    team_without_threes, team_without_box_scores = rng.sample(teams, 2)
    for _ in range(190):
        opponent = NON_ENTRANT_TEAM_ID if rng.random() < 0.33 else rng.choice(teams)
        row = _simulate_game(
            rng,
            season,
            rng.choice([0, 30, 60, 61, 132]),
            rng.choice(teams),
            opponent,
            strength,
        )
        if rng.random() > 0.03:
            dataset["regular_games"].append(row)
        box_score = {}
        for side, base_stats in (("w", WINNER_BOX), ("l", LOSER_BOX)):
            for stat in STATS:
                count = base_stats[stat] + rng.randint(-2, 2)
                box_score[f"{side}_{stat}"] = (
                    rng.choice([None, None, -1, 999]) if rng.random() < 0.01 else count
                )
            if row[f"{side}_team_id"] == team_without_threes:
                box_score[f"{side}_fga3"] = 0
        if rng.random() > 0.03 and team_without_box_scores not in (
            row["w_team_id"],
            row["l_team_id"],
        ):
            dataset["box_scores"].append(
                row
                | box_score
                | rng.choice([{}] * 20 + [{"w_score": None}, {"l_score": 1}])
            )


def _add_tournament(
    dataset: Dataset,
    rng: random.Random,
    season: int,
    league: int,
    teams: range,
    strength: dict[int, float],
) -> None:
    ranked = sorted(teams, key=lambda team: rng.gauss(-strength[team], 0.5))[:-2]
    for rank, team in enumerate(ranked[:-1], start=1):
        code = (
            rng.choice(EDGE_CASE_SEEDS)
            if rng.random() < 0.08
            else f"W{min(rank, 16):02d}"
        )
        dataset["entrants"].append(
            {"season": season, "team_id": team, "league_id": league, "seed_code": code}
        )
    for a, b in itertools.combinations(sorted(ranked), 2):
        if rng.random() < 0.25:
            dataset["tourney_games"].append(
                _simulate_game(rng, season, rng.randint(134, 137), a, b, strength)
            )
        request = {
            "id": f"{season}_{a}_{b}" if rng.random() < 0.9 else f"{season}_{b}_{a}",
            "pred": 0.5,
        }
        if season == 2018 or rng.random() < 0.01:
            dataset["matchups"].append(request)
        if 2013 <= season <= 2018 and rng.random() < 0.5:
            dataset["past_matchups"].append(request)
    dataset["tourney_games"].append(make_game(season, 140, ranked[0], ranked[0]))


def _add_updates(dataset: Dataset, rng: random.Random) -> None:
    existing_games = [
        row for row in dataset["regular_games"] if row["season"] in (1999, 2013, 2018)
    ]
    targets = rng.sample(existing_games, 200) + [
        make_game(2018, 99, 1101, team) for team in range(1102, 1110)
    ]
    for update_id in range(500):
        target = targets[0] if rng.random() < 0.2 else rng.choice(targets)
        teams = rng.sample([target["w_team_id"], target["l_team_id"]], 2)
        row = make_game(
            target["season"], target["day_num"], *teams, w_score=rng.randint(60, 90)
        )
        if rng.random() < 0.1:
            row[rng.choice(list(GAME_COLUMNS))] = None
        issued_at = datetime(
            rng.choice([1969, 2018, 2018]), 1, 1, tzinfo=UTC
        ) + timedelta(hours=rng.randint(0, 60))
        delay = timedelta(
            seconds=rng.choice([-1.5, 0, 3600, 3600.999, 3601, 2_000_000])
        )
        kind = rng.choice(["put"] * 10 + ["void"] * 6 + ["PUT", "void ", None])
        dataset["result_updates"].append(
            row
            | {
                "update_id": update_id,
                "issued_at": issued_at,
                "received_at": issued_at + delay,
                "kind": kind,
            }
        )
