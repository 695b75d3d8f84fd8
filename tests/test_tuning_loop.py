"""Test the workflow from hyperparameter search to a single prediction file."""

import json
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from courtcast import cli
from tests import brute_force

C_VALUES = (0.001, 0.3)
GRIDS = {"logistic": [{"c": C_VALUES}], "forest": [], "boosted": []}


def distinct_ids(data_dir: str, table: str) -> set[str]:
    return set(pq.read_table(f"{data_dir}/{table}.parquet")["id"].to_pylist())


def reference_backtest(
    rows, requested_ids: set[str], seasons: list[int], c: float
) -> np.ndarray:
    """Return the logistic model's win probability for the actual winner of each requested game."""
    ids = [
        f"{s}_{min(pair)}_{max(pair)}"
        for s, *pair in rows[["season", "w_team_id", "l_team_id"]].to_numpy()
    ]
    test_df = rows[np.isin(ids, list(requested_ids)) & (rows["result"] == 1)]
    probabilities = []
    for season in seasons:
        train_df = rows[rows["season"] < season]
        scales = brute_force.scales(train_df)
        weights = brute_force.logistic_weights(train_df, scales, c) / scales
        probabilities.append(
            brute_force.chances(test_df[test_df["season"] == season], weights)
        )
    return np.concatenate(probabilities)


def test_fails_fast_when_existing_output_is_not_a_prediction_file(
    spark, tmp_path, capsys
):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(SystemExit):
        cli.main(["tune-predict", str(tmp_path), str(tmp_path / "notes.txt")])
    assert "other than a prediction file" in capsys.readouterr().err
    assert (tmp_path / "notes.txt").read_text() == "keep me"
