"""Check that bin thresholds are exact and sort few values, even with many duplicates. The data is synthetic."""

import numpy as np
import pytest

from courtcast.frames import create_local_df
from courtcast.packed import pack_columns
from courtcast.trees import bins

GAME_COUNT = 4000
RANKS = -(-np.arange(1, 255) * 2 * GAME_COUNT // 255)


def assert_exact_thresholds(spark, columns: list[np.ndarray], packed: bool) -> None:
    values = np.column_stack(columns)
    names = [f"x{index}" for index in range(len(columns))]
    games_df = create_local_df(
        spark, values.tolist(), ", ".join(f"{name} double" for name in names)
    ).repartition(3)
    expected = np.sort(np.concatenate([values, -values]), axis=0)[RANKS - 1].T
    assert (
        bins.exact_thresholds(
            pack_columns(games_df) if packed else games_df, names, GAME_COUNT
        ).tolist()
        == expected.tolist()
    )


def test_low_cardinality_columns_skip_sorting(spark, monkeypatch):
    monkeypatch.setattr(
        bins, "with_position", lambda *args: pytest.fail("values were sorted")
    )
    assert_exact_thresholds(
        spark, [np.arange(GAME_COUNT) % 31 - 15.0, np.zeros(GAME_COUNT)], packed=False
    )


@pytest.mark.parametrize("most", [0, 2000])
def test_dense_value_ranges_are_narrowed_before_sorting(spark, monkeypatch, most):
    rng = np.random.default_rng(4)
    sort_sizes = []
    with_position = bins.with_position
    monkeypatch.setattr(
        bins,
        "with_position",
        lambda df, *args: sort_sizes.append(df.count()) or with_position(df, *args),
    )
    monkeypatch.setattr(bins, "SORTED_VALUES", most)
    edge_case_values = rng.choice(
        [0.3, 0.1 + 0.2, -0.0, 5e-324, -np.inf, 1e308], GAME_COUNT
    )
    assert_exact_thresholds(
        spark,
        [
            rng.normal(1, 1e-9, GAME_COUNT),
            rng.normal(0, 1, GAME_COUNT),
            edge_case_values,
            np.ones(GAME_COUNT),
        ],
        packed=True,
    )
    assert sum(sort_sizes) <= most
