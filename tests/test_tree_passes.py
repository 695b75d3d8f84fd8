"""Test the number of Spark passes and the volume of data moved in tree training, using synthetic games."""

import numpy as np
import pytest

from courtcast import settings as limits
from courtcast.frames import create_local_df
from courtcast.models import trees
from courtcast.models.data import TrainingData
from courtcast.models.trees import BoostedSettings, ForestSettings
from courtcast.schemas import PREDICTORS
from courtcast.session import session_conf
from courtcast.trees import bins, levels, nodes

PREDICTOR_NAMES = PREDICTORS[1:5]
GAME_COUNT = 3000
VALUES = np.random.default_rng(1).normal(
    [0.4, 0, 0.1, 0], [1, 1e-6, 1, 1e6], (GAME_COUNT, 4)
)


@pytest.fixture(scope="module")
def games(spark):
    rows = [
        (2003 + n % 7, n, -n, n % 11, *values)
        for n, values in enumerate(VALUES.tolist())
    ]
    columns = ", ".join(f"{name} double" for name in PREDICTOR_NAMES)
    return create_local_df(
        spark,
        rows,
        f"season int, w_team_id bigint, l_team_id bigint, day_num int, {columns}",
    )


@pytest.fixture(scope="module")
def whole(games):
    return TrainingData.prepare(games, folds=True, predictors=PREDICTOR_NAMES)


@pytest.fixture(scope="module")
def spread(spark, games):
    conf = {
        limits.MIN_PARTITION_GAMES: "1000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "300",
    }
    with session_conf(spark, conf), pytest.MonkeyPatch.context() as patch:
        patch.setattr(bins, "BLOCK_ROWS", 500)
        data = TrainingData.prepare(games, folds=True, predictors=PREDICTOR_NAMES)
        assert data.binned().partitions > 1
        return data


def fit_trees_as_lists(data: TrainingData, settings) -> list[dict]:
    return [nodes.as_lists(tree) for tree in trees.fit_trees(data, settings, 2).trees]


def test_binned_rows_are_packed_into_blocks(spread):
    binned = spread.binned()
    assert binned.table.count() <= 15 * binned.lanes


@pytest.mark.parametrize("direct_cells", [0, 10**9])
def test_trees_are_independent_of_histogram_aggregation_strategy(
    whole, spread, monkeypatch, direct_cells
):
    expected = {
        settings: fit_trees_as_lists(whole, settings)
        for settings in (BoostedSettings(rounds=3), ForestSettings(2, 3))
    }
    monkeypatch.setattr(levels, "DIRECT_CELLS", direct_cells)
    assert {
        settings: fit_trees_as_lists(spread, settings) for settings in expected
    } == expected


def test_long_fit_on_small_dataset_skips_per_level_passes(whole, spread, monkeypatch):
    monkeypatch.setattr(
        levels, "grow_level", lambda *args: pytest.fail("a pass was started")
    )
    assert fit_trees_as_lists(spread, BoostedSettings(rounds=50)) == fit_trees_as_lists(
        whole, BoostedSettings(rounds=50)
    )


def test_data_over_task_row_limit_stays_distributed(whole, spread, monkeypatch):
    settings = BoostedSettings(
        rounds=1, max_depth=None, max_leaves=70, min_leaf_rows=1000
    )
    expected = fit_trees_as_lists(whole, settings)
    monkeypatch.setattr(bins, "TASK_ROWS", GAME_COUNT)
    monkeypatch.setattr(
        bins.BinnedRows,
        "gathered",
        property(lambda self: pytest.fail("rows were gathered")),
    )
    assert fit_trees_as_lists(spread, settings) == expected


def test_only_values_near_a_threshold_are_sorted(games, monkeypatch):
    sorted_row_counts = []
    with_position = bins.with_position
    monkeypatch.setattr(
        bins,
        "with_position",
        lambda df, *args: sorted_row_counts.append(df.count())
        or with_position(df, *args),
    )
    ranks = -(-np.arange(1, 255) * 2 * GAME_COUNT // 255)
    expected = np.sort(np.concatenate([VALUES, -VALUES]), axis=0)[ranks - 1].T
    assert (
        bins.exact_thresholds(games, PREDICTOR_NAMES, GAME_COUNT).tolist()
        == expected.tolist()
    )
    assert sorted_row_counts[0] < VALUES.size / 4
