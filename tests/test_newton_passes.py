"""Tests that solver passes during feature selection read batches instead of rows. The games are synthetic."""

import numpy as np
import pytest

from courtcast.frames import create_local_df
from courtcast.models import newton
from courtcast.models.data import TrainingData
from courtcast.models.selection import select_forward
from courtcast.schemas import PREDICTORS


def test_passes_reuse_batched_games_and_match_unbatched_sums(spark, monkeypatch):
    predictors = PREDICTORS[:2]
    values = np.random.default_rng(6).normal(0.3, 1, 500).tolist()
    schema = f"season int, w_team_id bigint, l_team_id bigint, day_num int, {predictors[0]} int, {predictors[1]} double"
    games_df = create_local_df(
        spark,
        [(2003, n, -n, 136, n % 7 - 4, value) for n, value in enumerate(values)],
        schema,
    )
    data = TrainingData.prepare(games_df, folds=True, predictors=predictors)
    calls = []
    distributed_sums = newton.distributed_sums
    monkeypatch.setattr(
        newton,
        "distributed_sums",
        lambda *args: calls.append(args) or distributed_sums(*args),
    )
    select_forward(data)
    batched_df, *other_args = calls[-1]
    assert all(args[0] is batched_df for args in calls) and batched_df.count() == 1
    assert distributed_sums(batched_df, *other_args) == pytest.approx(
        distributed_sums(data.games, *other_args)
    )


@pytest.mark.parametrize("margin", [-800.0, -30.0, 0.0, 1e-9, 30.0, 800.0])
def test_loss_is_numerically_stable_across_margins(margin):
    loss = newton.local_sums(np.array([[margin]]), np.ones((1, 1)))[0, 0]
    assert loss == pytest.approx(np.logaddexp(0, -margin), rel=1e-14, abs=0)
