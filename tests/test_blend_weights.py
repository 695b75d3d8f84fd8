"""Test that all blend weights are evaluated in a single pass over the held-out rows. Probabilities are synthetic."""

import numpy as np
import pytest

from courtcast.frames import create_local_df
from courtcast.models.validation import search_blend_weights


def test_search_does_not_explode_rows_per_blend(spark, monkeypatch, capsys):
    probs = np.random.default_rng(5).random((200, 3))
    labels = np.arange(200) % 2
    rows = [
        (*row_probs, label) for row_probs, label in zip(probs.tolist(), labels.tolist())
    ]
    held_out = create_local_df(
        spark, rows, "p_logistic double, p_forest double, p_boosted double, result int"
    )
    collect = type(held_out).collect
    with monkeypatch.context() as patch:
        patch.setattr(type(held_out), "collect", lambda df: df.explain() or collect(df))
        result = search_blend_weights(held_out)
    plans = capsys.readouterr().out
    assert "HashAggregate" in plans and "Generate" not in plans
    for *weights_in_sixths, count, loss, _ in result.collect():
        blend = (probs @ weights_in_sixths / 6).clip(0.05, 0.95)
        assert (count, loss) == (
            200,
            pytest.approx(-np.log(np.where(labels, blend, 1 - blend)).mean()),
        )
