"""LSTM scoring does not retain intermediate state that is only needed for training."""

import tracemalloc

import numpy as np
import pytest

from flowcast.functions import lstm


def test_scoring_keeps_only_the_current_state():
    units = (8, 8)
    windows = np.random.RandomState(0).normal(size=(250, 30))
    weights = lstm.init_weights(units, 1)
    tracemalloc.start()
    actual = lstm.outputs(weights, units, windows)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < windows.nbytes * sum(units)
    np.testing.assert_allclose(
        actual[:, -1:],
        lstm.roll_out(weights[None], units, windows[None], 1)[0],
        atol=1e-12,
    )


@pytest.mark.parametrize("units", [(1, 1), (3, 2), (8, 8)])
def test_short_series_are_batched_and_match_individual_scoring(monkeypatch, units):
    weights = np.array([lstm.init_weights(units, seed) for seed in range(6)])
    windows = {
        k: np.random.RandomState(k).normal(size=(n, 30))
        for k, n in enumerate((35, 1, 33, 700, 40), 1)
    }
    individual = {
        k: dict(lstm.predict_by_network(weights, units, {k: inputs}))[k]
        for k, inputs in windows.items()
    }
    stack_sizes, original_outputs = [], lstm.outputs
    monkeypatch.setattr(
        lstm,
        "outputs",
        lambda stack, *args: stack_sizes.append(len(stack))
        or original_outputs(stack, *args),
    )
    batched = dict(lstm.predict_by_network(weights, units, windows))
    assert sorted(stack_sizes) == [1, 1, 3]
    for k, inputs in windows.items():
        np.testing.assert_array_equal(batched[k], individual[k])
        rollout = lstm.roll_out(weights[k, None], units, inputs[None], 1)[0]
        np.testing.assert_allclose(batched[k][:, -1:], rollout, atol=1e-12)


@pytest.mark.filterwarnings("error")
def test_gates_saturate_without_overflow_warnings():
    weights = lstm.init_weights((3, 2), 1)
    windows = np.random.RandomState(0).normal(size=(9, 30)) * 1e9
    rollout = lstm.roll_out(weights[None], (3, 2), windows[None], 1)[0]
    np.testing.assert_allclose(
        lstm.outputs(weights, (3, 2), windows)[:, -1:], rollout, atol=1e-12
    )
