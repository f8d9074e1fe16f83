"""The LSTM matches a reference implementation that computes one time step at a time."""

import numpy as np
import pytest

from flowcast.functions import lstm
from flowcast.operators.training import QUICK_CONFIG, STANDARD_CONFIG
from tests.support import by_hand, tables

SIZES = [(1, 1), (2, 3), (5, 2)]


def make_reference_network(weights, units):
    return by_hand.Network({"units1": units[0], "units2": units[1], "weights": weights})


def random_weights(units, count=1):
    return np.array(
        [
            tables.model("0101", units=units, seed=seed)["weights"]
            for seed in range(count)
        ]
    )


@pytest.mark.parametrize("units", [*SIZES, (50, 100)])
def test_outputs_match_reference(units):
    weights = lstm.init_weights(units, 1)
    windows = np.random.RandomState(0).normal(size=(61, 30))
    expected = make_reference_network(weights.tolist(), units).feed(windows)
    np.testing.assert_allclose(
        lstm.outputs(weights, units, windows), expected, atol=1e-12
    )


@pytest.mark.parametrize("units", SIZES)
def test_rollout_feeds_back_all_outputs_and_preserves_state(units):
    weights = random_weights(units, 3)
    inputs = np.random.RandomState(0).normal(size=(3, 2, 30))
    for network_weights, sequences, predictions in zip(
        weights, inputs, lstm.roll_out(weights, units, inputs, 4)
    ):
        reference = make_reference_network(network_weights, units)
        for step in range(4):
            sequences = reference.feed(sequences)
            np.testing.assert_allclose(
                predictions[:, step], sequences[:, -1], atol=1e-12
            )


@pytest.mark.parametrize("units", SIZES)
def test_updates_match_rmsprop_with_numerical_gradient(units):
    series = np.random.RandomState(0).normal(size=10)
    batches = np.array([[0, 1, 2], [1, 2, 3]])
    window = 6
    h1, h2 = units
    param_sizes = [
        4 * h1 * (1 + h1),
        4 * h1,
        3 * h1 + 4 * h2 * (h1 + h2),
        4 * h2,
        3 * h2 + h2,
        1,
    ]
    l2_mask = np.repeat([1, 0, 1, 0, 1, 0], param_sizes)

    def objective(weights, starts):
        examples = np.array([series[start : start + window + 1] for start in starts])
        errors = (
            make_reference_network(weights, units).feed(examples[:, :-1])
            - examples[:, 1:]
        )
        return np.sum(errors**2) / len(starts) + 0.01 / 2 * np.sum(l2_mask * weights**2)

    weights = random_weights(units)
    expected, expected_mean_squares, perturbations = (
        weights[0],
        0,
        1e-5 * np.eye(weights.size),
    )
    for starts in batches:
        gradient = (
            np.array(
                [
                    objective(expected + d, starts) - objective(expected - d, starts)
                    for d in perturbations
                ]
            )
            / 2e-5
        )
        expected_mean_squares = 0.95 * expected_mean_squares + 0.05 * gradient**2
        expected = expected - 0.006 * gradient / np.sqrt(expected_mean_squares + 1e-8)

    mean_squares = np.zeros_like(weights)
    lstm.run_epoch(
        weights, mean_squares, units, [series], [batches], 0.006, 0.01, window
    )
    np.testing.assert_allclose(weights[0], expected, atol=1e-7)
    np.testing.assert_allclose(
        mean_squares[0], expected_mean_squares, rtol=1e-4, atol=1e-14
    )


def train_weights(all_series, units=(3, 4), epochs=2):
    weights = np.tile(lstm.init_weights(units, 123), (len(all_series), 1))
    mean_squares = np.zeros_like(weights)
    for epoch in range(epochs):
        batches = [STANDARD_CONFIG.batches(len(series), epoch) for series in all_series]
        lstm.run_epoch(
            weights, mean_squares, units, all_series, batches, 0.006, 0.001, 30
        )
    return weights


@pytest.mark.parametrize("units", [*SIZES, (8, 8), (50, 100)])
def test_stacked_and_individual_training_are_bitwise_identical(units):
    all_series = [
        np.random.RandomState(length).normal(size=length)
        for length in (36, 20, 40, 34, 37)
    ]
    for series, stacked_weights in zip(all_series, train_weights(all_series, units)):
        np.testing.assert_array_equal(
            train_weights([series], units)[0], stacked_weights
        )


def test_learns_daily_seasonality():
    totals = tables.make_daily_series(100)
    (weights,) = train_weights([by_hand.standardise(totals)], epochs=10)
    assert (
        by_hand.loss({"units1": 3, "units2": 4, "weights": weights.tolist()}, totals)
        < 0.02
    )


def test_initial_weights_are_reproducible_and_usable():
    weights = lstm.init_weights((50, 100), 123)
    assert by_hand.is_usable({"units1": 50, "units2": 100, "weights": weights.tolist()})
    assert (weights == lstm.init_weights((50, 100), 123)).all()
    assert (weights != lstm.init_weights((50, 100), 124)).any()


def test_standard_config_uses_sliding_batches_of_three_windows():
    assert STANDARD_CONFIG.batches(33, 0).tolist() == []
    assert STANDARD_CONFIG.batches(35, 0).tolist() == [[0, 1, 2], [1, 2, 3]]


@pytest.mark.parametrize("n_obs", [34, 39, 100])
def test_shuffled_epoch_covers_every_window(n_obs):
    assert set(QUICK_CONFIG.batches(n_obs, 0).ravel()) == set(range(n_obs - 31))
