"""Training updates avoid unnecessary allocations and redundant computation."""

import tracemalloc

import numpy as np
import pandas as pd

from flowcast.functions import lstm
from flowcast.operators.training import (
    QUICK_CONFIG,
    TRAINED,
    TrainingConfig,
    _ModelBatch,
)


def test_gradients_avoid_full_window_temporary_arrays():
    units = (8, 8)
    n_networks = 64
    n_windows = 8
    n_steps = 30
    stack = lstm._Networks(
        lstm._unpack_weights(
            np.tile(lstm.init_weights(units, 1), (n_networks, 1)), units
        ),
        n_windows,
        n_steps,
    )
    inputs = (
        np.random.RandomState(0)
        .normal(size=(n_networks, n_windows, n_steps))
        .astype(np.float32)
    )
    tracemalloc.start()
    stack.gradients(inputs, inputs)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 3 * inputs.nbytes * units[0]


def test_trained_weights_are_identical_across_stack_sizes():
    series = np.random.RandomState(0).normal(size=40)
    batches = np.array([[0, 1, 2], [1, 2, 3]])
    trained_weights = []
    for stack_size in (1, 25, lstm.networks_per_stack((8, 8), 3, training=True)):
        weights = np.tile(lstm.init_weights((8, 8), 1), (stack_size, 1))
        lstm.run_epoch(
            weights,
            np.zeros_like(weights),
            (8, 8),
            [series] * stack_size,
            [batches] * stack_size,
            0.006,
            0.001,
            30,
        )
        trained_weights.extend(weights)
    assert (np.array(trained_weights) == trained_weights[0]).all()


def test_full_size_gradients_use_preallocated_buffers():
    weights = np.tile(lstm.init_weights((50, 100), 1), (8, 1))
    stack = lstm._Networks(lstm._unpack_weights(weights, (50, 100)), 3, 30)
    inputs = np.random.RandomState(0).normal(size=(8, 3, 30)).astype(np.float32)
    tracemalloc.start()
    stack.gradients(inputs, inputs)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < weights.nbytes / 10


def test_stale_buffer_contents_do_not_affect_gradients():
    params = lstm._unpack_weights(
        np.tile(lstm.init_weights((3, 20), 1), (5, 1)), (3, 20)
    )
    inputs = np.random.RandomState(0).normal(size=(5, 3, 30)).astype(np.float32)
    gradients = []
    for stale_value in (0, np.nan):
        arena = lstm._ArenaAllocator(inputs.dtype)
        arena.take(1_000_000)[:] = stale_value
        gradients.append(
            lstm._pack_weights(
                lstm._Networks(params, 3, 30, arena.rewind()).gradients(inputs, inputs)
            )
        )
        assert len(arena.blocks) == 1
    assert (gradients[0] == gradients[1]).all()


def test_epoch_shuffles_once_per_series_length(monkeypatch):
    pdf = pd.DataFrame(
        {"n_obs": [40, 40, 40, 50, 50, 50], "learning_rate": [0.002, 0.006, 0.018] * 2}
    )
    pdf = pdf.assign(
        units1=2, units2=2, status=TRAINED, series=pdf["n_obs"].map(np.arange)
    )
    model_batch = _ModelBatch(pdf, QUICK_CONFIG)
    lengths = []
    original_batches = TrainingConfig.batches
    monkeypatch.setattr(
        TrainingConfig,
        "batches",
        lambda self, n, epoch: lengths.append(n) or original_batches(self, n, epoch),
    )
    model_batch.run_epoch(0, model_batch.trainable)
    assert sorted(lengths) == [40, 50]
    assert (
        model_batch.updates.tolist() == [2, 2, 2, 3, 3, 3]
        and len(np.unique(model_batch.weights, axis=0)) == 6
    )
