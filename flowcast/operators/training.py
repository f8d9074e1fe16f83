"""Fit and score one network per series.

A network's updates are sequential, so Spark distributes the series across tasks and each task fits its networks in
vectorised batches. A network depends only on its own series, so results are bit-identical regardless of partitioning
or task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, when
from pyspark.sql.types import StructType

from flowcast.functions import lstm
from flowcast.operators.models import cost_per_window
from flowcast.operators.series import (
    CONSTANT_SERIES,
    MIN_TRAINING_LENGTH,
    TAIL_LENGTH,
    MIN_UPDATE_LENGTH,
    WINDOW_SIZE,
    WINDOWS_PER_UPDATE,
    has_distinct_values,
    window_count,
)
from flowcast.operators.workload import repartition_by_workload

TRAINED = "trained"
UNTRAINED = "untrained"

# Maximum number of weights trained together. A model batch spans several vectorised sub-batches, which are regrouped
# every epoch so that they stay full as networks stop early.
_MAX_WEIGHTS_PER_BATCH = 2_000_000


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training with squared error, RMSProp, an L2 penalty and a shared Xavier initialisation.

    By default update j fits the windows that start at j, j + 1 and j + 2, in time order. With ``shuffled_batch``,
    an epoch instead visits every window once, in a seeded random order and in mini-batches of that size.
    """

    units: lstm.Units = (50, 100)
    epochs: int = 10
    learning_rate: float = 0.006
    l2: float = 0.001
    seed: int = 123
    shuffled_batch: int | None = None

    @property
    def batch_size(self) -> int:
        return self.shuffled_batch or WINDOWS_PER_UPDATE

    @property
    def visits_per_window(self) -> int:
        return self.epochs * (1 if self.shuffled_batch else WINDOWS_PER_UPDATE)

    def batches(self, n_obs: int, epoch: int) -> np.ndarray:
        """Return the window start indices of each mini-batch, for one epoch on ``n_obs`` totals."""
        if n_obs < MIN_TRAINING_LENGTH:
            return np.empty((0, self.batch_size), int)
        if not self.shuffled_batch:
            return np.arange(n_obs - MIN_UPDATE_LENGTH)[:, None] + np.arange(
                WINDOWS_PER_UPDATE
            )
        starts = np.random.RandomState(self.seed + epoch).permutation(
            n_obs - TAIL_LENGTH
        )
        return np.resize(starts, (-(-len(starts) // self.batch_size), self.batch_size))


STANDARD_CONFIG = TrainingConfig()
# The standard schedule on a network that is about fifteen times cheaper to fit.
STANDARD_SMALL_CONFIG = TrainingConfig(units=(8, 8))
# For jobs that fit many networks on long series.
QUICK_CONFIG = TrainingConfig(units=(8, 8), epochs=4, shuffled_batch=8)
# For warm-starting from stored networks, which supply their own layer sizes.
SINGLE_EPOCH_CONFIG = TrainingConfig(epochs=1)
# For evaluating stored networks without further training.
NO_TRAINING_CONFIG = TrainingConfig(epochs=0)


class _ModelBatch:
    """A batch of same-sized networks in one task, each with its own series standardised on its training split."""

    def __init__(self, pdf: pd.DataFrame, config: TrainingConfig) -> None:
        self.recipe = config
        self.units = (int(pdf["units1"].iloc[0]), int(pdf["units2"].iloc[0]))
        self.rates = pdf["learning_rate"].to_numpy()
        self.fitted_lengths = pdf.get("n_train", pdf["n_obs"]).to_numpy()
        self.trainable = (pdf["status"] == TRAINED).to_numpy()
        if "weights" in pdf:
            self.weights = np.stack(pdf["weights"].to_list())
        else:
            self.weights = np.tile(
                lstm.init_weights(self.units, config.seed), (len(pdf), 1)
            )
        self.mean_squares = np.zeros_like(self.weights)
        for k, optimiser_state in enumerate(pdf.get("optimiser", ())):
            if (
                optimiser_state is not None
                and len(optimiser_state) == self.weights.shape[1]
            ):
                self.mean_squares[k] = optimiser_state
        self.due_updates = (
            pdf["due_updates"].to_list()
            if "due_updates" in pdf
            else [slice(None)] * len(pdf)
        )
        self.updates, self.undone_epochs = np.zeros((2, len(pdf)), int)

        totals = [series.astype(float) for series in pdf["series"]]
        train_splits = [
            series[:length] for series, length in zip(totals, self.fitted_lengths)
        ]
        self.means = np.array([split.mean() for split in train_splits])
        self.deviations = np.array(
            [
                (split - split[0]).std(ddof=1) if len(split) > 1 else np.nan
                for split in train_splits
            ]
        )
        self.series = [
            (series - mean) / (std or 1)
            for series, mean, std in zip(totals, self.means, self.deviations)
        ]

    def run_epoch(self, epoch: int, active_mask: np.ndarray) -> None:
        """Train the networks in ``active_mask`` for one epoch. Overflows are rolled back and counted per network."""
        lengths = self.fitted_lengths * active_mask
        schedules = {
            length: self.recipe.batches(length, epoch) for length in set(lengths)
        }
        batches = [
            schedules[length][update_indices]
            for length, update_indices in zip(lengths, self.due_updates)
        ]
        weights = self.weights.copy()
        mean_squares = self.mean_squares.copy()
        with np.errstate(over="ignore", invalid="ignore"):
            lstm.run_epoch(
                weights,
                mean_squares,
                self.units,
                self.series,
                batches,
                self.rates,
                self.recipe.l2,
                WINDOW_SIZE,
            )
        is_finite = np.isfinite(weights).all(axis=1) & np.isfinite(mean_squares).all(
            axis=1
        )
        self.weights[is_finite], self.mean_squares[is_finite] = (
            weights[is_finite],
            mean_squares[is_finite],
        )
        self.updates += is_finite * [len(starts) for starts in batches]
        self.undone_epochs += ~is_finite

    def _outputs(
        self, examples: dict[int, np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        return lstm.predict_by_network(
            self.weights,
            self.units,
            {k: windows[:, :-1] for k, windows in examples.items()},
        )

    def losses(self) -> pd.DataFrame:
        """Compute mean squared errors over each trainable network's training windows; NaN for the other networks."""
        losses = np.full((len(self.series), 4), np.nan)
        examples = {
            k: sliding_window_view(
                self.series[k][: self.fitted_lengths[k] - 1], TAIL_LENGTH
            )
            for k in np.flatnonzero(self.trainable)
        }
        for k, outputs in self._outputs(examples):
            labels = examples[k][:, 1:]
            errors = outputs - labels
            losses[k] = [
                np.mean(e * e)
                for e in (errors, errors[:, -1], labels[:, -1] - labels[:, -2], labels)
            ]
        return pd.DataFrame(
            losses, columns=["mse", "last_step_mse", "naive_mse", "zero_loss"]
        )

    def held_out(
        self, network_indices: Iterable[int]
    ) -> dict[int, tuple[np.ndarray, float]]:
        """Return each network's holdout predictions and their RMSE. Each total is predicted from the preceding 30."""
        examples = {
            k: sliding_window_view(self.series[k], TAIL_LENGTH)[
                self.fitted_lengths[k] - WINDOW_SIZE :
            ]
            for k in network_indices
        }
        results = dict.fromkeys(examples)
        for k, outputs in self._outputs(examples):
            rmse = self.deviations[k] * np.sqrt(
                np.mean((outputs[:, -1] - examples[k][:, -1]) ** 2)
            )
            results[k] = outputs[:, -1] * self.deviations[k] + self.means[k], rmse
        return results

    def fitted_columns(self) -> dict:
        return {
            "weights": list(self.weights),
            "train_mean": self.means,
            "train_std": self.deviations,
            "updates": self.updates,
            "undone_epochs": self.undone_epochs,
        }


_FITTED_SCHEMA = "weights array<float>, train_mean double, train_std double, updates bigint, undone_epochs int"


def training_status(train_split: Column) -> Column:
    """Classify an array of totals as ``trained`` (trainable), ``untrained`` (too short) or ``constant_series``."""
    too_short = size(train_split) < MIN_TRAINING_LENGTH
    return (
        when(too_short, UNTRAINED)
        .when(~has_distinct_values(train_split), CONSTANT_SERIES)
        .otherwise(TRAINED)
    )


def trainable(series: DataFrame) -> DataFrame:
    """Filter to the rows whose ``series`` is long enough to train on and not constant."""
    return series.where(training_status(col("series")) == TRAINED)


def _map_model_batches(
    series: DataFrame,
    config: TrainingConfig,
    batch_fn: Callable[[_ModelBatch], dict],
    added_schema: str,
) -> DataFrame:
    """Apply ``batch_fn`` to each model batch, replacing the ``series`` column with the columns in ``added_schema``."""
    train_split = (
        F.slice("series", 1, col("n_train"))
        if "n_train" in series.columns
        else col("series")
    )
    defaults = {
        "units1": config.units[0],
        "units2": config.units[1],
        "learning_rate": config.learning_rate,
    }
    missing_columns = {
        name: lit(value)
        for name, value in defaults.items()
        if name not in series.columns
    }
    series = series.withColumns(
        {**missing_columns, "status": training_status(train_split)}
    )
    passthrough_schema = series.drop(
        "series", "weights", "optimiser", "due_updates"
    ).schema
    passthrough_columns = passthrough_schema.names

    def process_partition(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            for units, group in pdf.sort_values("n_obs", ascending=False).groupby(
                ["units1", "units2"]
            ):
                models_per_batch = max(
                    1, _MAX_WEIGHTS_PER_BATCH // lstm.weight_count(units)
                )
                for chunk in (
                    group.iloc[start : start + models_per_batch]
                    for start in range(0, len(group), models_per_batch)
                ):
                    yield chunk[passthrough_columns].reset_index(drop=True).assign(
                        **batch_fn(_ModelBatch(chunk, config))
                    )

    n_windows = when(col("status") == TRAINED, window_count(col("n_obs"))).otherwise(0)
    work = (n_windows * (config.visits_per_window + 1) + 1) * cost_per_window()
    # Only same-sized networks can be batched, and a small batch costs nearly as much as a large one.
    partitioned = repartition_by_workload(series, work, alike=("units1", "units2"))
    return partitioned.mapInPandas(
        process_partition,
        StructType(passthrough_schema.fields + StructType.fromDDL(added_schema).fields),
    )


def fit_models(
    series: DataFrame, config: TrainingConfig, measure_start: bool = False
) -> DataFrame:
    """Fit one network per row on its ``series`` array of ``n_obs`` totals.

    A row with ``units1``, ``units2`` and ``weights`` warm-starts from that network. The optimiser state is reset
    unless there is an ``optimiser`` column, in which case it is restored from and written back to that column. A
    ``due_updates`` array limits each epoch to the listed updates. A series that is too short or constant keeps its
    initial weights, and ``status`` gives the reason.

    Adds the network, the series' ``train_mean`` and ``train_std``, the number of weight ``updates`` applied, the
    ``undone_epochs`` rolled back after an overflow, and mean squared errors over the standardised training windows:
    ``loss_after``, ``zero_loss`` for always predicting the mean, and with ``measure_start`` also ``loss_before``.
    """
    has_optimiser_state = "optimiser" in series.columns

    def fit_batch(batch: _ModelBatch) -> dict:
        loss_before = batch.losses()["mse"] if measure_start else np.nan
        for epoch in range(config.epochs):
            batch.run_epoch(epoch, batch.trainable)
        final_losses = batch.losses()
        losses = {
            "loss_before": loss_before,
            "loss_after": final_losses["mse"],
            "zero_loss": final_losses["zero_loss"],
        }
        return (
            batch.fitted_columns()
            | losses
            | ({"optimiser": list(batch.mean_squares)} if has_optimiser_state else {})
        )

    added_schema = (
        f"{_FITTED_SCHEMA}, loss_before double, loss_after double, zero_loss double"
    )
    return _map_model_batches(
        series,
        config,
        fit_batch,
        (
            f"{added_schema}, optimiser array<float>"
            if has_optimiser_state
            else added_schema
        ),
    )


def fit_and_predict(series: DataFrame, config: TrainingConfig) -> DataFrame:
    """Fit on the first ``n_train`` totals of each series, and predict each later total from the preceding 30.

    The training split must be trainable and the holdout non-empty. Adds the network, the ``predicted`` array and its
    ``validation_rmse``, both in passengers. A ``learning_rate`` column overrides the value in ``config``.
    """

    def fit_batch(batch: _ModelBatch) -> dict:
        for epoch in range(config.epochs):
            batch.run_epoch(epoch, batch.trainable)
        predicted, rmse = zip(*batch.held_out(range(len(batch.series))).values())
        return batch.fitted_columns() | {
            "predicted": list(predicted),
            "validation_rmse": list(rmse),
        }

    return _map_model_batches(
        series,
        config,
        fit_batch,
        f"{_FITTED_SCHEMA}, predicted array<double>, validation_rmse double",
    )


def fit_with_early_stopping(
    series: DataFrame, config: TrainingConfig, patience: int
) -> DataFrame:
    """Fit like ``fit_and_predict``, but stop a network after ``patience`` consecutive epochs without improvement.

    Adds the network as of its ``best_epoch`` (1-based), and ``epoch_rmse``, the holdout error after each epoch.
    """

    def fit_batch(batch: _ModelBatch) -> dict:
        rmse_history = [[] for _ in batch.series]
        best_epoch = np.zeros(len(rmse_history), int)
        best_weights = batch.weights.copy()
        best_updates = batch.updates.copy()
        for epoch in range(config.epochs):
            active_mask = epoch - best_epoch < patience
            batch.run_epoch(epoch, active_mask)
            for k, (_, rmse) in batch.held_out(np.flatnonzero(active_mask)).items():
                if rmse < min(rmse_history[k], default=np.inf):
                    best_epoch[k], best_weights[k], best_updates[k] = (
                        epoch + 1,
                        batch.weights[k],
                        batch.updates[k],
                    )
                rmse_history[k].append(rmse)
        batch.weights, batch.updates = best_weights, best_updates
        return batch.fitted_columns() | {
            "epoch_rmse": rmse_history,
            "best_epoch": best_epoch,
        }

    return _map_model_batches(
        series,
        config,
        fit_batch,
        f"{_FITTED_SCHEMA}, epoch_rmse array<double>, best_epoch int",
    )


def score_models(series: DataFrame) -> DataFrame:
    """Evaluate each row's network on the standardised training windows of its ``series``.

    Adds ``mse`` over all time steps, ``last_step_mse`` over each window's last step, and ``naive_mse`` for a baseline
    that repeats the window's last input at that step.
    """

    def score_batch(batch: _ModelBatch) -> dict:
        return dict(batch.losses().drop(columns="zero_loss"))

    return _map_model_batches(
        series,
        NO_TRAINING_CONFIG,
        score_batch,
        "mse double, last_step_mse double, naive_mse double",
    )
