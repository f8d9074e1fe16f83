"""Inference with stored networks. Networks are joined to their inputs, with no broadcast hint or driver collect."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, size, transform, when
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from flowcast.functions import lstm, numeric
from flowcast.functions.clock import MINUTES_PER_DAY
from flowcast.operators.models import NETWORK_COLUMNS, cost_per_window
from flowcast.operators.series import OK, STATION_KEYS, TAIL_LENGTH, WINDOW_SIZE
from flowcast.operators.workload import repartition_by_key, repartition_by_workload

NO_MODEL = "no_model"

_INFERENCE_INPUT_COLUMNS = [*NETWORK_COLUMNS, "model_input", "steps"]


def _roll_out_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run a vectorised multi-step forecast on each batch, stacking rows with the same layer sizes and horizon."""
    for batch in batches:
        weights, inputs = batch["weights"], batch["model_input"]
        shapes = (
            batch["units1"],
            batch["units2"],
            batch["steps"],
            inputs.value_lengths(),
        )
        rows_by_shape = defaultdict(list)
        for row, (units1, units2, steps, input_length) in enumerate(
            zip(*(column.to_pylist() for column in shapes))
        ):
            if units1 and input_length:
                rows_by_shape[(units1, units2), steps].append(row)
        outputs = [[]] * batch.num_rows
        for (units, steps), rows in rows_by_shape.items():
            stack_size = lstm.networks_per_stack(units, 1)
            for stack in (
                rows[start : start + stack_size]
                for start in range(0, len(rows), stack_size)
            ):
                networks = np.array([weights[row].values.to_numpy() for row in stack])
                windows = np.array([[inputs[row].values.to_numpy()] for row in stack])
                for row, (predictions,) in zip(
                    stack, lstm.roll_out(networks, units, windows, steps).tolist()
                ):
                    outputs[row] = predictions
        yield batch.drop_columns(_INFERENCE_INPUT_COLUMNS).append_column(
            "outputs", pa.array(outputs, pa.list_(pa.float64()))
        )


def apply_networks(inputs_df: DataFrame, steps: Column | int) -> DataFrame:
    """Run each row's network on its ``model_input`` and replace both with the ``forecast_values`` array.

    Predictions are rescaled to passenger counts using ``tail_mean`` and ``tail_std``, without rounding or clamping.
    The array is empty if the row has no network or no input.
    """
    schema = StructType(
        [
            *inputs_df.drop(*_INFERENCE_INPUT_COLUMNS).schema,
            StructField("outputs", ArrayType(DoubleType())),
        ]
    )
    outputs_df = inputs_df.withColumn("steps", lit(steps)).mapInArrow(
        _roll_out_batches, schema
    )
    predictions = transform(
        "outputs", lambda z: numeric.unstandardise(z, col("tail_mean"), col("tail_std"))
    )
    return outputs_df.withColumn("forecast_values", predictions).drop("outputs")


def with_forecast_values(
    tails: DataFrame,
    networks: DataFrame,
    steps: Column | int,
    on: Sequence[str] = STATION_KEYS,
) -> DataFrame:
    """Add ``forecast_values`` to each series tail, using the usable network matched by the join keys ``on``.

    All tails are retained; ``status`` gives the reason for an empty forecast. Tails are small but inference is
    expensive, so they are first repartitioned across all tasks. Weights are joined only to tails with a valid input.
    """
    aliased_networks = networks.select(
        *(col(name).alias(f"network_{name}") for name in on), *NETWORK_COLUMNS
    )
    join_condition = [
        col("status") == OK,
        *(col(name) == col(f"network_{name}") for name in on),
    ]
    joined_df = (
        repartition_by_key(tails, *on)
        .join(aliased_networks, join_condition, "left")
        .select(*tails.columns, *NETWORK_COLUMNS)
    )
    status = when((col("status") == OK) & col("weights").isNull(), NO_MODEL).otherwise(
        col("status")
    )
    return apply_networks(joined_df.withColumn("status", status), steps)


def _forecast_tails(history: tuple, tails: np.ndarray, steps: int) -> np.ndarray:
    """Forecast passenger counts from each of the non-constant ``tails`` using the network in ``history``."""
    units = (history.units1, history.units2)
    predictions = np.empty((len(tails), steps))
    chunk_size = lstm.networks_per_stack(units, 1)
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(tails), chunk_size)
    ):
        totals = tails[chunk].astype(float)
        mean = totals.mean(axis=1, keepdims=True)
        std = totals.std(axis=1, ddof=1, keepdims=True)
        inputs = (totals[None, :, :WINDOW_SIZE] - mean) / std
        predictions[chunk] = (
            lstm.roll_out(history.weights[None], units, inputs, steps)[0] * std + mean
        )
    return predictions


def _map_histories(
    histories: DataFrame, n_windows: Column, func: Callable[[tuple], dict], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the histories, balancing partitions by the inference cost of their ``n_windows``."""

    def map_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            pd.DataFrame(func(history))
            for batch in batches
            for history in batch.itertuples()
        )

    return repartition_by_workload(
        histories, n_windows * cost_per_window()
    ).mapInPandas(map_batches, schema)


def backtest_forecasts(
    histories: DataFrame, steps: int, step_minutes: int, every_minutes: int
) -> DataFrame:
    """Run a rolling-origin backtest for each station, returning one row per origin and ``step``.

    Each history holds a network, the ``series`` array and its bucket start times in ``minutes``. An origin is any
    bucket at a multiple of ``every_minutes`` that ends a non-constant tail. Output rows hold the target ``minute``,
    the prediction ``num``, and the totals at exactly that time (``actual``) and seven days earlier (``week_before``),
    which are null if missing. Tails overlap, so they are built inside the task to avoid shuffling them.
    """

    def backtest_history(history: tuple) -> dict:
        totals, minutes = history.series, history.minutes
        tails = sliding_window_view(totals, TAIL_LENGTH)
        end_minutes = minutes[TAIL_LENGTH - 1 :]
        is_origin = (end_minutes % every_minutes == 0) & (
            tails.min(axis=1) < tails.max(axis=1)
        )
        target_minutes = (
            end_minutes[is_origin, None] + step_minutes * np.arange(1, steps + 1)
        ).ravel()

        def look_up_totals(query_minutes: np.ndarray) -> pd.arrays.IntegerArray:
            indices = np.searchsorted(minutes[:-1], query_minutes)
            return pd.arrays.IntegerArray(
                totals[indices], minutes[indices] != query_minutes
            )

        return {
            "station_code": history.station_code,
            "step": np.arange(len(target_minutes)) % steps + 1,
            "minute": target_minutes,
            "num": _forecast_tails(history, tails[is_origin], steps).ravel(),
            "actual": look_up_totals(target_minutes),
            "week_before": look_up_totals(target_minutes - 7 * MINUTES_PER_DAY),
        }

    eligible_df = histories.where(size("series") >= TAIL_LENGTH).select(
        "station_code", "series", "minutes", *NETWORK_COLUMNS
    )
    schema = "station_code string, step int, minute bigint, num double, actual bigint, week_before bigint"
    return _map_histories(
        eligible_df,
        size("series") * (steps * step_minutes / every_minutes),
        backtest_history,
        schema,
    )


def compute_backtest_errors(
    histories: DataFrame, steps: int, step_minutes: int, every_minutes: int
) -> DataFrame:
    """Return the ``backtest_forecasts`` rows that have an ``actual`` value, with an added ``error`` column."""
    scorable_df = backtest_forecasts(
        histories, steps, step_minutes, every_minutes
    ).where("actual IS NOT NULL")
    return scorable_df.withColumn("error", col("num") - col("actual"))


def forecast_point_in_time(histories: DataFrame) -> DataFrame:
    """Predict ``num`` for each ``hour`` in ``wanted``, using the hourly totals known as of the start of that hour.

    Each history holds a network and ``parts``, ordered by arrival. A part is a partial ``total`` for an ``hour`` that
    becomes available at the later hour ``known_from``. Hours are numeric, and ``wanted`` must be ascending. An hour
    is skipped if the tail known at that time is too short or constant.
    """

    def forecast_history(history: tuple) -> dict:
        hours, hour_indices = np.unique(history.hours, return_inverse=True)
        totals = np.zeros(len(hours), np.int64)
        is_known = np.zeros(len(hours), bool)
        tails, n_added = {}, 0
        for hour, n_known in zip(
            history.wanted, np.searchsorted(history.known_from, history.wanted, "right")
        ):
            np.add.at(
                totals, hour_indices[n_added:n_known], history.totals[n_added:n_known]
            )
            is_known[hour_indices[n_added:n_known]], n_added = True, n_known
            tail = totals[is_known][-TAIL_LENGTH:].copy()
            if len(tail) == TAIL_LENGTH and tail.min() < tail.max():
                tails[hour] = tail
        predictions = _forecast_tails(
            history, np.reshape(list(tails.values()), (-1, TAIL_LENGTH)), 1
        ).ravel()
        keys = {"station_code": history.station_code, "model_type": history.model_type}
        return keys | {"hour": np.array(list(tails), np.int64), "num": predictions}

    array_fields = {
        "hours": "parts.hour",
        "known_from": "parts.known_from",
        "totals": "parts.total",
    }
    unpacked_df = histories.withColumns(
        {name: col(field) for name, field in array_fields.items()}
    ).drop("parts")
    schema = "station_code string, model_type string, hour bigint, num double"
    return _map_histories(unpacked_df, size("wanted"), forecast_history, schema)
