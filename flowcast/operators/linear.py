"""Simple baseline forecasters used to benchmark the recurrent networks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_repeat,
    col,
    concat,
    count,
    lit,
    size,
    struct,
    transform,
    try_divide,
)

from flowcast.functions import clock, numeric
from flowcast.operators.series import TAIL_LENGTH, WINDOW_SIZE

HOURS_PER_DAY = 24
# Fraction of the residual error after the level update that is added to the hour-of-day effect.
SEASONAL_RATE = 0.4


def fit_seasonal_smoothing(
    hourly_totals: DataFrame, alphas: Sequence[float]
) -> DataFrame:
    """Fit a level and 24 hour-of-day effects to each station's series by exponential smoothing.

    Selects the smoothing rate in ``alphas`` with the lowest one-step MSE, preferring the smaller rate on ties. Returns
    one row per station: ``n_obs``, ``last_bucket``, ``alpha``, ``mse``, ``level`` and the ``effects`` array.
    """
    observations = col("observations")

    def fit(alpha: Column) -> Column:
        def make_state(level: Column, effects: Column, sse: Column) -> Column:
            return struct(
                level.alias("level"), effects.alias("effects"), sse.alias("squares")
            )

        def update_state(state: Column, obs: Column) -> Column:
            hour, effects = obs["hour"], state["effects"]
            error = obs["total"] - state["level"] - effects[hour]
            updated_effect = array(effects[hour] + SEASONAL_RATE * (1 - alpha) * error)
            effects = concat(
                F.slice(effects, 1, hour),
                updated_effect,
                F.slice(effects, hour + 2, HOURS_PER_DAY),
            )
            return make_state(
                state["level"] + alpha * error,
                effects,
                state["squares"] + error * error,
            )

        def finish(state: Column) -> Column:
            mse = try_divide(state["squares"], col("n_obs") - 1)
            return struct(
                mse.alias("mse"),
                alpha.alias("alpha"),
                state.dropFields("squares").alias("state"),
            )

        initial_state = make_state(
            observations[0]["total"], array_repeat(lit(0.0), HOURS_PER_DAY), lit(0.0)
        )
        return aggregate(
            F.slice(observations, 2, size(observations)),
            initial_state,
            update_state,
            finish,
        )

    observation = struct(
        clock.hour_of_day("s_time").alias("hour"),
        col("total").cast("double").alias("total"),
    )
    return (
        hourly_totals.groupBy("station_code")
        .agg(
            numeric.collect_ordered_list(observation, by="s_time").alias(
                "observations"
            ),
            count("*").alias("n_obs"),
            F.max("s_time").alias("last_bucket"),
        )
        .withColumn("best", array_min(transform(lit(list(alphas)), fit)))
        .select(
            "station_code",
            "n_obs",
            "last_bucket",
            "best.alpha",
            "best.mse",
            "best.state.*",
        )
    )


def fit_ridge_autoregression(series: DataFrame, penalty: float) -> DataFrame:
    """Fit a 30-lag ridge autoregression to the standardised totals of each trainable ``series``.

    Returns one row per station: ``last_bucket``, ``n_windows``, ``coefficients`` (oldest lag first), ``mse``
    (excluding the ridge ``penalty``) and ``num``, the passenger count predicted from the latest 30 totals.
    """

    def fit(totals: np.ndarray) -> tuple:
        mean, std = totals.mean(), totals.std(ddof=1)
        z = (totals - mean) / std
        examples = np.ascontiguousarray(sliding_window_view(z[:-1], TAIL_LENGTH))
        moments = examples.T @ examples / len(examples)
        coefficients = np.linalg.solve(
            moments[:-1, :-1] + penalty * np.eye(WINDOW_SIZE), moments[:-1, -1]
        )
        mse = np.mean((examples[:, :-1] @ coefficients - examples[:, -1]) ** 2)
        return (
            len(examples),
            coefficients,
            mse,
            z[-WINDOW_SIZE:] @ coefficients * std + mean,
        )

    def fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits = pd.DataFrame(
                map(fit, batch["series"]),
                columns=["n_windows", "coefficients", "mse", "num"],
            )
            yield batch.drop(columns="series").join(fits)

    schema = "station_code string, last_bucket string, n_windows bigint, coefficients array<double>, mse double, num double"
    return series.select("station_code", "last_bucket", "series").mapInPandas(
        fit_batches, schema
    )
